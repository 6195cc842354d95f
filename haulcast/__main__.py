"""Entry point for ``python -m haulcast`` and ``spark-submit``."""

from haulcast.cli import main

if __name__ == "__main__":
    main()
