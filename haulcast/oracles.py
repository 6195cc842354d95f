"""DuckDB reference queries (test oracles) for validating job output on small datasets."""

from collections.abc import Callable
from importlib.resources import files


def load_oracle_sql(job: Callable) -> str | None:
    """Read ``sql/<job>.sql`` from the job's package, or return None if it does not exist."""
    package = job.__module__.rpartition(".")[0]
    sql_file = files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
