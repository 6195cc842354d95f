"""Incrementally maintain each asset's latest verdict from incoming reviews."""

from pyspark.sql import DataFrame

from haulcast.reviews.feedback import aggregate_verdicts
from haulcast.session import checkpoint
from haulcast.sources.inputs import read_table, get_revision
from haulcast.sources.tables import HISTORY
from haulcast.sources.warehouse import Warehouse
from haulcast.streaming.tables import LATEST_VERDICTS, DEFERRED_REVIEWS


class VerdictWriter:
    """Appends each micro-batch's verdicts and defers reviews until their asset is curated."""

    def __init__(self, warehouse: Warehouse, data_dir: str, compact_every: int) -> None:
        self._spark = warehouse.spark
        self._data_dir = data_dir
        self._compact_every = compact_every
        self._parts = warehouse.table(LATEST_VERDICTS)
        self._waiting = warehouse.table(DEFERRED_REVIEWS)
        self._history_revision, self._curated = None, None

    def store(self, reviews: DataFrame, run_id: str) -> None:
        """Write verdicts for a micro-batch of reviews, deferring those of uncurated assets."""
        self.catch_up()
        self._parts.append(self._of_curated_assets(reviews), run_id)
        self._waiting.append(self._without_counted(reviews, run_id), run_id)
        if self._parts.version() % self._compact_every == 0:
            self._parts.replace(self.standing())

    def catch_up(self) -> None:
        """Reload curated asset IDs and apply their deferred reviews if the history has changed."""
        revision = get_revision(self._spark, self._data_dir, HISTORY)
        if revision == self._history_revision:
            return
        history = read_table(self._spark, self._data_dir, HISTORY)
        self._curated = checkpoint(history.select("asset_id").distinct())
        while self._waiting.exists():
            deferred_reviews = self._waiting.read()
            run_id = f"waited-{self._waiting.version()}"
            new_verdicts = self._of_curated_assets(deferred_reviews)
            if not self._parts.has_run(run_id) and new_verdicts.isEmpty():
                break
            self._parts.append(new_verdicts, run_id)
            self._waiting.replace(self._without_counted(deferred_reviews, run_id))
        self._history_revision = revision

    def standing(self) -> DataFrame:
        """Return each asset's review count and its latest review that has a decision."""
        return aggregate_verdicts(self._parts.read())

    def _of_curated_assets(self, reviews: DataFrame) -> DataFrame:
        # An inner join lets Spark broadcast a small batch and avoid shuffling the asset IDs.
        return aggregate_verdicts(reviews).join(self._curated, "asset_id")

    def _without_counted(self, reviews: DataFrame, run_id: str) -> DataFrame:
        """Anti-join against the run's committed verdicts, as a retry may see more curated assets."""
        committed_assets = self._parts.read_run(run_id).select("asset_id")
        return reviews.join(committed_assets, "asset_id", "left_anti").select(
            *reviews.columns
        )
