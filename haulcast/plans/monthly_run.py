"""Pipeline stages that turn one extract into published scores.

Stages exchange data through warehouse tables, and each write is tagged with the run ID. A
restarted run therefore skips completed writes and resumes at the first incomplete stage.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame

from haulcast.features.engineering import V1
from haulcast.features.splits import held_out_rows, training_rows
from haulcast.features.store import require_snapshot_key
from haulcast.functions.risk import TierThresholds
from haulcast.ingest.curation import unbarred_rows, write_snapshots
from haulcast.ingest.extract import land_extract
from haulcast.models.cards import record_cards
from haulcast.models.fleet import FLEET_INPUTS
from haulcast.models.learners import Learner
from haulcast.models.registry import ModelRegistry, TrainingRun
from haulcast.models.training import Classifier
from haulcast.monitoring import drift
from haulcast.monitoring.distribution import log_distribution
from haulcast.quality.rules import (
    ROW_RULES,
    Rule,
    log_violations,
    find_violations,
    with_lookup_flags,
)
from haulcast.reports import views
from haulcast.schemas import SNAPSHOT_KEY
from haulcast.scoring.scores import merge_outputs, model_outputs
from haulcast.sources import tables
from haulcast.sources.changes import read_with_changes
from haulcast.sources.inputs import read_table, build_run_id, bootstrap_table
from haulcast.sources.warehouse import Warehouse

PUBLISHED_TABLES = (
    tables.LANDING,
    tables.QUARANTINE,
    tables.HISTORY,
    V1.table,
    tables.MODEL_CARDS,
    tables.SCORES,
    tables.BASELINE,
    tables.DRIFT_LOG,
    tables.DISTRIBUTION_LOG,
)


@dataclass
class MonthlyRun:
    """A pipeline run over the extract in ``data_dir``, scored by the ``champion`` model."""

    warehouse: Warehouse
    data_dir: str
    now: datetime
    snapshot_date: date
    batch_id: int
    champion: Learner
    challenger: Learner
    cuts: TierThresholds
    rules: Sequence[Rule] = ROW_RULES

    @cached_property
    def run(self) -> str:
        """The run ID that every stage tags its writes with."""
        inputs = [tables.EXTRACT_LINES, tables.ASSET_TYPES]
        step = f"extract-{self.snapshot_date}"
        settings = (
            self.batch_id,
            self.champion,
            self.challenger,
            self.cuts,
            *self.rules,
        )
        return build_run_id(
            self.warehouse, self.data_dir, inputs, step, self.now, *settings
        )

    def stages(self) -> list[Callable[[], None]]:
        """Return the stages in execution order."""
        return [
            self.load,
            self.check,
            self.curate,
            self.build_features,
            self.train,
            self.score,
            self.monitor,
            self.publish,
        ]

    def load(self) -> None:
        """Overwrite the landing table with the extract's valid files."""
        if self.warehouse.lies_in(self.data_dir):
            # Once written, a warehouse table shadows the input table in the same directory.
            for spec in (
                tables.SCORES,
                tables.MODEL_OUTPUTS,
                tables.BASELINE,
                tables.DRIFT_LOG,
            ):
                bootstrap_table(self.warehouse, self.data_dir, spec)
        if not self._is_curated():
            lines = self._delivered(tables.EXTRACT_LINES)
            snapshot_date = self.snapshot_date
            land_extract(
                self.warehouse, lines, snapshot_date, self.batch_id, self.now, self.run
            )

    def check(self) -> None:
        """Validate the landed rows and append any violations to the quarantine table."""
        if not self._is_curated():
            quarantine = bootstrap_table(
                self.warehouse, self.data_dir, tables.QUARANTINE
            )
            landed = with_lookup_flags(
                self._snapshot(tables.LANDING), self.rules, self.data_dir
            )
            violations = find_violations(
                landed, self._delivered(tables.ASSET_TYPES), self.rules
            )
            log_violations(quarantine, violations, self.now)

    def curate(self) -> None:
        """Write landed rows with no blocking quarantine entry to the history table."""
        quarantine = self.warehouse.table(tables.QUARANTINE).read()
        valid_rows = unbarred_rows(self._snapshot(tables.LANDING), quarantine)
        history = bootstrap_table(self.warehouse, self.data_dir, tables.HISTORY)
        write_snapshots(history, valid_rows, [self.snapshot_date], self.run)

    def build_features(self) -> None:
        """Build and write the snapshot's version 1 features."""
        table = self.warehouse.table(V1.table)
        if not table.has_run(self.run):
            features = V1.build(
                self._snapshot(tables.HISTORY), self._delivered(tables.ASSET_TYPES)
            )
            table.replace_periods(
                features, [self.snapshot_date], self.run, require_snapshot_key
            )

    def train(self) -> None:
        """Fit both models on the feature snapshots to date, save them and record model cards."""
        holdout = held_out_rows(self._snapshot(V1.table))
        record_cards(self.warehouse, self.data_dir, self._models, holdout, self.now)

    def score(self) -> None:
        """Write the champion's predictions for the snapshot and merge them into the score table."""
        (version, champion), *_ = self._models.items()
        predictions = model_outputs(
            champion, version, self._snapshot(V1.table), self.now
        )
        outputs = self.warehouse.table(tables.MODEL_OUTPUTS)
        outputs.append(predictions, self.run)

        scores = read_with_changes(self.warehouse, tables.SCORES)
        merged = merge_outputs(scores, outputs.read_run(self.run), self.cuts)
        self.warehouse.table(tables.SCORES).replace(merged, self.run)

    def monitor(self) -> None:
        """Check drift against the last training baseline, refresh it and log the risk tiers."""
        features = self._snapshot(V1.table)
        baseline = self.warehouse.table(tables.BASELINE)
        checks = drift.compute_drift(baseline.read(), features)
        drift.log_checks(
            self.warehouse.table(tables.DRIFT_LOG), checks, self.now, self.run
        )
        baseline.replace(drift.upsert_baseline(baseline.read(), features), self.run)

        scores = self.warehouse.table(tables.SCORES).read()
        log_distribution(
            self.warehouse.table(tables.DISTRIBUTION_LOG), scores, self.now, self.run
        )

    def publish(self) -> None:
        """Publish the tables and report views to the catalog."""
        views.publish(self.warehouse, PUBLISHED_TABLES)

    def scored_features(self) -> DataFrame:
        """Return the snapshot's features joined with the champion's ``raw_score``."""
        outputs = self.warehouse.table(tables.MODEL_OUTPUTS).read_run(self.run)
        return self._snapshot(V1.table).join(outputs, SNAPSHOT_KEY)

    @cached_property
    def _models(self) -> dict[str, Classifier]:
        features = self.warehouse.table(V1.table).read()
        training = training_rows(features).filter(
            features.snapshot_date <= self.snapshot_date
        )
        learners = (self.champion, self.challenger)
        runs = [
            TrainingRun(self.run, training, FLEET_INPUTS, learner)
            for learner in learners
        ]
        return ModelRegistry(self.warehouse).train_once(runs)

    def _is_curated(self) -> bool:
        return self.warehouse.table(tables.HISTORY).has_run(self.run)

    def _delivered(self, spec: tables.TableSpec) -> DataFrame:
        return read_table(self.warehouse.spark, self.data_dir, spec)

    def _snapshot(self, spec: tables.TableSpec) -> DataFrame:
        return self.warehouse.table(spec).read([self.snapshot_date])
