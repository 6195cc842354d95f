"""Registry of saved models, keyed by project and version, such as ``v2_trees``."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import cache, partial
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from haulcast.features.splits import is_labelled
from haulcast.models.encoding import (
    LEVEL_SCHEMA,
    Encoder,
    ModelInputs,
    TrainingStatistics,
)
from haulcast.models.learners import Learner, create_learner
from haulcast.models.training import Classifier, TrainingSet, build_training_set, train
from haulcast.operators.joins import Lookup
from haulcast.session import side_by_side, unique_name
from haulcast.sources.files import Journal
from haulcast.sources.warehouse import Warehouse

FAILURE_PROJECT = "asset_failure_risk"


@dataclass(frozen=True)
class TrainingRun:
    """An idempotent training run: its ID, training data, input columns and learner.

    A saved model is reused only if it was fitted on the same data or the run is ``pinned`` to its
    ID. ``stand_in`` marks a fallback model whose hyperparameters later retraining does not inherit.
    ``encoder`` optionally supplies the encoder for the labelled rows, so runs can share aggregates.
    """

    run: str
    rows: DataFrame
    inputs: ModelInputs
    learner: Learner
    pinned: bool = False
    stand_in: bool = False
    encoder: Callable[[], Encoder] | None = None

    def encoded(self) -> TrainingSet:
        """Build the encoded training set for this run."""
        return build_training_set(
            self.rows, self.inputs, self.encoder() if self.encoder else None
        )

    def digest(self) -> int:
        """Compute the checksum of the labelled training rows."""
        return (
            self.rows.filter(is_labelled(self.inputs.label))
            .agg(self.inputs.digest())
            .first()[0]
        )


def parse_version_number(version: str) -> int:
    """Extract the number from a version string, e.g. 2 from ``v2_trees``."""
    return int(version.partition("_")[0].removeprefix("v"))


class ModelRegistry:
    """Stores a project's models. Versions start at 1 per learner family and all remain loadable."""

    def __init__(self, warehouse: Warehouse, project: str = FAILURE_PROJECT) -> None:
        self._spark = warehouse.spark
        self._root = f"{warehouse.root}/models/{project}"

    def train_once(self, runs: Sequence[TrainingRun]) -> dict[str, Classifier]:
        """Train and save any missing models, then return every run's model keyed by version.

        Models are fitted concurrently and versioned in input order.
        """
        versions = [self._saved_for(run) for run in runs]
        missing_indices = [i for i, version in enumerate(versions) if version is None]
        models = self._fit([runs[i] for i in missing_indices])
        for i, model in zip(missing_indices, models):
            versions[i] = self.save(model, runs[i].run, runs[i].stand_in)
        return dict(zip(versions, side_by_side(self._spark, self.load, versions)))

    def save(self, model: Classifier, run_id: str, is_fallback: bool = False) -> str:
        """Save the model as the next version, or return its version if this run saved it before."""
        family = model.learner.family
        encoder = model.encoder
        provenance = _build_provenance(run_id, model.inputs_name, model.learner)
        if existing_version := self._find(
            family, provenance, encoder.statistics.digest.__eq__
        ):
            return existing_version
        model_dir = f"{family}/{unique_name()}" if model.pipeline else None
        if model.pipeline:
            model.pipeline.save(f"{self._root}/{model_dir}/pipeline")
            if encoder.levels:
                encoder.levels.rows.write.parquet(f"{self._root}/{model_dir}/levels")
        record = {"origin": provenance, "folder": model_dir, "stand_in": is_fallback}
        record |= {
            "inputs": asdict(encoder.inputs),
            "statistics": asdict(encoder.statistics),
        }
        journal = self._journal(family)
        version_number = journal.last_number() + 1
        journal.write(version_number, record)
        return f"v{version_number}_{family}"

    def load(self, version: str) -> Classifier:
        """Load the model saved under ``version``."""
        family = version.partition("_")[2]
        record = self._journal(family).read(parse_version_number(version))
        inputs = ModelInputs(**record["inputs"])
        pipeline = None
        levels = None
        if model_dir := record["folder"]:
            pipeline = PipelineModel.load(f"{self._root}/{model_dir}/pipeline")
            if inputs.categories:
                reader = self._spark.read.schema(LEVEL_SCHEMA)
                levels = Lookup.stored(
                    reader.parquet(f"{self._root}/{model_dir}/levels")
                )
        encoder = Encoder(inputs, TrainingStatistics(**record["statistics"]), levels)
        return Classifier(
            create_learner(family, **record["origin"]["settings"]), encoder, pipeline
        )

    def settings_in_use(self, default: Learner) -> Learner:
        """Return the latest non-fallback learner in ``default``'s family, or else ``default``."""
        for _, record in self._newest_first(default.family):
            if not record["stand_in"]:
                return create_learner(default.family, **record["origin"]["settings"])
        return default

    def _fit(self, runs: Sequence[TrainingRun]) -> list[Classifier]:
        """Fit all runs. Runs with the same DataFrame and inputs objects share one training set."""

        def dataset_key(run: TrainingRun) -> tuple[int, int]:
            return id(run.rows), id(run.inputs)

        runs_by_dataset = {dataset_key(run): run for run in runs}
        parallel_map = partial(side_by_side, self._spark)
        training_sets = parallel_map(TrainingRun.encoded, runs_by_dataset.values())
        sets_by_key = dict(zip(runs_by_dataset, training_sets))
        return parallel_map(
            lambda run: train(
                run.rows, run.inputs, run.learner, sets_by_key[dataset_key(run)]
            ),
            runs,
        )

    def _saved_for(self, training_run: TrainingRun) -> str | None:
        provenance = _build_provenance(
            training_run.run, training_run.inputs.name, training_run.learner
        )
        digest = cache(training_run.digest)
        return self._find(
            training_run.learner.family,
            provenance,
            lambda saved: training_run.pinned or saved == digest(),
        )

    def _find(
        self, family: str, provenance: dict, digest_matches: Callable[[int], bool]
    ) -> str | None:
        for version_number, record in self._newest_first(family):
            if record["origin"] == provenance and digest_matches(
                record["statistics"]["digest"]
            ):
                return f"v{version_number}_{family}"
        return None

    def _newest_first(self, family: str) -> Iterator[tuple[int, dict[str, Any]]]:
        journal = self._journal(family)
        for version_number in range(journal.last_number(), 0, -1):
            yield version_number, journal.read(version_number)

    def _journal(self, family: str) -> Journal:
        return Journal(self._spark, f"{self._root}/{family}/_journal")


def _build_provenance(
    run_id: str, inputs_name: str, learner: Learner
) -> dict[str, Any]:
    return {"run": run_id, "inputs": inputs_name, "settings": asdict(learner)}
