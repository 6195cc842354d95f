"""Classifier training workflow shared by all learners and input tables."""

import logging
import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from haulcast.features.splits import is_labelled
from haulcast.models.encoding import Encoder, ModelInputs
from haulcast.models.learners import TrainingExamples, Learner
from haulcast.session import checkpoint

log = logging.getLogger(__name__)

PROBABILITY = "predicted_probability"

_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class Classifier:
    """A fitted model. Without a ``pipeline``, it predicts the training data's positive rate."""

    learner: Learner
    encoder: Encoder
    pipeline: PipelineModel | None

    @property
    def inputs_name(self) -> str:
        """The name of the inputs that the model expects."""
        return self.encoder.inputs.name

    @property
    def train_rows(self) -> int:
        """The number of rows that the model was fitted on."""
        return self.encoder.statistics.rows

    def predict(self, df: DataFrame, output_col: str = PROBABILITY) -> DataFrame:
        """Add the positive-class probability as ``output_col``."""
        if self.pipeline is None:
            return df.withColumn(output_col, lit(self.encoder.statistics.mean_label))
        scored_df = self.pipeline.transform(self.encoder.encode(df))
        temp_cols = set(scored_df.columns) - set(df.columns)
        return scored_df.withColumn(output_col, vector_to_array("probability")[1]).drop(
            *temp_cols
        )


@dataclass(frozen=True)
class TrainingSet:
    """Encoded training data that can be shared across learners."""

    encoder: Encoder
    examples: TrainingExamples

    @classmethod
    def prepare(
        cls, train_df: DataFrame, inputs: ModelInputs, encoder: Encoder | None = None
    ) -> "TrainingSet":
        """Encode the rows, fitting an encoder if none is given, then repartition and sort by key.

        Learners sample rows by position, so this layout makes training deterministic across
        clusters and input orderings. Checkpointing lets a long fit survive executor loss.
        """
        encoder = encoder or Encoder.learn(train_df, inputs)
        row_count = encoder.statistics.rows
        mean_label = encoder.statistics.mean_label
        label = col(inputs.label).cast("double").alias("label")
        is_validation = pmod(F.hash(lit("validation"), inputs.key[0]), lit(10)) == 0
        vectors_df = (
            encoder.encode(train_df, out_of_fold=True)
            .select(
                *inputs.key, label, "features", is_validation.alias("is_validation")
            )
            .repartition(_task_count(row_count), *inputs.key)
            .sortWithinPartitions(*inputs.key)
            .drop(*inputs.key)
        )
        num_features = len(inputs.numbers) + len(inputs.categories)
        return cls(
            encoder,
            TrainingExamples(
                checkpoint(vectors_df), row_count, num_features, mean_label
            ),
        )

    def fit(self, learner: Learner) -> Classifier:
        """Fit a classifier, falling back to a constant model if either class is missing."""
        if 0 < self.examples.mean_label < 1:
            return Classifier(learner, self.encoder, learner.fit(self.examples))
        inputs_name = self.encoder.inputs.name
        log.warning(
            "%s: the training rows lack a label, so scores are constant.", inputs_name
        )
        return Classifier(learner, self.encoder, None)


def build_training_set(
    df: DataFrame, inputs: ModelInputs, encoder: Encoder | None = None
) -> TrainingSet:
    """Encode the rows labelled 0 or 1, using ``encoder`` if provided."""
    return TrainingSet.prepare(df.filter(is_labelled(inputs.label)), inputs, encoder)


def train(
    df: DataFrame,
    inputs: ModelInputs,
    learner: Learner,
    training_set: TrainingSet | None = None,
) -> Classifier:
    """Fit ``learner`` on the labelled rows of ``df``, reusing ``training_set`` if provided."""
    return (training_set or build_training_set(df, inputs)).fit(learner)


def _task_count(row_count: int) -> int:
    """Choose a task count that limits overhead on small data and task size on large data."""
    return max(
        math.ceil(math.sqrt(row_count) / 64), math.ceil(row_count / _ROWS_PER_TASK), 1
    )
