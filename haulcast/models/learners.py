"""The four classifier families, each defined by its hyperparameters and MLlib stages."""

import logging
import math
import threading
from collections.abc import Callable, Hashable, Iterator
from contextlib import closing
from dataclasses import dataclass, field
from typing import ClassVar, Protocol, TypeVar

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, avg, col, explode, greatest, lit, when

from haulcast.models.boosting import boost
from haulcast.models.network import iter_weights_with_validation_loss

log = logging.getLogger(__name__)

Form = TypeVar("Form")

# Minimum row count at which block-based training outweighs its higher per-job overhead.
MANY_ROWS = 250_000

_LOSS_TOLERANCE = 1e-5


@dataclass(frozen=True, eq=False)
class TrainingExamples:
    """Training data as ``label`` and ``features`` columns, plus the metadata learners need.

    ``is_validation`` flags the 10% of rows that a learner can use for early stopping.
    """

    vectors: DataFrame
    rows: int
    width: int
    mean_label: float
    _forms: dict = field(default_factory=dict, init=False, repr=False)
    _deriving: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False
    )

    def shared(self, factory: Callable[..., Form], *settings: Hashable) -> Form:
        """Compute ``factory(self, *settings)`` once and cache it for all fits. Thread-safe."""
        with self._deriving:
            if (factory, settings) not in self._forms:
                self._forms[factory, settings] = factory(self, *settings)
            return self._forms[factory, settings]

    def with_validation(self) -> DataFrame:
        """Return the vectors, duplicating every row into both splits if either lacks a class."""
        if self.vectors.select("label", "is_validation").distinct().count() == 4:
            return self.vectors
        return self.vectors.withColumn("is_validation", explode(lit([False, True])))


class Learner(Protocol):
    """Interface for fitting a model that outputs class probabilities in ``probability``."""

    family: ClassVar[str]
    description: ClassVar[str]

    def fit(self, examples: TrainingExamples) -> PipelineModel:
        """Fit the model. The examples must contain both classes."""


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees. The defaults are those of the main failure model.

    Setting ``min_gain`` enables early stopping: boosting ends before ``n_estimators`` once a tree's
    relative improvement in validation loss falls below it.
    """

    family: ClassVar[str] = "trees"
    description: ClassVar[str] = "gradient-boosted trees"

    n_estimators: int = 300
    max_depth: int = 6
    learning_rate: float = 0.05
    subsample: float = 0.8
    colsample: float = 0.8
    min_leaf_rows: int = 20
    min_gain: float | None = None
    seed: int = 42

    def fit(self, examples: TrainingExamples) -> PipelineModel:
        """Fit boosted trees with log loss, sampling rows per tree and columns per split."""
        if examples.rows >= MANY_ROWS:
            return PipelineModel([boost(examples, self)])
        gbt = GBTClassifier(
            maxIter=self.n_estimators,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.subsample,
            featureSubsetStrategy=str(float(self.colsample)),
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
        )
        if self.min_gain is None:
            return PipelineModel([gbt.fit(examples.vectors)])
        gbt.setParams(
            validationIndicatorCol="is_validation", validationTol=self.min_gain
        )
        return PipelineModel([gbt.fit(examples.with_validation())])


@dataclass(frozen=True)
class Logistic:
    """Logistic regression with an L2 penalty, fitted until it converges within ``tolerance``."""

    family: ClassVar[str] = "logistic"
    description: ClassVar[str] = "L2-regularized logistic regression"

    l2_penalty: float = 1.0
    tolerance: float = 1e-5
    max_iterations: int = 1_000

    def fit(self, examples: TrainingExamples) -> PipelineModel:
        """Minimize the summed log loss plus ``l2_penalty`` times half the squared L2 norm."""
        estimator = LogisticRegression(
            regParam=self.l2_penalty / examples.rows,
            elasticNetParam=0.0,
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )
        model = estimator.fit(examples.vectors)
        _warn_unless_converged(self, model.summary.totalIterations)
        return PipelineModel([model])


@dataclass(frozen=True)
class LinearSvm:
    """A linear support vector machine with Platt scaling to convert margins to probabilities."""

    family: ClassVar[str] = "svm"
    description: ClassVar[str] = "linear support vector machine with Platt scaling"

    regularization: float = 0.01
    tolerance: float = 1e-4
    max_iterations: int = 1_000

    def fit(self, examples: TrainingExamples) -> PipelineModel:
        """Fit the SVM with balanced class weights, then calibrate on the unweighted rows."""
        class_frequency = when(col("label") == 1, examples.mean_label).otherwise(
            1 - examples.mean_label
        )
        svm = LinearSVC(
            weightCol="weight",
            rawPredictionCol="margins",
            predictionCol="side",
            regParam=self.regularization,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )
        margin_slicer = VectorSlicer(
            inputCol="margins", outputCol="margin", indices=[1]
        )
        calibrator = LogisticRegression(
            featuresCol="margin",
            lowerBoundsOnCoefficients=Matrices.dense(1, 1, [1e-6]),
            tol=1e-5,
        )
        weighted_df = examples.vectors.withColumn("weight", 0.5 / class_frequency)
        model = Pipeline(stages=[svm, margin_slicer, calibrator]).fit(weighted_df)
        _warn_unless_converged(self, model.stages[0].summary().totalIterations)
        return model


@dataclass(frozen=True)
class NeuralNet:
    """A neural network with one hidden layer."""

    family: ClassVar[str] = "neural_net"
    description: ClassVar[str] = "multilayer perceptron"

    hidden_units: int = 12
    validate_every: int = 10
    max_iterations: int = 1_000
    seed: int = 42

    def fit(self, examples: TrainingExamples) -> PipelineModel:
        """Fit with L-BFGS. Early stopping on validation loss is the only regularization."""
        vectors_df = examples.with_validation()
        mlp = MultilayerPerceptronClassifier(
            layers=[examples.width, self.hidden_units, 2],
            maxIter=self.validate_every,
            seed=self.seed,
        )
        iter_fits = _iter_block_fits if examples.rows >= MANY_ROWS else _iter_row_fits
        best_model = None
        best_loss = math.inf
        iterations = 0
        with closing(iter_fits(mlp, vectors_df)) as candidates:
            while iterations < self.max_iterations:
                model, loss = next(candidates)
                if loss >= best_loss - _LOSS_TOLERANCE:
                    break
                best_model, best_loss, iterations = (
                    model,
                    loss,
                    iterations + self.validate_every,
                )
        _warn_unless_converged(self, iterations)
        return PipelineModel([best_model])


LEARNERS = {cls.family: cls for cls in (BoostedTrees, Logistic, LinearSvm, NeuralNet)}

# For jobs that retrain often: shallow trees with a high learning rate and early stopping.
VALIDATED_TREES = BoostedTrees(max_depth=3, learning_rate=0.3, min_gain=1e-4)


def create_learner(algorithm: str, **settings: float) -> Learner:
    """Create a learner by name: ``trees``, ``logistic``, ``svm`` or ``neural_net``."""
    if algorithm not in LEARNERS:
        raise ValueError(
            f"Unknown algorithm {algorithm!r}; choose from {sorted(LEARNERS)}."
        )
    return LEARNERS[algorithm](**settings)


def _iter_row_fits(
    mlp: MultilayerPerceptronClassifier, vectors_df: DataFrame
) -> Iterator[tuple[MultilayerPerceptronClassificationModel, float]]:
    """Yield the model and its validation loss after each fit, warm-starting the next one."""
    true_class_prob = vector_to_array("probability")[col("label").cast("int")]
    log_loss = avg(-F.log(greatest(true_class_prob, lit(1e-15))))
    while True:
        model = mlp.fit(vectors_df.filter("NOT is_validation"))
        yield model, model.transform(vectors_df.filter("is_validation")).agg(
            log_loss
        ).first()[0]
        mlp.setInitialWeights(model.weights)


def _iter_block_fits(
    mlp: MultilayerPerceptronClassifier, vectors_df: DataFrame
) -> Iterator[tuple[MultilayerPerceptronClassificationModel, float]]:
    """Yield models and validation losses using block-based training for large datasets.

    Zero-iteration fits provide MLlib's initial weights and wrap trained weights in an MLlib model.
    """
    zero_vector = array_to_vector(array_repeat(lit(0.0), mlp.getLayers()[0])).alias(
        "features"
    )
    dummy_df = (
        vectors_df.sparkSession.range(0, 1, numPartitions=1)
        .toDF("label")
        .select("*", zero_vector)
    )
    zero_iter_mlp = mlp.copy().setMaxIter(0)
    initial_weights = zero_iter_mlp.fit(dummy_df).weights.toArray()
    with closing(
        iter_weights_with_validation_loss(vectors_df, initial_weights, mlp.getMaxIter())
    ) as candidates:
        for weights, loss in candidates:
            yield zero_iter_mlp.setInitialWeights(Vectors.dense(weights)).fit(
                dummy_df
            ), loss


def _warn_unless_converged(
    learner: Logistic | LinearSvm | NeuralNet, iterations: int
) -> None:
    if iterations >= learner.max_iterations:
        log.warning(
            "The %s had not converged after %d steps.", learner.description, iterations
        )
