"""Feature vector encoding, with all statistics fitted on the training data.

Numeric columns are standardized. Categorical columns use smoothed target encoding. Cardinality is
not capped: the encodings are stored in a lookup table that is joined to the input.
"""

import math
import threading
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    count,
    expr,
    lit,
    var_pop,
    zeroifnull,
)

from haulcast.models.batches import BatchEncoder
from haulcast.operators.joins import Lookup
from haulcast.session import checkpoint, limit_codegen_method_size
from haulcast.sources.package import ship_package

# Target encoding smoothing: the weight, in rows, given to the global label mean.
PRIOR_ROWS = 20
# Training rows are encoded out of fold to prevent target leakage.
NUM_FOLDS = 5

LEVEL_SCHEMA = "_level string, _effect double, _fold_effects array<double>"

# Minimum training row count at which batch encoding outweighs Python worker startup cost.
BATCHED_FROM_ROWS = 250_000


@dataclass(frozen=True)
class ModelInputs:
    """A model's input columns. Unlisted columns cannot leak into the model.

    ``key`` identifies a row, and rows with the same first key column are assigned to the same fold.
    Numeric features are clipped to ``clip`` standard deviations from the mean, so a single faulty
    reading cannot dominate a score.
    """

    name: str
    key: Sequence[str]
    label: str
    numbers: Sequence[str]
    categories: Sequence[str] = ()
    clip: float | None = 6.0

    def digest(self) -> Column:
        """Return an aggregate checksum of the key, label and feature columns."""
        return zeroifnull(bit_xor(expr(_row_hash_sql(self))))


@dataclass(frozen=True)
class TrainingStatistics:
    """Training data statistics. ``scales`` maps each numeric column to its mean and stddev."""

    rows: int
    digest: int
    mean_label: float
    label_deviation: float
    scales: dict[str, Sequence[float]]


@dataclass(frozen=True)
class Encoder:
    """A fitted encoder: input columns, their statistics and per-level target encodings."""

    inputs: ModelInputs
    statistics: TrainingStatistics
    levels: Lookup | None

    @classmethod
    def learn(cls, train_df: DataFrame, inputs: ModelInputs) -> "Encoder":
        """Fit an encoder on the training data, collecting only one row per column to the driver."""
        return cls.from_sums(
            inputs,
            _compute_moments(train_df, inputs),
            _aggregate_level_sums(train_df, inputs),
        )

    @classmethod
    def from_sums(
        cls, inputs: ModelInputs, moments: Sequence[Row], level_sums: DataFrame | None
    ) -> "Encoder":
        """Build an encoder from partial aggregates over disjoint subsets of the training data."""
        columns = [inputs.label, *inputs.numbers]
        column_moments = [
            [row for row in moments if row.place == i] for i in range(len(columns))
        ]
        row_count, digest = 0, 0
        for row in column_moments[0]:
            row_count = row_count + row.size
            digest = digest ^ row.digest
        scales = dict(zip(columns, map(_mean_and_stddev, column_moments)))
        label_scale = scales.pop(inputs.label)
        levels = (
            Lookup.of(_encode_levels(level_sums, *label_scale))
            if inputs.categories
            else None
        )
        return cls(
            inputs, TrainingStatistics(row_count, digest, *label_scale, scales), levels
        )

    def standardized(self) -> dict[str, str]:
        """Return a z-score SQL expression for each numeric column. Nulls map to 0."""
        expressions, clip = {}, self.inputs.clip
        for name, (mean, stddev) in self.statistics.scales.items():
            z_score = f"coalesce((double({name}) - {mean!r}D) / {stddev!r}D, 0D)"
            if clip:
                z_score = f"least(greatest({z_score}, -{clip!r}D), {clip!r}D)"
            expressions[name] = z_score if stddev else "0D"
        return expressions

    def encode(self, rows: DataFrame, out_of_fold: bool = False) -> DataFrame:
        """Add the ``features`` vector. Null is its own level, and unseen levels encode to 0."""
        limit_codegen_method_size(rows.sparkSession)
        if (
            self.statistics.rows >= BATCHED_FROM_ROWS
            and self.levels
            and self.levels.fits_broadcast
        ):
            return self._in_batches(rows, out_of_fold)
        categories = self.inputs.categories
        effect_template = (
            f"_fold_effects_{{}}[{_fold(self.inputs)}]" if out_of_fold else "_effect_{}"
        )
        # Pack numeric features into one array so each join does not copy them column by column.
        numeric_expr = f"array({', '.join(self.standardized().values())}) AS _numbers"
        level_exprs = [f"{_level(name)} AS _level_{name}" for name in categories]
        encoded_df = rows.selectExpr("*", numeric_expr, *level_exprs)
        for name in categories:
            levels_df = self.levels.rows.toDF(
                *[f"{col}_{name}" for col in self.levels.rows.columns]
            )
            lookup = replace(self.levels, rows=levels_df)
            encoded_df = lookup.join_to(
                encoded_df, [f"_level_{name}"], spread_by=self.inputs.key
            )
        effects = [
            f"coalesce({effect_template.format(name)}, 0D)" for name in categories
        ]
        vector = array_to_vector(expr(f"concat(_numbers, array({', '.join(effects)}))"))
        return encoded_df.withColumn("features", vector).selectExpr(
            *rows.columns, "features"
        )

    def _in_batches(self, rows: DataFrame, out_of_fold: bool) -> DataFrame:
        ship_package(rows.sparkSession)
        batch_encoder = self._batch_encoder

        def encode_batch(*columns: pa.Array) -> pa.Array:
            return batch_encoder.vectors(*columns)

        fold_expr = _fold(self.inputs) if out_of_fold else str(NUM_FOLDS)
        numeric_exprs = [f"double({name})" for name in self.statistics.scales]
        level_exprs = [f"binary({_level(name)})" for name in self.inputs.categories]
        features = arrow_udf(encode_batch, VectorUDT())(
            *map(expr, [fold_expr, *numeric_exprs, *level_exprs])
        )
        return rows.withColumn("features", features)

    @cached_property
    def _batch_encoder(self) -> BatchEncoder:
        """A batch encoder with each level's out-of-fold encodings, then its full-data encoding."""
        levels_df = self.levels.rows.selectExpr(
            "binary(_level)", "array_append(_fold_effects, _effect)"
        )
        levels, effects = (
            column.combine_chunks() for column in levels_df.toArrow().columns
        )
        effects = effects.flatten().fill_null(0.0).to_numpy().reshape(-1, NUM_FOLDS + 1)
        scales = list(self.statistics.scales.values())
        return BatchEncoder(
            scales, self.inputs.clip, levels, np.pad(effects, [(0, 1), (0, 0)])
        )


class ExpandingWindowEncoders:
    """Builds encoders for multiple cutoff dates from daily aggregates that are computed once."""

    def __init__(self, train_df: DataFrame, inputs: ModelInputs, date_col: str) -> None:
        self._training = train_df.withColumn("_day", F.col(date_col))
        self._inputs = inputs
        self._measuring = threading.Lock()

    def through(self, cutoff: date | None) -> Encoder:
        """Fit as ``Encoder.learn`` would on rows through ``cutoff``. None selects no rows."""
        with self._measuring:
            moments, level_sums = self._daily_sums
        moments = [row for row in moments if cutoff and row._day and row._day <= cutoff]
        if level_sums is not None:
            level_sums = level_sums.filter(F.col("_day") <= lit(cutoff))
        return Encoder.from_sums(self._inputs, moments, level_sums)

    @cached_property
    def _daily_sums(self) -> tuple[list[Row], DataFrame | None]:
        level_sums = _aggregate_level_sums(self._training, self._inputs, "_day")
        checkpointed_sums = None if level_sums is None else checkpoint(level_sums)
        return _compute_moments(self._training, self._inputs, "_day"), checkpointed_sums


def _compute_moments(
    train_df: DataFrame, inputs: ModelInputs, *group_cols: str
) -> list[Row]:
    """Collect per-group moments and checksums for the label and each numeric column.

    The columns are unpivoted, with ``place`` as the column index, because whole-stage codegen
    cannot handle an aggregate with hundreds of buffer fields.
    """
    limit_codegen_method_size(train_df.sparkSession)
    values = ", ".join(f"double({name})" for name in [inputs.label, *inputs.numbers])
    hashed_df = train_df.selectExpr(
        *group_cols, f"{_row_hash_sql(inputs)} AS hash", f"array({values}) AS row"
    )
    unpivoted_df = hashed_df.selectExpr(
        *group_cols, "hash", "posexplode_outer(row) AS (place, value)"
    )
    moments_df = unpivoted_df.groupBy(*group_cols, "place").agg(
        count("*").alias("size"),
        bit_xor("hash").alias("digest"),
        count("value").alias("known"),
        F.sum("value").alias("total"),
        var_pop("value").alias("variance"),
    )
    return moments_df.collect()


def _mean_and_stddev(moments: Sequence[Row]) -> tuple[float, float]:
    """Merge a column's per-group moments into its mean and sample standard deviation."""
    moments = [row for row in moments if row.known]
    non_null_count = sum(row.known for row in moments)
    mean = sum(row.total for row in moments) / max(non_null_count, 1)
    deltas = [row.total / row.known - mean for row in moments]
    sum_squares = sum(
        row.known * (row.variance + delta * delta)
        for row, delta in zip(moments, deltas)
    )
    return _round_statistics(mean, math.sqrt(sum_squares / max(non_null_count - 1, 1)))


def _aggregate_level_sums(
    train_df: DataFrame, inputs: ModelInputs, *group_cols: str
) -> DataFrame | None:
    """Return row counts and label sums by group, level and fold, or None without categories."""
    if not inputs.categories:
        return None
    levels_sql = ", ".join(map(_level, inputs.categories))
    return (
        train_df.selectExpr(
            f"double({inputs.label}) AS _label", f"{_fold(inputs)} AS _fold", "*"
        )
        .selectExpr(
            *group_cols, f"explode(array({levels_sql})) AS _level", "_fold", "_label"
        )
        .groupBy(*group_cols, "_level", "_fold")
        .agg(count("*").alias("size"), F.sum("_label").alias("total"))
    )


def _encode_levels(level_sums: DataFrame, mean: float, stddev: float) -> DataFrame:
    """Compute each level's smoothed, standardized label mean, both overall and out of fold."""

    def effect_sql(condition: str) -> str:
        row_count, label_sum = (
            f"sum(if({condition}, {name}, 0))" for name in ("size", "total")
        )
        smoothed = (
            f"({label_sum} - {row_count} * {mean!r}D) / ({row_count} + {PRIOR_ROWS})"
        )
        return f"{smoothed} / {stddev or 1.0!r}D"

    out_of_fold_sql = ", ".join(
        effect_sql(f"_fold != {fold}") for fold in range(NUM_FOLDS)
    )
    return level_sums.groupBy("_level").agg(
        expr(f"{effect_sql('true')} AS _effect"),
        expr(f"array({out_of_fold_sql}) AS _fold_effects"),
    )


def _level(category: str) -> str:
    """Return SQL for a level key prefixed with its column name, such as ``region=North``."""
    return f"concat_ws('=', '{category}', {category})"


def _row_hash_sql(inputs: ModelInputs) -> str:
    columns = ", ".join(
        [*inputs.key, inputs.label, *inputs.numbers, *inputs.categories]
    )
    return f"xxhash64({columns})"


def _fold(inputs: ModelInputs) -> str:
    return f"pmod(hash('fold', {inputs.key[0]}), {NUM_FOLDS})"


def _round_statistics(mean: float, stddev: float) -> tuple[float, float]:
    """Round to 12 significant digits to remove noise that depends on summation order."""
    mean, stddev = (float(f"{value or 0.0:.12g}") for value in (mean, stddev))
    # Floating-point error can give a constant column a tiny nonzero standard deviation.
    return mean, stddev if stddev > 1e-12 * abs(mean) else 0.0
