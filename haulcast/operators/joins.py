"""Many-to-one joins that handle key skew by broadcasting or salting."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StringType

from haulcast.session import checkpoint

BROADCAST_LIMIT_SETTING = "spark.haulcast.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

# Salting this many of the most frequent keys leaves no unsalted key with over 0.1% of the rows.
SALTED_KEYS = 1_000

_BYTES_PER_FIELD = 24
_SALT = "_salt"


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, so nulls match as in a ``groupBy``."""
    aliases = {name: f"_right_{name}" for name in on}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    joined = left.join(
        right.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*aliases.values())


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with a unique key, whose size determines the join strategy."""

    rows: DataFrame
    fits_broadcast: bool

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Create a lookup by checkpointing ``df`` and estimating its size."""
        return cls.stored(checkpoint(df))

    @classmethod
    def stored(cls, df: DataFrame) -> "Lookup":
        """Create a lookup from file-backed data, checking it against the broadcast limit."""
        limit = df.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        return cls(df, _estimate_size_in_bytes(df) <= int(limit))

    def narrowed(self, filter_fn: Callable[[DataFrame], DataFrame]) -> "Lookup":
        """Return a filtered lookup, re-estimating its size only if this one cannot be broadcast."""
        filtered = filter_fn(self.rows)
        return (
            Lookup(filtered, fits_broadcast=True)
            if self.fits_broadcast
            else Lookup.of(filtered)
        )

    def as_join_side(self) -> DataFrame:
        """Return the DataFrame for a join without skew, with a broadcast hint if it fits."""
        return broadcast(self.rows) if self.fits_broadcast else self.rows

    def join_to(
        self,
        df: DataFrame,
        on: Sequence[str],
        spread_by: Sequence[str],
        how: str = "left",
    ) -> DataFrame:
        """Join ``df`` to this lookup using null-safe equality.

        The lookup is broadcast if it fits. Otherwise, the most frequent keys of ``df`` are salted
        by hashing ``spread_by``, the columns that distinguish rows with the same join key.
        """
        if self.fits_broadcast:
            return join_null_safe(df, broadcast(self.rows), on, how)

        num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        key_hash = xxhash64(*on)
        key_counts = df.groupBy(key_hash.alias("key")).count().orderBy(desc("count"))
        is_hot_key = key_hash.isin([row.key for row in key_counts.take(SALTED_KEYS)])
        salts_per_key = when(is_hot_key, num_salts).otherwise(1)
        salted = df.withColumn(_SALT, pmod(F.hash(*spread_by), salts_per_key))
        replicated = self.rows.withColumn(
            _SALT, explode(sequence(lit(0), salts_per_key - 1))
        )
        return join_null_safe(salted, replicated, [*on, _SALT], how).drop(_SALT)


def _estimate_size_in_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df``, erring on the high side."""
    row_size = lit(_BYTES_PER_FIELD * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, StringType) or not isinstance(
            field.dataType, AtomicType
        ):
            row_size += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return df.agg(F.sum(row_size)).first()[0] or 0
