"""Hashes of row values that are deterministic across runs and physical layouts."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    conv,
    lit,
    md5,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    to_json,
    xxhash64,
)


def md5_int32(text: Column | str) -> Column:
    """Return the first eight hex digits of the text's MD5 as a signed 32-bit integer."""
    unsigned = conv(substring(md5(text), 1, 8), 16, 10).cast("long")
    return shiftright(shiftleft(unsigned, 32), 32)


def seeded_uniform(seed: int, *key_columns: Column | str) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) for the seed and key."""
    return shiftrightunsigned(xxhash64(lit(seed), *key_columns), 11) / float(2**53)


def fingerprint(columns: Iterable[str]) -> Column:
    """Return the 64-character SHA-256 hex digest of the columns serialized as a JSON object.

    JSON names and quotes each value, so different rows never serialize identically. Nulls are
    omitted, so adding a column does not change the fingerprints of rows where it is null.
    """
    return sha2(to_json(struct(*columns), {"ignoreNullFields": "true"}), 256)
