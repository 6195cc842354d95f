"""Helpers for building test tables and comparing results."""

import hashlib
import io
import math
import threading
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulcast.schemas import to_ddl
from haulcast.sources.tables import TableSpec

JUNE = date(2026, 6, 1)
JULY = date(2026, 7, 1)
AUGUST = date(2026, 8, 1)

_STDOUT_LOCK = threading.Lock()


def at(text: str) -> datetime:
    """Parse an ISO timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_asset_snapshot(
    asset_id: str, snapshot_date: date = JUNE, **values: object
) -> dict:
    """Build a tractor snapshot row; unspecified columns load as null."""
    return {
        "asset_id": asset_id,
        "snapshot_date": snapshot_date,
        "asset_type": "Tractor",
        **values,
    }


def is_held_out(asset_id: str) -> bool:
    """Return whether the hash split assigns the asset to the holdout set."""
    hash_value = int.from_bytes(
        hashlib.md5(asset_id.encode()).digest()[:4], signed=True
    )
    return math.fmod(hash_value, 100) >= 70


def create_arrow_table(
    columns: Mapping[str, str] | str, rows: Iterable[Mapping | Sequence]
) -> pa.Table:
    """Build a typed Arrow table from dicts or tuples; decimals may be numbers or strings."""
    ddl = columns if isinstance(columns, str) else to_ddl(columns)
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    decimal_columns = [
        field.name for field in schema if pa.types.is_decimal(field.type)
    ]
    records = [
        dict(row if isinstance(row, Mapping) else zip(schema.names, row))
        for row in rows
    ]
    for record in records:
        assert record.keys() <= set(schema.names)
        for name in decimal_columns:
            if record.get(name) is not None:
                record[name] = Decimal(str(record[name]))
    return pa.Table.from_pylist(records, schema)


def create_df(
    spark: SparkSession,
    columns: Mapping[str, str] | str,
    rows: Iterable[Mapping | Sequence],
) -> DataFrame:
    """Create a DataFrame from the given rows."""
    return spark.createDataFrame(create_arrow_table(columns, rows))


def write_source_file(
    data_dir: Path, spec: TableSpec, rows: Iterable[Mapping | Sequence] | pa.Table
) -> str:
    """Append a Parquet file to a source table and return the data directory."""
    table_dir = data_dir / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = (
        rows if isinstance(rows, pa.Table) else create_arrow_table(spec.columns, rows)
    )
    file_name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(table, table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)
    return str(data_dir)


def sample(data_dir: str, spec: TableSpec) -> pa.Table:
    """Read a table from the data directory."""
    return pq.read_table(f"{data_dir}/{spec.name}.parquet")


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in the data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(query))


def collect_sorted_rows(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    if isinstance(data, DataFrame):
        data = (data.select(*columns) if columns else data).toArrow()
    table = data.select(columns) if columns else data
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that rows match in any order, comparing doubles to nine significant digits."""
    if isinstance(expected, list):
        expected_rows = sorted(map(tuple, expected), key=_sort_key)
    else:
        assert actual.schema.names == expected.schema.names
        expected_rows = collect_sorted_rows(expected)
    actual_rows = collect_sorted_rows(actual)
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute the area under the ROC curve, ignoring unlabelled rows."""
    has_label = labels.notna()
    is_positive = labels[has_label].astype(bool)
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    ranks = scores[has_label].astype(float).rank()
    return (ranks[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sort_key(row: tuple) -> tuple:
    def value_sort_key(value: object) -> tuple:
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, round(value, 6))
        return (0, 0) if value is None else (1, value)

    return tuple(map(value_sort_key, row))


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
