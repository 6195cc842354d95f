"""Register tables and views in the Spark catalog, one database per layer. No data is moved."""

from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession

from haulcast.schemas import to_ddl
from haulcast.sources.tables import TableSpec

_REVISION = "haulcast.revision"


class Layout(NamedTuple):
    """A catalog table's schema and locations. ``revision`` is unique across tables and versions.

    ``locations`` maps a partition path, such as ``snapshot_date=2026-05-01``, to its directory. An
    unpartitioned table has a single location, keyed by the empty string.
    """

    home: str
    revision: str
    columns: Mapping[str, str]
    locations: Mapping[str, str]


def ensure_database(spark: SparkSession, name: str, location: str) -> None:
    """Create the database for the qualified table or view ``name`` if it does not exist."""
    database = name.partition(".")[0]
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_literal(location)}"
    )


def register_table(
    spark: SparkSession,
    name: str,
    spec: TableSpec,
    layout: Layout,
    before: Layout | None = None,
) -> None:
    """Register ``name`` as an external table with the given layout, unless it is up to date.

    If the registered revision matches ``before`` and the schema is unchanged, the table is altered
    in place and stays readable. Otherwise it is dropped and recreated.
    """
    registered_revision = _get_registered_revision(spark, name)
    if registered_revision == layout.revision:
        return
    if (
        before
        and registered_revision == before.revision
        and before.columns == layout.columns
    ):
        _update_locations(spark, name, before.locations, layout.locations)
    else:
        _create_external_table(spark, name, spec, layout)
    spark.sql(
        f"ALTER TABLE {name} SET TBLPROPERTIES ({_REVISION} = {_quote_literal(layout.revision)})"
    )


def _get_registered_revision(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    # Dropping an external table or partition only removes metadata; managed tables would lose data.
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} exists and is not an external table, so it is left alone."
        )
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(_REVISION)


def _create_external_table(
    spark: SparkSession, name: str, spec: TableSpec, layout: Layout
) -> None:
    ensure_database(spark, name, layout.home.rpartition("/")[0])
    partitioning = (
        f"PARTITIONED BY ({', '.join(spec.partition_by)})" if spec.partition_by else ""
    )
    location = layout.locations.get("", layout.home)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({to_ddl(layout.columns)}) USING parquet {partitioning} "
        f"LOCATION {_quote_literal(location)} COMMENT {_quote_literal(spec.description)}"
    )
    if spec.partition_by:
        _update_locations(spark, name, {}, layout.locations)


def _update_locations(
    spark: SparkSession, name: str, before: Mapping[str, str], after: Mapping[str, str]
) -> None:
    changes = [
        f"{_partition_clause(partition)} SET LOCATION {_quote_literal(location)}"
        for partition, location in after.items()
        if before.get(partition, location) != location
    ]
    if added := after.keys() - before.keys():
        clauses = [
            f"{_partition_clause(partition)} LOCATION {_quote_literal(after[partition])}"
            for partition in added
        ]
        changes.append(f"ADD IF NOT EXISTS {' '.join(clauses)}")
    if removed := before.keys() - after.keys():
        changes.append(f"DROP IF EXISTS {', '.join(map(_partition_clause, removed))}")
    for change in changes:
        spark.sql(f"ALTER TABLE {name} {change}")


def _partition_clause(partition: str) -> str:
    pairs = [segment.split("=", 1) for segment in partition.split("/") if segment]
    values = ", ".join(
        f"{column} = {_quote_literal(unquote(value))}" for column, value in pairs
    )
    return f"PARTITION ({values})" if values else ""


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
