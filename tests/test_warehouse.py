"""Tests for atomic, idempotent table writes and catalog synchronization."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error
from haulcast.sources.files import Journal
from haulcast.sources.inputs import read_table
from haulcast.sources.tables import HISTORY, RUN_ID_COLUMN, TableSpec
from haulcast.sources.warehouse import Warehouse
from tests.support import (
    AUGUST,
    JULY,
    JUNE,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)

UNPARTITIONED_SPEC = TableSpec("lab", "plain", "Anyone's numbers.", {"n": "bigint"})
PARTITIONED_SPEC = TableSpec("lab", "dated", "Numbers by day.", partition_by=("day",))
LOG_SPEC = TableSpec(
    "lab",
    "log",
    "A log.",
    {"id": "bigint", "n": "bigint"},
    (RUN_ID_COLUMN,),
    serial="id",
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "a warehouse"))


def numbers(spark, *values: int):
    return create_df(spark, "n bigint", zip(values))


def create_dated_df(spark, *rows: tuple[int, date]):
    return create_df(spark, "n bigint, day date", rows)


def test_failed_write_leaves_table_readable(spark, warehouse):
    table = warehouse.table(UNPARTITIONED_SPEC)
    assert not table.exists() and collect_sorted_rows(table.read()) == []
    table.replace(numbers(spark, 1, 2))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("n", raise_error("stopped").cast("bigint"))
        )
    assert collect_sorted_rows(table.read()) == [(1,), (2,)]


def test_self_overwrite_preserves_snapshot_for_existing_readers(spark, warehouse):
    table = warehouse.table(UNPARTITIONED_SPEC)
    table.replace(numbers(spark, 1))
    original_df = table.read()
    table.replace(original_df.withColumn("n", col("n") + 1))
    assert (collect_sorted_rows(original_df), collect_sorted_rows(table.read())) == (
        [(1,)],
        [(2,)],
    )
    [superseded_dir] = table.superseded_folders()
    assert collect_sorted_rows(spark.read.parquet(superseded_dir)) == [(1,)]


def test_only_specified_partitions_are_overwritten(spark, warehouse):
    table = warehouse.table(PARTITIONED_SPEC)
    table.replace(create_dated_df(spark, (1, JUNE), (2, JULY), (3, AUGUST)))
    table.replace_periods(create_dated_df(spark, (20, JULY)), periods=[AUGUST])
    assert collect_sorted_rows(table.read()) == [(1, JUNE), (20, JULY)]


def test_date_filter_prunes_partitions(spark, warehouse):
    table = warehouse.table(PARTITIONED_SPEC)
    table.replace(create_dated_df(spark, (1, JUNE), (2, JULY)))
    plan = get_physical_plan(table.read().filter(col("day") == JULY))
    [partition_filters] = [
        line for line in plan.splitlines() if "PartitionFilters" in line
    ]
    assert "2026-07-01" in partition_filters


def test_schema_evolution_adds_columns_but_rejects_type_changes(spark, warehouse):
    table = warehouse.table(PARTITIONED_SPEC)
    table.replace(create_dated_df(spark, (1, JUNE)))
    table.replace_periods(
        create_dated_df(spark, (2, JULY)).withColumn("note", lit("new"))
    )
    assert collect_sorted_rows(table.read(), "n", "note") == [(1, None), (2, "new")]
    with pytest.raises(TypeError):
        table.replace_periods(
            create_dated_df(spark, (3, AUGUST)).withColumn("n", lit("three"))
        )


def test_append_assigns_unique_ids_and_is_idempotent(spark, warehouse):
    table = warehouse.table(LOG_SPEC)
    table.append(create_df(spark, LOG_SPEC.columns, [(41, 0)]), "earlier")
    for run_id in ("first", "first", "second"):
        table.append(numbers(spark, 1, 2, 3).repartition(2), run_id)
    ids = [row_id for row_id, _ in collect_sorted_rows(table.read())]
    assert len(set(ids)) == len(ids) == 7 and ids[0] == 41
    assert collect_sorted_rows(table.read_run("second"), "n") == [(1,), (2,), (3,)]


def test_delete_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.table(
        TableSpec("lab", "days", "Numbers by day.", partition_by=("day", RUN_ID_COLUMN))
    )
    table.append(create_dated_df(spark, (1, JUNE), (2, JUNE), (1, JULY)), "first")
    table.append(create_dated_df(spark, (3, JUNE)), "second")
    table.withdraw(create_dated_df(spark, (1, JUNE), (9, JULY)), [JUNE, JULY])
    assert collect_sorted_rows(table.read()) == [(1, JULY), (2, JUNE), (3, JUNE)]
    [superseded_dir] = table.superseded_folders()
    assert superseded_dir.endswith("day=2026-06-01/run_id=first")


def test_journal_rejects_duplicate_entry_number(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for entry_number in range(1, 12):
        assert journal.last_number() == entry_number - 1
        journal.write(entry_number, {"number": entry_number})
    with pytest.raises(FileExistsError):
        journal.write(11, {})
    assert journal.read(11) == {"number": 11}


def test_published_tables_reflect_later_writes(spark, warehouse):
    unpartitioned_table = warehouse.table(UNPARTITIONED_SPEC)
    partitioned_table = warehouse.table(PARTITIONED_SPEC)
    unpartitioned_table.replace(numbers(spark, 1))
    partitioned_table.replace(create_dated_df(spark, (1, JUNE), (2, JULY)))
    unpartitioned_table.publish("lab.plain")
    partitioned_table.publish("lab.dated")
    assert collect_sorted_rows(spark.table("lab.plain")) == [(1,)]
    assert collect_sorted_rows(spark.table("lab.dated")) == [(1, JUNE), (2, JULY)]

    unpartitioned_table.replace(numbers(spark, 5))
    partitioned_table.replace_periods(
        create_dated_df(spark, (20, JULY), (30, AUGUST)), periods=[JUNE]
    )
    assert collect_sorted_rows(spark.table("lab.plain")) == [(5,)]
    assert collect_sorted_rows(spark.table("lab.dated")) == [(20, JULY), (30, AUGUST)]
    assert (
        spark.catalog.getTable("lab.plain").description
        == UNPARTITIONED_SPEC.description
    )

    partitioned_table.replace_periods(
        create_dated_df(spark, (1, JUNE)).withColumn("note", lit("new"))
    )
    assert collect_sorted_rows(spark.table("lab.dated"), "n", "note") == [
        (1, "new"),
        (20, None),
        (30, None),
    ]


def test_publish_does_not_overwrite_managed_table(spark, warehouse):
    numbers(spark, 7).write.saveAsTable("default.someone_elses")
    table = warehouse.table(UNPARTITIONED_SPEC)
    table.replace(numbers(spark, 1))
    with pytest.raises(ValueError, match="not an external table"):
        table.publish("default.someone_elses")
    assert collect_sorted_rows(spark.table("default.someone_elses")) == [(7,)]
