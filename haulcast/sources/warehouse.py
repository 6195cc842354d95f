"""Parquet tables with atomic commits, so an interrupted job cannot corrupt them.

Every write goes to a new folder, ``<root>/<layer>/<table>/write=<name>/``. A journal record then
commits the list of folders that make up the table, so readers never see a partial write. Files
are never overwritten or deleted. Each table supports one writer at a time.
"""

import re
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    inline,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from haulcast.schemas import to_ddl
from haulcast.session import get_shared_dir, unique_name
from haulcast.sources import catalog
from haulcast.sources.files import Folder, Journal
from haulcast.sources.tables import RUN_ID_COLUMN, TableSpec

# Validates written rows before they are committed; raises to abort the commit.
Check = Callable[[DataFrame], None]


class Warehouse:
    """A collection of tables under one root folder, organized by layer and name."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        """Open the warehouse at ``root``, or a trial one in the cluster's shared folder if omitted.

        A trial warehouse prefixes its catalog names, so it never replaces live tables.
        """
        self.spark = spark
        trial_name = f"trial_{unique_name()}"
        self.root = Folder(
            spark, str(root or f"{get_shared_dir(spark)}/haulcast/{trial_name}")
        ).path
        self.is_trial = not root
        self._catalog_prefix = "" if root else f"{trial_name}_"

    def table(self, spec: TableSpec) -> "Table":
        """Return a handle to the table defined by ``spec``, which need not exist yet."""
        return Table(self.spark, spec, f"{self.root}/{spec.layer}/{spec.name}")

    def lies_in(self, folder: str) -> bool:
        """Return whether ``folder`` is the root of this warehouse."""
        return Folder(self.spark, str(folder)).path == self.root

    def catalog_name(self, layer: str, name: str) -> str:
        """Return the qualified catalog name for an object in this warehouse."""
        return f"{self._catalog_prefix}{layer}.{name}"


@dataclass(frozen=True)
class _TableState:
    """Table metadata as of one commit, stored as a journal record."""

    version: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    runs: list[str] = field(default_factory=list)
    published_as: str | None = None
    built_from: str | None = None


class Table:
    """A versioned Parquet table. A write is skipped if its ``run_id`` is already committed.

    A *period* is a date value of the leading partition column, such as a snapshot date.
    """

    def __init__(self, spark: SparkSession, spec: TableSpec, path: str) -> None:
        self.spark = spark
        self.spec = spec
        self._folder = Folder(spark, path)
        self._journal = Journal(spark, f"{path}/_journal")
        self.journal_path = self._journal.path

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version() > 0

    def version(self) -> int:
        """Return the current version, which is the number of commits."""
        return self._journal.last_number()

    def is_published(self) -> bool:
        """Return whether the table has been published to the catalog."""
        return self._state().published_as is not None

    def revision(self) -> str:
        """Return a revision ID that changes with every commit."""
        return self._layout(self._state()).revision

    def built_from(self) -> str | None:
        """Return the source lineage recorded by the last write, if it was a full overwrite."""
        return self._state().built_from

    def has_run(self, run_id: str) -> bool:
        """Return whether the run has committed to the table."""
        return run_id in self._state().runs

    def periods(
        self, run_filter: Callable[[str], bool] = lambda run_id: True
    ) -> list[date]:
        """Return the non-empty periods, optionally limited to runs matching ``run_filter``."""
        folders = self._state().folders
        return sorted(
            {
                _parse_partition_date(folder)
                for folder in folders
                if run_filter(folder.rpartition("=")[2])
            }
        )

    def periods_of(self, run_id: str) -> list[date]:
        """Return the periods to which a run appended rows."""
        return self.periods(run_id.__eq__)

    def read(self, periods: Collection[date] | None = None) -> DataFrame:
        """Read the table or the given periods. Later writes do not affect the result."""
        return self._read(
            lambda folder: periods is None or _parse_partition_date(folder) in periods
        )

    def read_run(self, run_id: str) -> DataFrame:
        """Read the rows appended by a run."""
        return self._read(lambda folder: _belongs_to_run(folder, run_id))

    def read_changes(self, versions: Iterable[int]) -> tuple[DataFrame, DataFrame]:
        """Return the rows added and the rows removed by the given versions."""
        added, removed = [], []
        for version in versions:
            before, after = (
                set(self._state(v).folders) for v in (version - 1, version)
            )
            added += sorted(after - before)
            removed += sorted(before - after)
        columns = self._state().columns
        return self._scan(added, columns).drop(RUN_ID_COLUMN), self._scan(
            removed, columns
        ).drop(RUN_ID_COLUMN)

    def replace(
        self,
        rows: DataFrame,
        run_id: str | None = None,
        check: Check | None = None,
        built_from: str | None = None,
    ) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        state = self._state()
        if run_id not in state.runs:
            rows = self._stamped(rows, run_id)
            self._commit(
                state, dict(rows.dtypes), self._write(rows, check), run_id, built_from
            )

    def replace_periods(
        self,
        rows: DataFrame,
        periods: Iterable[date] = (),
        run_id: str | None = None,
        check: Check | None = None,
    ) -> None:
        """Overwrite the date partitions present in ``rows`` and clear any others in ``periods``."""
        state = self._state()
        if run_id not in state.runs:
            rows = self._stamped(rows, run_id)
            columns = _merge_schema(state.columns, dict(rows.dtypes))
            new_folders = self._write(rows, check)
            replaced_periods = {*periods, *map(_parse_partition_date, new_folders)}
            retained_folders = [
                folder
                for folder in state.folders
                if _parse_partition_date(folder) not in replaced_periods
            ]
            self._commit(state, columns, retained_folders + new_folders, run_id)

    def append(self, rows: DataFrame, run_id: str | None = None) -> None:
        """Append rows, generating surrogate keys if they lack the table's ``serial`` column."""
        state = self._state()
        serial_col = self.spec.serial
        if run_id not in state.runs:
            if serial_col and serial_col not in rows.columns:
                next_id = self.read().agg(zeroifnull(F.max(serial_col)) + 1).scalar()
                rows = rows.withColumn(
                    serial_col, next_id + monotonically_increasing_id()
                )
            rows = self._stamped(rows, run_id or unique_name())
            columns = _merge_schema(state.columns, dict(rows.dtypes))
            new_folders = self._write(rows)
            if new_folders or run_id:
                self._commit(state, columns, state.folders + new_folders, run_id)

    def withdraw(self, keys_df: DataFrame, periods: Collection[date]) -> None:
        """Delete rows matching ``keys_df`` from ``periods``, rewriting only affected partitions."""
        state = self._state()
        candidate_folders = [
            folder
            for folder in state.folders
            if _parse_partition_date(folder) in periods
        ]
        matched_df = self._scan(candidate_folders, state.columns).join(
            keys_df, keys_df.columns, "left_semi"
        )
        affected_partitions = {
            "/".join(f"{name}={value}" for name, value in row.asDict().items())
            for row in matched_df.select(*self.spec.partition_by).distinct().collect()
        }
        if affected_folders := [
            folder
            for folder in candidate_folders
            if _partition_path(folder) in affected_partitions
        ]:
            remaining_df = self._scan(affected_folders, state.columns).join(
                keys_df, keys_df.columns, "left_anti"
            )
            retained_folders = [
                folder
                for folder in state.folders
                if _partition_path(folder) not in affected_partitions
            ]
            self._commit(
                state, state.columns, retained_folders + self._write(remaining_df)
            )

    def publish(self, name: str) -> None:
        """Register the table in the Spark catalog. Later writes keep the entry in sync."""
        state = self._state()
        if state.published_as != name:
            state = replace(state, version=state.version + 1, published_as=name)
            self._journal.write(state.version, asdict(state))
        catalog.register_table(self.spark, name, self.spec, self._layout(state))

    def superseded_folders(self) -> list[str]:
        """List folders the table no longer references, for the storage retention process to expire.

        Call only when no job is writing to the table, since uncommitted writes are also listed.
        """
        active_folders = set(self._state().folders)
        all_folders = self._folder.matching(self._pattern("write=*"))
        return [
            f"{self._folder.path}/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def _state(self, version: int | None = None) -> _TableState:
        if resolved_version := self.version() if version is None else version:
            return _TableState(**self._journal.read(resolved_version))
        run_column = (
            {RUN_ID_COLUMN: "string"} if RUN_ID_COLUMN in self.spec.partition_by else {}
        )
        return _TableState(columns={**(self.spec.columns or {}), **run_column})

    def _read(self, folder_filter: Callable[[str], bool]) -> DataFrame:
        state = self._state()
        return self._scan(
            list(filter(folder_filter, state.folders)), state.columns
        ).drop(RUN_ID_COLUMN)

    def _scan(self, folders: list[str], columns: dict[str, str]) -> DataFrame:
        if not folders:
            empty_array = array().cast(f"array<struct<{to_ddl(columns)}>>")
            return self.spark.range(0).select(inline(empty_array)).limit(0)
        reader = self.spark.read.schema(to_ddl(columns)).option(
            "basePath", self._folder.path
        )
        paths = [f"{self._folder.path}/{folder}" for folder in folders]
        return reader.parquet(*paths).selectExpr(*[f"`{name}`" for name in columns])

    def _stamped(self, rows: DataFrame, run_id: str | None) -> DataFrame:
        if run_id and not re.fullmatch(r"[\w.-]+", run_id):
            raise ValueError(f"A run id names a folder, so {run_id!r} cannot be one.")
        is_partitioned_by_run = RUN_ID_COLUMN in self.spec.partition_by
        return (
            rows.withColumn(RUN_ID_COLUMN, lit(run_id or "replaced"))
            if is_partitioned_by_run
            else rows
        )

    def _pattern(self, write_dir: str) -> str:
        return "/".join([write_dir, *(f"{name}=*" for name in self.spec.partition_by)])

    def _write(self, rows: DataFrame, check: Check | None = None) -> list[str]:
        write_dir = f"write={unique_name()}"
        if self.spec.sort_by:
            rows = rows.sortWithinPartitions(
                *self.spec.partition_by, *self.spec.sort_by
            )
        rows.write.partitionBy(*self.spec.partition_by).parquet(
            f"{self._folder.path}/{write_dir}"
        )
        new_folders = self._folder.matching(self._pattern(write_dir))
        if check:
            check(self._scan(new_folders, dict(rows.dtypes)))
        return new_folders

    def _commit(
        self,
        old_state: _TableState,
        columns: dict[str, str],
        folders: list[str],
        run_id: str | None = None,
        built_from: str | None = None,
    ) -> None:
        run_ids = [*old_state.runs, run_id] if run_id else old_state.runs
        new_state = _TableState(
            old_state.version + 1,
            columns,
            folders,
            run_ids,
            old_state.published_as,
            built_from,
        )
        self._journal.write(new_state.version, asdict(new_state))
        if name := new_state.published_as:
            old_layout = self._layout(old_state)
            new_layout = self._layout(new_state)
            catalog.register_table(
                self.spark, name, self.spec, new_layout, before=old_layout
            )

    def _layout(self, state: _TableState) -> catalog.Layout:
        table_path = self._folder.path
        locations = {
            _partition_path(folder): f"{table_path}/{folder}"
            for folder in state.folders
        }
        return catalog.Layout(
            table_path, f"{table_path}@{state.version}", state.columns, locations
        )


def _partition_path(folder: str) -> str:
    """Return the path relative to the write directory, such as ``snapshot_date=2026-05-01``."""
    return folder.partition("/")[2]


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.split("/")[1].partition("=")[2])


def _belongs_to_run(folder: str, run_id: str) -> bool:
    return folder.endswith(f"/{RUN_ID_COLUMN}={run_id}")


def _merge_schema(existing: dict[str, str], incoming: dict[str, str]) -> dict[str, str]:
    """Merge two schemas, rejecting type changes. New columns read as null in older files."""
    mismatched_cols = [
        name for name, dtype in incoming.items() if existing.get(name, dtype) != dtype
    ]
    if mismatched_cols:
        raise TypeError(f"Columns {mismatched_cols} are stored with another type.")
    return existing if incoming.keys() <= existing.keys() else {**incoming, **existing}
