"""Bootstrapping a warehouse table from a large source history avoids a full sort by key."""

from unittest.mock import Mock

from pyspark.sql.functions import expr, lit

from haulcast.operators import merge
from haulcast.operators.clustering import ROWS_PER_TASK_SETTING
from haulcast.schemas import SNAPSHOT_KEY
from haulcast.sources.inputs import bootstrap_table
from haulcast.sources.tables import HISTORY
from tests.support import session_settings, collect_sorted_rows


def test_bootstrap_shuffles_only_rows_with_duplicate_keys(
    spark, warehouse, tmp_path, monkeypatch
):
    null_columns = {
        name: lit(None).cast(data_type) for name, data_type in HISTORY.columns.items()
    }
    key_columns = {
        "asset_id": expr("string(id % 200 div 2)"),
        "snapshot_date": expr("add_months(DATE '2026-01-01', int(id % 2))"),
    }
    history_df = (
        spark.range(205, numPartitions=2)
        .withColumns(null_columns | key_columns)
        .drop("id")
    )
    history_df.write.parquet(str(tmp_path / f"{HISTORY.name}.parquet"))
    monkeypatch.setattr(
        merge, "one_per_key", dedup_spy := Mock(wraps=merge.one_per_key)
    )

    with session_settings(spark, {ROWS_PER_TASK_SETTING: "100"}):
        bootstrapped_df = bootstrap_table(warehouse, str(tmp_path), HISTORY).read()
    assert collect_sorted_rows(bootstrapped_df, *SNAPSHOT_KEY) == collect_sorted_rows(
        history_df.distinct(), *SNAPSHOT_KEY
    )
    assert [call.args[0].count() for call in dedup_spy.call_args_list] == [10]
