"""Tests that features are staged so training reads only the snapshots and split it needs."""

import pyarrow.parquet as pq
from pyspark.sql.functions import col, expr, lit

from haulcast.features.splits import hash_split
from haulcast.models import fleet
from haulcast.sources.tables import ASSET_TYPES, HISTORY
from tests.support import write_source_file, get_physical_plan


def test_files_are_clustered_by_date_and_split_filter_is_pushed_down(
    spark, tmp_path, monkeypatch
):
    null_columns = {
        name: lit(None).cast(dtype) for name, dtype in HISTORY.columns.items()
    }
    overrides = {
        "asset_id": expr("string(id div 8)"),
        "snapshot_date": expr("add_months(DATE '2026-01-01', int(id % 8))"),
    }
    history_df = (
        spark.range(800, numPartitions=1)
        .withColumns(null_columns | overrides)
        .drop("id")
    )
    history_df.write.parquet(str(tmp_path / f"{HISTORY.name}.parquet"))
    monkeypatch.setattr(fleet, "_ROWS_PER_FILE", 100)

    features_df = fleet.read_features(
        spark, write_source_file(tmp_path, ASSET_TYPES, [])
    )
    dates_per_file = [
        pq.read_table(file)["snapshot_date"].unique()
        for file in features_df.inputFiles()
    ]
    assert list(map(len, dates_per_file)) == [1] * 8
    assert "EqualTo(data_split,train)" in get_physical_plan(
        features_df.filter("data_split = 'train'")
    )
    assert features_df.filter(col("data_split") == hash_split()).count() == 800
