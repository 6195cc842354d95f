"""Tests that expanding-window encoders, which aggregate each snapshot once, match separate fits."""

from datetime import date

import pytest
from pyspark.sql.functions import avg, col, lit, stddev
from haulcast.models.encoding import Encoder, ExpandingWindowEncoders, ModelInputs
from haulcast.schemas import LABEL, SNAPSHOT_KEY

INPUTS = ModelInputs("toy", SNAPSHOT_KEY, LABEL, ["wear", "late", "fixed"], ["site"])


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(120, numPartitions=2).selectExpr(
        "string(id % 40) AS asset_id",
        "add_months(DATE '2026-03-01', int(id div 40)) AS snapshot_date",
        f"int(pmod(hash(id), 3) = 0) AS {LABEL}",
        "nullif(id * id, 9) AS wear",
        "if(id >= 79, id, NULL) AS late",
        "0.1D AS fixed",
        "string(nullif(id div 25, 1)) AS site",
    )


def test_encoder_matches_standalone_fit_at_each_cutoff(rows):
    encoders = ExpandingWindowEncoders(rows, INPUTS, "snapshot_date")
    for cutoff in (None, date(2026, 3, 1), date(2026, 4, 1), date(2026, 5, 1)):
        train_df = rows.filter(col("snapshot_date") <= lit(cutoff))
        actual = encoders.through(cutoff)
        expected = Encoder.learn(train_df, INPUTS)
        assert actual.statistics == expected.statistics
        assert sorted(actual.levels.rows.collect()) == sorted(
            expected.levels.rows.collect()
        )
        digest, *wear_stats = train_df.agg(
            INPUTS.digest(), avg("wear"), stddev("wear")
        ).first()
        assert actual.statistics.digest == digest
        assert actual.statistics.scales["wear"] == pytest.approx(
            [stat or 0 for stat in wear_stats]
        )
