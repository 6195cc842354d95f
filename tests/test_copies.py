"""Large tables are deduplicated without shuffling rows whose keys are already unique."""

import re

import pytest

from haulcast.operators.clustering import ROWS_PER_TASK_SETTING
from haulcast.operators.joins import BROADCAST_LIMIT_SETTING
from haulcast.operators.merge import without_copies
from tests.support import (
    create_df,
    get_physical_plan,
    session_settings,
    collect_sorted_rows,
)

# The keys (1, null) and (null, 1) have the same hash.
ROWS = [
    (1, 1, "a"),
    (1, 2, "b"),
    (1, None, "c"),
    (None, 1, "d"),
    (None, None, "e"),
    (2, 1, None),
]


@pytest.mark.parametrize(
    "broadcast_limit, spares_rows", [("1000000", True), ("-1", False)]
)
def test_keeps_one_row_per_key(spark, broadcast_limit, spares_rows):
    df = create_df(spark, "asset int, day int, note string", ROWS + ROWS[::4] * 3)
    settings = {ROWS_PER_TASK_SETTING: "2", BROADCAST_LIMIT_SETTING: broadcast_limit}
    with session_settings(spark, settings):
        deduplicated_df = without_copies(df, ["asset", "day"])
    assert (
        bool(
            re.search("BroadcastHashJoin LeftAnti", get_physical_plan(deduplicated_df))
        )
        == spares_rows
    )
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(df.distinct())
