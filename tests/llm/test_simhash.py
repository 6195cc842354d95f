"""Test that SimHash fingerprints are exact at any line length and cheap to compute for typical lines."""

import random
import re

from haulcast.llm.simhash import compute_fingerprints
from haulcast.session import staged
from tests.llm.test_fuzzy_lines import simhash
from tests.support import create_df, get_physical_plan, collect_sorted_rows


def test_counters_do_not_overflow_at_bit_width_boundaries(spark):
    # The lines are synthetic.
    rng = random.Random(18)
    long_line = " ".join(f"{rng.getrandbits(124):031x}" for _ in range(2_100))
    lines = [long_line[:length] for length in (2**15 - 1, 2**15, 2**16 - 1, 2**16)]
    fingerprints_df = compute_fingerprints(
        create_df(spark, "id int, line string", enumerate(lines)), ["id"], []
    )
    assert [
        value % 2**64 for _, value in collect_sorted_rows(fingerprints_df)
    ] == list(map(simhash, lines))


def test_vote_aggregation_shuffles_only_by_line_id(spark):
    lines_df = staged(
        create_df(spark, "id int, line string", [(0, "one line"), (1, "another line")])
    )
    plan = get_physical_plan(compute_fingerprints(lines_df, ["id"], []))
    partition_keys = re.findall(
        r"hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+", "", plan)
    )
    assert set(partition_keys) == {"id"}
