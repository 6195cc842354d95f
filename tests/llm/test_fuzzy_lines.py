"""Test fuzzy line deduplication against a brute-force comparison of all line pairs."""

import random
import re
from itertools import combinations
from pathlib import Path

import pytest
import xxhash
from pyspark.sql.functions import col, expr

from haulcast.llm import components, fuzzy_lines
from haulcast.llm.edit_similarity import is_similar
from haulcast.llm.fuzzy_lines import dedup_lines, normalise_line
from haulcast.llm.simhash import (
    MAX_WORD_WEIGHT,
    find_close_fingerprint_pairs,
    compute_fingerprints,
)
from haulcast.session import staged
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    create_empty_documents_df,
    create_edge_case_documents_df,
    find_connected_components,
    random_words,
)
from tests.support import create_df, get_physical_plan, collect_sorted_rows


def simhash(line: str) -> int:
    votes = [0] * 64
    for word in set(line.encode().split()):
        word_hash, weight = xxhash.xxh64_intdigest(word, seed=42), min(
            len(word), MAX_WORD_WEIGHT
        )
        votes = [
            vote + weight * (2 * (word_hash >> bit & 1) - 1)
            for bit, vote in enumerate(votes)
        ]
    return sum(1 << bit for bit, vote in enumerate(votes) if vote > 0)


def deduplicate_lines_brute_force(spark, texts: list[str]) -> list[tuple]:
    first_positions = {}
    for doc_id, text in enumerate(texts):
        for line_no, line in enumerate(text.split("\n")):
            normalised = " ".join(re.findall(r"[^\W_]+", line.lower()))
            first_positions.setdefault(normalised, (doc_id, line_no))
    pairs = list(combinations(filter(None, first_positions), 2))
    similar_df = (
        create_df(spark, "a string, b string", pairs)
        .repartition(8)
        .localCheckpoint()
        .filter("5 * levenshtein(a, b) <= greatest(length(a), length(b))")
    )
    edges = [
        (first_positions[a], first_positions[b])
        for a, b in collect_sorted_rows(similar_df)
    ]
    assert 0 < len(edges) < len(pairs)
    retained_positions = set(
        find_connected_components(first_positions.values(), edges).values()
    )

    expected = []
    for doc_id, text in enumerate(texts):
        lines = text.split("\n")
        retained_lines = [
            x
            for n, x in enumerate(lines)
            if (doc_id, n) in retained_positions or not re.search(r"\w", x)
        ]
        expected.append(
            (doc_id, "\n".join(retained_lines), len(lines) - len(retained_lines))
        )
    return expected


def test_fingerprints_match_reference_simhash(spark):
    rng = random.Random(6)
    lines = [" ".join(random_words(rng, count)) for count in (1, 2, 3, 40, 20_000)] + [
        "é é ü"
    ]
    lines.append(" ".join(word * 20 for word in random_words(rng, 3_000)))
    fingerprints_df = compute_fingerprints(
        create_df(spark, "id int, line string", enumerate(lines)), ["id"], []
    )
    assert [
        value % 2**64 for _, value in collect_sorted_rows(fingerprints_df)
    ] == list(map(simhash, lines))


@pytest.mark.parametrize("planned_for", [1, 10**8, 10**12])
def test_close_pairs_match_brute_force_for_every_block_layout(spark, planned_for):
    rng, values = random.Random(7), set()
    for centre in [rng.getrandbits(64) for _ in range(30)]:
        bit_flips = [rng.sample(range(64), n % 5) for n in range(15)]
        values |= {centre ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    signed_values = sorted(value - 2**63 for value in values)
    expected = [
        (a, b)
        for a, b in combinations(signed_values, 2)
        if ((a ^ b) % 2**64).bit_count() <= 3
    ]
    fingerprints_df = create_df(spark, "fingerprint long", zip(signed_values))
    assert (
        collect_sorted_rows(
            find_close_fingerprint_pairs(fingerprints_df, planned_for, max_bits=3)
        )
        == expected
    )


def test_similarity_bounds_agree_with_exact_edit_distance(spark):
    rng = random.Random(8)
    originals = [
        rng.choices(random_words(rng, 6), k=rng.randint(8, 40)) for _ in range(1_500)
    ]
    pairs = [
        (" ".join(x), " ".join(apply_random_edits(rng, x, rng.randrange(8))))
        for x in originals
    ]
    pairs += [
        ("a", "a"),
        ("a", "b"),
        ("a b c d e f", "a b c d e"),
        ("a a a a a a", "a a a a a"),
    ]
    comparison_df = create_df(spark, "a string, b string", pairs).select(
        is_similar(col("a"), col("b"), 0.8).alias("found"),
        expr("5 * levenshtein(a, b) <= greatest(length(a), length(b)) AS expected"),
    )
    assert set(collect_sorted_rows(comparison_df)) == {(False, False), (True, True)}


def test_keeps_one_line_per_connected_component(spark, as_if_large):
    rng = random.Random(9)
    boilerplate, chain_line, short_line = (
        random_words(rng, 60),
        random_words(rng, 90),
        random_words(rng, 12),
    )
    lines = [apply_random_edits(rng, boilerplate, rng.randrange(3)) for _ in range(120)]
    lines += [chain_line := apply_random_edits(rng, chain_line, 1) for _ in range(40)]
    # Reordering the words preserves the fingerprint but produces a distinct line.
    for reordered in [rng.sample(short_line, 12) for _ in range(6)]:
        lines += [reordered, [*reordered, reordered[0]]]
    lines += [random_words(rng, 8) for _ in range(100)]
    line_texts = [" ".join(line) for line in lines] + [
        "Read more!",
        "READ  more",
        "",
        "---",
    ] * 15
    rng.shuffle(line_texts)
    texts = [
        "\n".join(line_texts[start : start + 6])
        for start in range(0, len(line_texts), 6)
    ]

    result_df = dedup_lines(create_documents_df(spark, texts))
    assert collect_sorted_rows(result_df) == deduplicate_lines_brute_force(spark, texts)
    assert "Python" not in get_physical_plan(result_df)


def test_recall_is_at_least_90_percent_across_lengths_and_edit_types(spark):
    # All lines and their misspellings are synthetic.
    rng, pairs = random.Random(10), []

    def add_typos(line: str, num_edits: int) -> str:
        typo_positions = rng.sample(
            [i for i, char in enumerate(line) if char != " "], num_edits
        )
        return "".join(
            "0" if i in typo_positions else char for i, char in enumerate(line)
        )

    for _ in range(100):
        for count in (6, 10, 25, 60, 150):
            line = random_words(rng, count)
            edited = apply_random_edits(rng, line, rng.randint(1, count // 4))
            pairs.append((f"{count} words", " ".join(line), " ".join(edited)))
        for count in (1, 2, 4, 15, 60):
            line = " ".join(random_words(rng, count))
            pairs.append(
                (f"{count} words, misspelt", line, add_typos(line, 1 + len(line) // 30))
            )
        line = "".join(chr(rng.randrange(0x4E00, 0x5E00)) for _ in range(250))
        pairs.append(("no spaces", line, add_typos(line, 12)))

    result_df = dedup_lines(
        create_documents_df(spark, [f"{a}\n{b}" for _, a, b in pairs])
    )
    indexed_pairs = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    pairs_df = create_df(
        spark, "doc_id long, kind string, a string, b string", indexed_pairs
    )
    is_duplicate = expr(
        "5 * levenshtein(a, b) <= greatest(length(a), length(b)) AS is_due"
    )
    removal_rates = collect_sorted_rows(
        pairs_df.join(result_df, "doc_id")
        .groupBy("kind", is_duplicate)
        .avg("lines_removed")
    )
    assert sum(should_remove for _, should_remove, _ in removal_rates) == 11
    assert all(
        rate >= 0.9 if should_remove else rate == 0
        for _, should_remove, rate in removal_rates
    ), str(removal_rates)


def test_line_matching_ignores_word_separators(spark):
    variants = {
        "terms privacy and cookies": [
            "Terms,privacy and cookies",
            "Terms, privacy and cookies",
        ],
        "up to a day": ["up-to-a-day", "Up to a day"],
        "buy now": ["$$$ buy now $$$", "buy | now", "<buy>\u2003+\tnow ★★★"],
    }
    rows = [
        (line, normalised) for normalised, lines in variants.items() for line in lines
    ]
    variants_df = create_df(spark, "line string, plain string", rows)
    assert (
        collect_sorted_rows(
            variants_df.filter(normalise_line(col("line")) != col("plain"))
        )
        == []
    )
    result_df = dedup_lines(
        create_documents_df(spark, map("\n".join, variants.values()))
    )
    assert [text for _, text, _ in collect_sorted_rows(result_df)] == [
        lines[0] for lines in variants.values()
    ]


def test_long_line_similarity_matches_edit_distance_at_any_edit_position(spark):
    rng, pairs = random.Random(11), []
    for _ in range(400):
        line = [word + rng.choice(["", "é", "漢"]) for word in random_words(rng, 90)]
        start = rng.choice([0, 30, 65])
        num_removed = rng.randrange(25)
        edited = (
            line[:start]
            + random_words(rng, rng.randrange(25))
            + line[start + num_removed :]
        )
        pairs.append((" ".join(line), " ".join(edited)))
    comparison_df = create_df(spark, "a string, b string", pairs).select(
        is_similar(col("a"), col("b"), 0.8).alias("found"),
        expr("5 * levenshtein(a, b) <= greatest(length(a), length(b)) AS expected"),
    )
    assert set(collect_sorted_rows(comparison_df)) == {(False, False), (True, True)}


def test_bucket_split_across_blocks_finds_all_duplicates(spark, monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "BLOCK_LINES", 7)
    rng = random.Random(12)
    vocabulary = random_words(rng, 12)
    permutations = [rng.sample(vocabulary, 12) for _ in range(30)]
    texts = [
        " ".join(line)
        for line in permutations + [[*words, words[0]] for words in permutations]
    ]
    assert collect_sorted_rows(
        dedup_lines(create_documents_df(spark, texts))
    ) == deduplicate_lines_brute_force(spark, texts)


def test_intermediate_plans_contain_no_python_udfs(spark, monkeypatch):
    plans = []

    def record_plan_and_stage(df, **options):
        plans.append(get_physical_plan(df))
        return staged(df, **options)

    for module in (fuzzy_lines, components):
        monkeypatch.setattr(module, "staged", record_plan_and_stage)
    line = " ".join(random_words(random.Random(16), 80))
    result_df = dedup_lines(create_documents_df(spark, [line, f"{line} more"]))
    assert collect_sorted_rows(result_df) == [(0, line, 0), (1, "", 1)]
    assert plans and not any("Python" in plan for plan in plans)


def test_near_duplicates_share_one_blocking_key(spark):
    rng = random.Random(17)
    line, unrelated = (" ".join(random_words(rng, 80)) for _ in range(2))
    lines_df = create_df(
        spark, "id long, line string", enumerate([line, f"{line} more", unrelated])
    )
    ids, keys = zip(*collect_sorted_rows(fuzzy_lines._find_shared_keys(lines_df, 0.8)))
    assert ids == (0, 1) and len(set(keys)) == 1


def test_unconnected_line_does_not_trigger_component_self_join(spark):
    rows = [(1, position, 0, 100) for position in range(500)] + [(1, 500, 500, 100)]
    components_df = create_df(
        spark, "fingerprint long, place long, root long, length int", rows
    )
    members_df = fuzzy_lines._assign_tiles(
        components_df, create_df(spark, "one long, other long", [(1, 1)]), 0.8
    )
    assert collect_sorted_rows(members_df.groupBy("side", "root").count()) == [
        (0, 0, 499),
        (1, 500, 1),
    ]


def test_remaining_shuffle_data_is_under_half_the_input_size(spark, as_if_large):
    def list_shuffle_files() -> set[Path]:
        manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
        local_dirs = [Path(path) for path in manager.localDirsString()]
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.rglob("shuffle_*.data")
        }

    rng = random.Random(13)
    existing_files = list_shuffle_files()
    texts = [" ".join(random_words(rng, 100)) for _ in range(2_000)]
    result_df = dedup_lines(
        create_df(spark, "doc_id long, text string", enumerate(texts))
    )
    remaining_bytes = sum(
        file.stat().st_size
        for file in list_shuffle_files() - existing_files
        if file.exists()
    )
    assert remaining_bytes < sum(map(len, texts)) / 2
    assert collect_sorted_rows(result_df, "text") == sorted(zip(texts))


def test_handles_edge_case_rows(spark):
    edge_case_df = create_edge_case_documents_df(spark)
    result_df = dedup_lines(edge_case_df)
    assert result_df.columns == [*edge_case_df.columns, "lines_removed"]
    modified_df = result_df.filter("lines_removed > 0")
    assert collect_sorted_rows(modified_df, "doc_id", "text") == [
        (None, ""),
        (5, ""),
        (7, ""),
    ]
    unchanged_rows = collect_sorted_rows(
        result_df.filter("lines_removed = 0").drop("lines_removed")
    )
    assert len(unchanged_rows) == 10 and set(unchanged_rows) <= set(
        collect_sorted_rows(edge_case_df)
    )
    assert dedup_lines(create_empty_documents_df(spark)).collect() == []
