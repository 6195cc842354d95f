"""Test that bit-parallel edit distance matches Spark's built-in Levenshtein distance."""

import random

from pyspark.sql.functions import col, expr, levenshtein

from haulcast.llm.edit_distance import within_edit_distance
from haulcast.llm.edit_similarity import is_similar
from tests.llm.corpora import apply_random_edits, random_words
from tests.support import create_df, get_physical_plan, collect_sorted_rows

# All lines and their edits are synthetic.
ALPHABETS = ["ab", "abcdefgh é", [*map(chr, range(0x4E00, 0x6400)), "\U00020000"]]


def test_within_edit_distance_is_exact_at_threshold(spark):
    rng, pairs = random.Random(14), []
    for length in [0, 1, 63, 64, 65, 127, 128, 129, *range(2, 900, 7)]:
        for alphabet in ALPHABETS:
            edited = list(line := rng.choices(alphabet, k=length))
            for _ in range(rng.randrange(5)):
                pos = rng.choice([0, len(edited), rng.randint(0, len(edited))])
                inserted = rng.choices(alphabet, k=rng.randrange(70))
                edited[pos : pos + rng.randrange(70)] = inserted
            pairs.append(("".join(line), "".join(edited)))
    pairs_df = create_df(spark, "a string, b string", pairs)
    left = col("a")
    right = col("b")
    distance = levenshtein("a", "b")
    is_within = within_edit_distance(left, right, distance).alias("is_within")
    is_closer = within_edit_distance(left, right, distance - 1).alias("is_closer")

    assert collect_sorted_rows(pairs_df.select(is_within)) == [(True,)] * len(pairs)
    assert collect_sorted_rows(pairs_df.select(is_closer)) == [(False,)] * len(pairs)
    for pair in pairs[::7]:
        assert collect_sorted_rows(
            create_df(spark, "a string, b string", [pair]).select(is_within)
        ) == [(True,)]
    assert (
        collect_sorted_rows(
            create_df(spark, "a string, b string", []).select(is_within)
        )
        == []
    )


def test_is_similar_matches_levenshtein_for_long_lines(spark):
    rng, pairs = random.Random(15), []
    for count in [20, 80, 400] * 20:
        line = " ".join(words := random_words(rng, count))
        pairs.append(
            (line, " ".join(apply_random_edits(rng, words, rng.randrange(count // 2))))
        )
        pairs.append((line, line.replace(" ", "")))
    pairs += [(None, line), (line, ""), (line, line)]
    result_df = create_df(spark, "a string, b string", pairs).select(
        is_similar(col("a"), col("b"), 0.8).alias("found"),
        expr("5 * levenshtein(a, b) <= greatest(length(a), length(b)) AS expected"),
    )
    assert set(collect_sorted_rows(result_df)) == {
        (False, False),
        (True, True),
        (None, None),
    }
    assert "Python" not in get_physical_plan(result_df)


def test_within_edit_distance_is_exact_for_repetitive_lines(spark):
    rng, pairs = random.Random(19), []
    for repeats in [1, 2, 5, 20] * 40:
        line = rng.choices(random_words(rng, 5), k=12)
        misspelt = [word + "é" * (word == line[3]) for word in line]
        for edited in (misspelt, apply_random_edits(rng, line, rng.randrange(4))):
            pairs.append(
                [
                    "".join(f"{word} " * repeats for word in words)
                    for words in (line, edited)
                ]
            )
    left = col("a")
    right = col("b")
    distance = levenshtein("a", "b")
    result_df = create_df(spark, "a string, b string", pairs).select(
        within_edit_distance(left, right, distance).alias("is_within"),
        within_edit_distance(left, right, distance - 1).alias("is_closer"),
    )
    assert set(collect_sorted_rows(result_df)) == {(True, False)}
