"""Rule-based quality filtering for documents and the hosts that publish them.

Rule failures are counted per host. Each failure rate is shrunk towards a beta prior fitted to all
hosts, so three bad pages do not block a site but three thousand do. If a host's smoothed rate for
any rule is too high, all its documents are rejected, including those that pass on their own. Only
Spark built-in functions run on the executors.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    try_parse_url,
    when,
)

from haulcast.llm.corpus import text_or_empty
from haulcast.llm.expressions import let
from haulcast.operators.joins import Lookup
from haulcast.session import checkpoint

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Bounds on the prior's weight, in documents. The maximum applies when hosts differ only by chance.
PRIOR_WEIGHT_RANGE = (2.0, 10_000.0)

_NGRAM_SIZE = 3


@dataclass(frozen=True)
class Rule:
    """A quality rule whose failure condition is a SQL predicate over ``METRIC_COLUMNS``.

    Failing a base rule rejects the document itself. Every failure counts against the host, and
    ``host_limit`` is the maximum failure rate allowed per host.
    """

    name: str
    fails: str
    is_base: bool = False
    host_limit: float = 0.5


RULES = (
    Rule("too_short", "n_words < 50", is_base=True, host_limit=0.9),
    Rule("repetitive", "100 * n_repeat_words > 50 * n_words", is_base=True),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "n_dup_lines > 2 AND 50 * n_dup_lines > n_words"),
    Rule("word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
)


def evaluate_host_quality(
    docs: DataFrame, host: Column | str = "source", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return the text metrics, failed rules and host-level results for each row of ``docs``.

    ``kept`` is false if a base rule fails or the host is blocked. A null text has no words, and a
    null host is never blocked. Duplicate rows are counted separately and other columns are ignored.
    Empty input yields empty output.
    """
    host = col(host) if isinstance(host, str) else host
    metrics = checkpoint(
        docs.select(
            "doc_id",
            host.alias("host"),
            inline(array(compute_text_metrics(text_or_empty()))),
        )
    )
    host_stats = Lookup.of(evaluate_hosts(metrics, rules))
    joined = host_stats.join_to(
        metrics, ["host"], spread_by=["doc_id", *METRIC_COLUMNS]
    )

    failed_rules = _matching_condition_names(
        {rule.name: expr(rule.fails) for rule in rules}
    )
    base_failed = expr(
        " OR ".join(["false", *(f"({r.fails})" for r in rules if r.is_base)])
    )
    is_blocked = coalesce(size("host_blocked_for") > 0, lit(False))
    return joined.select(
        "doc_id",
        *METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~is_blocked).alias("kept"),
        failed_rules.alias("failed_rules"),
        *host_stats.rows.columns,
    )


def extract_host(url: Column) -> Column:
    """Return the lower-case host of a URL without a leading ``www.``, or null if it has none."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def evaluate_hosts(metrics: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each host's document count, smoothed failure rates and the rules that block it."""
    counts = checkpoint(
        metrics.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("host_documents"),
            array(*[count_if(expr(rule.fails)) for rule in rules]).alias("failures"),
        )
    )
    doc_count = col("host_documents").cast("double")
    failure_counts = [
        col("failures")[index].cast("double") for index in range(len(rules))
    ]
    priors = counts.agg(
        *[estimate_beta_prior(count, doc_count) for count in failure_counts]
    ).first()

    rates = {
        rule: (count + lit(prior.alpha))
        / (doc_count + lit(prior.alpha) + lit(prior.beta))
        for rule, count, prior in zip(rules, failure_counts, priors)
    }
    exceeds_limit = {rule.name: rate > rule.host_limit for rule, rate in rates.items()}
    return counts.select(
        "host",
        "host_documents",
        *[rate.alias(f"host_{rule.name}_rate") for rule, rate in rates.items()],
        _matching_condition_names(exceeds_limit).alias("host_blocked_for"),
    )


def estimate_beta_prior(failure_count: Column, doc_count: Column) -> Column:
    """Aggregate per-host counts into beta-binomial (alpha, beta) using the method of moments.

    Pearson's chi-squared statistic has mean ``hosts - 1`` if all hosts share one rate. Any excess
    estimates the correlation ``1 / (alpha + beta + 1)`` between documents within a host.
    """
    total, dof = F.sum(doc_count), F.count("*") - 1
    mean = try_divide(F.sum(failure_count), total)
    sum_of_squares = (
        F.sum(failure_count * failure_count / doc_count) - total * mean * mean
    )
    chi_squared = try_divide(sum_of_squares, mean * (1 - mean))
    scale = total - try_divide(F.sum(doc_count * doc_count), total) - dof
    min_weight, max_weight = map(lit, PRIOR_WEIGHT_RANGE)
    raw_weight = when(chi_squared > dof, scale / (chi_squared - dof) - 1).otherwise(
        max_weight
    )
    weight = least(greatest(raw_weight, min_weight), max_weight)
    return struct((weight * mean).alias("alpha"), (weight * (1 - mean)).alias("beta"))


def compute_text_metrics(text: Column) -> Column:
    """Compute a struct of the ``METRIC_COLUMNS`` for a non-null text in near-linear time."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(words: Column) -> Column:
        values = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            let(
                lines,
                lambda non_blank: size(non_blank) - size(array_distinct(non_blank)),
            ),
            _count_covered_words(_repeated_ngram_starts(words)),
        )
        return struct(
            *[
                value.cast("long").alias(name)
                for name, value in zip(METRIC_COLUMNS, values)
            ]
        )

    return let(regexp_extract_all(text, lit(WORD_PATTERN), 0), build_metrics)


def _repeated_ngram_starts(words: Column) -> Column:
    """Return the start positions of word trigrams that occur more than once.

    Integers sort much faster than strings, so each trigram is packed into a long with its hash in
    the high bits and its position in the low bits. Only the few candidates with matching hashes
    are then compared as strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_NGRAM_SIZE)]

    def encode(start: Column) -> Column:
        return shiftleft(F.hash(*get_ngram(start)).cast("long"), 32).bitwiseOR(start)

    def decode(code: Column) -> Column:
        start = code.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    codes = transform(sequence(lit(0), size(words) - _NGRAM_SIZE), encode)
    candidates = transform(
        _filter_repeated_items(codes, lambda code: shiftright(code, 32)), decode
    )
    starts = _filter_repeated_items(candidates, lambda candidate: candidate["words"])[
        "start"
    ]
    return when(size(words) > _NGRAM_SIZE, starts).otherwise(array())


def _filter_repeated_items(
    items: Column, key_func: Callable[[Column], Column]
) -> Column:
    """Return the items with a duplicate key. Sorting the items must also order them by key."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_repeated(item: Column, index: Column) -> Column:
            prev_key, next_key = (
                key_func(get(sorted_items, index + step)) for step in (-1, 1)
            )
            return (key_func(item) == prev_key) | (key_func(item) == next_key)

        return F.filter(sorted_items, is_repeated)

    return let(sort_array(items), filter_adjacent_duplicates)


def _count_covered_words(starts: Column) -> Column:
    """Count the distinct word positions covered by the n-grams beginning at ``starts``."""

    def count_covered(sorted_starts: Column) -> Column:
        new_word_counts = transform(
            sorted_starts,
            lambda start, i: least(start - get(sorted_starts, i - 1), lit(_NGRAM_SIZE)),
        )
        return aggregate(new_word_counts, lit(0), lambda total, count: total + count)

    return let(sort_array(starts), count_covered)


def _matching_condition_names(conditions: dict[str, Column]) -> Column:
    return array_compact(
        array(*[when(cond, name) for name, cond in conditions.items()])
    )
