"""Data quality rules that landing rows must pass before they are curated."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from haulcast.functions.dates import timestamp_literal
from haulcast.operators.joins import Lookup, join_null_safe
from haulcast.schemas import SNAPSHOT_KEY
from haulcast.sources.inputs import read_table
from haulcast.sources.tables import BY_NAME
from haulcast.sources.warehouse import Table


@dataclass(frozen=True)
class Rule:
    """A row-level rule defined in SQL. Rules on fleet rows can also reference ``asset_class``.

    With ``listed_in="table.column"``, the SQL can reference ``<column>_is_listed``, which is true
    when the row's value for that column exists in the lookup table.
    """

    name: str
    broken_when: str
    detail: str
    listed_in: str | None = None

    def is_broken(self) -> Column:
        """Return true for rows that violate the rule. A null condition counts as a pass."""
        return expr(self.broken_when).eqNullSafe(True)


def outside_percent_range(column: str) -> str:
    """Return a SQL predicate that matches values outside the range 0 to 100."""
    return f"{column} NOT BETWEEN 0 AND 100"


# Rule names and details as they appear in the quarantine table.
MISSING_TYPE = Rule("missing_asset_type", "asset_type IS NULL", "'asset_type is null'")
INVALID_UTILIZATION = Rule(
    "invalid_utilization_pct",
    outside_percent_range("utilization_rate_pct"),
    "utilization_rate_pct",
)
UNKNOWN_TYPE = Rule("unknown_asset_type", "asset_class IS NULL", "asset_type")
INVALID_BRAKE_WEAR = Rule(
    "invalid_brake_wear_pct", outside_percent_range("brake_wear_pct"), "brake_wear_pct"
)
DUPLICATE = "duplicate_asset_id"
DUPLICATE_DETAIL = "count>1"

ROW_RULES = (MISSING_TYPE, INVALID_UTILIZATION, UNKNOWN_TYPE)

_NO_RULE = Rule("", "false", "NULL")


def with_asset_class(df: DataFrame, asset_types: DataFrame) -> DataFrame:
    """Add ``asset_class``, which is null for asset types missing from the master data.

    No broadcast hint is used: Spark auto-broadcasts the master data based on its file size.
    """
    return df.join(asset_types, "asset_type", "left").selectExpr(
        *df.columns, "asset_class"
    )


def with_lookup_flags(
    df: DataFrame,
    rules: Sequence[Rule],
    data_dir: str,
    key: Sequence[str] = SNAPSHOT_KEY,
) -> DataFrame:
    """Add the ``<column>_is_listed`` flags required by the rules. Null values never match."""
    for reference in sorted({rule.listed_in for rule in rules if rule.listed_in}):
        table, column = reference.split(".")
        values = read_table(df.sparkSession, data_dir, BY_NAME[table]).select(column)
        flag = f"{column}_is_listed"
        lookup = Lookup.of(values.dropna().distinct().withColumn(flag, lit(True)))
        df = lookup.join_to(df, [column], spread_by=key).fillna({flag: False})
    return df


def find_violations(
    landing: DataFrame, asset_types: DataFrame, rules: Sequence[Rule] = ROW_RULES
) -> DataFrame:
    """Return all violations as ``(asset_id, snapshot_date, rule_violated, detail)``.

    Each row produces one violation per failed rule. Each duplicate key is reported once.
    """
    duplicates = landing.groupBy(*SNAPSHOT_KEY).count().filter("count > 1")
    return find_row_violations(landing, asset_types, rules).unionByName(
        to_duplicate_violations(duplicates)
    )


def find_row_violations(
    landing: DataFrame, asset_types: DataFrame, rules: Sequence[Rule] = ROW_RULES
) -> DataFrame:
    """Return the row-level rule violations in the landing data."""
    return evaluate_rules(with_asset_class(landing, asset_types), SNAPSHOT_KEY, rules)


def evaluate_rules(
    df: DataFrame, key: Sequence[str], rules: Sequence[Rule]
) -> DataFrame:
    """Return the key, ``rule_violated`` and ``detail`` of each violation in a single scan."""
    rule_results = [
        struct(
            lit(rule.name).alias("rule_violated"),
            expr(rule.detail).cast("string").alias("detail"),
            rule.is_broken().alias("is_broken"),
        )
        for rule in rules or [_NO_RULE]
    ]
    exploded = df.filter(violates_any(rules)).select(*key, inline(array(*rule_results)))
    return exploded.filter("is_broken").drop("is_broken")


def to_duplicate_violations(duplicate_keys: DataFrame) -> DataFrame:
    """Convert each duplicate key to a violation record."""
    violation_columns = {
        "rule_violated": lit(DUPLICATE),
        "detail": lit(DUPLICATE_DETAIL),
    }
    return duplicate_keys.select(*SNAPSHOT_KEY).withColumns(violation_columns)


def violates_any(rules: Sequence[Rule]) -> Column:
    """Return true for rows that violate at least one rule."""
    conditions = [f"({rule.broken_when})" for rule in rules or [_NO_RULE]]
    return expr(" OR ".join(conditions)).eqNullSafe(True)


def violated_rule_names(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names of the violated rules, or null if there are none."""
    names = concat_ws(
        ",", *[when(conditions[name], name) for name in sorted(conditions)]
    )
    return when(names != "", names)


def summarize_quality_per_key(
    landing: DataFrame, asset_types: DataFrame, rules: Sequence[Rule] = ROW_RULES
) -> DataFrame:
    """Return ``landed_rows``, violated ``rules`` and ``clean`` per asset and snapshot date."""
    conditions = {rule.name: bool_or(rule.is_broken()) for rule in rules}
    conditions[DUPLICATE] = count("*") > 1
    return (
        with_asset_class(landing, asset_types)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            count("*").alias("landed_rows"),
            violated_rule_names(conditions).alias("rules"),
            violated_rule_names(conditions).isNull().alias("clean"),
        )
    )


def log_violations(
    quarantine: Table, violations: DataFrame, now: datetime, again: bool = False
) -> None:
    """Append the violations that are not already in the quarantine table.

    With ``again``, deduplicate only against entries logged at ``now``, so that each check records
    its own violations.
    """
    entries = violations.withColumn("quarantined_at", timestamp_literal(now))
    if quarantine.exists():
        existing = quarantine.read()
        if again:
            existing = existing.filter(col("quarantined_at") == timestamp_literal(now))
        existing = existing.select(*violations.columns).distinct()
        entries = join_null_safe(entries, existing, violations.columns, "left_anti")
    quarantine.append(entries)


def count_recent_violations(
    quarantine: DataFrame, now: datetime, lookback: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Count the violations per rule logged strictly after ``now - lookback``."""
    recent = quarantine.filter(
        col("quarantined_at") > timestamp_literal(now - lookback)
    )
    return recent.groupBy("rule_violated").agg(count("*").alias("violation_count"))
