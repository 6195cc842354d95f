"""Apply caller-supplied data quality rules to any keyed source table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from haulcast.operators.merge import get_rows_to_insert
from haulcast.quality.rules import (
    Rule,
    violates_any,
    evaluate_rules,
    log_violations,
    violated_rule_names,
    with_lookup_flags,
)
from haulcast.session import checkpoint
from haulcast.sources.inputs import read_table
from haulcast.sources.tables import RUN_ID_COLUMN, TableSpec
from haulcast.sources.warehouse import Warehouse

SHIPMENT_RULES = (
    Rule(
        "delivered_before_shipped",
        "delivered_at < shipped_at",
        "concat(unix_seconds(shipped_at) - unix_seconds(delivered_at), ' seconds early')",
    ),
    Rule(
        "invalid_leg_minutes",
        "array_min(segments.travel_minutes) <= 0",
        "array_min(segments.travel_minutes)",
    ),
    Rule("invalid_quote", "quoted_cost_usd <= 0", "quoted_cost_usd"),
    Rule(
        "missing_hub",
        "origin_hub IS NULL OR destination_hub IS NULL",
        "if(origin_hub IS NULL, 'origin_hub is null', 'destination_hub is null')",
    ),
    Rule(
        "missing_trace",
        "delivered_at IS NOT NULL AND coalesce(array_size(segments), 0) = 0",
        "'delivered without legs'",
    ),
    Rule(
        "unknown_carrier",
        "NOT carrier_name_is_listed",
        "carrier_name",
        listed_in="carrier_offers.carrier_name",
    ),
)


def quarantine_table_spec(source: TableSpec) -> TableSpec:
    """Return the spec of the table that stores a source's rule violations."""
    description = f"Every violation of a quality rule in {source.name}."
    return TableSpec(
        "monitoring",
        f"{source.name}_quarantine",
        description,
        partition_by=(RUN_ID_COLUMN,),
    )


def curated_table_spec(source: TableSpec) -> TableSpec:
    """Return the spec of the table that stores a source's valid rows."""
    description = f"The rows of {source.name} that passed the quality rules, each once."
    return TableSpec(
        "curated", f"clean_{source.name}", description, source.columns, (RUN_ID_COLUMN,)
    )


def curate_source(
    warehouse: Warehouse,
    data_dir: str,
    source: TableSpec,
    key_columns: Sequence[str],
    rules: Sequence[Rule],
    now: datetime,
) -> DataFrame:
    """Quarantine violations and curate valid rows, treating rows with the same key as duplicates.

    Only new violations and new valid rows are written, unless a stricter rule requires removing
    previously curated rows. Returns all source rows with a ``rules`` column of violated rules.
    """
    source_df = with_lookup_flags(
        read_table(warehouse.spark, data_dir, source), rules, data_dir, key_columns
    )
    quarantine, curated = map(
        warehouse.table, (quarantine_table_spec(source), curated_table_spec(source))
    )
    violations_df = checkpoint(evaluate_rules(source_df, key_columns, rules).distinct())
    log_violations(quarantine, violations_df, now)

    if (
        curated.exists()
        and not curated.read()
        .join(violations_df, list(key_columns), "left_semi")
        .isEmpty()
    ):
        curated.replace(
            curated.read()
            .join(violations_df, list(key_columns), "left_anti")
            .select(*source.columns)
        )
    valid_df = source_df.filter(~violates_any(rules)).select(*source.columns)
    curated.append(get_rows_to_insert(curated.read(), valid_df, key_columns))
    return source_df.withColumn(
        "rules", violated_rule_names({rule.name: rule.is_broken() for rule in rules})
    )
