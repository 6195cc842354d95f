"""Edge-case variants of the smallest sample tables.

All injected data is synthetic: random nulls, extreme and nearly equal values, one skewed column
per table, and one row that is duplicated until it makes up a third of its table.
"""

import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa

from haulcast.schemas import SNAPSHOT_KEY
from haulcast.sources import tables
from haulcast.sources.tables import TableSpec
from tests.support import at, write_source_file, sample

EDGE_CASE_STRINGS = [
    "",
    " ",
    "NULL",
    "none",
    "None",
    "Y",
    "é",
    "é",
    "￮",
    "\U0001f69a",
    "it's \\ ${x}",
]
EDGE_CASE_VALUES = {
    "failure_within_30d": [2, -1],
    "predicted_class": [2],
    "active_fault_code_count": [-3, 2_147_483_647],
    "utilization_rate_pct": [
        Decimal(text) for text in ("-0.1", "0.0", "100.0", "100.1")
    ],
    "purchase_cost_usd": [
        Decimal(text) for text in ("0.00", "0.01", "-8.00", "9999999999.99")
    ],
    "raw_score": [
        0.0,
        -0.0,
        0.15,
        0.5,
        0.599996,
        0.6,
        1.0,
        0.000005,
        float("nan"),
        float("inf"),
    ],
    "quantity": [-2_147_483_648, 2_147_483_647],
    "quarantined_at": [at("2026-09-01 11:00"), at("2026-09-01 11:00:00.000001")],
    "scored_at": [at("1969-12-31 23:59:59.5"), at("2026-05-01 23:59:59")],
    "quoted_cost_usd": [Decimal("0.00"), Decimal("-4.00")],
    "segments": [[], [None]],
}

# Each entry is (table spec, column to skew, columns excluded from random perturbation).
TABLE_CONFIGS = [
    (tables.LANDING, "depot_location", SNAPSHOT_KEY),
    (tables.HISTORY, "days_since_last_maintenance", [*SNAPSHOT_KEY, "asset_type"]),
    (tables.QUARANTINE, "asset_id", ["quarantine_id"]),
    (tables.SCORES, "predicted_probability", ["asset_id", "model_version"]),
    (tables.MODEL_OUTPUTS, "raw_score", [*SNAPSHOT_KEY, "model_version", "scored_at"]),
    (tables.REVIEWS, "asset_id", ["review_id"]),
    (tables.DRIFT_LOG, "checked_at", ["check_id"]),
    (
        tables.DEMAND,
        "sku_id",
        ["posting_id", "sku_id", "center_name", "demand_date", "posted_at"],
    ),
    (tables.SHIPMENTS, "handler_id", ["shipment_id", "shipped_at"]),
    (
        tables.MODEL_CARDS,
        "trained_at",
        ["model_id", "project_name", "model_version", "algorithm"],
    ),
    (tables.SIGNOFFS, "project_name", ["signoff_id"]),
]
TABLES_WITH_DUPLICATES = [
    tables.LANDING,
    tables.HISTORY,
    tables.MODEL_OUTPUTS,
    tables.DEMAND,
    tables.SHIPMENTS,
]


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    """Write the edge-case tables to ``output_dir`` and return its path."""
    rng = random.Random(7)
    for spec, skewed_col, preserved_cols in TABLE_CONFIGS:
        table = sample(source_dir, spec)
        rows = _deduplicate(spec, table.to_pylist(), preserved_cols)
        for row in rows:
            for field in table.schema:
                if field.name not in preserved_cols:
                    row[field.name] = _perturb_value(row[field.name], field, rng)
        for row in rows[::3]:
            row[skewed_col] = rows[0][skewed_col]
        if spec is tables.DEMAND:
            _backdate_postings(rows)
        if spec in TABLES_WITH_DUPLICATES:
            rows += [rows[1]] * (len(rows) // 2) + rows[::20]
        rng.shuffle(rows)
        for part in range(3):
            write_source_file(
                output_dir, spec, pa.Table.from_pylist(rows[part::3], table.schema)
            )

    for spec in (tables.ASSET_TYPES, tables.BASELINE, tables.CARRIER_OFFERS):
        write_source_file(output_dir, spec, sample(source_dir, spec))
    edge_case_baselines = [
        ("load_factor_pct", float("nan")),
        ("asset_age_years", float("-inf")),
        ("load_batch_id", -2.5),
        ("region", 1.0),
        ("VIBRATION_INDEX", 1.0),
    ]
    return write_source_file(output_dir, tables.BASELINE, edge_case_baselines)


def _deduplicate(spec: TableSpec, rows: list[dict], key_cols: list[str]) -> list[dict]:
    """Deduplicate by key so perturbation cannot create conflicting rows. Landing is exempt."""
    if spec is tables.LANDING:
        return rows
    return list({tuple(row[name] for name in key_cols): row for row in rows}.values())


def _perturb_value(value: object, field: pa.Field, rng: random.Random) -> object:
    draw = rng.random()
    if draw < 0.06:
        return None
    if draw < 0.14 and field.name in EDGE_CASE_VALUES:
        return rng.choice(EDGE_CASE_VALUES[field.name])
    if draw < 0.10 and pa.types.is_string(field.type):
        return rng.choice(EDGE_CASE_STRINGS)
    return value


def _backdate_postings(postings: list[dict]) -> None:
    """Backdate some postings, including an entire new series, to before the two-year history."""
    for posting in postings[::50]:
        posting["demand_date"] -= timedelta(days=800)
    postings[0]["sku_id"] = -1
