"""Tests for loading CSV extracts. The malformed lines are synthetic test data."""

import csv
import re
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from haulcast.clock import DEFAULT_NOW
from haulcast.ingest import jobs
from haulcast.ingest.extract import REJECTED_FILES
from haulcast.schemas import FLAG_COLUMNS, SOURCE_COLUMNS
from haulcast.sources.csv_lines import CsvLayout
from haulcast.sources.tables import EXTRACT_LINES
from haulcast.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    create_df,
    sample,
    session_settings,
    collect_sorted_rows,
)

LAYOUT = CsvLayout(
    {
        "id": "string",
        "flag": "string",
        "day": "date",
        "count": "smallint",
        "rate": "decimal(3,1)",
    },
    required=["id"],
    single_character=["flag"],
)
VALID_LINES = {
    "a,,,,": ("a", None, None, None, None),
    '"","",2024-02-29,,': ("", "", date(2024, 2, 29), None, None),
    '"a,""b""", ,, +7 ,"-1.25"': ('a,"b"', " ", None, 7, Decimal("-1.3")),
    " a ,\U0001f69a,0001-01-01,-32768,.05": (
        " a ",
        "\U0001f69a",
        date.min,
        -32768,
        Decimal("0.1"),
    ),
    f"\\N,,,007,99.94{'9' * 50}": ("\\N", None, None, 7, Decimal("99.9")),
    '"' + 'x""' * 20_000 + '",,,,5.': ('x"' * 20_000, None, None, None, Decimal("5.0")),
}
MALFORMED_LINES = {
    'a,,,,"1': "a quote stays open",
    "": "1 fields",
    "a,,,,,": "6 fields",
    ",,,,": "id is missing",
    "a,Y ,,,": "flag exceeds one character",
    "a,,2026-02-29,,": "day is no date",
    "a,,2026-2-3,,": "day is no date",
    "a,,0000-01-01,,": "day is no date",
    "a,,,1.0,": "count is no smallint",
    "a,,,32768,": "count is no smallint",
    'a,,,"",': "count is no smallint",
    "a,,,,99.95": "rate is no decimal(3,1)",
    "a,,,,1e1": "rate is no decimal(3,1)",
    "a,,,,NaN": "rate is no decimal(3,1)",
    "a,,,,\u0661": "rate is no decimal(3,1)",
}


def parse_typed_value(text: str | None, data_type: str) -> object:
    if text is None or data_type == "string":
        return text
    if data_type == "date":
        return date(*map(int, re.fullmatch(r"(\d{4})-(\d\d)-(\d\d)", text).groups()))
    if data_type.startswith("decimal"):
        precision, scale = map(int, re.findall(r"\d+", data_type))
        number = Decimal(re.fullmatch(r" *([+-]?(\d+\.?\d*|\.\d+)) *", text)[1])
        value = number.quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
        limit = 10 ** (precision - scale)
    else:
        value = int(re.fullmatch(r" *([+-]?\d+) *", text)[1])
        limit = 2**31 if data_type == "int" else 2**15
    if abs(value) >= limit:
        raise ValueError(text)
    return value


def parse_reference_line(line: str) -> tuple | None:
    """Parse a line with Python's CSV reader, returning None if it is malformed."""
    try:
        [fields] = csv.reader([line], strict=True, quoting=csv.QUOTE_NOTNULL)
        raw_values = dict(zip(SOURCE_COLUMNS, fields, strict=True))
        values = tuple(
            parse_typed_value(raw_values[name], data_type)
            for name, data_type in SOURCE_COLUMNS.items()
        )
    except (csv.Error, ValueError, TypeError, AttributeError):
        return None
    is_valid = raw_values["asset_id"] is not None and all(
        len(raw_values[flag] or "") < 2 for flag in FLAG_COLUMNS
    )
    return values if is_valid else None


def parse_reference_files(data_dir: str) -> dict[str, dict[int, tuple | None]]:
    files = defaultdict(dict)
    for file_name, line_no, text in collect_sorted_rows(
        sample(data_dir, EXTRACT_LINES)
    ):
        files[file_name].update(
            {line_no: parse_reference_line(text)} if line_no > 1 else {}
        )
    return files


def parse(spark, lines):
    return LAYOUT.parse(
        create_df(spark, "line_no int, line_text string", enumerate(lines))
    )


def test_parses_valid_lines_into_typed_values(spark):
    expected = [
        (line_no, *values, None) for line_no, values in enumerate(VALID_LINES.values())
    ]
    assert collect_sorted_rows(parse(spark, VALID_LINES)) == expected


def test_reports_parse_errors_for_malformed_lines(spark):
    actual = collect_sorted_rows(parse(spark, MALFORMED_LINES), "line_no", "problem")
    assert actual == list(enumerate(MALFORMED_LINES.values()))


def test_report_and_malformed_lines_match_reference_parser(spark, small_dir):
    expected_report, malformed_lines = [], []
    for file_name, lines in parse_reference_files(small_dir).items():
        error_line_nos = [
            line_no for line_no, values in lines.items() if values is None
        ]
        expected_report.append(
            (
                file_name,
                len(lines),
                len(error_line_nos),
                min(error_line_nos, default=None),
                not error_line_nos,
            )
        )
        malformed_lines += [(file_name, line_no) for line_no in error_line_nos]
    assert malformed_lines
    assert_same_rows(jobs.csv_load_report(spark, small_dir), expected_report)
    assert_same_rows(
        jobs.bad_extract_lines(spark, small_dir).drop("problem"), malformed_lines
    )


def test_load_is_atomic_per_file_and_idempotent(spark, small_dir, tmp_path):
    files = parse_reference_files(small_dir)
    rejected_files = sorted(
        file_name for file_name, lines in files.items() if None in lines.values()
    )
    expected = [
        (file_name, line_no, *values, 1, DEFAULT_NOW)
        for file_name, lines in files.items()
        if file_name not in rejected_files
        for line_no, values in lines.items()
    ]
    for _ in range(2):
        loaded_df = jobs.load_csv_extract(spark, small_dir, warehouse_dir=str(tmp_path))
        assert_same_rows(loaded_df, expected)
    rejected_df = Warehouse(spark, str(tmp_path)).table(REJECTED_FILES).read()
    assert collect_sorted_rows(rejected_df, "file_name") == list(zip(rejected_files))


def test_preserves_line_numbers_across_file_splits(spark, tmp_path, as_if_large):
    (tmp_path / "large.csv").write_text(
        "".join(f"line {n}\r\n" for n in range(1, 2001))
    )
    (tmp_path / "small.csv").write_text("line 1\nline 2")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        lines = collect_sorted_rows(jobs.import_csv_files(spark, str(tmp_path)))
    assert len(lines) == 2002
    assert all(text == f"line {line_no}" for _, line_no, text in lines)
