"""Strict CSV parsing with type validation.

Spark's CSV reader is too permissive for an all-or-nothing load: it closes unterminated quotes,
accepts ``1e3`` as a decimal and validates only the columns a query uses. Lines are therefore
split and cast here with built-in expressions. Multiline records are not supported.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from haulcast.operators.ordering import with_row_number

_QUOTE_COUNT = """octet_length(line_text) - octet_length(replace(line_text, '"'))"""

# Split on commas outside quotes, then strip enclosing quotes and unescape doubled quotes.
_FIELDS = r"""
    transform(
        regexp_extract_all(concat(line_text, ','), r'\G((?:[^",]++|"[^"]*+")*+),'),
        field -> CASE
            WHEN contains(field, '"')
                THEN replace(regexp_replace(field, r'"((?:[^"]++|"")*+)"', '$1'), '""', '"')
            WHEN field <> '' THEN field
        END
    )
"""

# Accepted text format for each data type.
_INTEGER_PATTERN = r"^ *+[+-]?\d++ *+\z"
_TYPE_PATTERNS = {
    "smallint": _INTEGER_PATTERN,
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "decimal": r"^ *+[+-]?(\d++\.?\d*+|\.\d++) *+\z",
    "date": r"^(?!0000)\d{4}-\d\d-\d\d\z",
}


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's CSVs as ``(file_name, line_no, line_text)``, splitting large files."""
    lines_df = spark.read.text(input_dir, pathGlobFilter="*.csv").select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place_in_block"),
        col("value").alias("line_text"),
    )
    numbered_df = with_row_number(
        lines_df, ["file_name"], ["block", "place_in_block"], "line_no"
    )
    return numbered_df.select("file_name", "line_no", "line_text")


@dataclass(frozen=True)
class CsvLayout:
    """A positional CSV schema with not-null and length constraints."""

    columns: Mapping[str, str]
    required: Collection[str] = ()
    single_character: Collection[str] = ()

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Replace ``line_text`` with typed columns and ``problem``, which is null for valid lines.

        An unquoted empty field becomes null and a quoted one becomes an empty string. Parsed values
        are undefined for invalid lines.
        """
        passthrough_cols = [
            f"`{name}`" for name in lines_df.columns if name != "line_text"
        ]
        raw_exprs = {
            name: f"get(fields, {index})" for index, name in enumerate(self.columns)
        }
        cast_exprs = {
            name: f"try_cast({raw_exprs[name]} AS {dtype})"
            for name, dtype in self.columns.items()
        }

        checks = {
            "quotes % 2 = 1": "'a quote stays open'",
            f"size(fields) <> {len(self.columns)}": "concat(size(fields), ' fields')",
        }
        for name in self.required:
            checks[f"{raw_exprs[name]} IS NULL"] = f"'{name} is missing'"
        for name in self.single_character:
            checks[f"length({raw_exprs[name]}) > 1"] = f"'{name} exceeds one character'"
        for name, dtype in self.columns.items():
            if dtype != "string":
                is_malformed = f"{raw_exprs[name]} NOT RLIKE r'{_TYPE_PATTERNS[dtype.partition('(')[0]]}'"
                is_invalid = f"{raw_exprs[name]} IS NOT NULL AND ({is_malformed} OR {cast_exprs[name]} IS NULL)"
                checks[is_invalid] = f"'{name} is no {dtype}'"
        errors_sql = ", ".join(
            f"if({condition}, {message}, NULL)" for condition, message in checks.items()
        )

        fields_df = lines_df.selectExpr(
            *passthrough_cols, f"{_QUOTE_COUNT} AS quotes", f"{_FIELDS} AS fields"
        )
        return fields_df.selectExpr(
            *passthrough_cols,
            *[f"{expr} AS `{name}`" for name, expr in cast_exprs.items()],
            f"get(array_compact(array({errors_sql})), 0) AS problem",
        )
