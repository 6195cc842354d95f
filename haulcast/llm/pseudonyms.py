"""Format-preserving pseudonymisation of PII.

Card numbers, IBANs, phone numbers, SSNs, IP addresses, email addresses and dates are validated,
then replaced using a keyed permutation over all values of the same format. The text still reads
naturally and check digits remain valid. The mapping is deterministic and one-to-one across all
documents, and needs no lookup table or shuffle. Anyone with the key can reverse it.
"""

import re
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from haulcast.llm.feistel import FeistelCipher
from haulcast.llm.personal_formats import PII_FORMATS
from haulcast.llm.workers import make_text_udf

MIN_KEY_BYTES = 16

# Every PII format contains this pattern and fits on one line, so non-matching lines can be skipped.
_PII_PREFILTER_PATTERN = r"\d{3}|\d[ .-]\d|@"
_PII_PREFILTER_REGEX = re.compile(_PII_PREFILTER_PATTERN, re.ASCII)

_SPAN = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_RESULT = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN)})
_RESULT_TYPE = "text string, spans array<struct<kind: string, start: int, end: int>>"


def pseudonymise(docs: DataFrame, key: bytes, restore: bool = False) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and record their kind, start and end in ``pii_spans``.

    Offsets are in code points of the output text, with exclusive ends. With ``restore``, pseudonyms
    are mapped back to their original values. Rows are processed independently: null text stays null
    and has no spans. An existing ``pii_spans`` column is replaced and all others pass through.
    """
    if len(key) < MIN_KEY_BYTES:
        raise ValueError(f"The key must have at least {MIN_KEY_BYTES} bytes.")
    process_batch = partial(
        _pseudonymise_batch, cipher=FeistelCipher(key, inverse=restore)
    )
    result = make_text_udf(docs.sparkSession, process_batch, _RESULT_TYPE)("text")
    return docs.withColumns(
        {"text": coalesce(result["text"], "text"), "pii_spans": result["spans"]}
    )


def pseudonymise_text(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymised text and the spans of its replacement values."""
    parts, spans, output_length = [], [], 0
    for line in text.splitlines(keepends=True):
        prev_end = 0
        for start, end, kind, pseudonym in (
            _find_replacements(line, cipher)
            if _PII_PREFILTER_REGEX.search(line)
            else ()
        ):
            parts += [line[prev_end:start], pseudonym]
            output_length += start - prev_end + len(pseudonym)
            spans.append((kind, output_length - len(pseudonym), output_length))
            prev_end = end
        parts.append(line[prev_end:])
        output_length += len(line) - prev_end
    return "".join(parts), spans


def _find_replacements(
    line: str, cipher: FeistelCipher
) -> list[tuple[int, int, str, str]]:
    replaced_mask = bytearray(len(line))
    replacements = []
    for kind, pattern, permute in PII_FORMATS:
        position = 0
        while match := pattern.search(line, position):
            start, end = match.span()
            pseudonym = (
                None if any(replaced_mask[start:end]) else permute(match, cipher)
            )
            if pseudonym:
                replaced_mask[start:end] = b"\1" * (end - start)
                replacements.append((start, end, kind, pseudonym))
            # A valid value may start inside a rejected match.
            position = end if pseudonym else start + 1
    return sorted(replacements)


def _pseudonymise_batch(texts: pa.Array, cipher: FeistelCipher) -> pa.Array:
    """Pseudonymise texts that pass the prefilter. Others return null to avoid sending them back."""
    results = [(None, [])] * len(texts)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PII_PREFILTER_PATTERN)
    ).to_pylist():
        results[row] = pseudonymise_text(texts[row].as_py(), cipher)
    return pa.array(results, _RESULT)
