"""Detection patterns, validation and format-preserving permutations for each PII type.

A ``permute`` function returns None if the match fails validation. Values are normalised first, so
``4111 1111 1111 1111`` and ``4111111111111111`` map to the same digits.
"""

import re
from collections.abc import Callable, Iterable
from datetime import date
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from haulcast.llm.feistel import FeistelCipher

# Dates are permuted within this range; dates outside it are left unchanged.
DAYS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
MONTHS = (
    "January February March April May June July August September October November December"
).split()

# Valid area, group and serial numbers for US social security numbers.
_SSN_PART_RANGES = ([*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000))
# Valid IPv4 octet values, keyed by digit count.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}


class PiiFormat(NamedTuple):
    """The pattern and permutation function for one format of a PII type."""

    kind: str
    pattern: re.Pattern
    permute: Callable[[re.Match, FeistelCipher], str | None]


def luhn_check_digit(payload: str) -> str:
    """Compute the Luhn check digit for a card number payload."""
    weighted = [int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload))]
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two mod-97 check digits of an IBAN."""
    remainder = (
        int("".join(str(int(char, 36)) for char in f"{account}{country}00")) % 97
    )
    return f"{98 - remainder:02d}"


def _permute_card_number(found: re.Match, cipher: FeistelCipher) -> str | None:
    """Permute a card number, keeping the leading industry digit and recomputing the check digit."""
    number = _extract_alphanumerics(found[0])
    if not 13 <= len(number) <= 19 or luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + _permute_within_char_classes(
        number[1:-1], cipher, f"card {number[0]}"
    )
    return _replace_alphanumerics(found[0], payload + luhn_check_digit(payload))


def _permute_iban(found: re.Match, cipher: FeistelCipher) -> str | None:
    iban = _extract_alphanumerics(found[0])
    country = iban[:2]
    check_digits = iban[2:4]
    account = iban[4:]
    if len(account) < 11 or iban_check_digits(country, account) != check_digits:
        return None
    account = _permute_within_char_classes(account, cipher, f"iban {country}")
    return _replace_alphanumerics(
        found[0], country + iban_check_digits(country, account) + account
    )


def _permute_phone(found: re.Match, cipher: FeistelCipher) -> str | None:
    """Permute all but the zone digit. NANP numbers map the same with or without the leading 1."""
    raw_digits = _extract_alphanumerics(found[0])
    number = raw_digits if found[0].startswith("+") else raw_digits.rjust(11, "1")
    if not 8 <= len(number) <= 15:
        return None
    alphabets = [digits] * (len(number) - 1)
    if number[0] == "1":
        # Area codes and exchanges start with 2-9. An invalid one stays invalid after permutation.
        for pos in (0, 3):
            alphabets[pos] = "01" if number[1 + pos] in "01" else "23456789"
    permuted = [number[0], *cipher.symbols(number[1:], alphabets, f"phone {number[0]}")]
    return _replace_alphanumerics(found[0], permuted[-len(raw_digits) :])


def _permute_ssn(found: re.Match, cipher: FeistelCipher) -> str | None:
    parts = [int(part) for part in found[0].split("-")]
    if not all(
        part in valid_range for part, valid_range in zip(parts, _SSN_PART_RANGES)
    ):
        return None
    return "{:03d}-{:02d}-{:04d}".format(
        *cipher.symbols(parts, _SSN_PART_RANGES, "ssn")
    )


def _permute_ip_address(found: re.Match, cipher: FeistelCipher) -> str | None:
    parts = found[0].split(".")
    octets = [int(part) for part in parts]
    alphabets = [_OCTET_RANGES[len(part)] for part in parts]
    if not all(octet in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return ".".join(map(str, cipher.symbols(octets, alphabets, "ipv4")))


def _permute_email(found: re.Match, cipher: FeistelCipher) -> str:
    """Permute the local part of an email address, preserving the domain, punctuation and case."""
    local_part, domain = found[0].split("@")
    permuted = _permute_within_char_classes(
        _extract_alphanumerics(local_part).lower(), cipher, f"email {domain.lower()}"
    )
    cased = [
        new.upper() if old.isupper() else new
        for old, new in zip(_extract_alphanumerics(local_part), permuted)
    ]
    return f"{_replace_alphanumerics(local_part, cased)}@{domain}"


def _permute_date(found: re.Match, cipher: FeistelCipher) -> str | None:
    """Permute a date, using the same mapping for every date format."""
    year = found["year"]
    month = found["month"]
    day = found["day"]
    month_names = MONTHS if month in MONTHS else [name[:3] for name in MONTHS]
    try:
        parsed = date(
            int(year),
            int(month) if month.isdigit() else month_names.index(month) + 1,
            int(day),
        )
    except ValueError:
        return None
    if parsed.toordinal() not in DAYS:
        return None
    permuted = date.fromordinal(*cipher.symbols([parsed.toordinal()], [DAYS], "date"))
    parts = {
        "year": str(permuted.year),
        "month": (
            f"{permuted.month:02d}"
            if month.isdigit()
            else month_names[permuted.month - 1]
        ),
        "day": (
            f"{permuted.day:02d}"
            if month.isdigit() or day[0] == "0"
            else str(permuted.day)
        ),
    }
    text = found[0]
    for part in sorted(parts, key=found.start, reverse=True):
        start, end = (pos - found.start() for pos in found.span(part))
        text = text[:start] + parts[part] + text[end:]
    return text


def _extract_alphanumerics(text: str) -> str:
    return "".join(filter(str.isalnum, text))


def _replace_alphanumerics(text: str, replacements: Iterable[str]) -> str:
    """Replace the letters and digits of ``text`` with ``replacements``, in order."""
    replacement_iter = iter(replacements)
    return "".join(next(replacement_iter) if char.isalnum() else char for char in text)


def _permute_within_char_classes(value: str, cipher: FeistelCipher, tweak: str) -> str:
    """Permute a value so that digits stay digits and letters stay letters of the same case."""
    alphabets = [
        (
            digits
            if char.isdigit()
            else ascii_uppercase if char.isupper() else ascii_lowercase
        )
        for char in value
    ]
    return "".join(cipher.symbols(value, alphabets, tweak))


def _compile_with_boundaries(pattern: str) -> re.Pattern:
    """Compile ``pattern`` so that it cannot match inside a word or a longer dotted number."""
    return re.compile(
        rf"(?<![^\W_])(?<!\d\.)(?:{pattern})(?:(?![^\W_]|\.\d)|(?=T\d))", re.ASCII
    )


_NORTH_AMERICAN_PHONE = r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
_MONTH_NAME = f"(?P<month>{'|'.join([*MONTHS, *(name[:3] for name in MONTHS)])})"
_DATE_LAYOUTS = (
    r"(?P<year>\d{4})([-/])(?P<month>\d\d)\2(?P<day>\d\d)",
    r"(?P<day>\d\d?)\.(?P<month>\d\d?)\.(?P<year>\d{4})",
    r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{4})",
    rf"(?P<day>\d\d?) {_MONTH_NAME} (?P<year>\d{{4}})",
    rf"{_MONTH_NAME} (?P<day>\d\d?),? (?P<year>\d{{4}})",
)

# When two valid matches overlap, the format listed first takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email",
        re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}+@[\w-]+(?:\.[\w-]+)+", re.A),
        _permute_email,
    ),
    PiiFormat(
        "iban", _compile_with_boundaries(r"[A-Z]{2}\d\d[A-Z\d]{11,30}"), _permute_iban
    ),
    PiiFormat(
        "iban",
        _compile_with_boundaries(r"[A-Z]{2}\d\d(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?"),
        _permute_iban,
    ),
    PiiFormat("phone", _compile_with_boundaries(_NORTH_AMERICAN_PHONE), _permute_phone),
    *[
        PiiFormat("date", _compile_with_boundaries(layout), _permute_date)
        for layout in _DATE_LAYOUTS
    ],
    PiiFormat(
        "phone",
        _compile_with_boundaries(r"\+[1-9](?:[ .-]?\(?\d\)?){6,13}\d"),
        _permute_phone,
    ),
    PiiFormat(
        "card",
        _compile_with_boundaries(
            r"\d{13,19}|\d{4}([ -])(?:\d{4}\1\d{4}|\d{6})\1\d{4,5}"
        ),
        _permute_card_number,
    ),
    PiiFormat("ssn", _compile_with_boundaries(r"\d{3}-\d\d-\d{4}"), _permute_ssn),
    PiiFormat(
        "ip_address",
        _compile_with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"),
        _permute_ip_address,
    ),
)
