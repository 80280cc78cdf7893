"""Regex-based detection of PII in standard formats, and the validation rules that every span must pass."""

import ipaddress
import re
from typing import NamedTuple

PII_TYPES = ("email", "ip", "card", "phone")

# A match counts only if group 1 is captured. The email pattern consumes a run of address characters even without it,
# and the IP pattern matches only at the start of a digit run. Neither changes the results, and both keep the search
# linear on very long runs.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"),
    "ip": re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(\.[0-9]++){3}"),
    "card": re.compile(r"([0-9])(?:[\x20-]?[0-9])++"),
    "phone": re.compile(r"(\+)[0-9][\x20().0-9-]+[0-9]"),
}
# A text without any of these characters cannot match.
_PREFILTER_CHARS = {
    "email": "@",
    "ip": "0123456789",
    "card": "0123456789",
    "phone": "+",
}
_VALID_DIGIT_COUNTS = {"card": range(16, 20), "phone": range(8, 16)}

_OBFUSCATED_SEPARATOR = re.compile(r" ?[(\[](at|dot)[)\]] ?", re.IGNORECASE)
_EMAIL = re.compile(r"[\w.%+-]+@[\w-]+(\.[\w-]+)+")
_PHONE = re.compile(
    r"(\+|0|\(0?[0-9]{2,4}\)|(1[ .-])?[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{3})[ ()./0-9-]*[0-9]"
)
_DATE = re.compile(r"[0-9]{2}([./-])[0-9]{2}\1[0-9]{4}")
_CARD = re.compile(r"[2-6][0-9]{3}([ .-]?[0-9]{3,6}){2,4}")


class Span(NamedTuple):
    """A PII span from code point offset ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_base_spans(text: str) -> list[Span]:
    """Return each kind's leftmost, non-overlapping regex matches that pass validation, ordered by kind and start."""
    return [
        Span(kind, *match.span())
        for kind in PII_TYPES
        if any(char in text for char in _PREFILTER_CHARS[kind])
        for match in _PATTERNS[kind].finditer(text)
        if match[1] and _is_valid_match(kind, match[0])
    ]


def is_plausible(kind: str, value: str) -> bool:
    """Check whether ``value`` fits any format of ``kind``, filtering out dates, prices and serial numbers."""
    digits = _extract_digits(value)
    if kind == "email":
        deobfuscated = _OBFUSCATED_SEPARATOR.sub(
            lambda match: "@" if match[1].lower() == "at" else ".", value
        )
        return _EMAIL.fullmatch(deobfuscated) is not None
    if kind == "card":
        return (
            13 <= len(digits) <= 19
            and _CARD.fullmatch(value) is not None
            and passes_luhn(digits)
        )
    if kind == "phone":
        return (
            9 <= len(digits) <= 15
            and _PHONE.fullmatch(value) is not None
            and not _DATE.match(value)
        )
    try:
        return len(value) > 6 and bool(ipaddress.ip_address(value))
    except ValueError:
        return False


def passes_luhn(digits: str) -> bool:
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def _is_valid_match(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    if kind == "email":
        return True
    digits = _extract_digits(value)
    return len(digits) in _VALID_DIGIT_COUNTS[kind] and (
        kind == "phone" or passes_luhn(digits)
    )


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)
