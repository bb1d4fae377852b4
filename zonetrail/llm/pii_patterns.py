"""Detects PII in standard formats in linear time, using regex patterns and checksums."""

import re
import string
from collections.abc import Iterator

from zonetrail.llm.tagger import Span

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_AT_SIGN = re.compile(r"\w(@|\W{1,2}at\W{1,2})\w")
_DIGIT = re.compile(r"[0-9]")
_NUMBER = re.compile(r"[0-9]+")
# Only start a match at the first digit of a number, to avoid rescanning long digit runs.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LUHN_DOUBLING_TABLE = str.maketrans("0123456789", "0246813579")


def find_pattern_spans(text: str) -> list[Span]:
    """Return the pattern matches that pass validation, sorted by start, then ``PII_KINDS`` order.

    Matches are leftmost and non-overlapping within a kind. An invalid match is not retried with a
    shorter span.
    """
    spans = list(_find_emails(text))
    if first_digit := _DIGIT.search(text):
        for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
            matches = pattern.finditer(text, max(first_digit.start() - 1, 0))
            spans += (
                Span(kind, *match.span())
                for match in matches
                if is_valid(kind, match[0])
            )
    return sorted(spans, key=lambda span: span.start)


def is_valid(kind: str, value: str) -> bool:
    """Check whether ``value`` is plausible for its PII kind, regardless of formatting."""
    numbers = _NUMBER.findall(value)
    digits = "".join(numbers)
    match kind:
        case "ip":
            return len(numbers) == 4 and all(
                int(n.lstrip("0")[:4] or 0) <= 255 for n in numbers
            )
        case "card":
            luhn = digits[::-2] + digits[-2::-2].translate(_LUHN_DOUBLING_TABLE)
            return 12 <= len(digits) <= 19 and sum(map(int, luhn)) % 10 == 0
        case "phone":
            return 9 <= len(digits) <= 15
        case "email":
            return bool(_AT_SIGN.search(value))
    return True


def _find_emails(text: str) -> Iterator[Span]:
    """Extend each domain match back over its local part, without overlapping the previous email."""
    min_start = 0
    for domain in _DOMAIN.finditer(text) if "@" in text else ():
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()
