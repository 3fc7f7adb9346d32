"""Rule-based PII detection using regex patterns and validators. All searches run in linear time."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A PII span from code point `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's valid leftmost non-overlapping matches, sorted by start, then in `PATTERN_KINDS` order."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        spans += (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )
    return sorted(spans, key=lambda span: span.start)


def luhn_sum(digits: str) -> int:
    """Compute the Luhn checksum, which is a multiple of 10 for a valid card number."""
    return sum(
        sum(divmod(int(digit) << position % 2, 10))
        for position, digit in enumerate(reversed(digits))
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning outward from each @. Trying every word as a local part would take quadratic time."""
    search_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            search_start = domain.end()
        else:
            search_start = domain.start() + 1


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or "0") <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _NON_DIGIT_PATTERN.sub("", match)
    return 12 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_NON_DIGIT_PATTERN.sub("", match)) <= 15
