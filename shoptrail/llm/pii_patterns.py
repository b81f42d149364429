"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A PII span from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


# _EMAIL and _IP also consume runs that turn out not to be addresses. Retrying from each character
# of such a run would still find no match and would take quadratic time on a long word or number.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Each digit's contribution to the Luhn checksum when it is in a doubled position.
LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def luhn_remainder(number: str) -> int:
    """Return the Luhn checksum of ``number`` modulo 10; zero means the check digit is valid."""
    digits = _digits(number)
    return (
        sum(digits[-1::-2]) + sum(LUHN_DOUBLED[digit] for digit in digits[-2::-2])
    ) % 10


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


_RULES = {
    "email": (_EMAIL, lambda match: "@" in match),
    "ip": (_IP, _is_ip),
    "card": (
        _CARD,
        lambda match: 13 <= len(_digits(match)) <= 19 and not luhn_remainder(match),
    ),
    "phone": (_PHONE, lambda match: 9 <= len(_digits(match)) <= 15),
}
PATTERN_KINDS = tuple(_RULES)


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Find each PII kind's leftmost non-overlapping matches and yield those that are valid."""
    for kind, (pattern, is_valid) in _RULES.items():
        if kind != "email" or "@" in text:
            matches = pattern.finditer(text)
            yield from (
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            )
