"""Regex patterns and validators for the four kinds of PII that can be identified unambiguously.

Matches are leftmost and non-overlapping within a kind. A match that fails validation is dropped, not retried shorter.
"""

from __future__ import annotations

import re

Span = tuple[str, int, int]

# The email pattern also matches a local part with no domain, and the IP pattern only starts where a digit run starts.
# This finds the same spans as the naive patterns, but in linear time on long runs of letters or digits.
EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)?"
)
IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DIGIT_PATTERN = re.compile("[0-9]")


def extract_digits(text: str) -> list[str]:
    """Return the ASCII digits in ``text``."""
    return _DIGIT_PATTERN.findall(text)


def is_card_number(text: str) -> bool:
    """Return whether ``text`` has 13 to 19 digits that pass the Luhn check."""
    digits = extract_digits(text)
    weighted_digits = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return (
        13 <= len(digits) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0
    )


def _is_ip_address(text: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in text.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


_PATTERN_VALIDATORS = {
    "email": (EMAIL_PATTERN, lambda text: "@" in text),
    "ip": (IP_PATTERN, _is_ip_address),
    "card": (CARD_PATTERN, is_card_number),
    "phone": (PHONE_PATTERN, lambda text: 9 <= len(extract_digits(text)) <= 15),
}
PATTERN_KINDS = tuple(_PATTERN_VALIDATORS)


def find_pattern_spans(text: str) -> list[Span]:
    """Return ``(kind, start, end)`` for every validated match, ordered by kind and then by start."""
    has_at = "@" in text
    has_digit = _DIGIT_PATTERN.search(text)
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _PATTERN_VALIDATORS.items()
        if (has_at if kind == "email" else has_digit)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
