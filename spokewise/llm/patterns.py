"""Regex detection of structured PII: email addresses, IPv4 addresses, card numbers and international phone numbers."""

import re
from collections.abc import Iterator

PATTERN_KINDS = ("email", "ip", "card", "phone")

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
# Anchoring at the start of a run of local-part characters finds the same matches, but in linear time on long runs.
_EMAIL_AT_RUN_START = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return the kind, start and exclusive end of each match, ordered by kind and then by start.

    Matches of the same kind are leftmost and non-overlapping. A match that fails validation (octets up to 255, Luhn
    checksum, digit count) is dropped, and its substrings are not retried.
    """
    matches = [("email", match) for match in _find_emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        matches += [
            ("ip", match)
            for match in _IP.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ]
        matches += [
            ("card", match)
            for match in _CARD.finditer(text)
            if _is_card_number(_DIGIT.findall(match[0]))
        ]
        matches += [
            ("phone", match)
            for match in _PHONE.finditer(text)
            if 9 <= len(_DIGIT.findall(match[0])) <= 15
        ]
    return [(kind, *match.span()) for kind, match in matches]


def _find_emails(text: str) -> Iterator[re.Match]:
    position = 0
    while match := _EMAIL.match(text, position) or _EMAIL_AT_RUN_START.search(
        text, position
    ):
        yield match
        position = match.end()


def _is_octet(digits: str) -> bool:
    significant = digits.lstrip("0") or "0"
    return len(significant) <= 3 and int(significant) <= 255


def _is_card_number(digits: list[str]) -> bool:
    luhn_terms = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return (
        13 <= len(digits) <= 19
        and sum(term // 10 + term % 10 for term in luhn_terms) % 10 == 0
    )
