"""Pattern-based detection of structured personal identifiers (PII)."""

import re
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

# The email pattern also consumes local parts with no domain, and the IP pattern starts only at the
# first digit of a run. Otherwise, both take quadratic time on long runs of letters or digits.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


class Span(NamedTuple):
    """A text span in code point offsets, with an exclusive ``end``."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, card numbers and phone numbers, in that order.

    Each kind is matched left to right without overlaps, but spans of different kinds may overlap.
    A match that fails validation is discarded entirely; its substrings are not retried.
    """
    spans = []
    if "@" in text:
        spans += [
            Span("email", *match.span()) for match in _EMAIL.finditer(text) if match[1]
        ]
    if _DIGIT.search(text):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ipv4_address),
            ("card", _CARD, _is_card_number),
            ("phone", _PHONE, _is_phone_number),
        ):
            spans += [
                Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
            ]
    return spans


def normalise_identifier(text: str, span: Span) -> str:
    """Return an identifier's canonical form, so that formatting variants compare equal."""
    value = text[span.start : span.end]
    is_number = span.kind in ("card", "phone")
    return (
        f"{span.kind}:{''.join(_DIGIT.findall(value)) if is_number else value.lower()}"
    )


def _is_ipv4_address(match: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT.findall(match))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(match: str) -> bool:
    return 9 <= len(_DIGIT.findall(match)) <= 15
