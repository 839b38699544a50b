"""Detect direct identifiers (PII) in text: email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterator
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

_PREFILTER = re.compile(r"[0-9@]")
_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A text span in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Find identifiers in linear time, sorted by start offset and then in ``IDENTIFIER_KINDS`` order.

    Matches of one kind are leftmost and non-overlapping; different kinds may overlap. An IP address has four octets
    up to 255, a card number has 12 to 19 digits that pass the Luhn check, and a phone number has a plus sign and 9 to
    15 digits. A match that fails validation is dropped without trying a shorter one.
    """
    if not _PREFILTER.search(text):
        return []
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span.start)


def canonical_entity_name(text: str, span: Span) -> str:
    """Return an identifier's canonical name, ignoring letter case and card or phone number separators."""
    written = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(written) if span.kind in ('card', 'phone') else written.lower()}"


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, matching backwards from each ``@`` to avoid retrying at every letter of a long word."""
    reversed_text, last_end = text[::-1], 0
    for domain in _DOMAIN.finditer(text):
        if local_part := _LOCAL_PART.match(
            reversed_text, len(text) - domain.start(), len(text) - last_end
        ):
            last_end = domain.end()
            yield Span("email", len(text) - local_part.end(), last_end)


def _extract_digits(written: str) -> str:
    return _NOT_DIGITS.sub("", written)


def _is_ip(written: str) -> bool:
    octets = (octet.lstrip("0") for octet in written.split("."))
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_card(written: str) -> bool:
    digits = _extract_digits(written)
    if not 12 <= len(digits) <= 19:
        return False
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def _is_phone(written: str) -> bool:
    return 9 <= len(_extract_digits(written)) <= 15
