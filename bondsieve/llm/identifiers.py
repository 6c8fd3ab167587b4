"""Detect PII (email addresses, IP addresses, card numbers and phone numbers) in linear time."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A text span and its replacement. Offsets are in code points and end-exclusive."""

    kind: str
    start: int
    end: int
    replacement: str


def find_identifiers(text: str) -> list[Span]:
    """Return the valid leftmost non-overlapping matches of each kind, ordered by kind and start."""
    spans = [Span("email", start, end, "[EMAIL]") for start, end in _find_emails(text)]
    if any(digit in text for digit in string.digits):
        detectors = (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        )
        spans += [
            Span(kind, *match.span(), f"[{kind.upper()}]")
            for kind, pattern, is_valid in detectors
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def normalise_identifier(text: str, span: Span) -> str:
    """Return a canonical `kind:value` key: digits only for cards and phones, else lowercased."""
    raw = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(raw) if span.kind in ('card', 'phone') else raw.lower()}"


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email offsets by matching each domain and scanning backwards for the local part.

    A regex for the full address would repeatedly rescan long words.
    """
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start()


def _extract_digits(written: str) -> str:
    return "".join(filter(str.isdigit, written))


def _is_ip(written: str) -> bool:
    octets = (octet.lstrip("0") for octet in written.split("."))
    return all(len(octet) <= 3 and int(octet or "0") <= 255 for octet in octets)


def _is_card(written: str) -> bool:
    digits = _extract_digits(written)
    if not 16 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_phone(written: str) -> bool:
    return 8 <= len(_extract_digits(written)) <= 15
