"""Regex-based detection of direct identifiers (PII): email addresses, IP addresses, card and phone numbers."""

import re
from collections.abc import Callable
from dataclasses import dataclass

import regex


@dataclass(frozen=True)
class Span:
    kind: str
    start: int
    end: int


def _extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def _is_valid_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_valid_card_number(value: str) -> bool:
    """Return whether the value has 13 to 19 digits and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(_extract_digits(value))]
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


@dataclass(frozen=True)
class _IdentifierRule:
    needs_one_of: str
    pattern: "regex.Pattern"
    is_valid: Callable[[str], bool]
    spelling: Callable[[str], str]


# If a match fails after (*SKIP), no match can start within the preceding run. Skipping that run keeps the scan linear.
_IDENTIFIER_RULES = {
    "email": _IdentifierRule(
        "@",
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
        str.lower,
    ),
    "ip": _IdentifierRule(
        "0123456789",
        regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]+){3}"),
        _is_valid_ip_address,
        str,
    ),
    "card": _IdentifierRule(
        "0123456789",
        regex.compile(r"[0-9](?:[\x20-]?[0-9])+"),
        _is_valid_card_number,
        _extract_digits,
    ),
    "phone": _IdentifierRule(
        "+",
        regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
        _extract_digits,
    ),
}
IDENTIFIER_KINDS = tuple(_IDENTIFIER_RULES)


def find_identifiers(text: str) -> list[Span]:
    """Return each kind's leftmost, non-overlapping matches that pass validation, ordered by kind and then start."""
    return [
        Span(kind, *match.span())
        for kind, rule in _IDENTIFIER_RULES.items()
        if any(character in text for character in rule.needs_one_of)
        for match in rule.pattern.finditer(text)
        if rule.is_valid(match[0])
    ]


def canonical_entity_name(text: str, span: Span) -> str:
    """Return a normalised ``kind:value`` name, so that formatting variants of an identifier compare equal."""
    return f"{span.kind}:{_IDENTIFIER_RULES[span.kind].spelling(text[span.start : span.end])}"
