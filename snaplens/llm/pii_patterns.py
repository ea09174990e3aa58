"""Regex-based detection and validation of PII in standard formats."""

import regex

from snaplens.llm.tagger import Span

PII_KINDS = ("email", "ip", "card", "phone")

# One regex per PII kind. (*SKIP) does not change the matches; it avoids retrying from inside a long run that failed.
_PII_PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)\.[0-9]++\.[0-9]++\.[0-9]+"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_DIGIT_COUNTS = {"card": range(16, 20), "phone": range(8, 16)}

# Every PII pattern requires at least one of these characters.
PII_PREFILTER_PATTERN = "[0-9@]"


def find_pattern_spans(text: str, checksums: bool = True) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation, sorted by kind and then start.

    IP octets must be at most 255, cards need 16 to 19 digits and a valid Luhn checksum, and phones need 8 to 15 digits.
    """
    return [
        Span(kind_index, *match.span())
        for kind_index, kind in enumerate(PII_KINDS)
        if kind != "email" or "@" in text
        for match in _PII_PATTERNS[kind].finditer(text)
        if _is_valid(kind, match[0], checksums)
    ]


def _is_valid(kind: str, matched_text: str, checksums: bool) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in matched_text.split(".")
        )
    digits = [int(character) for character in matched_text if character.isdigit()]
    return len(digits) in _DIGIT_COUNTS[kind] and (
        kind != "card" or not checksums or _passes_luhn(digits)
    )


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0
