"""Extract rule-based PII spans and candidate spans for classification."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "secret", "birth_date", "address", "name")

_CONTEXT_CHARACTERS = 40

# Base patterns, written so that backtracking is at most linear on any input.
_EMAIL_LOCAL_CHARACTERS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_TITLE = r"(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra)\.? "
_CAPITALISED = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,30}"

# Permissive patterns keyed by a cheap prefilter the text must match. Group 1 is the candidate.
_CANDIDATE_PATTERNS = {
    r"@|[\[(]at[\])]": {
        "email": r"(?<![\w.%+-])([\w.%+-]{1,64}+ ?(?:@|[\[(]at[\])]) ?[\w-]{1,63}"
        r"(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63}){1,6})",
    },
    r"[0-9][.:][0-9a-fA-F:]": {
        "ip": r"(?<![\w.:])(\d{1,3}(?:\.\d{1,3}){3}|[0-9a-fA-F]{1,4}(?:::?[0-9a-fA-F]{1,4}){2,7})"
        r"(?!\w|[.:]\w)",
    },
    r"[0-9]{4}[ .-]?[0-9]{4}": {
        "card": r"\b(\d{12,19}|\d{4}(?:[ .-]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})\b",
    },
    r"[0-9]{3}[ .-]?[0-9]{3}": {
        "phone": r"(?<![\w.+-])((?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])"
        r"\d{3,4}[ .-]\d{3,4}|\d{10,11})(?!\w|[.-]\d)",
    },
    r"[0-9][./-][0-9]{1,2}[./-][0-9]{2}": {
        "national_id": r"\b(\d{3}-\d\d-\d{4})\b",
        "birth_date": r"\b(\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})\b",
    },
    r"\b[A-Z]{2}[0-9]{2}": {
        "iban": r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
    },
    r"[0-9][A-Za-z]|[A-Za-z][0-9]": {
        "secret": r"(?<![\w-])(?=[A-Za-z0-9_-]{20})([A-Za-z_-]*+[0-9][A-Za-z0-9_-]*+)(?!\w)",
    },
    rf"[0-9] {_CAPITALISED} [A-Z]": {
        "address": rf"\b(\d{{1,5}}(?: {_CAPITALISED}){{2,4}})\b"
    },
    rf"{_TITLE}|{_CAPITALISED} {_CAPITALISED}": {
        "name": rf"\b(?:{_TITLE}|(?={_CAPITALISED} {_CAPITALISED}\b))"
        rf"(?=({_CAPITALISED}(?: {_CAPITALISED})?)\b)",
    },
}


class Span(NamedTuple):
    """A PII span from `start` (inclusive) to `end` (exclusive), measured in code points."""

    kind: str
    start: int
    end: int
    is_base: bool = True
    probability: float = 1.0


class Candidate(NamedTuple):
    """A potential PII span, with lower-cased surrounding context from the same line."""

    kind: str
    start: int
    value: str
    before: str
    after: str


def find_base_spans(texts: pa.Array) -> Iterator[tuple[int, Span]]:
    """Yield `(row, span)` for each base kind's leftmost non-overlapping matches that are valid."""
    for row, text in _iter_matching_texts(texts, "[0-9@]"):
        yield from ((row, span) for span in _find_emails(text))
        for kind, pattern, is_valid in (
            ("ip", _IP, _has_valid_octets),
            ("card", _CARD, is_card_number),
            ("phone", _PHONE, lambda value: 9 <= len(extract_digits(value)) <= 15),
        ):
            matches = (match for match in pattern.finditer(text) if is_valid(match[0]))
            yield from ((row, Span(kind, *match.span())) for match in matches)


def find_candidates(texts: pa.Array) -> Iterator[tuple[int, Candidate]]:
    """Yield `(row, candidate)` pairs for the labelers to vote on. Candidates may overlap."""
    for prefilter, patterns in _CANDIDATE_PATTERNS.items():
        for row, text in _iter_matching_texts(texts, prefilter):
            for kind, pattern in patterns.items():
                for match in re.finditer(pattern, text):
                    yield row, _build_candidate(kind, text, *match.span(1))


def extract_digits(value: str) -> str:
    """Return the ASCII digits in `value`, in order."""
    return re.sub("[^0-9]", "", value)


def is_card_number(value: str) -> bool:
    """Return whether `value` has 12 to 19 digits that pass the Luhn check."""
    digits = extract_digits(value)[::-1]
    if not 12 <= len(digits) <= 19:
        return False
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (doubled_sum + sum(map(int, digits[::2]))) % 10 == 0


def _iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Prefilter texts in Arrow: most do not match, and it rejects them much faster than Python."""
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, pattern).fill_null(False)
    ).tolist():
        yield row, texts[row].as_py()


def _build_candidate(kind: str, text: str, start: int, end: int) -> Candidate:
    before = text[max(start - _CONTEXT_CHARACTERS, 0) : start].rpartition("\n")[2]
    after = text[end : end + _CONTEXT_CHARACTERS].partition("\n")[0]
    return Candidate(kind, start, text[start:end], before.lower(), after.lower())


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then extend left over the local part, stopping at the previous match."""
    min_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARACTERS)
        )
        has_local_part = start < domain.start()
        min_start = domain.end() if has_local_part else domain.start()
        if has_local_part:
            yield Span("email", start, domain.end())


def _has_valid_octets(address: str) -> bool:
    octets = [octet.lstrip("0") for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
