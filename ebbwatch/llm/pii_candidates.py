"""Candidate span generation and feature extraction for PII detection.

Each kind has a *standard* pattern with a validity check, and looser patterns for other formats. All
quantifiers are possessive and match only from the start of a run, so megabytes of letters or digits
are scanned in linear time without growing the stack.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbwatch.llm.spans import find_matches, locate_matches

EMAIL, IP, CARD, PHONE = KINDS = "email", "ip", "card", "phone"


class CandidateGenerator(NamedTuple):
    """A regex with a substring prefilter.

    Every match contains one of ``hints``, so texts that contain none are skipped.
    """

    kind: str
    is_standard: bool
    pattern: str
    hints: Sequence[str]


_DIGITS = "0123456789"
_EMAIL_LOCAL_PART = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_DOMAIN_LABEL = r"[A-Za-z0-9-]++"
_MARKED_AT = r"(?: ?[\[(](?:at|AT)[\])] ?| ?@ ?)"
_ANY_DOT = r"(?: ?[\[(](?:dot|DOT)[\])] ?| dot | DOT |\.)"
_SPELT_OUT_HOST = rf" (?:at|AT) {_DOMAIN_LABEL}(?: (?:dot|DOT) {_DOMAIN_LABEL})++"

GENERATORS = (
    CandidateGenerator(
        EMAIL, True, rf"{_EMAIL_LOCAL_PART}@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++", "@"
    ),
    CandidateGenerator(
        IP, True, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _DIGITS
    ),
    CandidateGenerator(CARD, True, r"[0-9](?:[ -]?[0-9]){15,}+", _DIGITS),
    CandidateGenerator(PHONE, True, r"\+[0-9][ ().0-9-]+[0-9]", "+"),
    CandidateGenerator(
        EMAIL,
        False,
        rf"{_EMAIL_LOCAL_PART}(?:{_MARKED_AT}{_DOMAIN_LABEL}(?:{_ANY_DOT}{_DOMAIN_LABEL})++|{_SPELT_OUT_HOST})",
        ("@", "at]", "at)", "AT]", "AT)", " dot ", " DOT "),
    ),
    CandidateGenerator(
        IP,
        False,
        r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){1,7}+",
        ":",
    ),
    CandidateGenerator(CARD, False, r"[0-9](?:[ .-]?[0-9]){12,}+", _DIGITS),
    CandidateGenerator(
        CARD, False, r"(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]{4}){3}(?![0-9])", _DIGITS
    ),
    CandidateGenerator(CARD, False, r"(?<![0-9])[0-9]{14,19}+(?![0-9])", _DIGITS),
    CandidateGenerator(PHONE, False, r"\(?[0-9](?:[ ()./-]{0,2}+[0-9]){6,}+", _DIGITS),
    CandidateGenerator(
        PHONE, False, r"(?:\+[0-9]{1,3} ?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}\b", "("
    ),
)

# Context keywords that indicate each PII kind, and keywords that indicate a non-PII number.
CONTEXT_KEYWORDS = {
    EMAIL: ("email", "e-mail", "mail", "contact", "write"),
    IP: ("ip", "address", "host", "client", "server"),
    CARD: ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    PHONE: (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
}
NEGATIVE_CONTEXT_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "serial",
    "version",
    "tracking",
    "sku",
    "total",
)

_DATE_PATTERN = (
    r"^\(?(?:[12]\d{3}[./-][01]\d[./-][0-3]\d|[0-3]\d[./-][0-3]\d[./-][12]\d{3})"
)


def generate_candidates(text: Column) -> Column:
    """Return all candidate spans in :func:`locate_matches` format, plus ``kind`` and ``is_base``.

    A *base* span is a match of a standard pattern that passes validation.
    """
    generator_matches = (
        F.when(
            reduce(or_, (text.contains(hint) for hint in hints)),
            find_matches(text, pattern)
            .withField("kind", F.lit(kind))
            .withField("is_standard", F.lit(is_standard)),
        )
        for kind, is_standard, pattern, hints in GENERATORS
    )

    def annotate_span(span: Column, matches: Column) -> Column:
        is_base = matches["is_standard"] & _is_valid(matches["kind"], span["value"])
        return span.withField("kind", matches["kind"]).withField("is_base", is_base)

    def to_spans(matches: Column) -> Column:
        return F.transform(
            locate_matches(matches), lambda span: annotate_span(span, matches)
        )

    matched = F.filter(
        F.array(*generator_matches), lambda matches: matches["gaps"].isNotNull()
    )
    return F.flatten(F.transform(matched, to_spans))


def features(span: Column) -> Column:
    """Return a candidate span's feature array: format features followed by context features."""
    kind, value, before, after = (
        span[name] for name in ("kind", "value", "before", "after")
    )
    group_lengths = F.transform(
        F.split(value, "[^0-9]+"), lambda group: F.length(group)
    )
    keyword_matches = [
        (kind == name) & _has_trailing_keyword(before, keywords)
        for name, keywords in CONTEXT_KEYWORDS.items()
    ]
    feature_cols = (
        kind_no(kind),
        F.length(value),
        F.length(_extract_digits(value)),
        F.when(kind == CARD, _has_digit_count(value, 14, 19)).otherwise(
            _has_digit_count(value, 7, 12)
        ),
        F.regexp_count(value, F.lit("[0-9A-Za-z]+")),
        F.array_max(group_lengths),
        F.element_at(group_lengths, -1),
        F.regexp_count(value, F.lit(r"\.")),
        value.rlike("^[2-6]"),
        value.rlike(r"^\(?0"),
        value.rlike(r"[\])]"),
        value.contains("::"),
        value.rlike(_DATE_PATTERN),
        _passes_luhn(value, 13),
        reduce(or_, keyword_matches),
        _has_trailing_keyword(before, NEGATIVE_CONTEXT_KEYWORDS),
        before.rlike(r"[\p{L}\p{N}_$€£]\z") | after.rlike(r"^[\p{L}\p{N}_]"),
    )
    return F.array(*(feature.cast("double") for feature in feature_cols))


def kind_no(kind: Column) -> Column:
    return F.array_position(F.lit(list(KINDS)), kind)


def luhn_sum(value: Column) -> Column:
    """Compute the Luhn sum: double every second digit from the right, then sum all resulting digits."""

    def luhn_term(digit: Column, i: Column) -> Column:
        term = F.when(i % 2 == 1, F.translate(digit, _DIGITS, "0246813579")).otherwise(
            digit
        )
        return term.try_cast("int")

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)


def _is_valid(kind: Column, value: Column) -> Column:
    def is_valid_octet(octet: Column) -> Column:
        return F.coalesce(octet.try_cast("int") <= 255, F.lit(False))

    return (
        F.when(kind == IP, F.forall(F.split(value, r"\."), is_valid_octet))
        .when(kind == CARD, _passes_luhn(value, 16))
        .when(kind == PHONE, _has_digit_count(value, 8, 15))
        .otherwise(True)
    )


def _passes_luhn(value: Column, min_digits: int) -> Column:
    return F.when(
        _has_digit_count(value, min_digits, 19), luhn_sum(value) % 10 == 0
    ).otherwise(False)


def _has_digit_count(value: Column, min_digits: int, max_digits: int) -> Column:
    return _extract_digits(value).rlike(f"^.{{{min_digits},{max_digits}}}$")


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _has_trailing_keyword(text: Column, keywords: Sequence[str]) -> Column:
    """Return whether any of ``keywords`` appears in the last three words of the text."""
    return text.rlike(rf"(?iU)\b(?:{'|'.join(keywords)})\b(?:\W++\w++){{0,2}}\W*\z")
