"""All addresses and numbers in these tests are synthetic."""

import random
import re

import pytest

from ebbwatch.llm.pii import PiiDetector, find_pii, fit_detector
from ebbwatch.llm.pii_examples import generate_synthetic_examples
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_documents_df, in_order
from tests.support import get_physical_plan, collect_sorted_rows


def passes_luhn(digits: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0


def reference_pii_spans(text: str) -> list[tuple]:
    """Return the spans that match the standard PII regexes and pass validation."""
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, _: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 8 <= len(digits) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


def redact_texts(spark, detector, texts):
    pii_df = find_pii(make_documents_df(spark, enumerate(texts)), detector)
    return [
        redacted for _, redacted in collect_sorted_rows(pii_df, "doc_id", "redacted")
    ]


def test_base_spans_match_reference_patterns(spark, detector):
    rng = random.Random(0)
    fragments = [
        *"a_@.. -+(0😀\n",
        "b.c",
        "x@y.z",
        "255",
        "256",
        "0007",
        "1.2.3",
        "+44 20",
        "4242 " * 4,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1500)]

    actual = collect_sorted_rows(
        find_pii(make_documents_df(spark, enumerate(texts)), detector),
        "doc_id",
        "spans",
    )

    expected = [sorted(reference_pii_spans(text)) for text in texts]
    assert [
        sorted(span[:3] for span in spans if span.is_base) for _, spans in actual
    ] == expected
    assert {kind for spans in expected for kind, *_ in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_classifies_nonstandard_pii_by_format_and_context(spark, detector):
    expected_redactions = {
        "ask jo.doe [at] example [dot] org now": "ask <EMAIL> now",
        "it is (212) 555-0142, thanks": "it is <PHONE>, thanks",
        "please call 2125550142 today": "please call <PHONE> today",
        "paid with 3782 822463 10005.": "paid with <CARD>.",
        "to +1 (212) 555-0142 4242424242424242 now": "to <PHONE> <CARD> now",
        "seen from 2001:db8:85a3:0:1319:8a2e:370:7348 twice": "seen from <IP> twice",
    }
    non_pii_texts = [
        "your order 2125550142 left",
        "born on 1987-03-14 at 10:30",
        "pi is 3.14159265 or so",
        "Licensed under version 2.0.",
        'token = "24be64439e3e49cf46b2d7c90f36021234567ff"',
    ]

    assert redact_texts(spark, detector, [*expected_redactions, *non_pii_texts]) == [
        *expected_redactions.values(),
        *non_pii_texts,
    ]


def test_precision_and_recall_on_unseen_examples(spark, detector):
    examples = generate_synthetic_examples(spark, 1500, seed=1).collect()
    docs_df = make_documents_df(spark, enumerate(example.text for example in examples))

    predictions = collect_sorted_rows(find_pii(docs_df, detector), "doc_id", "spans")

    true_spans = {
        (doc_id, *span)
        for doc_id, example in enumerate(examples)
        for span in example.spans
    }
    predicted_spans = {
        (doc_id, *span[:3]) for doc_id, spans in predictions for span in spans
    }
    non_base_spans = {
        (doc_id, *span[:3])
        for doc_id, spans in predictions
        for span in spans
        if not span.is_base
    }
    assert (
        len(non_base_spans & true_spans) / len(non_base_spans) > 0.95
        and len(predicted_spans & true_spans) / len(true_spans) > 0.95
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_characters(
    spark, detector
):
    text = "\ufeff😀 a@10.0.0.1 \ufeffand +1 (212) 555-0142😀"

    assert redact_texts(spark, detector, [text]) == [
        "\ufeff😀 <EMAIL> \ufeffand <PHONE>😀"
    ]


def test_handles_edge_case_rows_and_long_repetitive_texts(spark, detector):
    repetitive_texts = [
        "a" * 300_000 + "@",
        "1" * 300_000,
        "1 " * 100_000,
        "+1" + "(" * 200_000,
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(repetitive_texts)]
    dense_pii_rows = [(10, "me@a" + ".b" * 50_000), (11, "10.0.0.1, " * 5000)]

    pii_df = find_pii(make_documents_df(spark, rows + dense_pii_rows), detector)

    unchanged_rows = [(doc_id, text or "") for doc_id, text in rows]
    redacted_rows = [(10, "<EMAIL>"), (11, "<IP>, " * 5000)]
    assert collect_sorted_rows(pii_df, "doc_id", "redacted") == in_order(
        unchanged_rows + redacted_rows
    )


def test_detection_plan_has_no_python_udf_or_shuffle(spark, detector, small_tables):
    pii_df = find_pii(spark.read.parquet(f"{small_tables}/documents.parquet"), detector)

    assert not re.search("Python|Arrow|Pandas|UDF|Exchange", get_physical_plan(pii_df))


def test_empty_tables(spark):
    untrained_detector = fit_detector(generate_synthetic_examples(spark, 0))

    assert untrained_detector == PiiDetector((), {})
    assert redact_texts(spark, untrained_detector, ["a@b.c (212) 555-0142"]) == [
        "<EMAIL> (212) 555-0142"
    ]
    assert redact_texts(spark, untrained_detector, []) == []
