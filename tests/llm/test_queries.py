"""Tests for the predefined queries, run against the fixture tables."""

import hashlib
import zlib

import duckdb
import pandas as pd
import pytest

from ebbwatch.llm import queries
from ebbwatch.llm.substring_dedup import SubstringDedupSettings
from tests.llm.test_pii import reference_pii_spans
from tests.llm.test_substring_dedup import reference_substring_dedup
from tests.support import assert_same_rows, reference_auc, collect_sorted_rows


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


@pytest.fixture(scope="module")
def documents(small_tables) -> list[tuple[int, str]]:
    table = pd.read_parquet(f"{small_tables}/documents.parquet")
    return sorted(zip(table.doc_id, table.text))


@pytest.mark.parametrize(
    "name", ["near_copy_components", "exact_copies", "url_verdicts"]
)
def test_query_matches_reference_sql(spark, medium_tables, name):
    with duckdb.connect() as connection:
        for table in "documents", "pages":
            connection.read_parquet(f"{medium_tables}/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(
            getattr(queries, f"{name.upper()}_SQL")
        ).to_arrow_table()

    assert_same_rows(getattr(queries, name)(spark, medium_tables).toArrow(), expected)


def test_token_digests(spark, small_tables, documents, expected_ids):
    assert collect_sorted_rows(queries.token_round_trip(spark, small_tables)) == [
        (
            doc_id,
            len(ids := expected_ids(text)),
            sha256(" ".join(map(str, ids))),
            sha256(text),
        )
        for doc_id, text in documents
    ]


def test_contamination_flags_match_benchmark_ngram_overlap(spark, medium_tables):
    texts = (
        pd.read_parquet(f"{medium_tables}/documents.parquet").set_index("doc_id").text
    )
    items = pd.read_parquet(f"{medium_tables}/benchmark.parquet").text

    def extract_8grams(text: str) -> set[tuple]:
        words = text.lower().split()
        return set(zip(*(words[offset:] for offset in range(8))))

    benchmark_ngrams = set().union(*map(extract_8grams, items))
    expected = sorted(
        (doc_id, bool(extract_8grams(text) & benchmark_ngrams))
        for doc_id, text in texts.items()
    )
    flagged_df = queries.detect_benchmark_contamination(spark, medium_tables)
    assert collect_sorted_rows(flagged_df, "doc_id", "contaminated") == expected
    assert any(is_contaminated for _, is_contaminated in expected)


def test_substring_digests(spark, small_tables, documents):
    reference_rows = reference_substring_dedup(
        documents, SubstringDedupSettings(keep_first=False)
    )

    assert collect_sorted_rows(queries.deduplicate_substrings(spark, small_tables)) == [
        (
            doc_id,
            size,
            size - len(deduplicated_text),
            len(spans),
            sha256(deduplicated_text),
        )
        for doc_id, size, spans, deduplicated_text in reference_rows
    ]


def test_pii_digests(spark, small_tables, documents):
    actual = collect_sorted_rows(queries.detect_personal_data(spark, small_tables))

    for (doc_id, text), (*summary, spans) in zip(documents, actual, strict=True):
        base_spans = [":".join(map(str, span)) for span in reference_pii_spans(text)]
        counts = [
            sum(span.startswith(kind) for span in base_spans) for kind in queries.KINDS
        ]
        assert summary == [doc_id, *counts, sha256(",".join(base_spans))]
        assert set(base_spans) <= set(spans.split(","))


def test_predicts_quality_of_held_out_documents(spark, medium_tables):
    predictions = queries.predict_quality_scores(spark, medium_tables).toPandas()

    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out].merge(
        pd.read_parquet(f"{medium_tables}/labels.parquet")
    )
    assert reference_auc(held_out.score, held_out.quality) > 0.98
    assert (held_out.predicted == held_out.quality).mean() > 0.97


def test_predicts_language_of_held_out_documents(spark, medium_tables):
    predictions = queries.predict_document_languages(spark, medium_tables).toPandas()

    held_out = predictions[predictions.held_out].merge(
        pd.read_parquet(f"{medium_tables}/documents.parquet")
    )
    assert (held_out.lang_pred == held_out.lang).mean() > 0.97
