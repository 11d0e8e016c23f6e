import re

import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    replace_words,
    make_random_text,
)
from tests.support import collect_sorted_rows, count_plan_nodes

EDGE_CASE_IDS = [None, -9009, 9001, 9002, 9003, 9005, 9005, 9006, 9006, 9008]


def test_pipeline_drops_only_duplicate_contaminated_and_low_quality_documents(
    spark, medium_tables
):
    docs, labels, benchmark = (
        pd.read_parquet(f"{medium_tables}/{name}.parquet")
        for name in ("documents", "labels", "benchmark")
    )

    encoded = corpus_pipeline.run(spark, medium_tables).toPandas()

    docs = docs.merge(labels, how="left").assign(stays=docs.doc_id.isin(encoded.doc_id))
    is_contaminated = docs.text.map(
        lambda text: any(item in text for item in benchmark.text)
    )
    word_sets = docs.text.map(lambda text: frozenset(re.findall(r"\w+", text.lower())))
    similar_doc_counts = word_sets.map(
        lambda words: sum(
            2 * len(words & other_words) > len(words) for other_words in word_sets
        )
        - 1
    )
    assert is_contaminated.any() and not docs.stays[is_contaminated].any()
    assert docs.text[docs.stays].is_unique and encoded.doc_id.is_unique
    assert docs.stays[docs.quality == 0].mean() < 0.05
    assert (
        docs.stays[
            (docs.quality == 1) & (similar_doc_counts == 0) & ~is_contaminated
        ].mean()
        > 0.99
    )
    assert (encoded.n_tokens == encoded.ids.map(len)).all()


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("quality_classifier", []),
        ("exact_dedup", [9002, 9005, 9102]),
        ("jaccard_join", [9005, 9102, 9103]),
        ("decontamination", [9104]),
        ("bpe_encoding", []),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_tables(
    spark, small_tables, name, dropped
):
    stage = dict(corpus_pipeline.STAGES)[name]
    text = make_random_text(1, 200)
    item = pd.read_parquet(f"{small_tables}/benchmark.parquet").text[0]
    injected_docs = {
        9101: text,
        9102: text.replace(" ", "\n"),
        9103: replace_words(text, [50]),
        9104: item,
    }
    docs_df = make_documents_df(spark, [*EDGE_CASE_DOCUMENTS, *injected_docs.items()])

    result_df = stage(spark, docs_df, small_tables)

    expected = [*EDGE_CASE_IDS, *injected_docs]
    for doc_id in dropped:
        expected.remove(doc_id)
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")
    ] == expected
    assert result_df.columns == docs_df.columns or name == "bpe_encoding"
    assert stage(spark, docs_df.limit(0), small_tables).isEmpty()


def test_tokenisation_uses_one_python_worker_per_task(spark, small_tables):
    encoded_df = corpus_pipeline.tokenise(
        spark, make_documents_df(spark, EDGE_CASE_DOCUMENTS), small_tables
    )
    assert (
        count_plan_nodes("MapInArrow", encoded_df)
        + count_plan_nodes("ArrowEvalPython", encoded_df)
        == 1
    )
