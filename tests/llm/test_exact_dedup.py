import hashlib
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from ebbwatch.llm.exact_dedup import DigestIndex, drop_exact_duplicates, text_digest
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_documents_df
from tests.support import get_physical_plan, collect_sorted_rows, count_plan_nodes

RESULT_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, str(tmp_path / "an index's folder"), buckets=3)


def test_digest_normalises_only_ascii_whitespace_runs(spark):
    texts = list(
        map("".join, product(["", "A", " ", "\t", "\r\n", "\x0b", "\u00a0"], repeat=3))
    )

    digests_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", text_digest(F.col("text"))
    )

    assert [digest for _, digest in collect_sorted_rows(digests_df)] == [
        hashlib.sha256(re.sub("[ \t-\r]+", " ", text).encode()).digest()
        for text in texts
    ]


def test_keeps_smallest_id_among_duplicates(spark, index):
    docs_df = make_documents_df(
        spark, [(3, "a b"), (2, "a \n b"), (1, "a b "), (4, "A b"), (None, "a\tb")]
    )

    assert collect_sorted_rows(index.add(docs_df), *RESULT_COLUMNS) == [
        (None, 2, 3, False),
        (1, 1, 1, True),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
    ]


def test_incremental_deduplication_uses_persisted_index_and_is_idempotent(
    spark, tmp_path
):
    DigestIndex(spark, str(tmp_path), buckets=3).add(
        make_documents_df(spark, [(5, "old")])
    )
    reopened_index = DigestIndex(spark, f"file://{tmp_path}")
    batch_df = make_documents_df(spark, [(1, "old"), (7, "new"), (8, "new")])

    for _ in range(2):
        actual = collect_sorted_rows(reopened_index.add(batch_df), *RESULT_COLUMNS)
        assert actual == [(1, 5, 1, False), (7, 7, 2, True), (8, 7, 2, False)]
    assert (reopened_index.buckets, reopened_index.entries().count()) == (3, 2)


def test_anti_join_uses_sort_merge_without_shuffling_index(spark, index):
    docs_df = make_documents_df(spark, [(1, "a"), (2, "b")])
    index.add(docs_df)

    unseen_df = index.unseen(docs_df.select(text_digest(F.col("text")).alias("digest")))

    assert "SortMergeJoin LeftAnti" in get_physical_plan(
        unseen_df
    ) and "Bucketed: true" in get_physical_plan(unseen_df)
    assert count_plan_nodes("Exchange", unseen_df) == 1
    assert unseen_df.isEmpty()


def test_deduplicates_edge_case_rows_by_text(spark, index):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, (7, "tie  d"), (7, "tie\nd")]
    )

    deduplicated_df = drop_exact_duplicates(docs_df, index)

    assert deduplicated_df.columns == docs_df.columns
    ids = [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")]
    assert ids == [None, -9009, 7, 9001, 9003, 9005, 9006, 9006, 9008]


def test_empty_input_returns_no_rows(spark, index):
    assert (
        collect_sorted_rows(drop_exact_duplicates(make_documents_df(spark, []), index))
        == []
    )
