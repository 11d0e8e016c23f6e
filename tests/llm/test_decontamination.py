import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ebbwatch.llm.decontamination import (
    EDIT_COST,
    MATCH_SCORE,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    smith_waterman,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    replace_words,
    in_order,
    make_random_text,
    make_df,
)
from tests.support import collect_sorted_rows

WORDS = st.lists(st.integers(0, 3), max_size=14)


def make_benchmark_df(spark, rows):
    return make_df(spark, "item_id long, text string", rows)


def reference_alignment_score(item: list, passage: list) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            diagonal_score = scores[i, j] + (
                MATCH_SCORE if item_word == passage_word else -EDIT_COST
            )
            scores[i + 1, j + 1] = max(
                0, diagonal_score, max(scores[i, j + 1], scores[i + 1, j]) - EDIT_COST
            )
    return scores.max()


@given(WORDS, WORDS)
def test_smith_waterman_matches_reference(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))

    assert score == reference_alignment_score(item, passage)
    assert score == reference_alignment_score(item, passage[start:end])


def test_detects_verbatim_reformatted_edited_and_partial_copies(spark):
    item = make_random_text(1, 40)
    prefix = make_random_text(2, 300)
    suffix = make_random_text(3, 300)
    words = item.split()
    passages = {
        1: item,
        2: "“" + ",\u00a0".join(words).upper() + "”",
        3: replace_words(item, range(3, 40, 4)),
        4: replace_words(replace_words(item, [5, 25], ""), [12, 30], "two more words"),
        5: " ".join(words[20:] + words[:20]),
        6: " ".join(words[10:24]),
        7: " ".join(words[10:17]),
        8: " ".join(reversed(words)),
    }
    docs_df = make_documents_df(
        spark,
        [(doc_id, f"{prefix} {text} {suffix}") for doc_id, text in passages.items()],
    )

    leaks_df = find_leaks(
        docs_df, make_benchmark_df(spark, [(70, item), (71, make_random_text(4, 30))])
    )

    leaks_by_doc = {row.doc_id: row for row in leaks_df.collect()}
    assert sorted(leaks_by_doc) == [1, 2, 3, 4, 5, 6] and {
        row.item_id for row in leaks_by_doc.values()
    } == {70}
    assert leaks_by_doc[1].similarity == leaks_by_doc[2].similarity == 1
    assert 1 > leaks_by_doc[4].similarity > leaks_by_doc[3].similarity
    assert (leaks_by_doc[1].start, leaks_by_doc[1].end) == (
        len(prefix) + 1,
        len(prefix) + 1 + len(item),
    )


@pytest.mark.parametrize("copies", [1, 20])
def test_detects_item_with_every_fourth_word_edited_regardless_of_copy_count(
    spark, copies
):
    # Each synthetic item is deliberately corrupted, and each copy gets a different prefix.
    cases = [
        (num_words, first_edit)
        for num_words in range(15, 33)
        for first_edit in range(4)
    ]
    items = [
        (item_id, make_random_text(item_id, num_words))
        for item_id, (num_words, _) in enumerate(cases)
    ]
    docs = [
        (
            item_id * copies + copy_index,
            f"{make_random_text(1000 + copy_index, 30)} {replace_words(text, range(first_edit, num_words, 4))}",
        )
        for (item_id, text), (num_words, first_edit) in zip(items, cases)
        for copy_index in range(copies)
    ]

    leaks_df = find_leaks(
        make_documents_df(spark, docs), make_benchmark_df(spark, items)
    )

    actual = collect_sorted_rows(leaks_df, "doc_id", "item_id")
    assert len(actual) == len(docs)
    assert actual == [(doc_id, doc_id // copies) for doc_id, _ in docs]


def test_detects_widely_leaked_item_but_ignores_shared_template(spark):
    template = make_random_text(5, 16)
    items = [(i, f"{template} {make_random_text(100 + i, 20)}") for i in range(12)]
    contaminated_rows = [
        (i, f"{make_random_text(i, 30)} {replace_words(items[0][1], [20, 30])}")
        for i in range(200, 300)
    ]
    clean_rows = [(i, f"{template} {make_random_text(i, 30)}") for i in range(300, 400)]

    decontaminated_df = drop_contaminated(
        make_documents_df(spark, contaminated_rows + clean_rows),
        make_benchmark_df(spark, items),
    )

    assert collect_sorted_rows(decontaminated_df, "doc_id", "text") == clean_rows


@pytest.mark.parametrize("family", [8, 9, 50])
def test_shared_passage_matches_all_its_items_regardless_of_item_count(spark, family):
    # Synthetic questions that share a passage. The second document deliberately corrupts one.
    passage = make_random_text(6, 100)
    items = [(i, f"{passage} {make_random_text(100 + i, 10)}") for i in range(family)]
    texts = [
        passage,
        replace_words(items[5][1], range(100, 110, 2)),
        " ".join(passage.split()[:7]),
    ]

    flagged_df = flag_contaminated(
        make_documents_df(spark, enumerate(texts)), make_benchmark_df(spark, items)
    )

    assert collect_sorted_rows(flagged_df) == [
        (0, True, family, 0, 200 / 220),
        (1, True, family, 5, 205 / 220),
        (2, False, 0, None, 0.0),
    ]


def test_template_helps_match_edited_item_but_does_not_match_alone(spark):
    # Synthetic items that share a prompt template. The third document corrupts item-specific words.
    template = make_random_text(5, 16)
    passage = make_random_text(6, 100)
    items = [
        (i, f"{template} {passage} {make_random_text(100 + i, 10)}") for i in range(9)
    ]
    items += [(i, f"{template} {make_random_text(100 + i, 20)}") for i in range(9, 20)]
    texts = [
        f"{template} {make_random_text(7, 30)}",
        passage,
        replace_words(items[12][1], range(16, 36, 3)),
    ]

    leaks_df = find_leaks(
        make_documents_df(spark, enumerate(texts)), make_benchmark_df(spark, items)
    )

    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == [
        *((1, item_id) for item_id in range(9)),
        (2, 12),
    ]


def test_detects_short_excerpt_at_any_offset_in_long_item(spark):
    items = [(start, make_random_text(start, 300)) for start in range(0, 288, 7)]
    excerpts = [
        (start, " ".join(text.split()[start : start + 13])) for start, text in items
    ]

    leaks_df = find_leaks(
        make_documents_df(spark, excerpts), make_benchmark_df(spark, items)
    )

    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == [
        (start, start) for start, _ in items
    ]


def test_locates_every_item_in_document_containing_full_benchmark(spark):
    items = [(i, make_random_text(i, 20)) for i in range(2000)]
    benchmark_text = "\n".join(text for _, text in items)

    leaks_df = find_leaks(
        make_documents_df(spark, [(1, benchmark_text)]), make_benchmark_df(spark, items)
    )

    spans = collect_sorted_rows(leaks_df, "item_id", "start", "end")
    assert [
        (item_id, benchmark_text[start:end]) for item_id, start, end in spans
    ] == items


def test_handles_edge_case_documents_and_benchmark_items(spark):
    texts = [text for _, text in EDGE_CASE_DOCUMENTS]
    long_text_suffix = " ".join(texts[8].split()[-20:])
    items = [
        (1, None),
        (2, ""),
        (3, "漢字"),
        (None, texts[3]),
        (5, texts[4]),
        (5, texts[4]),
    ]
    items += [
        (7, texts[6]),
        (6, texts[6]),
        (8, long_text_suffix),
        (9, "just three words"),
    ]
    rows = [*EDGE_CASE_DOCUMENTS, (1, "It has JUST three words.")]

    flagged_df = flag_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )

    expected_matches = {
        3: (1, None),
        4: (1, 5),
        5: (1, 5),
        6: (2, 6),
        8: (1, 8),
        10: (1, 9),
    }
    assert collect_sorted_rows(flagged_df) == in_order(
        (
            (doc_id, True, *expected_matches[i], 1.0)
            if i in expected_matches
            else (doc_id, False, 0, None, 0.0)
        )
        for i, (doc_id, _) in enumerate(rows)
    )


def test_empty_tables(spark):
    rows = [(1, make_random_text(1, 30))]

    assert (
        collect_sorted_rows(
            flag_contaminated(
                make_documents_df(spark, []), make_benchmark_df(spark, rows)
            )
        )
        == []
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, rows), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
