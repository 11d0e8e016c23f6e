import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ebbwatch.llm.substring_dedup import (
    SubstringDedupSettings,
    remove_duplicate_substrings,
)
from ebbwatch.llm.suffix_arrays import longest_previous_factors
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    in_order,
    make_random_text,
)
from tests.support import collect_sorted_rows


def reference_substring_dedup(
    rows: list[tuple], settings: SubstringDedupSettings
) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_index = defaultdict(list)
    for row_idx, ((doc_id, _), text) in enumerate(zip(rows, texts)):
        for start in range(len(text) - settings.min_length + 1):
            sort_key = doc_id is None, doc_id, start
            window_index[text[start : start + settings.min_length]].append(
                (sort_key, row_idx, start)
            )

    removal_masks = [np.zeros(len(text), bool) for text in texts]
    for occurrences in (
        matches for matches in window_index.values() if len(matches) > 1
    ):
        first_key = min(occurrences)[0]
        for sort_key, row_idx, start in occurrences:
            if not settings.keep_first or sort_key != first_key:
                removal_masks[row_idx][start : start + settings.min_length] = True

    def build_result_row(doc_id, text, is_removed):
        boundaries = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        deduped_text = np.frombuffer(text, np.uint8)[~is_removed].tobytes()
        return (
            doc_id,
            len(text),
            list(zip(boundaries[::2], boundaries[1::2])),
            deduped_text,
        )

    return in_order(
        map(build_result_row, (doc_id for doc_id, _ in rows), texts, removal_masks)
    )


def common_prefix_length(left: str, right: str) -> int:
    return next(i for i, (a, b) in enumerate(zip(left + "<", right + ">")) if a != b)


@given(st.text("ab", min_size=1, max_size=70), st.integers(1, 4))
def test_longest_previous_factors_match_brute_force(text, min_length):
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    lcp = [0] + [
        common_prefix_length(text[a:], text[b:])
        for a, b in zip(suffix_array, suffix_array[1:])
    ]

    lengths, sources = longest_previous_factors(
        np.array(suffix_array), np.array(lcp), min_length
    )

    for start, length, source in zip(suffix_array, lengths, sources):
        longest = max(
            (common_prefix_length(text[start:], text[prev:]) for prev in range(start)),
            default=0,
        )
        assert length == (longest if longest >= min_length else 0)
        if length:
            assert suffix_array[source] < start
            assert (
                common_prefix_length(text[start:], text[suffix_array[source] :])
                == length
            )


@pytest.mark.parametrize(
    "search",
    [
        SubstringDedupSettings(12),
        SubstringDedupSettings(12, keep_first=False),
        SubstringDedupSettings(14, max_bucket=2),
        SubstringDedupSettings(26, keep_first=False, max_bucket=3),
        SubstringDedupSettings(1),
    ],
    ids=str,
)
def test_dedup_matches_reference_on_repetitive_text(spark, search):
    rng = random.Random(search.min_length)
    fragments = ["a", "b", "\x00", "é", "abab", "b" * 9, "a shared line\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(70))) for _ in range(60)]
    rows = list(zip(rng.sample(range(1000), 60), texts))

    deduped_df = remove_duplicate_substrings(make_documents_df(spark, rows), search)

    assert collect_sorted_rows(deduped_df) == reference_substring_dedup(rows, search)


@pytest.mark.parametrize("keep_first", [True, False])
def test_dedup_handles_edge_cases_and_min_length_boundary(spark, keep_first):
    passage = make_random_text(1, 80, "abcdef")
    other_passage = make_random_text(2, 80, "abcdef")
    long_text = dict(EDGE_CASE_DOCUMENTS)[9008]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, f"<{passage[:200]}>"),
        (2, f"[{passage[:200]}]"),
        (3, f"({passage[:199]})"),
        (4, other_passage[:150]),
        (5, other_passage[150:300]),
        (6, other_passage[:300]),
        (7, "z" * 201),
        (8, "y" * 200),
        (9, long_text[240_000:270_000]),
    ]
    settings = SubstringDedupSettings(keep_first=keep_first)

    actual = collect_sorted_rows(
        remove_duplicate_substrings(make_documents_df(spark, rows), settings)
    )

    assert actual == reference_substring_dedup(rows, settings)
    spans = {doc_id: spans for doc_id, _, spans, _ in actual}
    assert spans[1] == ([] if keep_first else [(1, 201)]) and spans[2] == [(1, 201)]
    assert spans[3] == spans[6] == spans[8] == []


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(remove_duplicate_substrings(make_documents_df(spark, [])))
        == []
    )
