import random
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ebbwatch.llm import jaccard
from ebbwatch.llm.components import connected_components
from ebbwatch.llm.jaccard import (
    JaccardJoinSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from ebbwatch.llm.words import ngrams, split_words
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    replace_words,
    in_order,
    make_random_text,
    make_df,
)
from tests.support import collect_sorted_rows

RESULT_COLUMNS = "doc_id", "n_shingles", "component_id", "n_links"
EDIT_POSITIONS = st.sets(st.integers(0, 60), max_size=9)


def reference_shingles(text: str | None, n: int) -> list[tuple]:
    words = (text or "").encode().lower().split()
    return [
        tuple(words[i : i + n])
        for i in range(max(len(words) - n + 1, min(len(words), 1)))
    ]


def reference_jaccard_join(
    rows: list[tuple], settings: JaccardJoinSettings
) -> list[tuple]:
    shingle_sets = [
        set(reference_shingles(text, settings.shingle_words)) for _, text in rows
    ]
    components = [{index} for index in range(len(rows))]
    link_counts = [0] * len(rows)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and 100 * overlap >= settings.min_percent * (
            len(a) + len(b) - overlap
        ):
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    component_ids = [
        min({rows[index][0] for index in component} - {None}, default=None)
        for component in components
    ]
    return in_order(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, shingle_sets),
            component_ids,
            link_counts,
        )
    )


def make_near_duplicates(seed: int) -> list[tuple]:
    """Generate clusters of texts by cumulative random edits. Half the clusters share boilerplate."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(12):
        members = [
            f"{make_random_text(cluster_id, rng.randint(3, 150))} {make_random_text(99, 70) * (cluster_id % 2)}"
        ]
        for _ in range(rng.randint(1, 30)):
            parent = rng.choice(members)
            positions = rng.choices(range(len(parent.split())), k=rng.randint(0, 3))
            replacement = rng.choice(["", "x", "y z", f"{rng.random()}"])
            members.append(replace_words(parent, positions, replacement) or "x")
        texts += members
    rng.shuffle(texts)
    return list(enumerate(texts))


@given(
    st.lists(st.text("ab\x00é \n", max_size=60), min_size=1, max_size=6),
    st.integers(1, 4),
)
def test_hashes_map_one_to_one_to_ngrams(texts, n):
    ngram_hashes = ngrams(split_words(pa.array(texts), b"\n"), n)

    pairs = {
        pair
        for i, text in enumerate(texts)
        for pair in zip(
            ngram_hashes.of_text(i).tolist(), reference_shingles(text, n), strict=True
        )
    }
    assert (
        len(pairs)
        == len({hash_value for hash_value, _ in pairs})
        == len({ngram for _, ngram in pairs})
    )


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinSettings(),
        JaccardJoinSettings(5, 80, 4096, 1500),
        JaccardJoinSettings(2, 55, 4096, 4000),
    ],
    ids=["defaults", "small blocks", "loose"],
)
def test_links_and_components_match_brute_force(spark, join):
    rows = make_near_duplicates(join.block_shingles)

    clustered_df = cluster_near_duplicates(make_documents_df(spark, rows), join)

    assert collect_sorted_rows(clustered_df, *RESULT_COLUMNS) == reference_jaccard_join(
        rows, join
    )


@given(st.tuples(EDIT_POSITIONS, EDIT_POSITIONS), st.integers(1, 100))
def test_margin_sum_matches_threshold_check_and_respects_core_lower_bound(
    edits, min_percent
):
    settings = JaccardJoinSettings(min_percent=min_percent)
    core = np.arange(40)
    left, right = (np.setxor1d(core, list(positions)) for positions in edits)
    overlap = len(np.intersect1d(left, right))

    total_margin = settings.margin(overlap, len(left)) + settings.margin(
        overlap, len(right)
    )

    assert (total_margin >= 0) == settings.is_enough(overlap, len(left), len(right))
    assert (
        settings.least_margin(left, core) + settings.least_margin(right, core)
        <= total_margin
    )


def test_large_cluster_with_varying_distances_from_core_matches_brute_force(spark):
    rng = random.Random(0)
    settings = JaccardJoinSettings(block_shingles=20_000)
    edits = (rng.sample(range(200), rng.randint(0, 6)) for _ in range(300))
    texts = [
        replace_words(make_random_text(1, 200), positions, rng.choice("xyz"))
        for positions in edits
    ]
    rows = list(enumerate(texts + texts[:40]))

    clustered_df = cluster_near_duplicates(make_documents_df(spark, rows), settings)

    assert collect_sorted_rows(clustered_df, *RESULT_COLUMNS) == reference_jaccard_join(
        rows, settings
    )


@pytest.fixture
def verify(monkeypatch) -> Mock:
    """Spy on ``jaccard._verify`` to record the candidates sent for pairwise verification."""
    monkeypatch.setattr(jaccard, "_verify", Mock(side_effect=jaccard._verify))
    return jaccard._verify


def test_tight_cluster_is_linked_without_pairwise_comparisons(spark, verify):
    original = make_random_text(1, 150)
    rows = [(i, replace_words(original, [i % 150], f"word{i}")) for i in range(3000)]

    clustered_df = cluster_near_duplicates(make_documents_df(spark, rows))

    assert collect_sorted_rows(clustered_df, *RESULT_COLUMNS) == [
        (i, 146, 0, 2999) for i in range(3000)
    ]
    assert verify.call_args.args[0].isEmpty()


def test_templated_pages_link_only_near_duplicates_with_bounded_comparisons(
    spark, verify
):
    rows = [
        (i, f"{make_random_text(0, 100)} page{i} {make_random_text(i, 15)}")
        for i in range(1, 601)
    ]
    rows.append((601, f"{rows[0][1]} more"))

    clustered_df = cluster_near_duplicates(
        make_documents_df(spark, rows), JaccardJoinSettings(block_shingles=20_000)
    )

    assert collect_sorted_rows(clustered_df.filter("n_links > 0"), *RESULT_COLUMNS) == [
        (1, 112, 1, 1),
        (601, 113, 1, 1),
    ]
    assert verify.call_args.args[0].selectExpr("sum(other.members)").first()[
        0
    ] <= 4 * len(rows)


def test_templated_pages_above_and_below_threshold_match_brute_force(spark):
    rng = random.Random(0)
    settings = JaccardJoinSettings(block_shingles=1500)
    texts = [
        f"{make_random_text(0, 100)} {make_random_text(i, rng.randint(0, 24))}"
        for i in range(1, 260)
    ]
    texts += [replace_words(text, [rng.randrange(100)]) for text in texts[:40]] + texts[
        30:50
    ]
    rows = list(enumerate(texts))

    clustered_df = cluster_near_duplicates(make_documents_df(spark, rows), settings)

    assert collect_sorted_rows(clustered_df, *RESULT_COLUMNS) == reference_jaccard_join(
        rows, settings
    )


def test_handles_edge_case_rows_and_pairs_at_threshold(spark):
    words = make_random_text(1, 14).split()
    threshold_rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:12])),
        (3, " ".join(words[3:])),
    ]
    short_rows = [(4, "Two words"), (5, "two\tWORDS "), (6, "É"), (7, "é"), (8, None)]
    rows = [*EDGE_CASE_DOCUMENTS, *threshold_rows, *short_rows]
    rows += [
        (10 + i, f"{text} more") for i, (_, text) in enumerate(EDGE_CASE_DOCUMENTS[3:])
    ]

    actual = collect_sorted_rows(
        cluster_near_duplicates(make_documents_df(spark, rows)), *RESULT_COLUMNS
    )

    assert actual == reference_jaccard_join(rows, JaccardJoinSettings())
    assert {(2, 8, 1, 1), (3, 7, 3, 0), (5, 1, 4, 1), (8, 0, 8, 0)} <= set(actual)


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(drop_near_duplicates(make_documents_df(spark, []))) == []


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(0).sample(range(1, 41), 40)
    edges_df = make_df(
        spark, "node long, other long", [*zip(chain, chain[1:]), (51, 50), (50, 51)]
    )

    expected = [(node, 1) for node in range(1, 41)] + [(50, 50), (51, 50)]
    assert collect_sorted_rows(connected_components(edges_df)) == expected
