"""All chat turns in these tests are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ebbwatch.llm.chat import (
    WindowBudget,
    choose_windows,
    digest_windows,
    format_conversations,
)
from ebbwatch.llm.chat_template import MARKERS, escape, parse, render, unescape
from tests.llm.support import in_order, make_random_text, make_df
from tests.support import collect_sorted_rows

CONTROL_STRINGS = [*MARKERS, "[INST]", "[/INST]"]
FRAGMENTS = st.sampled_from([*CONTROL_STRINGS, *"<[\\|/s>\n", "INST]"])
ADVERSARIAL_TEXT = st.lists(FRAGMENTS, max_size=12).map("".join)
ROUND_TRIP_COLUMNS = "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"


def make_turns_df(spark, rows):
    return make_df(spark, "conv_id long, turn long, role string, text string", rows)


def compute_expected_digests(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))

    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def digest_conversation(conv_id, turns):
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        return (
            conv_id,
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )

    return in_order(
        digest_conversation(conv_id, sorted(turns))
        for conv_id, turns in conversations.items()
    )


@given(
    st.lists(
        st.tuples(st.just("assistant") | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4
    )
)
def test_template_round_trips_adversarial_turns(turns):
    text, spans = render(turns)

    assert parse(text) == turns
    responses = [content for role, content in turns if role == "assistant" and content]
    assert [unescape(text[start:end]) for start, end in spans] == responses
    assert not any(
        control in escape(content)
        for _, content in turns
        for control in CONTROL_STRINGS
    )


@given(st.lists(st.integers(3, 60), min_size=1, max_size=25), st.booleans())
def test_windows_pack_turns_greedily_and_cover_each_once(token_counts, has_system):
    budget = WindowBudget(tokens=50, history_turns=2, history_tokens=20)

    windows = list(choose_windows(token_counts, 0, has_system, budget))

    assert [i for _, new_turns in windows for i in new_turns] == list(
        range(len(token_counts))
    )
    for context, new_turns in windows:
        window_turns, history = [*context, *new_turns], context[has_system:]
        used_tokens = sum(token_counts[i] for i in window_turns)
        assert window_turns[0] == 0 or not has_system
        assert used_tokens <= 50 or len(window_turns) <= 1 + has_system
        assert (
            new_turns.stop == len(token_counts)
            or used_tokens + token_counts[new_turns.stop] > 50
        )
        assert history == list(range(new_turns.start - len(history), new_turns.start))
        assert len(history) <= 2 and sum(token_counts[i] for i in history) <= 20


@pytest.mark.parametrize("section_turns", [7, 256])
def test_long_conversations_repeat_context_without_duplicating_loss_spans(
    spark, tokenizer, section_turns
):
    roles = ["system", *["user", "assistant"] * 30]
    rows = [
        (conv_id, 10 * i, role, f"{make_random_text(conv_id + i, 2)} </s>")
        for conv_id in (1, 2, 14, 15, 61)
        for i, role in enumerate(roles[:conv_id])
    ]
    random.Random(0).shuffle(rows)
    budget = WindowBudget(tokens=110, history_tokens=60, section_turns=section_turns)

    windows_df = format_conversations(make_turns_df(spark, rows), tokenizer, budget)

    assert collect_sorted_rows(
        digest_windows(windows_df), *ROUND_TRIP_COLUMNS
    ) == compute_expected_digests(rows)
    continuation_windows = windows_df.filter("first_turn > 0").collect()
    assert len(continuation_windows) > 15
    for window in continuation_windows:
        assert parse(window.text)[0] == (
            "system",
            f"{make_random_text(window.conv_id, 2)} </s>",
        )
        assert (
            window.n_repeated == 3 and window.n_tokens <= 110 and not window.over_budget
        )


@pytest.mark.parametrize("section_turns", [3, 256])
def test_handles_edge_case_rows(spark, tokenizer, section_turns):
    edge_case_turns = [
        (None, "assistant", "last"),
        (0, "user", "tied b"),
        (0, "user", "tied a"),
        (1, None, "no role"),
        (2, "assistant", None),
        (3, "assistant", "twice"),
        (3, "assistant", "twice"),
    ]
    rows = [(conv_id, *turn) for conv_id in (None, 1) for turn in edge_case_turns]
    rows += [(2, 0, "assistant", make_random_text(1, 20_000)), (3, 0, "system", "")]
    budget = WindowBudget(section_turns=section_turns)

    windows_df = format_conversations(make_turns_df(spark, rows), tokenizer, budget)

    assert collect_sorted_rows(
        digest_windows(windows_df), *ROUND_TRIP_COLUMNS
    ) == compute_expected_digests(rows)
    assert collect_sorted_rows(windows_df.filter("over_budget"), "conv_id") == [(2,)]


def test_digests_are_independent_of_row_order_and_partitioning(spark, tokenizer):
    rows = [
        (num_turns, i, "assistant", make_random_text(num_turns + i, 8))
        for num_turns in (1, 5, 150)
        for i in range(num_turns)
    ]
    windows_df = format_conversations(
        make_turns_df(spark, rows), tokenizer, WindowBudget(tokens=60)
    )
    reversed_df = windows_df.coalesce(1).sortWithinPartitions(
        "conv_id", "first_turn", ascending=False
    )

    for df in (windows_df, reversed_df, windows_df.repartition(3, "first_turn")):
        assert collect_sorted_rows(
            digest_windows(df), *ROUND_TRIP_COLUMNS
        ) == compute_expected_digests(rows)


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        collect_sorted_rows(
            digest_windows(format_conversations(make_turns_df(spark, []), tokenizer))
        )
        == []
    )
