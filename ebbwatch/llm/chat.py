"""Split conversations into training windows that fit a token budget.

Windows are spans of whole turns, selected using prefix sums of per-turn token counts. Each window
after the first starts with the conversation's system turn and a short history. The loss covers only
new assistant responses, so every response is trained on exactly once.

Conversations are first split into *sections* with a fixed number of turns, plus the earlier turns
they may repeat as context. A task needs only one section at a time, even for long conversations.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.errors import ConfigurationError
from ebbwatch.llm.batches import (
    ddl_to_arrow_schema,
    broadcast_with_code,
    lengths_to_offsets,
)
from ebbwatch.llm.chat_template import MARKERS, SYSTEM, escape, parse, render, unescape
from ebbwatch.llm.documents import materialise, text_or_empty
from ebbwatch.llm.tokenizer import Tokenizer
from ebbwatch.operators.bloom import BloomFilter
from ebbwatch.operators.ordering import row_count, running_in_ranges

_WINDOW_SCHEMA = """conv_id long, conv_turns long, first_turn long, n_repeated int, n_new int,
    text string, loss_spans array<struct<start int, end int>>, n_tokens long, over_budget boolean"""
_DIGEST_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, n_windows long"""
_WINDOW_OR_DIGEST_SCHEMA = (
    f"conv_id long, window struct<{_WINDOW_SCHEMA}>, digests struct<{_DIGEST_SCHEMA}>"
)
_ROWS_PER_BATCH = 64


@dataclass(frozen=True)
class WindowBudget:
    """Size limits for a training window.

    A window has at most ``tokens`` tokens, counting each template marker as one. It repeats at most
    ``history_turns`` earlier turns totalling at most ``history_tokens`` tokens. A window boundary
    is forced at every multiple of ``section_turns`` turns.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 256

    def __post_init__(self):
        if self.tokens < 1 or not 0 <= self.history_turns < self.section_turns:
            raise ConfigurationError(
                "A window needs tokens, and less history than a section has"
            )


def format_conversations(
    turns: DataFrame, tokenizer: Tokenizer, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per window.

    Each window has ``text``, the character-level ``loss_spans`` to train on, and ``n_tokens``. Its
    first ``n_repeated`` turns are context. The remaining ``n_new`` start at index ``first_turn`` of
    the conversation's ``conv_turns`` turns. A turn that does not fit alongside the system turn is
    not truncated; its window is flagged ``over_budget``.

    Turns are ordered by ``turn`` with nulls last, then by role and text. Null roles and texts are
    treated as empty, duplicate rows count as separate turns, and rows with a null ``conv_id`` form
    one conversation.
    """
    tokenizer_bc = broadcast_with_code(turns.sparkSession, tokenizer)

    def pretokenise(turn: dict) -> list[str]:
        return tokenizer_bc.value.split(
            escape(turn["role"])
        ) + tokenizer_bc.value.split(escape(turn["text"]))

    def format_sections(sections: Iterable[dict]) -> Iterator[tuple]:
        for batch in _batch_rows(sections):
            pieces = (
                pretokenise(turn) for section in batch for turn in section["turns"]
            )
            token_counts = (
                len(MARKERS) + len(ids)
                for ids in tokenizer_bc.value.encode_pieces(pieces)
            )
            for section in batch:
                yield from _build_section_windows(
                    section, list(islice(token_counts, len(section["turns"]))), budget
                )

    return _map_rows(
        _split_into_sections(turns, budget), format_sections, _WINDOW_SCHEMA
    )


def choose_windows(
    token_counts: Sequence[int],
    first_new_idx: int,
    has_system: bool,
    budget: WindowBudget,
) -> Iterator[tuple[list[int], range]]:
    """Yield the context and new turn indices of each window, given per-turn token counts."""
    offsets = lengths_to_offsets(token_counts)
    n_system = int(has_system)
    body_budget = budget.tokens - offsets[n_system]
    start = first_new_idx
    while start < len(token_counts):
        body_start = max(start, n_system)
        min_end = min(body_start + 1, len(token_counts))
        min_offset = max(
            offsets[min_end] - body_budget, offsets[body_start] - budget.history_tokens
        )
        history_start = min(
            max(
                offsets.searchsorted(min_offset),
                body_start - budget.history_turns,
                n_system,
            ),
            body_start,
        )
        end = max(
            offsets.searchsorted(offsets[history_start] + body_budget, "right") - 1,
            min_end,
        )
        yield [*range(min(n_system, start)), *range(history_start, body_start)], range(
            start, end
        )
        start = end


def digest_windows(windows: DataFrame) -> DataFrame:
    """Compute per-conversation digests from window text and spans, to check for data loss.

    Returns ``n_turns``, ``turns_sha256`` (over role, newline, text, newline of each turn),
    ``loss_chars`` and ``loss_sha256`` (over the unescaped text in the loss spans),
    ``formatted_chars`` and ``n_windows``.

    A conversation whose windows are adjacent and fit in one batch is hashed map-side, so only its
    digests are shuffled. Hashing is sequential, so any other conversation is streamed through a
    single task, which holds only a few of its windows in memory at a time.
    """

    def digest_map_side(rows: Iterable[dict]) -> Iterator[tuple]:
        for conv_id, adjacent_windows in groupby(rows, itemgetter("conv_id")):
            for batch in _batch_rows(adjacent_windows):
                if sum(window["n_new"] for window in batch) == batch[0]["conv_turns"]:
                    batch.sort(key=itemgetter("first_turn"))
                    yield conv_id, None, _digest_conversation(conv_id, batch)
                else:
                    yield from ((conv_id, window, None) for window in batch)

    def digest_reduce_side(rows: Iterable[dict]) -> Iterator[dict]:
        for (conv_id, digests), group in groupby(
            rows, itemgetter("conv_id", "digests")
        ):
            yield digests or _digest_conversation(
                conv_id, (row["window"] for row in group)
            )

    partial_df = _map_rows(windows, digest_map_side, _WINDOW_OR_DIGEST_SCHEMA)
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "window.first_turn"
    )
    return _map_rows(sorted_df, digest_reduce_side, _DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = Counter()
    for window in windows:
        formatted, spans = window["text"], window["loss_spans"]
        turns = parse(formatted)[window["n_repeated"] :]
        targets = "".join(
            unescape(formatted[span["start"] : span["end"]]) for span in spans
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(targets.encode())
        counts.update(
            n_turns=len(turns),
            loss_chars=len(targets),
            formatted_chars=len(formatted),
            n_windows=1,
        )
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **counts, **digests}


def _build_section_windows(
    section: dict, token_counts: Sequence[int], budget: WindowBudget
) -> Iterator[tuple]:
    turns = [(turn["role"], turn["text"]) for turn in section["turns"]]
    turn_numbers = [turn["turn_no"] for turn in section["turns"]]
    has_system = turn_numbers[0] == 0 and turns[0][0] == SYSTEM
    first_new_idx = turn_numbers.index(section["section_no"] * budget.section_turns)
    for context, new in choose_windows(token_counts, first_new_idx, has_system, budget):
        text, spans = render([turns[i] for i in (*context, *new)], len(context))
        n_tokens = sum(token_counts[i] for i in (*context, *new))
        metadata = (
            section["conv_id"],
            section["conv_turns"],
            turn_numbers[new[0]],
            len(context),
            len(new),
        )
        yield *metadata, text, spans, n_tokens, n_tokens > budget.tokens


def _split_into_sections(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Return one row per section, with ``turns`` sorted and numbered within the conversation."""
    turns = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").isNull().alias("is_unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    sort_cols = turns.columns[1:]
    long_convs = (
        turns.groupBy("conv_id").count().filter(F.col("count") > budget.section_turns)
    )
    long_convs = materialise(long_convs, "long-conversations")
    if long_convs.isEmpty():
        return _build_single_sections(turns, sort_cols)
    # Bloom filter false positives are harmless: the multi-section path handles any conversation.
    may_be_long = BloomFilter(long_convs, "conv_id").might_contain(F.col("conv_id"))
    return _build_single_sections(turns.filter(~may_be_long), sort_cols).union(
        _build_overlapping_sections(turns.filter(may_be_long), sort_cols, budget)
    )


def _build_single_sections(turns: DataFrame, sort_cols: list[str]) -> DataFrame:
    numbered_turns = F.transform(
        F.sort_array(F.collect_list(F.struct(*sort_cols))),
        lambda turn, i: F.struct(
            i.cast("long").alias("turn_no"), turn["role"], turn["text"]
        ),
    )
    return turns.groupBy("conv_id").agg(
        F.lit(0).alias("section_no"),
        F.count("*").alias("conv_turns"),
        numbered_turns.alias("turns"),
    )


def _build_overlapping_sections(
    turns: DataFrame, sort_cols: list[str], budget: WindowBudget
) -> DataFrame:
    keyed_turns = turns.withColumn("conversation", F.struct("conv_id"))
    numbered_turns = running_in_ranges(
        keyed_turns, ["conversation"], sort_cols, n=row_count()
    )
    turn_no = F.col("n_before")
    last_turn_no = F.col("n_overall") - 1
    is_system = (turn_no == 0) & (F.col("role") == SYSTEM)
    context_end = F.least(
        last_turn_no, F.when(~is_system, turn_no + budget.history_turns)
    )
    section_numbers = F.sequence(
        *(F.floor(bound / budget.section_turns) for bound in (turn_no, context_end))
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(turn_no.alias("turn_no"), "role", "text"))
    )
    exploded_turns = numbered_turns.withColumn("section_no", F.explode(section_numbers))
    return exploded_turns.groupBy("conv_id", "section_no").agg(
        F.max("n_overall").alias("conv_turns"), sorted_turns.alias("turns")
    )


def _map_rows(
    df: DataFrame, func: Callable[[Iterable[dict]], Iterator[tuple | dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows as dicts through ``func``, which yields the output rows."""
    row_type = pa.struct(ddl_to_arrow_schema(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = func(
            row
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
            for row in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
        )
        for result_batch in _batch_rows(results):
            yield pa.RecordBatch.from_struct_array(pa.array(result_batch, row_type))

    return df.mapInArrow(process_partition, schema)


def _batch_rows(rows: Iterable) -> Iterator[list]:
    rows = iter(rows)
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield batch
