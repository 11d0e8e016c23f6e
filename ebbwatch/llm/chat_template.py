"""Render and parse the chat template, which formats each turn as ``<s>role<|text|>text</s>``."""

import re
from collections.abc import Sequence

ASSISTANT, SYSTEM = "assistant", "system"
TURN_START, TEXT_START, TURN_END = MARKERS = "<s>", "<|text|>", "</s>"

# Control strings are ``<s>``, ``</s>``, ``[INST]``, ``[/INST]`` and anything starting with ``<|``.
# They are escaped by inserting a backslash after the first character. Those that already have
# backslashes there get one more, which makes escaping reversible.
_MARKER_START_PATTERN = r"<(?=\\*(?:\||/?s>))|\[(?=\\*/?INST\])"
_ARMED = re.compile(f"({_MARKER_START_PATTERN})")
_DISARMED = re.compile(rf"({_MARKER_START_PATTERN})\\")
_TURN_PATTERN = re.compile("(.*?)".join(map(re.escape, MARKERS)), re.DOTALL)

Turn = tuple[str, str]


def escape(text: str) -> str:
    return _ARMED.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _DISARMED.sub(r"\1", text)


def render(
    turns: Sequence[Turn], n_repeated: int = 0
) -> tuple[str, list[tuple[int, int]]]:
    """Return the formatted turns and the character spans of the assistant responses.

    The first ``n_repeated`` turns are context only and get no span. Empty responses also get none.
    """
    parts, spans, offset = [], [], 0
    for turn_no, (role, text) in enumerate(turns):
        header = f"{TURN_START}{escape(role)}{TEXT_START}"
        body = escape(text)
        if role == ASSISTANT and turn_no >= n_repeated and body:
            spans.append((offset + len(header), offset + len(header) + len(body)))
        parts.append(f"{header}{body}{TURN_END}")
        offset += len(parts[-1])
    return "".join(parts), spans


def parse(formatted: str) -> list[Turn]:
    """Parse text produced by :func:`render` back into ``(role, text)`` pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]
