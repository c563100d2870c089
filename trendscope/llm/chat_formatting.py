"""Format conversations with a chat template and find each turn in the output.

The template is a black box that renders a list of turns. Rendering successive
prefixes of a conversation and comparing consecutive outputs shows which part
each turn added; rendering the turn once more with a marker for its text shows
where the text lies in that part. A template that changes what it wrote
earlier is detected, since its outputs do not continue each other.

Every prefix is rendered from the first turn, since a template may take back at
any turn what it wrote at an earlier one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendscope.llm.words import whole_groups

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

MARKER = "\ue000"  # a private-use character, which no template writes of its own

# Control strings start with "<|". Within texts a backslash goes between the two
# characters, one more where there are some already, so it can be taken out again.
_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Make control strings in a text ordinary text, reversibly."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def marked_turns(turns: Sequence[Turn]) -> str:
    """A template that encloses each turn in ``<|im_start|>`` and ``<|im_end|>``; roles must be one line."""
    return "".join(f"<|im_start|>{escape(role)}\n{escape(text)}<|im_end|>\n" for role, text in turns)


def read_marked_turns(formatted: str) -> list[Turn]:
    """The turns that :func:`marked_turns` wrote."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def locate_turns(turns: Sequence[Turn], template: Template) -> tuple[str, list[tuple[int, int]] | None]:
    """The formatted conversation, and where each turn's text lies in it; None if the template rewrites history."""
    spans, before = [], ""
    for i, (role, _) in enumerate(turns):
        after, marked = template(turns[: i + 1]), template([*turns[:i], (role, MARKER)])
        if not after.startswith(before) or not marked.startswith(before):
            return template(turns), None
        head, _, tail = marked[len(before) :].partition(MARKER)
        if len(after) - len(before) < len(head) + len(tail) or not after.startswith(head, len(before)) or not after.endswith(tail):
            return template(turns), None
        spans.append((len(before) + len(head), len(after) - len(tail)))
        before = after
    return before, spans


def _format(template: Template, learn_from: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, at in whole_groups(batches, ["group", "missing"]):
            conversations, texts, masks = [], [], []
            roles, words = table.column("role").to_pylist(), table.column("text").to_pylist()
            for a, b in pairwise(at.tolist()):
                turns = list(zip(roles[a:b], words[a:b], strict=True))
                formatted, spans = locate_turns(turns, template)
                conversations.append(table.column("conv_id")[a].as_py())
                texts.append(formatted)
                masks.append(
                    None
                    if spans is None
                    else [{"start": s, "end": e} for (role, _), (s, e) in zip(turns, spans, strict=True) if role == learn_from]
                )
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch(
                [pa.array(conversations, pa.int64()), pa.array(texts, pa.string()), pa.array(masks, span)],
                ["conv_id", "formatted", "loss_spans"],
            )

    return run


def format_conversations(turns: DataFrame, template: Template = marked_turns, learn_from: str = "assistant") -> DataFrame:
    """Format each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``; other columns are not read).

    Rows go by ``turn``, then by role and text; repeated rows are turns of
    their own. A null role or text counts as empty, and rows with a null
    ``conv_id`` form one conversation. Returns ``conv_id``, ``formatted`` and
    ``loss_spans``: the character ranges of the texts with the role
    ``learn_from``, or null if the template rewrites history.
    """
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.coalesce(F.col("conv_id").cast("long"), F.lit(0)).alias("group"),
        F.col("conv_id").isNull().cast("int").alias("missing"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return (
        rows.repartition("group", "missing")
        .sortWithinPartitions("group", "missing", "turn", "role", "text")
        .mapInArrow(
            _format(template, learn_from), "conv_id bigint, formatted string, loss_spans array<struct<start:bigint,end:bigint>>"
        )
    )


def _read(reader: Callable[[str], list[Turn]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            rows = batch.to_pylist()
            turns = [[{"role": r, "text": t} for r, t in reader(row["formatted"])] for row in rows]
            learned = [
                None if row["loss_spans"] is None else [unescape(row["formatted"][s["start"] : s["end"]]) for s in row["loss_spans"]]
                for row in rows
            ]
            yield pa.record_batch(
                [*batch.columns, pa.array(turns, turn), pa.array(learned, pa.list_(pa.string()))],
                [*batch.schema.names, "turns", "learned"],
            )

    return run


def read_conversations(formatted: DataFrame, reader: Callable[[str], list[Turn]] = read_marked_turns) -> DataFrame:
    """Read formatted conversations back: adds ``turns`` (role and text) and ``learned`` (the texts under the loss mask)."""
    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        _read(reader),
        "conv_id bigint, formatted string, loss_spans array<struct<start:bigint,end:bigint>>, "
        "turns array<struct<role:string,text:string>>, learned array<string>",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and describe both the turns and what is learned from them."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join("learned", "")
    return read_conversations(format_conversations(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
