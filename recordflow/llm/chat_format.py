"""Conversations as single training texts with a loss mask, and back again."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from recordflow.llm.templates import compile_template

#: Strings with a meaning to chat models; inside a text they are escaped.
CONTROLS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>",
            "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

#: Every turn between marks; what assistants say is what a model learns to write.
TEMPLATE = ("{% for turn in turns %}<|im_start|>{{ turn.role | escape }}<|im_sep|>"
            "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
            "{% else %}{{ turn.text | escape }}{% endif %}<|im_end|>{% endfor %}")

_CONTROL = re.compile("|".join(re.escape(c) for c in CONTROLS))
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.S)


def escape(text: str) -> str:
    """Double each backslash and put one after the first character of each control string."""
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """A row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``, code points with end exclusive.

    Turns come in order of ``turn``, then role and text, a NULL turn first. NULL
    roles and texts are empty. All rows with a NULL ``conv_id`` are one
    conversation; repeated rows are repeated turns.
    """
    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, {"escape": escape})
        for batch in batches:
            done = [render({"turns": turns}) for turns in batch.column("turns").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("conv_id"), pa.array([text for text, _ in done], pa.string()),
                pa.array([[{"start": a, "end": b} for a, b in spans] for _, spans in done],
                         pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["conv_id", "formatted", "loss_spans"])

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = (turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
               .groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns")))
    return grouped.mapInArrow(
        rendered, "conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """The turns of texts made by :func:`format_conversations` with its own template.

    Adds ``turns``, the role and text of each, and ``learned``, the unescaped
    text under each loss span, to the columns of ``formatted``.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            texts, spans = batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()
            turns = [[{"role": unescape(r), "text": unescape(t)} for r, t in _TURN.findall(text)] for text in texts]
            learned = [[unescape(text[s["start"]:s["end"]]) for s in marks] for text, marks in zip(texts, spans)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(turns, pair), pa.array(learned, pa.list_(pa.string()))],
                [*batch.schema.names, "turns", "learned"])

    schema = "conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>, "
    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        read, schema + "turns array<struct<role: string, text: string>>, learned array<string>")
