"""Conversations as training text, with the spans that the model is to learn.

A template lays out the turns.  It marks them with control strings, which a turn's
own text may hold as well; there a backslash is added after ``<`` so that only the
template's own strings have the plain form, and taken away again on reading.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordsift.llm.batches import arrow_schema, map_rows, record_batch, rows_of
from wordsift.llm.templates import compile_template

TURN_MARKS = """{% for turn in turns %}<|im_start|>{{ turn.role | line | text }}
{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | text }}{% endgeneration %}{% else %}{{ turn.text | text }}{% endif %}<|im_end|>
{% endfor %}"""
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)
# Characters of formatted text that a task hands on at once.
BATCH_CHARS = 4 << 20


def escape(text: str) -> str:
    """The text with a backslash more in each ``<|``, ``<\\|``, and so on: no ``<|`` is left."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_line(text: str) -> str:
    """The text in one line."""
    return text.replace("\\", "\\\\").replace("\n", "\\n")


def unescape_line(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text)


FILTERS = {"text": escape, "line": escape_line}


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a text that ``TURN_MARKS`` laid out."""
    return [(unescape_line(unescape(role)), unescape(text)) for role, text in TURN.findall(formatted)]


def format_conversations(turns: DataFrame, template: str = TURN_MARKS) -> DataFrame:
    """A row for each conversation: ``conv_id``, the ``formatted`` text and the ``generated`` spans of it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are ordered
    by number, without one first; equal numbers by role, then text, and repeated
    rows stay.  A null role or text is empty.  Turns without a conv_id form one
    conversation.  Spans count code points, end exclusive.

    Each task reads its conversations one after the other in order, and holds one
    at a time: a conversation is one training text and has to fit in memory.
    """
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, formatted string, generated array<struct<start:int,end:int>>"
    to = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, FILTERS)
        ready, size = [], 0
        for conv_id, rows in groupby((row for batch in batches for row in rows_of(batch)), key=itemgetter(0)):
            text, spans = render({"turns": [{"role": role, "text": text} for _, role, text in rows]})
            ready.append((conv_id, text, [{"start": a, "end": b} for a, b in spans]))
            size += len(text)
            if size > BATCH_CHARS:
                yield record_batch(ready, to)
                ready, size = [], 0
        yield record_batch(ready, to)

    plain = turns.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    ordered = plain.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, schema)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What each formatted text holds when it is read back: its turns, and the text under its generated spans."""
    def digest(conv_id, text: str, spans: list[dict]) -> tuple:
        turns = read_turns(text)
        learnt = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
        return conv_id, len(turns), "".join(f"{role}\n{said}\n" for role, said in turns), len(learnt), learnt, len(text)

    read = map_rows(formatted, lambda: digest,
                    f"conv_id {formatted.schema['conv_id'].dataType.simpleString()}, n_turns bigint, turns string, "
                    "loss_chars bigint, loss string, formatted_chars bigint")
    return read.select("conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"), "loss_chars",
                       F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
