"""Conversations rendered through a chat template, and read back.

The formatted text is a stream of segments, each marked with whether a model is
trained to produce it.  Control strings inside roles and texts are escaped, so
that no text can end its turn or open another, and the original comes back
exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from campuslake.llm.chat_template import compile_template

START, END = "<|im_start|>", "<|im_end|>"

TEMPLATE = (
    "{% for message in messages %}<|im_start|>{{ message.role | header }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|im_end|>\n{% endfor %}")

_SEGMENT_ROWS = 2_000


def escape(text: str) -> str:
    """Put a backslash between ``<`` and ``|``, one more if there are some already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def header(role: str) -> str:
    """A role as one line without control strings."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def read_header(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line), flags=re.S)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def format_conversations(turns: DataFrame, template: str = TEMPLATE, conversation: str = "conv_id",
                         turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Return the formatted text as rows (conversation, segment, text, generated).

    Segments are numbered from 0 within a conversation; joined in that order
    they are its formatted text.  The rows of a conversation lie together and in
    order in one partition.  Turns are taken by ``turn``, equal ones by role and
    text; a missing role or text counts as empty; repeated rows are turns of
    their own; rows without a conversation id form one conversation.
    """
    compile_template(template, {"escape": escape, "header": header})    # fail before any task runs
    kind = turns.schema[conversation].dataType.simpleString()

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = compile_template(template, {"escape": escape, "header": header})
        out: list[dict] = []
        for conv, rows in groupby(_rows(batches), key=lambda r: r["conv"]):
            messages = ({"role": r["role"], "text": r["text"]} for r in rows)
            for i, (part, generated) in enumerate(run({"messages": messages})):
                out.append({"conv": conv, "segment": i, "text": part, "generated": generated})
                if len(out) >= _SEGMENT_ROWS:
                    yield pa.RecordBatch.from_pylist(out, schema=schema)
                    out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    ordered = (turns.select(F.col(conversation).alias("conv"), F.col(turn).alias("turn"),
                            F.coalesce(role, F.lit("")).alias("role"),
                            F.coalesce(text, F.lit("")).alias("text"))
               .repartition("conv").sortWithinPartitions("conv", "turn", "role", "text"))
    schema = pa.schema([("conv", to_arrow_type(ordered.schema["conv"].dataType)),
                        ("segment", pa.int64()), ("text", pa.string()), ("generated", pa.bool_())])
    return ordered.mapInArrow(
        render, f"conv {kind}, segment long, text string, generated boolean"
    ).withColumnRenamed("conv", conversation)


def read_turns(segments: Iterator[str]) -> Iterator[tuple[str, str]]:
    """The (role, text) turns of one conversation from its formatted text."""
    waiting = ""
    for segment in segments:
        waiting += segment
        while (end := waiting.find(END + "\n")) >= 0:
            head, _, text = waiting[:end].removeprefix(START).partition("\n")
            yield read_header(head), unescape(text)
            waiting = waiting[end + len(END) + 1:]


def digest_conversations(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Read formatted conversations back into one row of counts and digests each.

    ``formatted`` is the result of ``format_conversations``.  ``turns_sha256``
    covers role, line feed, text, line feed of each turn; ``loss_sha256`` and
    ``loss_chars`` the unescaped text that a model is trained to produce;
    ``formatted_chars`` counts the formatted text's characters.
    """
    kind = formatted.schema[conversation].dataType.simpleString()
    columns = (f"{conversation} {kind}, n_turns long, turns_sha256 string, loss_chars long, "
               "loss_sha256 string, formatted_chars long")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for conv, rows in groupby(_rows(batches), key=lambda r: r[conversation]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}

            def texts() -> Iterator[str]:
                for row in rows:
                    counts["formatted_chars"] += len(row["text"])
                    if row["generated"]:
                        text = unescape(row["text"])
                        counts["loss_chars"] += len(text)
                        loss.update(text.encode())
                    yield row["text"]

            for role, text in read_turns(texts()):
                counts["n_turns"] += 1
                turns.update(f"{role}\n{text}\n".encode())
            out.append({conversation: conv, "turns_sha256": turns.hexdigest(),
                        "loss_sha256": loss.hexdigest(), **counts})
            if len(out) >= _SEGMENT_ROWS:
                yield pa.RecordBatch.from_pylist(out, schema=schema)
                out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    schema = to_arrow_schema(StructType.fromDDL(columns))
    return formatted.mapInArrow(digest, columns)
