"""Formats chat turns of typed content parts for training, and reads them back.

A visitor flattens the parts of a turn - text, image, audio, document - into
one string, in order. What isn't text becomes a placeholder; its reference and
the tokens it expands to are recorded beside the string. Control strings
inside texts are escaped, so that only the template marks turns, and reading
the format back gives every text exactly as it was.

Each turn becomes one row, and the rows of a conversation in order are its
training text. No step holds a conversation in memory, however long it is.

Null texts and roles count as empty; null or missing parts add nothing. Turns
that share a number are ordered by role and text. Rows without a conversation
id form one conversation of their own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: One content part. width and height are pixels, seconds and pages lengths.
PARTS = "array<struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>>"
#: Possessive, so that a long turn needs no memory to go back in.
TURN = re.compile(r"<\|im_start\|>(.*)\n((?:[^<]++|<(?!\|im_end\|>))*+)<\|im_end\|>\n")
ESCAPED = re.compile(r"\\(.)", re.S)


def escape(text: Column) -> Column:
    """``text`` without control strings: ``<|`` can't occur in it any more."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: "\n" if m[1] == "n" else m[1], text) if "\\" in text else text


class PartVisitor:
    """Says what each kind of part turns into: a string, and for attachments
    the tokens they expand to. Subclass it for a model with other rates."""

    image_tile, audio_tokens_per_second, document_tokens_per_page = 28, 25, 1024

    def text(self, part: Column) -> tuple[Column, Column]:
        return escape(part["text"]), F.lit(0)

    def image(self, part: Column) -> tuple[Column, Column]:
        tiles = [F.greatest(F.ceil(F.coalesce(part[side], F.lit(0)) / self.image_tile), F.lit(1)) for side in ("width", "height")]
        return F.lit("<|image|>"), tiles[0] * tiles[1]

    def audio(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|audio|>"), F.greatest(F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * self.audio_tokens_per_second), F.lit(1))

    def document(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|document|>"), F.greatest(F.coalesce(part["pages"], F.lit(1)), F.lit(1)) * self.document_tokens_per_page

    def visit(self, part: Column) -> Column:
        """``shown``, ``uri`` and ``tokens`` of a part; an unknown kind is an error."""
        out = F.when(part.isNull(), F.struct(F.lit("").alias("shown"), F.lit(None).cast("string").alias("uri"), F.lit(0).cast("long").alias("tokens")))
        for kind in ("text", "image", "audio", "document"):
            shown, tokens = getattr(self, kind)(part)
            uri = F.lit(None).cast("string") if kind == "text" else F.coalesce(part["uri"], F.lit(""))
            out = out.when(part["kind"] == kind, F.struct(shown.alias("shown"), uri.alias("uri"), tokens.cast("long").alias("tokens")))
        return out.otherwise(F.raise_error(F.concat(F.lit("unknown kind of content part: "), F.coalesce(part["kind"], F.lit("null")))))


def format_turns(turns: DataFrame, visitor: PartVisitor | None = None) -> DataFrame:
    """Turns (conv_id, turn, role, and ``parts`` or ``text``) as training text.

    Returns conv_id, turn, ``formatted``, ``loss_start`` and ``loss_end`` (the
    characters of ``formatted`` that the loss covers: what an assistant says),
    ``attachments`` (uri and tokens, in the order of their placeholders) and
    ``attachment_tokens``."""
    visitor = visitor or PartVisitor()
    if "parts" in turns.columns:
        parts = F.coalesce(F.from_json(F.to_json("parts"), PARTS), F.array().cast(PARTS))
    else:  # a text is a turn's only part
        parts = F.array(F.struct(F.lit("text"), "text", *[F.lit(None)] * 5)).cast(PARTS)
    turns = turns.withColumn("seen", F.transform(parts, visitor.visit))
    said, attached = F.array_join(F.transform("seen", lambda p: p["shown"]), ""), F.filter("seen", lambda p: p["uri"].isNotNull())
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\n"))
    head = F.concat(F.lit("<|im_start|>"), role, F.lit("\n"))
    learned = F.col("role").eqNullSafe("assistant")
    out = turns.select("conv_id", "turn", head.alias("head"), said.alias("said"), learned.alias("learned"), attached.alias("attached"))
    start = F.char_length("head")
    return out.select(
        "conv_id",
        "turn",
        F.concat("head", "said", F.lit("<|im_end|>\n")).alias("formatted"),
        F.when(F.col("learned"), start).alias("loss_start"),
        F.when(F.col("learned"), start + F.char_length("said")).alias("loss_end"),
        F.transform("attached", lambda p: F.struct(p["uri"].alias("uri"), p["tokens"].alias("tokens"))).alias("attachments"),
        F.aggregate("attached", F.lit(0).cast("long"), lambda n, p: n + p["tokens"]).alias("attachment_tokens"),
    )


class _Digest:
    """What is known of a conversation after some of its turns."""

    def __init__(self):
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, formatted: str, start: float, end: float) -> None:
        turn = TURN.fullmatch(formatted)
        self.turns.update(f"{unescape(turn[1])}\n{unescape(turn[2])}\n".encode())
        self.n_turns += 1
        self.formatted_chars += len(formatted)
        if start == start:  # turns outside the loss have no start
            learned = unescape(formatted[int(start) : int(end)])
            self.loss.update(learned.encode())
            self.loss_chars += len(learned)

    def row(self, conv_id) -> tuple:
        return conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Reads formatted turns back and sums up each conversation: its turns
    and the text under the loss, both as they were before escaping.

    A conversation's turns pass through one task in order, one at a time."""
    schema = T.StructType(
        [formatted.schema["conv_id"]]
        + [T.StructField(c, t()) for c, t in (("n_turns", T.LongType), ("turns_sha256", T.StringType), ("loss_chars", T.LongType), ("loss_sha256", T.StringType), ("formatted_chars", T.LongType))]
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, digest = None, None
        for batch in batches:
            rows = []
            for conv, formatted, start, end in zip(batch["conv"], batch["formatted"], batch["loss_start"].astype(float), batch["loss_end"].astype(float)):
                if digest is None or conv != current:
                    if digest is not None:
                        rows.append(digest.row(current))
                    current, digest = conv, _Digest()
                digest.add(formatted, start, end)
            yield frame(rows)
        if digest is not None:
            yield frame([digest.row(current)])

    def frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=["conv", *schema.names[1:]])
        return out

    by_name = T.StructType([T.StructField("conv", T.StringType()), *schema.fields[1:]])
    ordered = (
        formatted.select(F.col("conv_id").cast("string").alias("conv"), "turn", "formatted", "loss_start", "loss_end")
        .withColumn("conv", F.coalesce("conv", F.lit("")))
        .repartition("conv")
        .sortWithinPartitions("conv", "turn", "formatted")
    )
    read = ordered.select("conv", "formatted", "loss_start", "loss_end").mapInPandas(run, by_name)
    return read.withColumn("conv", F.nullif("conv", F.lit("")).cast(schema["conv_id"].dataType)).withColumnRenamed("conv", "conv_id")
