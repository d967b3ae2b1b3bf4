"""Byte-pair encoding and decoding of whole texts with a published tokenizer.

A pre-token is encoded by dynamic programming over its prefixes. Exactly one
token can end the encoding of a prefix: the one that fits the last token of
the prefix before it. An automaton over the vocabulary lists the tokens that
end at each position, a pair test finds the one that fits, and following the
stored tokens back from the end gives the ids, without replaying any merge.

Two neighbours fit when encoding their joined text keeps them apart. Undoing
their merges from the latest to the earliest shows which parts faced each
other at every moment; had two such parts a merge of their own that was due
earlier, the boundary would have vanished.

Null texts count as empty. Texts are encoded whole.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How byte-level vocabularies cut a text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space before a visible character always starts a pre-token, so texts can
#: be cut there first; most pieces have been seen and encoded before.
CUT = regex.compile(r"(?V1)(?= \S)")
UNEVEN_SPACE = regex.compile(r" (?:\s|$)")
#: Encoded pieces that one worker remembers; as many older ones go last.
REMEMBERED = 600_000


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class Codec:
    """Encodes and decodes like the tokenizer described by ``definition``
    (the text of its JSON file: byte-level BPE with its usual split)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab = spec["model"]["vocab"]
        self.letters = byte_alphabet()
        back = {c: b for b, c in enumerate(self.letters)}
        size = 1 + max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])])
        self.bytes_of = [b""] * size
        for token, i in vocab.items():
            self.bytes_of[i] = bytes(back[c] for c in token)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

        self.merged: dict[tuple[int, int], int] = {}
        self.born = [-1] * size  # when a token's last merge is due; single bytes exist from the start
        self.halves: list[tuple[int, int] | None] = [None] * size
        for due, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b, whole = vocab[left], vocab[right], vocab[left + right]
            self.merged.setdefault((a, b), due)
            if self.halves[whole] is None:
                self.halves[whole], self.born[whole] = (a, b), due

        self.automaton = ahocorasick.Automaton()
        for token, i in vocab.items():
            self.automaton.add_word(token, (i, len(token)))
        self.automaton.make_automaton()
        self.fits: dict[tuple[int, int], bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether encoding the two tokens' joined text gives these two tokens."""
        never = len(self.merged)
        before = never  # merges across the boundary due before this would have happened
        while True:
            if self.merged.get((left, right), never) < before:
                return False
            if self.born[left] < 0 and self.born[right] < 0:
                return True
            # Equal merges run from left to right: the right token's own merge
            # comes after one across the boundary, the left token's before it.
            if self.born[left] > self.born[right]:
                before, left = self.born[left], self.halves[left][1]
            else:
                before, right = self.born[right] + 1, self.halves[right][0]

    def _encode_word(self, word: str) -> list[int]:
        if word[0] == " " and word[1:].isascii() and word[1:].isalpha():
            word = self.letters[32] + word[1:]
        else:
            word = "".join(map(self.letters.__getitem__, word.encode()))
        last = [(-1, 0)] * (len(word) + 1)
        fits, at = self.fits, -1
        for end, token in self.automaton.iter(word):  # at each end, the longest token comes first
            if end == at:
                continue
            start = end + 1 - token[1]
            if start:
                pair = (last[start][0], token[0])
                fit = fits.get(pair)
                if fit is None:
                    fit = fits[pair] = self._stay_apart(*pair)
                if not fit:
                    continue
            last[end + 1], at = token, end
        ids, end = [], len(word)
        while end:
            ids.append(last[end][0])
            end -= last[end][1]
        ids.reverse()
        return ids

    def _recall(self, piece: str) -> tuple[int, ...]:
        """The ids of a piece that was not met lately."""
        got = self.older.pop(piece, None)
        if got is None:
            if len(self.fits) >= 2 * REMEMBERED:
                self.fits.clear()
            words = SPLIT.findall(piece)
            if len(words) > 1:
                got = tuple(i for word in words for i in self.known.get(word) or self._recall(word))
            else:
                got = tuple(self._encode_word(piece))
        if len(piece) <= 64:
            if len(self.known) >= REMEMBERED:
                self.older, self.known = self.known, {}
            self.known[piece] = got
        return got

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for part in self.special_split.split(text) if self.special_split else [text]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            if UNEVEN_SPACE.search(part):
                pieces = CUT.split(part)
            else:
                first, *rest = part.split(" ")
                pieces = [first, *(" " + x for x in rest)]
            for piece in pieces:
                if piece:
                    ids += self.known.get(piece) or self._recall(piece)
        return ids

    def decode(self, ids) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def _with_codec(df: DataFrame, definition: str, columns: list[str], schema: T.StructType, rows) -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast({"definition": definition})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A worker process keeps its broadcast values, and so the codec with
        # all that it has encoded, for the tasks that follow.
        if "codec" not in shared.value:
            shared.value["codec"] = Codec(shared.value["definition"])
        for batch in batches:
            yield rows(shared.value["codec"], batch)

    return df.select(*columns).mapInPandas(run, schema)


def encode_texts(df: DataFrame, definition: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key`` and ``ids``, the token ids of the whole text."""

    def rows(codec: Codec, batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({key: batch[key], "ids": [codec.encode(t or "") for t in batch[text]]})

    schema = T.StructType([df.schema[key], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return _with_codec(df, definition, [key, text], schema, rows)


def decode_ids(df: DataFrame, definition: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """Per row: ``key`` and ``text``, the text that the ids stand for."""

    def rows(codec: Codec, batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({key: batch[key], "text": [codec.decode(() if i is None else i) for i in batch[ids]]})

    schema = T.StructType([df.schema[key], T.StructField("text", T.StringType())])
    return _with_codec(df, definition, [key, ids], schema, rows)


def token_digests(df: DataFrame, definition: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encodes each text, decodes the ids again, and returns ``key``,
    ``n_tokens`` and SHA-256 digests of the ids (decimal, joined by commas)
    and of the decoded text."""

    def rows(codec: Codec, batch: pd.DataFrame) -> pd.DataFrame:
        counts, ids, texts = [], [], []
        for t in batch[text]:
            got = codec.encode(t or "")
            counts.append(len(got))
            ids.append(",".join(map(str, got)))
            texts.append(codec.decode(got))
        return pd.DataFrame({key: batch[key], "n_tokens": counts, "ids": ids, "decoded": texts})

    schema = T.StructType([df.schema[key], T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.StringType()), T.StructField("decoded", T.StringType())])
    done = _with_codec(df, definition, [key, text], schema, rows)
    return done.select(key, "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
