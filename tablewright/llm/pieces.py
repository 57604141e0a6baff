"""SentencePiece encoding that keeps the place of every piece, and decoding.

Text is normalized before it is split into pieces: the model's compiled character map replaces the
longest sequence that starts at each place, and spaces are added, merged or marked.  The normalizer here
follows the same rules and notes for every byte it writes which source byte it stands for, so the end of
each piece can be traced back to the original text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources import read_table

VOCABULARY = "piece_bpe_32k.model"
SPACE_MARK = "▁"
# Texts are encoded together until they hold this many characters.
CHARS_AT_ONCE = 1_000_000

_BYTE = 6  # piece type of single bytes
_CONTROL = 3


class Normalized(NamedTuple):
    """Normalized text, and for each of its bytes the end of the source bytes that it stands for."""

    data: bytes
    source_ends: np.ndarray


def character_rules(compiled: bytes) -> dict[str, str]:
    """The replacements that a compiled character map holds.

    The map starts with the size of a double-array trie and the trie, whose leaves point at
    zero-terminated replacements behind it.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled, "<u4", size // 4, 4)
    texts = compiled[4 + size :]
    labels = units & np.uint32(0x800000FF)
    offsets = (units >> 10) << ((units & 0x200) >> 6)
    letters = np.arange(1, 256, dtype=np.uint32)
    rules, open_nodes = {}, [(0, b"")]
    while open_nodes:
        node, key = open_nodes.pop()
        base = node ^ int(offsets[node])
        if key and units[node] & 0x100:
            start = int(units[base]) & 0x7FFFFFFF
            rules[key.decode()] = texts[start : texts.index(b"\0", start)].decode()
        children = base ^ letters
        children = np.where(children < len(units), children, 0)
        for letter in letters[labels[children] == letters]:
            open_nodes.append((base ^ int(letter), key + bytes([letter])))
    return rules


class Normalizer:
    """Normalizes as a SentencePiece model asks for, and keeps track of the source."""

    def __init__(self, spec) -> None:
        self._rules = character_rules(spec.precompiled_charsmap)
        self._longest = max(map(len, self._rules), default=0)
        self._merge_spaces = spec.remove_extra_whitespaces
        self._prefix = spec.add_dummy_prefix
        self._mark = SPACE_MARK.encode() if spec.escape_whitespaces else b" "
        self._starts = self._start_pattern()

    def _start_pattern(self) -> re.Pattern | None:
        """Finds the places where a rule may apply: its only character, or its first two."""
        single = "".join(re.escape(k) for k in self._rules if len(k) == 1)
        longer = [k for k in self._rules if len(k) > 1]
        first, second = ("".join(map(re.escape, sorted({k[i] for k in longer}))) for i in (0, 1))
        parts = [f"[{single}]"] * bool(single) + [f"[{first}](?=[{second}])"] * bool(longer)
        return re.compile("|".join(parts)) if parts else None

    def _replaced(self, text: str) -> Normalized:
        """``text`` after the longest rule at each place, read from left to right."""
        data, ends, at, place = [], [], 0, 0

        def keep(part: str) -> None:
            nonlocal place
            raw = part.encode()
            data.append(raw)
            ends.append(np.arange(place + 1, place + len(raw) + 1))
            place += len(raw)

        found = self._starts.search(text) if self._starts else None
        while found:
            start = found.start()
            sizes = range(min(self._longest, len(text) - start), 0, -1)
            size = next((n for n in sizes if text[start : start + n] in self._rules), 0)
            keep(text[at : start if size else start + 1])
            at = start + (size or 1)
            if size:
                new = self._rules[text[start:at]].encode()
                place += len(text[start:at].encode())
                data.append(new)
                ends.append(np.full(len(new), place))
            found = self._starts.search(text, at)
        keep(text[at:])
        return Normalized(b"".join(data), np.concatenate(ends))

    def __call__(self, text: str) -> Normalized:
        data, ends = self._replaced(text)
        raw = np.frombuffer(data, np.uint8)
        space = raw == 32
        if self._merge_spaces:
            # Of several spaces the first stays, and those at both ends go.
            kept = ~space | ~np.concatenate([[True], space[:-1]])
            last = len(raw) - int(np.argmax(~space[::-1])) if not space.all() else 0
            kept[last:] = False
            raw, ends, space = raw[kept], ends[kept], space[kept]
        if self._prefix and len(raw):
            raw, ends, space = np.append(np.uint8(32), raw), np.append(0, ends), np.append(True, space)
        widths = np.where(space, len(self._mark), 1)
        return Normalized(raw.tobytes().replace(b" ", self._mark), np.repeat(ends, widths))


class PieceEncoder:
    """A SentencePiece model with byte fallback, and the size in bytes of each of its pieces."""

    def __init__(self, path: str) -> None:
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        if not model.trainer_spec.byte_fallback:
            raise ValueError("The model needs byte fallback, or the place of unknown characters is lost.")
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        self.normalize = Normalizer(model.normalizer_spec)
        self.end_id = self.processor.eos_id()
        sizes = {_BYTE: lambda p: 1, _CONTROL: lambda p: 0}
        self.sizes = np.array([sizes.get(p.type, lambda p: len(p.piece.encode()))(p) for p in model.pieces])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, ended by the end id."""
        return [np.array(ids, np.int32) for ids in self.processor.encode(texts, add_eos=True, num_threads=1)]

    def source_ends(self, text: str, ids: np.ndarray) -> np.ndarray:
        """For each piece, the byte of ``text`` in UTF-8 at which it ends."""
        data, ends = self.normalize(text)
        at = np.cumsum(self.sizes[ids])
        if len(at) and at[-1] != len(data):
            raise ValueError("The pieces do not cover the normalized text.")
        return np.append(0, ends)[at].astype(np.int32)

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.processor.decode(ids, num_threads=1)


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a Python worker, which serves one task after the other."""
    return PieceEncoder(path)


def small_parts(batch: pd.DataFrame, sizes: pd.Series, most: int) -> Iterator[pd.DataFrame]:
    """``batch`` in parts of about ``most`` in total size; a larger row is a part of its own."""
    yield from (part for _, part in batch.groupby((sizes.cumsum() - sizes) // most, sort=True))


def encode_pieces(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``source_ends`` of every document under the model at ``vocabulary``.

    The ids end with the end id.  A piece covers the UTF-8 bytes of the text from the end of the piece
    before it to its own ``source_ends``; the end id and a space that normalizing added cover none.

    Whole texts are encoded whatever their length.  NULL texts are read as empty, and empty texts have the
    end id only.  Repeated rows give a row each, other columns play no part, and an empty table gives an
    empty result.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(vocabulary)
        for batch in batches:
            for part in small_parts(batch, batch["text"].str.len(), CHARS_AT_ONCE):
                texts = part["text"].tolist()
                ids = encoder.encode(texts)
                ends = [encoder.source_ends(t, i) for t, i in zip(texts, ids)]
                yield pd.DataFrame({"doc_id": part["doc_id"].array, "ids": ids, "source_ends": ends})

    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = dict(rows.dtypes)["doc_id"]
    return rows.mapInPandas(encode, f"doc_id {id_type}, ids array<int>, source_ends array<int>")


def decoded(ids: Column, vocabulary: str) -> Column:
    """The text of an array of ids; NULL for NULL, and control ids such as the end id give no text."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = piece_encoder(vocabulary)
        for batch in batches:
            texts = []
            for at in range(0, len(batch), 64):
                part = [None if x is None else x.tolist() for x in batch.iloc[at : at + 64]]
                found = iter(encoder.decode([x for x in part if x is not None]))
                texts += [None if x is None else next(found) for x in part]
            yield pd.Series(texts, dtype=object)

    return decode(ids)


def pieces_table(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and check sum of every document's ids, and check sum of the text that they decode to.

    The model lies in ``tokenizer_dir``, by default ``$TOKENIZER_DIR``.
    """
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    encoded = encode_pieces(read_table(spark, source_dir, "documents"), vocabulary)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )
