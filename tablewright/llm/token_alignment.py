"""Alignment of the tokens that two tokenizers make of the same text.

Where a token of both tokenizers ends at the same byte, the text is cut; between two cuts lies a group of
tokens that cover the same bytes.  The alignment of a stretch of text is a ``Fragment``: tokens up to its
first cut, closed groups, and tokens after its last cut.  Joining fragments is associative, so stretches can
be aligned in any order and on any machine.  Long documents use this: their parts are spread over tasks and
joined in a tree.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.storage import lookup_side, stored, stored_table
from tablewright.sources import read_table

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"
PART_CHARS = 1 << 16
FRAGMENTS_AT_ONCE = 16
MOST_IDS = 1 << 16  # of a vocabulary; a link is one number, first id * MOST_IDS + second id

_BYTE_PIECE = re.compile("<0x[0-9A-F]{2}>")

# Both tokenizers start anew at a single space between two other characters that are no white space.
_WORD_START = re.compile(r"(?<=\S)(?= \S)")
# How the byte-level vocabulary splits text before it looks for tokens.
_WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_FRAGMENT = (
    "n_a long, n_b long, n_groups long, head_a string, head_b string, groups string, tail_a string, tail_b string, "
    "links array<long>, equal boolean"
)


class Fragment(NamedTuple):
    """The alignment of a stretch of text.

    ``groups`` is NULL if no cut lies in it; all its tokens are then in the head.  Otherwise the head holds
    the tokens up to the first cut, the tail those after the last one, and ``groups`` what lies between, as
    in ``1,2|7;3|8``.  ``links`` are the pairs of tokens that end together, ``equal`` says whether both
    tokenizers keep the bytes of the text.
    """

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    head_a: str = ""
    head_b: str = ""
    groups: str | None = None
    tail_a: str = ""
    tail_b: str = ""
    links: tuple | np.ndarray = ()
    equal: bool = True


def _ids(*texts: str) -> str:
    return ",".join(filter(None, texts))


def join_fragments(parts: Iterable[Fragment]) -> Fragment:
    """The fragment of adjacent stretches.  This is associative, and ``Fragment()`` changes nothing."""
    parts = list(parts)
    head_a, head_b, open_a, open_b, closed, cut = "", "", [], [], [], False
    for p in parts:
        open_a.append(p.head_a)
        open_b.append(p.head_b)
        if p.groups is None:
            continue
        if cut:
            closed.append(f"{_ids(*open_a)}|{_ids(*open_b)}")
        else:
            head_a, head_b, cut = _ids(*open_a), _ids(*open_b), True
        if p.groups:
            closed.append(p.groups)
        open_a, open_b = [p.tail_a], [p.tail_b]
    rest = _ids(*open_a), _ids(*open_b)
    ends = (head_a, head_b, ";".join(closed), *rest) if cut else (*rest, None, "", "")
    links = [p.links for p in parts if len(p.links)]
    return Fragment(
        *[sum(getattr(p, n) for p in parts) for n in ("n_a", "n_b", "n_groups")],
        *ends,
        np.concatenate(links) if links else (),
        all(p.equal for p in parts),
    )


def _spelled(sides: list[tuple[np.ndarray, np.ndarray]]) -> str:
    """Groups as text, from the ids of each side and the places of the last token of each group.

    Every token is looked up with the sign behind it, and goes to its place among all tokens of both sides.
    """
    (a, last_a), (b, last_b) = sides
    words = np.empty(len(a) + len(b), object)
    for ids, last, before, sign in ((a, last_a, np.append(0, last_b + 1), "|"), (b, last_b, last_a + 1, ";")):
        sizes = np.diff(last, prepend=-1)
        texts = _id_texts(",")[ids]
        texts[last] = _id_texts(sign)[ids[last]]
        words[np.arange(len(ids)) + np.repeat(before[: len(last)], sizes)] = texts
    return "".join(words.tolist())[:-1]


@lru_cache(maxsize=3)
def _id_texts(sign: str) -> np.ndarray:
    """Every possible id as text, with ``sign`` behind it."""
    return np.array([f"{i}{sign}" for i in range(MOST_IDS)], object)


def align_tokens(a: np.ndarray, ends_a: np.ndarray, b: np.ndarray, ends_b: np.ndarray) -> Fragment:
    """The fragment of two token streams: their ids, and the bytes at which the tokens end."""
    near = np.minimum(np.searchsorted(ends_b, ends_a), max(len(b) - 1, 0))
    last_a = np.flatnonzero(ends_b[near] == ends_a) if len(b) else near[:0]
    last_b = near[last_a]
    stop_a, stop_b = (last_a[-1] + 1, last_b[-1] + 1) if len(last_a) else (0, 0)
    tail = ",".join(map(str, a[stop_a:])), ",".join(map(str, b[stop_b:]))
    if not len(last_a):
        return Fragment(len(a), len(b), 0, *tail)
    first, _, rest = _spelled([(a[:stop_a], last_a), (b[:stop_b], last_b)]).partition(";")
    links = a[last_a].astype(np.int64) * MOST_IDS + b[last_b]
    return Fragment(len(a), len(b), len(links), *first.split("|"), rest, *tail, links)


class TokenAligner:
    """Aligns texts under a byte-level vocabulary (a) and a SentencePiece one (b)."""

    def __init__(self, byte_vocabulary: str, piece_vocabulary: str) -> None:
        import sentencepiece
        import tiktoken

        with open(byte_vocabulary, "rb") as file:
            ranks = {base64.b64decode(token): int(i) for token, i in map(bytes.split, file)}
        self._a = tiktoken.Encoding("bytes", pat_str=_WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_file=piece_vocabulary)
        pieces = [self._b.id_to_piece(i) for i in range(self._b.vocab_size())]
        self._bytes_a = [token for token, _ in sorted(ranks.items(), key=lambda r: r[1])]
        self._bytes_b = [
            bytes([int(p[3:5], 16)]) if _BYTE_PIECE.fullmatch(p) else p.replace("▁", " ").encode() for p in pieces
        ]
        self._sizes_a, self._sizes_b = (np.array(list(map(len, x))) for x in (self._bytes_a, self._bytes_b))

    def fragments(self, texts: list[str]) -> list[Fragment]:
        """The fragment of a space and each text, none of which is empty."""
        return [self._aligned(t, b) for t, b in zip(texts, self._b.encode(texts, num_threads=1))]

    def _aligned(self, text: str, ids_b: list[int]) -> Fragment:
        text = " " + text
        ids_a, whole = self._a.encode_ordinary(text), text.encode()
        for ids, known in ((ids_a, self._bytes_a), (ids_b, self._bytes_b)):
            if b"".join(map(known.__getitem__, ids)) != whole:
                return Fragment(equal=False)
        a, b = np.array(ids_a), np.array(ids_b)
        return align_tokens(a, np.cumsum(self._sizes_a[a]), b, np.cumsum(self._sizes_b[b]))


@lru_cache(maxsize=1)
def token_aligner(byte_vocabulary: str, piece_vocabulary: str) -> TokenAligner:
    """The aligner of a Python worker, which serves one task after the other."""
    return TokenAligner(byte_vocabulary, piece_vocabulary)


def cut_text(text: str, size: int) -> list[str]:
    """Parts of at least ``size`` characters, cut where both tokenizers start anew.

    The space at each cut belongs to neither part: every part is read with a space before it.
    """
    parts, at = [], 0
    while found := _WORD_START.search(text, at + size):
        parts.append(text[at : found.start()])
        at = found.start() + 1
    return [*parts, text[at:]]


def _with_fragments(rows: DataFrame, vocabularies: tuple[str, str]) -> DataFrame:
    """``rows`` with the fragment of their column ``text`` in its place."""
    keys = [c for c in rows.columns if c != "text"]

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = token_aligner(*vocabularies)
        for batch in batches:
            for at in range(0, len(batch), 128):
                part = batch.iloc[at : at + 128]
                found = pd.DataFrame(aligner.fragments(part["text"].tolist()), columns=Fragment._fields)
                yield pd.concat([part[keys].reset_index(drop=True), found], axis=1)

    return rows.mapInPandas(align, ", ".join(f"{c} {t}" for c, t in rows.select(*keys).dtypes) + f", {_FRAGMENT}")


def _long_texts(rows: DataFrame, vocabularies: tuple[str, str], part_chars: int) -> DataFrame:
    """Fragments of long texts, whose parts are aligned by different tasks and joined in a tree."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                parts = cut_text(row.text, part_chars)
                yield pd.DataFrame({"row": row.row, "doc_id": row.doc_id, "part": range(len(parts)), "text": parts})

    def join(group: pd.DataFrame) -> pd.DataFrame:
        ordered = group.sort_values("part")
        whole = join_fragments(Fragment(*f) for f in ordered[list(Fragment._fields)].itertuples(index=False))
        keys = ordered[["row", "doc_id", "part"]].iloc[:1].reset_index(drop=True)
        return pd.concat([keys, pd.DataFrame([whole], columns=Fragment._fields)], axis=1)

    keys = f"row long, doc_id {dict(rows.dtypes)['doc_id']}, part long"
    texts = stored(rows.withColumn("row", F.monotonically_increasing_id()))
    parts = texts.mapInPandas(cut, f"{keys}, text string").repartition("row", "part")
    fragments = stored(_with_fragments(parts, vocabularies))
    most = fragments.agg(F.max("part")).first()[0] or 0
    while most:
        shifted = fragments.withColumn("span", F.floor(F.col("part") / FRAGMENTS_AT_ONCE))
        joined = shifted.groupBy("row", "span").applyInPandas(join, f"{keys}, {_FRAGMENT}")
        fragments = joined.withColumn("part", F.floor(F.col("part") / FRAGMENTS_AT_ONCE))
        most //= FRAGMENTS_AT_ONCE
    return fragments.drop("row", "part")


def align_documents(
    documents: DataFrame, byte_vocabulary: str, piece_vocabulary: str, *, part_chars: int = PART_CHARS
) -> DataFrame:
    """The aligned tokens of a space and each document's text.

    Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, ``n_groups``, ``groups`` as in
    ``1,2|7;3|8``, and ``links``, one number for each pair of tokens that end together (see
    ``split_links``).

    NULL and empty texts, and texts whose bytes one of the vocabularies changes, have no tokens.  Repeated
    rows give a row each, other columns play no part, and an empty table gives an empty result.  Texts of
    more than ``part_chars`` characters are aligned in parts.
    """
    vocabularies = (byte_vocabulary, piece_vocabulary)
    rows = documents.select("doc_id", "text")
    size = F.coalesce(F.length("text"), F.lit(0))
    short = _with_fragments(rows.where(size.between(1, part_chars)), vocabularies)
    found = short.unionByName(_long_texts(rows.where(size > part_chars), vocabularies, part_chars))
    first = F.concat_ws("|", "head_a", "head_b")
    whole = F.when(F.col("groups") == "", first).otherwise(F.concat_ws(";", first, "groups"))
    counts = [F.when(F.col("equal"), F.col(c)).otherwise(0).alias(c) for c in ("n_a", "n_b", "n_groups")]
    none = F.array().cast("array<long>")
    aligned = found.select(
        "doc_id",
        *counts,
        F.when(F.col("equal"), whole).otherwise("").alias("groups"),
        F.when(F.col("equal"), F.col("links")).otherwise(none).alias("links"),
    )
    empty = rows.where(size == 0).select(
        "doc_id", *[F.lit(0).cast("long").alias(c) for c in ("n_a", "n_b", "n_groups")], F.lit("").alias("groups"),
        none.alias("links"),
    )
    return aligned.unionByName(empty)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``link``, the ``count`` of its pair of ids in the whole corpus, and whether that is the highest of
    its second id (``best``, ties included)."""
    counts = stored(aligned.select(F.explode("links").alias("link")).groupBy("link").count())
    second = (F.col("link") % MOST_IDS).alias("second")
    highest = counts.groupBy(second).agg(F.max("count").alias("highest"))
    joined = counts.withColumn("second", F.col("link") % MOST_IDS).join(highest, "second")
    return joined.select("link", "count", (F.col("count") == F.col("highest")).alias("best"))


def split_links(links: DataFrame) -> DataFrame:
    """``links`` with the two ids of ``link`` as ``id_a`` and ``id_b``."""
    return links.withColumns(
        {"id_a": F.floor(F.col("link") / MOST_IDS), "id_b": F.col("link") % MOST_IDS}
    ).drop("link")


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best``, its links that are the best of their second id, and ``count_sum``, the
    corpus-wide counts of its links added up."""
    numbered = stored_table(aligned.withColumn("row", F.monotonically_increasing_id()))
    each = numbered.select("row", F.explode("links").alias("link"))
    scores = each.join(lookup_side(stored(link_counts(numbered)), 2_000_000), "link").groupBy("row").agg(
        F.count_if("best").alias("n_best"), F.sum("count").alias("count_sum")
    )
    return numbered.join(scores, "row", "left").drop("row").na.fill(0, ["n_best", "count_sum"])


def token_alignment_table(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of every document align, with a check sum of the groups and the weight of its links.

    The vocabularies lie in ``tokenizer_dir``, by default ``$TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in (BYTE_VOCABULARY, PIECE_VOCABULARY)]
    aligned = align_documents(read_table(spark, source_dir, "documents"), *paths)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    scored = score_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", "links", digest))
    return scored.select(
        "doc_id", "n_a", "n_b", "n_groups", F.size("links").cast("long").alias("n_links"), "n_best", "count_sum",
        "groups_sha256",
    )
