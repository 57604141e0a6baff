"""Packing tokenized documents into sequences of a fixed length.

Each task tokenizes its documents as they come and collects pieces until they fill a number of
sequences exactly; the document on the edge is cut there.  Karmarkar-Karp differencing deals the
pieces of such a pool to windows of nearly equal length, and what a window has beyond the capacity
is cut off and fills the windows that have room.
"""

from __future__ import annotations

import heapq
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources import read_table

CAPACITY = 4096
END_ID = 2
POOL_WINDOWS = 128
VOCABULARY = "word_bpe_49k.json"

_MARKS = b"!#$%&*,.:;?"
_KNOWN_WORDS = 2_000_000
_TEXTS_AT_ONCE = 256


class WordTokenizer:
    """Token ids of texts under a vocabulary that never joins words across white space.

    The ids of a word do not depend on its neighbours, so known words are looked up instead of being
    split again.  Upper case means nothing to the vocabulary, and marks behind a letter or digit are
    tokens of their own, so "Word," is looked up as "word" and ",".  Texts that mention a special
    token go to the tokenizer whole.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, normalizers

        self._tokenizer = Tokenizer.from_file(path)
        # For lower-case ASCII words, which normalizing leaves as they are.
        self._ascii = Tokenizer.from_file(path)
        self._ascii.normalizer = normalizers.Sequence([])
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._known: dict[bytes, bytes] = {}

    def _encode(self, texts: list[str], ascii_words: bool = False) -> list[bytes]:
        tokenizer = self._ascii if ascii_words else self._tokenizer
        return [array("I", x.ids).tobytes() for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: set[bytes]) -> None:
        known, parts = self._known, {}
        for word in new:
            bare = word.rstrip(_MARKS)
            parts[word] = (bare, word[len(bare) :]) if bare[-1:].isalnum() else (word, b"")
        lacking = set(chain.from_iterable(parts.values())).difference(known)
        plain = [x for x in lacking if x.isascii()]
        other = list(lacking.difference(plain))
        known.update(zip(plain, self._encode([x.lower().decode() for x in plain], ascii_words=True)))
        known.update(zip(other, self._encode([x.decode() for x in other])))
        known.update([(word, known[bare] + known[marks]) for word, (bare, marks) in parts.items()])

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each whole text; words that are new to all of them are encoded together."""
        same_case = [t.lower() if t.isascii() else t for t in texts]
        plain = [not any(s in t for s in self._special) for t in same_case]
        # As bytes, texts are split at ASCII white space only.
        split = [t.encode().split() if p else [] for t, p in zip(same_case, plain)]
        if len(self._known) > _KNOWN_WORDS:
            self._known.clear()
        self._learn(set().union(*split).difference(self._known))
        look_up = self._known.__getitem__
        return [
            np.frombuffer(b"".join(map(look_up, words)) if p else self._encode([t])[0], np.uint32)
            for t, p, words in zip(texts, plain, split)
        ]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a Python worker, which keeps its known words from one task to the next."""
    return WordTokenizer(path)


def difference_windows(lengths: list[int], windows: int) -> list[list[int]]:
    """Deal items to ``windows`` lists of nearly equal total length (Karmarkar-Karp).

    Every item starts as a partial partition with one filled window.  The two partitions with the
    largest imbalance are merged again and again, the fullest windows of one with the emptiest of the
    other.  Only the filled windows of a partition are stored.
    """
    if not lengths:
        return [[] for _ in range(windows)]
    # (-imbalance, tie-breaker, [(load above the emptiest window, items), ...])
    heap = [(-n, i, [(n, [i])]) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    turn = len(lengths)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        free = windows - len(a) - len(b)
        if free >= 0:
            merged = a + b
        else:
            a.sort(key=lambda w: -w[0])
            b.sort(key=lambda w: w[0])
            alone = len(a) + free
            pairs = [(x[0] + y[0], x[1] + y[1]) for x, y in zip(a[alone:], b)]
            merged = a[:alone] + pairs + b[len(a) - alone :]
        low = min(w[0] for w in merged) if len(merged) == windows else 0
        merged = [(n - low, items) for n, items in merged]
        heapq.heappush(heap, (-max(n for n, _ in merged), turn, merged))
        turn += 1
    dealt = [items for _, items in heap[0][2]]
    return dealt + [[] for _ in range(windows - len(dealt))]


def pack_pool(lengths: list[int], capacity: int = CAPACITY) -> list[list[tuple[int, int, int]]]:
    """Windows of (item, start, length) pieces, none longer than ``capacity``.

    There are as many windows as the total needs, so the count rises when the capacity is exceeded.
    """
    windows = -(-sum(lengths) // capacity)
    packed, spare = [], []
    for items in difference_windows(lengths, windows):
        room, pieces = capacity, []
        for i in items:
            used = min(room, lengths[i])
            if used:
                pieces.append((i, 0, used))
            if used < lengths[i]:
                spare.append((i, used, lengths[i] - used))
            room -= used
        packed.append((room, pieces))
    for room, pieces in packed:
        while room and spare:
            i, start, length = spare.pop()
            used = min(room, length)
            pieces.append((i, start, used))
            if used < length:
                spare.append((i, start + used, length - used))
            room -= used
    return [pieces for _, pieces in packed if pieces]


def pack_documents(
    documents: DataFrame, vocabulary: str, *, capacity: int = CAPACITY, pool_windows: int = POOL_WINDOWS
) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``capacity`` tokens.

    A document is its token ids and then ``END_ID``; NULL and empty texts are that one id.  ``start``
    counts its ids before the piece, ``offset`` the ids before it in the sequence; ``ids_crc32`` is
    the check sum of the piece's ids as little-endian 32-bit numbers.  Sequences are full, but for the
    last one of each input partition.  Repeated rows are packed one by one, and other columns play no
    part.  An empty table gives an empty result.
    """
    from pyspark import TaskContext

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        tokenizer = word_tokenizer(vocabulary)
        sequence = TaskContext.get().partitionId() << 36
        most = capacity * pool_windows
        pool: list[tuple] = []
        held = 0

        def packed() -> pd.DataFrame:
            nonlocal sequence
            rows = []
            for pieces in pack_pool([len(ids) for _, _, ids, _ in pool], capacity):
                offset = 0
                for i, at, length in pieces:
                    doc_id, start, ids, total = pool[i]
                    check = zlib.crc32(ids[at : at + length].tobytes())
                    rows.append((doc_id, start + at, length, check, total, sequence, offset))
                    offset += length
                sequence += 1
            columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            return pd.DataFrame(rows, columns=columns).astype({c: "int64" for c in columns[1:]})

        def encoded(batch: pd.DataFrame) -> Iterator[tuple]:
            for at in range(0, len(batch), _TEXTS_AT_ONCE):
                part = batch.iloc[at : at + _TEXTS_AT_ONCE]
                yield from zip(part["doc_id"].astype("Int64"), tokenizer.ids([t or "" for t in part["text"]]))

        for batch in batches:
            for doc_id, ids in encoded(batch):
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                start, total = 0, len(ids)
                while start < total:
                    # Long documents enter in parts of a window, so a window can hold any of them.
                    length = min(capacity, total - start, most - held)
                    pool.append((doc_id, start, ids[start : start + length], total))
                    start, held = start + length, held + length
                    if held == most:
                        yield packed()
                        pool, held = [], 0
        if pool:
            yield packed()

    schema = (
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    )
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(pack, schema)


def packing_table(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed; the vocabulary lies in ``tokenizer_dir``, by default ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, source_dir, "documents"), os.path.join(folder, VOCABULARY))
