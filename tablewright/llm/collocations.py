"""Phrases whose words occur together more often than their parts suggest.

Words are replaced by 64-bit codes, and phrases grow by one word at a time: a phrase can only be frequent if
what remains without its first or last word is.  So each pass over the corpus counts pairs of a frequent
phrase and the word behind it.  The most frequent phrases and words have ranks, which divide their pairs into
square tiles.  Full tiles are counted by direct address in a dense table, all other pairs by sorting, and
every task hands on sums only.  Frequent pairs become the phrases of the next pass, with ranks of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.storage import stored, stored_table
from tablewright.sources import read_table

MIN_COUNT = 30
MOST_WORDS = 4
CONTAINED_PERCENT = 80
SCALE = 2_000_000
TOP = 2000
UNKNOWN_LANGUAGE = "und"

TILE = 1024
RANKS = 4 * TILE
# A tile is counted in a dense table if it gets at least this many pairs at once.
FULL_TILE = TILE * TILE // 16
PAIRS_AT_ONCE = 4_000_000
# Frequent phrases are marked in a table of this many bits, whatever their number.
FILTER_BITS = 1 << 27

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BREAKS = ".,;:!?\x0b\x0c\r"
_END = "\n"


def _mix(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The code of a phrase from that of its words but the last, and that of the last."""
    x = first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + last.astype(np.uint64)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(29))).astype(np.int64)


def phrase_codes(words: np.ndarray) -> np.ndarray:
    """The codes of phrases, given as a matrix of word codes with a phrase in each row."""
    codes = words[:, 0]
    for i in range(1, words.shape[1]):
        codes = _mix(codes, words[:, i])
    return codes


def tokens(text: Column) -> Column:
    """Words of ``text`` with A-Z in lower case, and a line feed wherever a piece of text ends."""
    plain = F.translate(F.coalesce(text, F.lit("")), _UPPER + _BREAKS, _UPPER.lower() + _END * len(_BREAKS))
    apart = F.concat(F.replace(plain, F.lit(_END), F.lit(f" {_END} ")), F.lit(f" {_END}"))
    return F.filter(F.split(apart, r"[\x20\x09]+"), lambda t: t != "")


def _code(language: Column, word: Column) -> Column:
    return F.xxhash64(language, word)


def _is_marked(marks: np.ndarray, codes: np.ndarray) -> np.ndarray:
    place = codes & (FILTER_BITS - 1)
    return (marks[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0


def _marks(phrases: DataFrame) -> np.ndarray:
    """A bit for every phrase of ``phrases``, at the low bits of its code.

    Other phrases may share a bit.  They are counted in vain then, and fail the minimum count.
    """
    place = F.col("code").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    parts = phrases.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    marks = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.toLocalIterator():
        bits = np.frombuffer(row.bits, np.uint8)
        marks[(row.part - 1) * len(bits) : row.part * len(bits)] = bits
    return marks


def _ranked(phrases: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The codes of the most frequent phrases in ascending order, and the rank of each."""
    top = phrases.orderBy(F.desc("n"), "code").limit(RANKS).select("code").toPandas()["code"].to_numpy(np.int64)
    order = np.argsort(top)
    return top[order], order


def _ranks(codes: np.ndarray, ranked: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    known, ranks = ranked
    if not len(known):
        return np.full(len(codes), -1)
    at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
    return np.where(known[at] == codes, ranks[at], -1)


def count_pairs(
    first: np.ndarray, last: np.ndarray, first_ranked: tuple, last_ranked: tuple
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Arrays of first code, last code and count of the pairs ``(first[i], last[i])``."""
    a, b = _ranks(first, first_ranked), _ranks(last, last_ranked)
    ranked = (a >= 0) & (b >= 0)
    tile = np.where(ranked, a // TILE * (RANKS // TILE) + b // TILE, -1)
    sizes = np.bincount(tile[ranked], minlength=1)
    by_rank = [known[np.argsort(ranks)] for known, ranks in (first_ranked, last_ranked)]
    for full in np.flatnonzero(sizes >= FULL_TILE):
        inside = tile == full
        counts = np.bincount(a[inside] % TILE * TILE + b[inside] % TILE)
        cells = np.flatnonzero(counts)
        row, column = divmod(int(full), RANKS // TILE)
        yield by_rank[0][row * TILE + cells // TILE], by_rank[1][column * TILE + cells % TILE], counts[cells]
        tile[inside] = -2
    rest = tile > -2
    first, last = first[rest], last[rest]
    _, at, counts = np.unique(_mix(first, last), return_index=True, return_counts=True)
    yield first[at], last[at], counts


def _longer_phrases(corpus: DataFrame, words: DataFrame, phrases: DataFrame, size: int, min_count: int) -> DataFrame:
    """Frequent phrases of ``size`` words as ``code``, ``first`` (the phrase without its last word), ``last``
    and ``n``.  ``phrases`` holds those that are one word shorter."""
    context = corpus.sparkSession.sparkContext
    tables = context.broadcast((_marks(phrases), _ranked(phrases), _ranked(words)))

    def pairs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The phrases in ``codes`` that may be frequent, and the words behind them."""
        inside, shorter = codes != 0, codes
        for i in range(1, size - 1):
            shorter = _mix(shorter[:-1], codes[i:])
            inside = inside[:-1] & (codes[i:] != 0)
        known = np.flatnonzero(inside)
        known = known[_is_marked(tables.value[0], shorter[known])]
        # The phrase that starts one word later must be frequent, too.
        at = known[:-1][np.diff(known) == 1]
        return shorter[at], codes[at + size - 1]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number = [], 0

        def counted() -> Iterator[pa.RecordBatch]:
            first, last = (np.concatenate(x) for x in zip(*held))
            for columns in count_pairs(first, last, *tables.value[1:]):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["first", "last", "n"])

        for batch in batches:
            codes = batch.column(0).flatten().to_numpy(zero_copy_only=False)
            held.append(pairs(codes))
            number += len(held[-1][0])
            if number >= PAIRS_AT_ONCE:
                yield from counted()
                held, number = [], 0
        if number:
            yield from counted()

    @F.pandas_udf("long")
    def code(first: pd.Series, last: pd.Series) -> pd.Series:
        return pd.Series(_mix(first.to_numpy(np.int64), last.to_numpy(np.int64)))

    sums = corpus.select("codes").mapInArrow(count, "first long, last long, n long").groupBy("first", "last")
    frequent = sums.agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    return stored(frequent.select(code("first", "last").alias("code"), "first", "last", "n"))


def frequent_phrases(
    corpus: DataFrame, words: DataFrame, *, min_count: int = MIN_COUNT, most_words: int = MOST_WORDS
) -> DataFrame:
    """``code``, ``words`` (an array of word codes) and ``n`` of all phrases of two to ``most_words`` words
    that occur at least ``min_count`` times.

    ``corpus`` has arrays of word ``codes``, with 0 between pieces of text and at the end; ``words`` has the
    ``code`` and count ``n`` of every frequent word.
    """
    shorter = words.select("code", F.array("code").alias("words"), "n")
    found = None
    for size in range(2, most_words + 1):
        longer = _longer_phrases(corpus, words, shorter, size, min_count)
        start = shorter.select(F.col("code").alias("first"), "words")
        shorter = longer.join(start, "first").select(
            "code", F.concat("words", F.array("last")).alias("words"), "n"
        )
        found = shorter if found is None else found.union(shorter)
    return stored(found)


def _with_parts(phrases: DataFrame) -> DataFrame:
    """``phrases`` with the codes of the phrases inside them.

    ``heads`` and ``rests`` are the two parts for a cut after each word, ``inner`` all shorter phrases of two
    or more words.
    """

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["words"].str.len()):
                words = np.stack(part["words"].to_list())
                cuts = range(1, size)
                heads = np.stack([phrase_codes(words[:, :k]) for k in cuts], 1)
                rests = np.stack([phrase_codes(words[:, k:]) for k in cuts], 1)
                spans = [(i, i + n) for n in range(2, size) for i in range(size - n + 1)]
                inner = [phrase_codes(words[:, i:j]) for i, j in spans]
                inner = np.stack(inner, 1) if inner else np.empty((len(part), 0), np.int64)
                yield part.assign(heads=list(heads), rests=list(rests), inner=list(inner))

    return phrases.mapInPandas(
        add, "code long, words array<long>, n long, heads array<long>, rests array<long>, inner array<long>"
    )


def score_phrases(phrases: DataFrame, words: DataFrame, contained_percent: int = CONTAINED_PERCENT) -> DataFrame:
    """``code``, ``words``, ``a``, ``l``, ``r`` and ``score`` of the phrases that stand for themselves.

    A phrase is cut where its two parts, which occur ``l`` and ``r`` times, explain it best.  One that lies in
    a longer phrase with ``contained_percent`` of its own count drops out.
    """
    parts = stored(_with_parts(phrases))
    counts = words.select("code", "n").union(phrases.select("code", "n"))
    heads, rests = (counts.select(F.col("code").alias(c), F.col("n").alias(n)) for c, n in (("head", "l"), ("rest", "r")))
    cuts = parts.select("code", F.col("n").alias("a"), F.posexplode(F.arrays_zip("heads", "rests")).alias("k", "cut"))
    cuts = cuts.select("code", "a", "k", F.col("cut.heads").alias("head"), F.col("cut.rests").alias("rest"))
    wide = F.col("a").cast("decimal(20,0)") * SCALE
    total = F.col("l").cast("decimal(20,0)") + F.col("r")
    # Remainder and quotient are whole decimals, so nothing is rounded.
    score = ((wide - wide % total) / total).cast("long")
    best = (
        cuts.join(heads, "head").join(rests, "rest")
        .groupBy("code").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    longer = parts.select(F.explode("inner").alias("code"), "n").groupBy("code").agg(F.max("n").alias("longer"))
    alone = F.col("longer").isNull() | (100 * F.col("longer") < contained_percent * F.col("n"))
    return (
        parts.join(longer, "code", "left").where(alone).join(best, "code")
        .select("code", "words", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")
    )


def collocations(
    documents: DataFrame,
    *,
    min_count: int = MIN_COUNT,
    most_words: int = MOST_WORDS,
    contained_percent: int = CONTAINED_PERCENT,
    top: int = TOP,
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` counts a phrase, ``l`` and ``r`` its parts, ``n`` all words of the language, over the whole texts of
    all ``documents`` (``text`` and ``lang``).  ``score`` is ``2,000,000 * a / (l + r)``, rounded down.  Words
    and phrases are told apart by 64-bit codes.

    NULL texts are read as empty, and texts without a language belong to ``und``.  Repeated rows count each
    time, other columns play no part, and an empty table gives an empty result.
    """
    language = F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE))
    texts = documents.select(language.alias("lang"), tokens(F.col("text")).alias("tokens"))
    codes = F.transform("tokens", lambda t: F.when(t == _END, 0).otherwise(_code(F.col("lang"), t)))
    corpus = stored_table(texts.select(codes.alias("codes")))
    counted = texts.select("lang", F.explode("tokens").alias("word")).where(F.col("word") != _END)
    vocabulary = stored(counted.groupBy("lang", "word").agg(F.count("*").alias("n")))
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))
    words = vocabulary.where(F.col("n") >= min_count).withColumn("code", _code(F.col("lang"), F.col("word")))

    phrases = frequent_phrases(corpus, words, min_count=min_count, most_words=most_words)
    scored = stored(score_phrases(phrases, words, contained_percent))
    spelled = (
        scored.select("code", F.posexplode("words").alias("at", "word_code"))
        .join(words.select(F.col("code").alias("word_code"), "lang", "word"), "word_code")
        .groupBy("code", "lang")
        .agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("parts"))
        .select("code", "lang", F.array_join(F.col("parts.word"), " ").alias("phrase"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.join(spelled, "code").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def collocations_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest phrases of every language in the documents."""
    return collocations(read_table(spark, source_dir, "documents"))
