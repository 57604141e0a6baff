"""Near-duplicate documents by b-bit MinHash.

1. Each text becomes a set of hashed word shingles, 128 minima of it, and the lowest 2 bits of every
   minimum packed into four numbers.  Texts with equal sets form one class, shown by one document.
2. Classes that share a band of five minima are candidates.  Each is compared with the smallest
   document of the band by counting equal bit pairs, corrected for chance matches.  Those that are
   not close to it are compared with the smallest among themselves, and so on until none is left.
   The pairs that look alike join classes to neighbourhoods.
3. Inside a neighbourhood all links are checked on the full sets.  Large neighbourhoods are dealt
   out in tiles, so no task holds more than a fixed number of shingles besides one text.

Two texts with a similarity of 0.8 share one of the 25 bands with probability 0.99995.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.graph import components
from tablewright.llm.storage import stored
from tablewright.sources import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 80
BANDS, BAND_ROWS = 25, 5
MINIMA = 128
# A class as close to a document as CLOSE_SIMILARITY has all its near-duplicates at NEIGHBOUR_SIMILARITY
# of that document or above, so it needs no other partner in the band.
NEIGHBOUR_SIMILARITY = 0.45
CLOSE_SIMILARITY = 0.75
TILE_SHINGLES = 2_000_000
TILE_CLASSES = 10_000

_RANDOM = np.random.default_rng(20240229)
_FACTORS = _RANDOM.integers(0, 2**63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 2**63, MINIMA, dtype=np.uint64)
_PLACES = _RANDOM.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLOCK = 2048
_EVEN_BITS = 0x5555555555555555


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _FACTORS[0]
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``width``-word shingles of a text, A-Z in lower case.

    A shorter text is one shingle; a text without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(hashes.tobytes(), seed=len(words))], np.uint64)
    last = len(words) - width + 1
    total = np.zeros(last, np.uint64)
    for k in range(width):
        total += _mix(hashes[k : k + last]) * _PLACES[k]
    return np.unique(_mix(total))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of the ``MINIMA`` hash functions over a set."""
    low = np.full(MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), _BLOCK):
        np.minimum(low, (shingles[k : k + _BLOCK, None] * _FACTORS + _SHIFTS).min(axis=0), out=low)
    return low


def sketch(documents: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles``, the set's check sum ``high`` and ``low``, ``bands`` and ``packed`` bits."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = np.arange(32, dtype=np.uint64) * np.uint64(2)
        for batch in batches:
            sets = [shingle_set(t, width) for t in batch["text"]]
            sums = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
            keys = np.frombuffer(b"".join(sums), np.int64).reshape(-1, 2)
            low = np.array([minima(s) for s in sets]).reshape(-1, MINIMA)
            packed = ((low & np.uint64(3)).reshape(-1, 4, 32) << places).sum(axis=2, dtype=np.uint64)
            banded = low[:, : BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS)
            bands = _mix((banded * _PLACES[:BAND_ROWS]).sum(axis=2, dtype=np.uint64) + _SHIFTS[:BANDS])
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(s) for s in sets],
                    "high": keys[:, 0],
                    "low": keys[:, 1],
                    "bands": list(bands.view(np.int64)),
                    "packed": list(packed.view(np.int64)),
                }
            )

    schema = "doc_id long, n_shingles long, high long, low long, bands array<long>, packed array<long>"
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(rows, schema)


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity from packed 2-bit minima: the share of equal ones, less what chance makes equal."""

    def unequal(x: Column, y: Column) -> Column:
        return F.bit_count((x.bitwiseXOR(y)).bitwiseOR(F.shiftrightunsigned(x.bitwiseXOR(y), 1)).bitwiseAND(_EVEN_BITS))

    equal = 1 - F.aggregate(F.zip_with(a, b, unequal), F.lit(0), lambda s, x: s + x) / MINIMA
    return (equal - 0.25) / 0.75


def _tiles(node: str) -> Column:
    """The tiles of ``node`` when its group is dealt into ``parts``: every two parts meet in one tile."""
    part = F.pmod(F.xxhash64(node), F.col("parts")).cast("int")
    return F.when(F.col("parts") == 1, F.array(F.lit("0"))).otherwise(
        F.transform(
            F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: x != part),
            lambda x: F.concat_ws("-", F.least(x, part).cast("string"), F.greatest(x, part).cast("string")),
        )
    )


def alike_in_band(rows: np.ndarray) -> np.ndarray:
    """Pairs that join documents which look alike, from rows of a ``doc_id`` and its packed bits.

    The smallest document is compared with all others; those not close to it stay for the next round.
    Each document comes at most once, with the smallest one that it is joined to.
    """
    rows = rows[np.argsort(rows[:, 0])]
    ids, bits = rows[:, 0], rows[:, 1:]
    group = np.arange(len(ids))
    left = group
    while len(left) > 1:
        first, left = left[0], left[1:]
        unequal = bits[left] ^ bits[first]
        unequal = np.bitwise_count((unequal | (unequal >> 1)) & _EVEN_BITS).sum(axis=1, dtype=np.int64)
        similarity = (0.75 - unequal / MINIMA) / 0.75
        joined = np.unique(np.append(group[left[similarity >= NEIGHBOUR_SIMILARITY]], group[first]))
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
        left = left[similarity < CLOSE_SIMILARITY]
    return np.column_stack([ids, ids[group]])[group != np.arange(len(ids))]


def neighbours(classes: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of classes that share a band and look alike; ``b`` is the smaller one.

    All rows of a band meet its smallest document in a join, which takes large groups of near copies
    apart.  The rows not close to it are compared band by band, in tiles if there are many.
    """
    banded = classes.select("doc_id", F.explode("bands").alias("band"))
    first = banded.groupBy("band").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    pairs = (
        banded.join(first, "band")
        .where("doc_id != b")
        .groupBy(F.col("doc_id").alias("a"), "b")
        .agg(F.collect_list("band").alias("shared"))
    )
    bits = classes.select("doc_id", "packed")
    x, y = bits.alias("x"), bits.alias("y")
    compared = stored(
        pairs.join(x, F.col("a") == F.col("x.doc_id"))
        .join(y, F.col("b") == F.col("y.doc_id"))
        .select("a", "b", "shared", "x.packed", estimated_similarity(F.col("x.packed"), F.col("y.packed")).alias("s"))
        .select("a", "b", "s", *[F.when(F.col("s") < CLOSE_SIMILARITY, F.col(c)).alias(c) for c in ("shared", "packed")])
    )
    apart = compared.select("a", F.explode("shared").alias("band"), "packed")
    parts = apart.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    tiles = (
        apart.join(parts.select("band", F.ceil(F.col("n") / TILE_CLASSES).cast("int").alias("parts")), "band")
        .select("band", F.explode(_tiles("a")).alias("tile"), F.concat(F.array("a"), "packed").alias("row"))
        .groupBy("band", "tile")
        .agg(F.flatten(F.collect_list("row")).alias("rows"))
        .select("rows")
    )

    def alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [alike_in_band(rows.reshape(-1, 5)) for rows in batch["rows"]]
            if found:
                yield pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    return (
        compared.where(F.col("s") >= NEIGHBOUR_SIMILARITY)
        .select("a", "b")
        .union(tiles.mapInPandas(alike, "a long, b long"))
    )


def linked_groups(sets: list[np.ndarray], min_percent: int = MIN_PERCENT) -> np.ndarray:
    """A group number per set; sets are in one group if links of ``min_percent`` similarity connect them.

    Each set reached counts its common shingles with all sets not yet reached through lists of the
    sets that hold a shingle.  The lists are cut to the unreached sets as those become fewer.
    """
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    _, word = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(word, kind="stable")
    holder = np.repeat(np.arange(len(sets)), sizes)[order]
    start = np.searchsorted(word[order], np.arange(word.max() + 2))
    group = np.full(len(sets), -1)
    listed = len(sets)
    for seed in range(len(sets)):
        if group[seed] >= 0:
            continue
        group[seed] = seed
        waiting = [seed]
        while waiting:
            i = waiting.pop()
            own = word[ends[i] - sizes[i] : ends[i]]
            count = start[own + 1] - start[own]
            at = np.repeat(start[own] - np.cumsum(count) + count, count) + np.arange(count.sum())
            common = np.bincount(holder[at], minlength=len(sets))
            found = np.flatnonzero((group < 0) & (100 * common >= min_percent * (sizes + sizes[i] - common)))
            group[found] = seed
            waiting.extend(found.tolist())
            left = int((group < 0).sum())
            if left < 0.7 * listed:
                keep = group[holder] < 0
                start = np.concatenate([[0], np.cumsum(keep)])[start]
                holder, listed = holder[keep], left
    return group


def _checked_links(texts: DataFrame, width: int, min_percent: int) -> DataFrame:
    """(``a``, ``b``): each document of a tile with the smallest one that confirmed links connect it to."""

    def link(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("doc_id", ignore_index=True)
        group = linked_groups([shingle_set(t, width) for t in tile["text"]], min_percent)
        ids = tile["doc_id"].to_numpy()
        return pd.DataFrame({"a": ids, "b": ids[group]})[group != np.arange(len(ids))]

    return texts.groupBy("area", "tile").applyInPandas(link, "a long, b long")


def near_duplicates(documents: DataFrame, *, width: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept``, one row per row of ``documents``.

    Documents are linked if their shingle sets have at least ``min_percent`` percent in common.  A
    component is named after its smallest ``doc_id``, which is the one kept.  NULL, empty and blank
    texts are linked with nothing.  Rows that repeat one ``doc_id`` count as copies of one document.
    Other columns play no part.  An empty table gives an empty result.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(sketch(docs, width))
    filled = sketches.where("n_shingles > 0")
    class_ids = filled.groupBy("high", "low").agg(F.min("doc_id").alias("class_id"))
    classes = stored(
        filled.join(class_ids.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
        .select("doc_id", "n_shingles", "bands", "packed")
    )
    areas = components(neighbours(classes))
    members = stored(areas.join(classes.select(F.col("doc_id").alias("node"), "n_shingles"), "node"))
    parts = members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / TILE_SHINGLES).cast("int").alias("parts"))
    dealt = members.join(parts, "root").select(
        F.col("node").alias("doc_id"), F.col("root").alias("area"), F.explode(_tiles("node")).alias("tile")
    )
    links = _checked_links(docs.join(dealt, "doc_id"), width, min_percent)
    roots = components(links)
    class_roots = class_ids.join(roots, F.col("class_id") == F.col("node"), "left").select(
        "high", "low", F.coalesce("root", "class_id").alias("root")
    )
    component = F.when(F.col("n_shingles") > 0, F.col("root")).otherwise(F.col("doc_id"))
    return (
        sketches.select("doc_id", "n_shingles", "high", "low")
        .join(class_roots, ["high", "low"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def keep_first(documents: DataFrame, **limits) -> DataFrame:
    """One row of ``documents`` for each group of near-duplicates, with its columns unchanged.

    Of rows that share the kept ``doc_id`` one stays.  Rows without a ``doc_id`` stay unjudged.
    """
    named = documents.where("doc_id is not null")
    found = near_duplicates(named, **limits)
    repeated = found.groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    kept = stored(repeated.where("kept").select("doc_id", "n"))
    once = named.join(kept.where("n = 1"), "doc_id", "left_semi").select(*documents.columns)
    more = named.join(kept.where("n > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*documents.columns)
    return once.union(more).union(documents.where("doc_id is null"))


def near_duplicates_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicates among all documents, on shingles of four words."""
    return near_duplicates(read_table(spark, source_dir, "documents"), width=4)
