"""Personal data: find protected values, and the terms that give them away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern.  The words
of the same texts are then weighed by corpus co-occurrence: a term discloses a value if it comes with it
in different texts and hardly occurs elsewhere, so that seeing the term tells who is meant.  Disclosing
terms are treated as personal data wherever they occur.  All steps are native column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.storage import lookup_side, stored, stored_table
from tablewright.llm.text import bind
from tablewright.sources import read_table

# A match starts where its first run of characters starts or where the last match ended, and takes
# whole runs, so long runs are read once.  Patterns of digits take the first digit before they look back,
# so that other characters are passed over at once.
_LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
# Digits with at most one blank or hyphen between them, 16 to 19 in the whole chain.
CARD = r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

TERM = "term"
# Words on each side that make up the passage around a value.
NEAR_WORDS = 3
MIN_SHARE = 0.5
MIN_BITS = 8.0
COPY_SIGNS = 8
MOST_TERMS = 5000

_TOLD, _ID = "__told", "__id"
_SPANS = "array<struct<start:int,end:int,value:string,near:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _ip_in_range(value: Column) -> Column:
    def small(part: Column) -> Column:
        bare = F.ltrim(part, F.lit("0"))
        return (F.length(bare) < 3) | ((F.length(bare) == 3) & (bare <= "255"))

    return F.forall(F.split(value, r"\."), small)


def _passes_luhn(value: Column) -> Column:
    digits = F.split(F.reverse(_digits(value)), "")
    parts = F.transform(
        digits, lambda d, i: bind(d.cast("int") * (i % 2 + 1), lambda x: F.when(x > 9, x - 9).otherwise(x))
    )
    return F.aggregate(parts, F.lit(0), lambda a, b: a + b) % 10 == 0


def _phone_length(value: Column) -> Column:
    return F.length(_digits(value)).between(8, 15)


# In the order in which spans are listed: a character that every match has, the pattern, and what
# makes a match valid.
KINDS = {
    "email": ("@", EMAIL, lambda v: F.lit(True)),
    "ip": (".", IP, _ip_in_range),
    "card": ("", CARD, _passes_luhn),
    "phone": ("+", PHONE, _phone_length),
}


def _found(text: Column, pattern: Column | str) -> Column:
    """All matches of ``pattern`` with their places in code points and the words around them.

    The text between the matches gives the places: each match starts where the lengths so far end.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern

    def place(s: Column) -> Column:
        def add(state: Column, i: Column) -> Column:
            start = state["at"] + F.length(s["gaps"][i])
            end = start + F.length(s["hits"][i])
            near = F.concat_ws(
                " ",
                F.substring_index(F.btrim(s["gaps"][i]), " ", -NEAR_WORDS),
                F.substring_index(F.btrim(s["gaps"][i + 1]), " ", NEAR_WORDS),
            )
            span = F.struct(start.alias("start"), end.alias("end"), s["hits"][i].alias("value"), near.alias("near"))
            return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

        none = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
        return F.aggregate(F.sequence(F.lit(0), F.size(s["hits"]) - 1), none, add, lambda state: state["spans"])

    pieces = F.struct(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("hits"), F.split(text, pattern, -1).alias("gaps")
    )
    return F.when(F.regexp(text, pattern), bind(pieces, place)).otherwise(F.array().cast(_SPANS))


def _values(text: Column, kind: str) -> Column:
    """The spans of one kind of protected value; matches that are no such value drop out."""
    sign, pattern, valid = KINDS[kind]
    spans = F.filter(_found(text, pattern), lambda s: valid(s["value"]))
    return F.when(F.contains(text, F.lit(sign)), spans).otherwise(F.array().cast(_SPANS))


def terms(text: Column) -> Column:
    """The distinct lower-case words of ``text``, stripped of punctuation, that have a letter."""
    found = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}](?:[^\x20\x09-\x0D]*[\p{L}\p{N}])?"), F.lit(0))
    return F.filter(F.array_distinct(found), lambda w: F.regexp(w, F.lit(r"\p{L}")))


def _context_signs(near: Column, words_of_text: Column) -> Column:
    """Numbers of which texts with the same passage, and near copies of a text, share at least one.

    The first stands for the words around a value, each other one for three minima of the text's words.
    """

    def minimum(seed: int) -> Column:
        return F.array_min(F.transform(words_of_text, lambda t: F.xxhash64(F.lit(seed), t)))

    alike = [F.xxhash64(F.lit(k), *[minimum(3 * k + i) for i in range(3)]) for k in range(COPY_SIGNS)]
    return F.array(F.xxhash64(near), *alike)


def _all_values(text: Column) -> Column:
    return F.concat(*[_values(text, kind) for kind in KINDS])


def value_holders(documents: DataFrame) -> DataFrame:
    """``doc_id``, protected values (``spans``) and distinct ``terms`` of every document that holds a value."""
    spans = F.transform(_all_values(F.coalesce("text", F.lit(""))), lambda s: F.struct(s["value"], s["near"]))
    holders = documents.select("doc_id", spans.alias("spans"), "text").where(F.size("spans") > 0)
    return stored_table(holders.select("doc_id", "spans", terms(F.col("text")).alias("terms")))


def value_contexts(holders: DataFrame) -> DataFrame:
    """``value`` and the ``terms`` of every document that holds it, and whether it is a ``new`` context.

    Of copies of a document, or of the passage around the value, one is new.  Values with a single passage
    are left out, since nothing tells their owner's name from the other words.
    """
    once = F.filter("spans", lambda s, i: F.array_position(F.col("spans.value"), s["value"]) == i + 1)
    each = holders.select("doc_id", "terms", F.explode(once).alias("s")).select("doc_id", "terms", "s.value", "s.near")
    often = each.groupBy("value").agg(F.min("near").alias("a"), F.max("near").alias("b")).where("a != b")
    signed = stored(
        each.join(often.select("value"), "value").select(
            "value", F.xxhash64("doc_id").alias("place"), "terms",
            _context_signs(F.col("near"), F.col("terms")).alias("signs"),
        )
    )
    by_sign = signed.select("value", "place", F.posexplode("signs").alias("k", "sign"))
    first = by_sign.groupBy("value", "k", "sign").agg(F.min("place").alias("first"))
    own = by_sign.join(first, ["value", "k", "sign"]).groupBy("value", "place").agg(F.min("first").alias("first"))
    told = signed.join(own, ["value", "place"]).dropDuplicates(["value", "place"])
    return told.select("value", "terms", (F.col("place") == F.col("first")).alias("new"))


def disclosing_terms(documents: DataFrame, *, min_share: float = MIN_SHARE, min_bits: float = MIN_BITS) -> DataFrame:
    """``term`` of each word that gives a protected value away, wherever both stand in a text.

    Copies count once.  The share of the term's documents that hold the value is estimated with half a document
    added on either side.  Its lower confidence bound must pass ``min_share``, which takes two contexts or more,
    and the term must make the value 2 ** ``min_bits`` times as likely as it is in the whole corpus.  Words that
    hold a protected value themselves are no terms.

    More documents with a term only lower its estimate.  So the documents with protected values, which are few,
    rule out most words for certain before the rest are counted in the whole corpus.
    """
    total = documents.agg(F.count("*").alias("n")).scalar()
    holders = value_holders(documents)
    contexts = stored(value_contexts(holders))
    around = contexts.groupBy("value").agg(F.count_if("new").alias("around"))
    found = contexts.select("value", "new", F.explode("terms").alias("term")).groupBy("value", "term")
    counted = found.agg(F.count_if("new").alias("together"), F.count_if(~F.col("new")).alias("copies"))
    part_of_value = F.contains(F.lower("value"), F.col("term")) | (F.size(_all_values(F.col("term"))) > 0)
    pairs = stored(counted.where("together > 1").where(~part_of_value).join(around, "value"))

    def telling(pairs: DataFrame, words: DataFrame) -> DataFrame:
        """The ``pairs`` whose term passes both limits if it occurs in no other documents than those of ``words``."""
        known = lookup_side(stored(pairs.select("term").distinct()))
        counts = words.join(known, "term", "left_semi").groupBy("term").agg(F.count("*").alias("documents"))
        held = F.greatest(F.col("documents") - F.col("copies"), F.col("together"))
        share = (F.col("together") + 0.5) / (held + 1)
        least = share - F.sqrt(share * (1 - share) / (held + 2))
        passes = (least > min_share) & (F.log2(share * total / F.col("around")) >= min_bits)
        return pairs.join(counts, "term").where(passes).select(pairs.columns)

    possible = stored(telling(pairs, holders.select(F.explode("terms").alias("term"))))
    return telling(possible, documents.select(F.explode(terms(F.col("text"))).alias("term"))).select("term").distinct()


def _with_telling_terms(documents: DataFrame, **thresholds) -> DataFrame:
    """``documents`` with an array of the disclosing terms in their texts, as the column ``_TOLD``.

    Up to ``MOST_TERMS`` terms are compared with each text where it lies; more are joined to the documents.
    """
    telling = stored(disclosing_terms(documents.select("doc_id", "text"), **thresholds))
    known = [row.term for row in telling.limit(MOST_TERMS + 1).collect()]
    if not known:
        return documents.withColumn(_TOLD, F.array().cast("array<string>"))
    if len(known) <= MOST_TERMS:
        return documents.withColumn(_TOLD, F.array_intersect(terms(F.col("text")), F.split(F.lit(" ".join(known)), " ")))
    hits = documents.select(F.col("doc_id").alias(_ID), F.explode(terms(F.col("text"))).alias("term"))
    told = hits.join(telling, "term").groupBy(_ID).agg(F.collect_set("term").alias(_TOLD))
    return documents.join(told, F.col("doc_id") == F.col(_ID), "left").drop(_ID)


def _term_spans(text: Column) -> Column:
    """The places of the terms in ``_TOLD``; of two that start at one place, the longer one counts."""
    quoted = F.transform(F.reverse(F.array_sort(_TOLD)), lambda t: F.concat(F.lit(r"\Q"), t, F.lit(r"\E")))
    any_term = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(quoted, "|"), F.lit(r")(?![\p{L}\p{N}])"))
    return F.when(F.size(_TOLD) > 0, _found(text, any_term)).otherwise(F.array().cast(_SPANS))


def find_personal_data(documents: DataFrame, **thresholds) -> DataFrame:
    """``doc_id`` and the span arrays ``email``, ``ip``, ``card``, ``phone`` and ``term``.

    Spans hold ``start`` and ``end`` in code points, end exclusive.  NULL and empty texts have none.
    Repeated rows get a row each.  ``documents`` needs ``doc_id`` and ``text``; other columns play no
    part.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    told = _with_telling_terms(documents.select("doc_id", "text"), **thresholds)
    return told.select("doc_id", *[_values(text, kind).alias(kind) for kind in KINDS], _term_spans(text).alias(TERM))


def span_list(*kinds: str) -> Column:
    """The spans of ``kinds`` as ``kind:start:end``, joined by commas."""

    def named(kind: str) -> Column:
        return F.transform(
            kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string"))
        )

    return F.array_join(F.concat(*map(named, kinds)), ",")


def redact(documents: DataFrame, **thresholds) -> DataFrame:
    """``documents`` with every span of personal data in ``text`` replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans are replaced as one.  Texts without personal data, NULL texts and all other
    columns stay as they are.
    """
    text = F.col("text")

    def tagged(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"], s["end"], F.lit(f"[{kind.upper()}]").alias("tag")))

    spans = F.sort_array(
        F.concat(*[tagged(kind, _values(text, kind)) for kind in KINDS], tagged(TERM, _term_spans(text)))
    )

    def merge(kept: Column, s: Column) -> Column:
        last = F.get(kept, F.size(kept) - 1)
        joined = F.struct(last["start"], F.greatest(last["end"], s["end"]).alias("end"), last["tag"])
        return F.when(
            F.size(kept) > 0,
            F.when(s["start"] < last["end"], F.array_append(F.slice(kept, 1, F.size(kept) - 1), joined)).otherwise(
                F.array_append(kept, s)
            ),
        ).otherwise(F.array(s))

    def rebuilt(m: Column) -> Column:
        def before(i: Column) -> Column:
            return F.coalesce(F.get(m, i - 1)["end"], F.lit(0))

        pieces = F.transform(
            m, lambda s, i: F.concat(F.substring(text, before(i) + 1, s["start"] - before(i)), s["tag"])
        )
        rest = F.substring(text, before(F.size(m)) + 1, F.length(text))
        return F.concat(F.array_join(pieces, ""), rest)

    merged = F.aggregate(spans, F.array().cast("array<struct<start:int,end:int,tag:string>>"), merge)
    clean = bind(merged, lambda m: F.when(F.size(m) > 0, rebuilt(m)).otherwise(text))
    told = _with_telling_terms(documents, **thresholds)
    return told.select(*[clean.alias(c) if c == "text" else F.col(f"`{c}`") for c in documents.columns])


def personal_data_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and places of the personal data of every document.

    ``base_sha256`` is the check sum of the values found by pattern; ``spans`` lists all spans.
    """
    found = find_personal_data(read_table(spark, source_dir, "documents"))
    return found.select(
        "doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(span_list(*KINDS), 256).alias("base_sha256"),
        span_list(*KINDS, TERM).alias("spans"),
    )
