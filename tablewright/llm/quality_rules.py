"""Quality rules: surface statistics plus a hashed n-gram log-likelihood ratio.

Two multinomials over hash buckets of token unigrams and bigrams are counted, one over trusted
documents and one over the whole corpus.  A document scores the mean of log(trusted / corpus) over
its n-grams, so long and short texts compare alike, and every document is judged against the same
fixed threshold.  All steps are native column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.sampling import hash_sample
from tablewright.llm.text import ASCII_SPACE, bind, words
from tablewright.sources import read_table

SYMBOL = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
BUCKETS = 1 << 16
MIN_LOG_RATIO = -0.4
EVIDENCE = 2.0
TRUSTED_ROWS = 200_000

# Letters and digits form tokens, and so does each run of other visible characters.
_TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"


def _repeated_words(word_array: Column) -> Column:
    """Number of words inside 3-word windows that occur at least twice.

    Windows are compared by 64-bit hashes.  Most texts repeat none and stop there.  For the others,
    sorting pairs of a hash and its place brings equal windows together.
    """

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

        def repeated(p: Column) -> Column:
            def equal(x: Column, k: Column) -> Column:
                return (x["hash"] == F.get(p, k - 1)["hash"]) | (x["hash"] == F.get(p, k + 1)["hash"])

            return F.sort_array(F.transform(F.filter(p, equal), lambda x: x["at"]))

        # Each window covers three words, less what the next one covers again.
        return bind(
            bind(placed, repeated),
            lambda s: F.aggregate(
                F.transform(s, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(s, k + 1) - at, F.lit(3)))),
                F.lit(0).cast("long"),
                lambda total, x: total + x,
            ),
        )

    windows = bind(
        word_array,
        lambda w: F.when(
            F.size(w) >= 4,
            F.transform(
                F.sequence(F.lit(0), F.size(w) - 3),
                lambda i: F.xxhash64(w[i], w[i + 1], w[i + 2]),
            ),
        ),
    )
    return bind(
        windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)
    ).cast("long")


def surface_statistics(text: Column) -> dict[str, Column]:
    """Counts over the whole text; all 0 for NULL.

    ``n_words``, ``word_chars`` (code points inside words), ``n_symbols`` (characters that mark
    leftover markup), ``n_dup_lines`` (non-blank lines equal to an earlier line) and
    ``n_repeat_words`` (words in 3-word windows found at least twice).
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(ASCII_SPACE)) != "")
    counted = bind(
        words(text),
        lambda w: F.struct(
            F.size(w).alias("n"), F.length(F.concat_ws("", w)).alias("chars"), _repeated_words(w).alias("repeats")
        ),
    )
    return {
        "n_words": counted["n"].cast("long"),
        "word_chars": counted["chars"].cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": counted["repeats"],
    }


def hashed_ngrams(text: Column) -> Column:
    """Hash buckets, as 16-bit numbers, of the token unigrams and bigrams of ``text``; empty for NULL."""
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_TOKEN), F.lit(0))
    return bind(
        F.transform(tokens, lambda t: F.hash(t)),
        lambda h: F.flatten(
            F.array(
                F.transform(h, lambda x: F.shiftright(x, 16).cast("smallint")),
                F.transform(h, lambda x, i: F.shiftright(F.hash(x, F.get(h, i + 1)), 16).cast("smallint")),
            )
        ),
    )


def log_ratio_weights(ngrams: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with the array ``weights``: log(trusted / corpus) frequency of each hash bucket.

    ``ngrams`` has ``doc_id`` and ``buckets`` of every document; ``trusted`` names trusted documents
    by ``doc_id``.  Of those, about ``TRUSTED_ROWS`` are counted, chosen by hash; their ids go to every task,
    so the n-grams stay where they are and only sums are shuffled.  The corpus count is scaled to
    the size of the trusted part, and ``EVIDENCE`` is added on both sides, so an n-gram seen once or
    twice says little about a text.
    """
    named = F.broadcast(hash_sample(trusted.select("doc_id"), TRUSTED_ROWS).withColumn("named", F.lit(1)))
    counts = (
        ngrams.select("doc_id", "buckets")
        .join(named, "doc_id", "left")
        .select("named", F.explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("corpus"), F.count("named").alias("trusted"))
    )
    half = BUCKETS // 2
    every = ngrams.sparkSession.range(-half, half).select(F.col("id").cast("smallint").alias("bucket"))
    row = (
        every.join(counts, "bucket", "left")
        .na.fill(0)
        .agg(
            F.sum("corpus").alias("corpus"),
            F.sum("trusted").alias("trusted"),
            F.sort_array(F.collect_list(F.struct("bucket", "corpus", "trusted"))).alias("counts"),
        )
    )
    share = F.col("trusted") / F.greatest("corpus", F.lit(1))
    return row.select(
        F.transform(
            "counts", lambda c: F.log((c["trusted"] + EVIDENCE) / (c["corpus"] * share + EVIDENCE))
        ).alias("weights")
    )


def judge_quality(
    documents: DataFrame,
    trusted: DataFrame,
    *,
    min_log_ratio: float = MIN_LOG_RATIO,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """One row per document: ``doc_id``, the surface counts, ``base_failed``, ``kept``, ``log_ratio``.

    ``documents`` has ``doc_id`` and ``text``; ``trusted`` names trusted documents by ``doc_id``.
    ``base_failed`` marks texts with fewer than ``min_words`` words or with over
    ``max_repeat_percent`` percent of their words in repeated windows.  The others are kept if their
    mean log-likelihood ratio reaches ``min_log_ratio``.  The corpus is read twice, to count n-grams
    and to score, since stored n-grams would take more room than the texts.

    NULL and empty texts have no words and fail.  Rows that repeat, also under one ``doc_id``, are
    judged one by one, and other columns of ``documents`` play no part.  Without trusted documents
    all ratios say the same, so the surface rules decide.  An empty table gives an empty result.
    """
    text = F.col("text")
    counted = documents.select(
        "doc_id",
        F.struct(*[c.alias(name) for name, c in surface_statistics(text).items()]).alias("counts"),
        hashed_ngrams(text).alias("buckets"),
    )
    weights = log_ratio_weights(counted, trusted).scalar()
    failed = (F.col("counts.n_words") < min_words) | (
        100 * F.col("counts.n_repeat_words") > max_repeat_percent * F.col("counts.n_words")
    )
    log_ratio = bind(
        F.struct(F.col("weights").alias("w"), F.col("buckets").alias("b")),
        lambda s: F.aggregate(s["b"], F.lit(0.0), lambda total, b: total + s["w"][b + BUCKETS // 2])
        / F.greatest(F.size(s["b"]), F.lit(1)),
    )
    return (
        counted.select("*", weights.alias("weights"))
        .select("doc_id", "counts.*", failed.alias("base_failed"), log_ratio.alias("log_ratio"))
        .select(
            *["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"],
            (~F.col("base_failed") & (F.col("log_ratio") >= min_log_ratio)).alias("kept"),
            "log_ratio",
        )
    )


def quality_rules_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every document, trusting those that reviewers labelled as good."""
    labels = read_table(spark, source_dir, "labels")
    return judge_quality(read_table(spark, source_dir, "documents"), labels.where("quality = 1"))
