"""Importance resampling: draw the documents that look most like a target corpus.

Texts become counts of hashed word n-grams.  A bucket that is more frequent in
the target than in the corpus has a positive gain, and a document's weight is
the sum of the gains of its n-grams.  Seeded Gumbel noise on the weights turns
the highest scores into a weighted draw without replacement.

N-grams are scanned from the text itself: separators collapse to single spaces,
then an overlapped regular expression between word boundaries yields every run
of words, whose checksum names its bucket.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecast.llm.common import read_table, stored

#: Words are runs of digits, ASCII letters (lower-cased) and all characters beyond ASCII; the rest separates.
_FOLDED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()

FEATURES = "n_words long, n_features long, buckets array<int>, counts array<int>"


def ngram_pattern(length: int) -> regex.Pattern:
    """Matches every run of ``length`` words between single spaces, if searched with overlaps."""
    return regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % (length - 1))


def spaced_words(text: str | None) -> bytes:
    """The words of one text with single spaces between them."""
    return b" ".join((text or "").encode().translate(_FOLDED).split())


def ngrams(spaced: bytes, patterns: list[regex.Pattern]) -> Iterator[bytes]:
    """All n-grams of spaced words, those of the first pattern first."""
    for pattern in patterns:
        for match in pattern.finditer(spaced, overlapped=True):
            yield match[0]


def hashed_ngrams(text: Column, longest: int, buckets: int) -> Column:
    """How often each bucket occurs among a text's runs of 1 to ``longest`` words (see ``FEATURES``)."""

    @F.pandas_udf(FEATURES)
    def count(texts: pd.Series) -> pd.DataFrame:
        patterns = [ngram_pattern(n) for n in range(1, longest + 1)]
        rows = []
        for text in texts:
            spaced = spaced_words(text)
            found: Counter[int] = Counter()
            for ngram, n in Counter(ngrams(spaced, patterns)).items():
                found[crc32(ngram) % buckets] += n
            rows.append((spaced.count(b" ") + (spaced != b""), sum(found.values()), list(found.keys()), list(found.values())))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "buckets", "counts"])

    return count(text)


def bucket_totals(features: DataFrame, buckets: int) -> list[int]:
    """Occurrences of every bucket over all texts; one number per bucket reaches the driver."""
    pairs = features.select(F.explode(F.arrays_zip("buckets", "counts")).alias("p"))
    totals = [0] * buckets
    for row in pairs.groupBy(F.col("p.buckets").alias("bucket")).agg(F.sum("p.counts").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def gains(corpus: list[int], target: list[int]) -> list[int]:
    """Per bucket the log ratio of its smoothed shares in the target and the corpus, in thousandths, rounded down."""
    buckets, s_all, t_all = len(corpus), sum(corpus), sum(target)
    return [math.floor(1000 * math.log((t + 1) * (s_all + buckets) / ((s + 1) * (t_all + buckets)))) for s, t in zip(corpus, target)]


def weights(gain: list[int]) -> Column:
    """The sum of the gains of a document's n-grams."""
    table = np.array(gain, dtype=np.int64)

    @F.pandas_udf("long")
    def weigh(buckets: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([int(table[b] @ c.astype(np.int64)) for b, c in zip(buckets, counts)], dtype="int64")

    return weigh("buckets", "counts")


def gumbel(key: Column, seed: int) -> Column:
    """Seeded Gumbel noise of a key, in thousandths, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def ranked(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number all rows 1, 2, 3, ... by ``order`` in column ``name``.

    Rows are cut into ranges of the order, numbered within each and offset by the
    sizes of those before, so no task sorts more than its range.
    """
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.monotonically_increasing_id().alias("_at"))).withColumn("_range", F.shiftright("_at", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # over one row per range
    starts = placed.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = F.col("_at").bitwiseAND(F.lit(2**33 - 1))
    return placed.join(F.broadcast(starts), "_range").select(*rows.columns, (F.col("_start") + within + 1).alias(name))


def importance(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
               least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Score every document by its likeness to the ``target`` texts and rank the drawn ones.

    Returns ``doc_id, n_features, weight, score, rank``.  Of the documents with
    ``least_words`` words or more, ``percent`` in a hundred (rounded down) are
    drawn, those with the highest scores, ties to the smaller id; the others have
    no rank.  A null or empty text has no features and weight 0.  A repeated row
    counts and is ranked each time.  A null id comes last among ties.  An empty
    corpus gives no rows; with an empty target the rarer words gain.
    """
    scan = lambda texts: hashed_ngrams(F.col("text"), longest, buckets).alias("f")
    corpus = stored(docs.select("doc_id", scan(docs)).select("doc_id", "f.*"))
    gain = gains(bucket_totals(corpus, buckets), bucket_totals(target.select(scan(target)).select("f.*"), buckets))
    scored = corpus.select("doc_id", "n_features", weights(gain).alias("weight"), (F.col("n_words") >= least_words).alias("able"))
    scored = scored.withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed))
    order = [F.col("able").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("n_features")]
    numbered = ranked(scored, order, "rank")
    drawn = percent * corpus.filter(F.col("n_words") >= least_words).count() // 100
    return numbered.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, **settings: int) -> DataFrame:
    """The drawn documents with all their columns; settings as in :func:`importance`."""
    drawn = importance(docs, target, **settings).filter("rank is not null").select("doc_id")
    return docs.join(drawn, "doc_id", "left_semi").select(docs.columns)


def resample_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those most like the benchmark texts."""
    return importance(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
