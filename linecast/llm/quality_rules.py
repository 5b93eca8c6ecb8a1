"""Quality rules: fixed limits, then robust multivariate outliers.

Every document becomes a vector of transformed text statistics.  For each
language and source a minimum-covariance-determinant estimate finds the centre
and spread of the bulk of the documents, ignoring the odd ones, and a document
far from the centre by Mahalanobis distance is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecast.llm.common import SPACE_CHARS, add_columns, let, read_table, stored, words

SYMBOLS = "[#*$%&|<>]"
#: Words in a window whose repetition within a text counts.
WINDOW = 8
#: A text needs this many words, and at most this share of them in repeated windows.
MIN_WORDS, MAX_REPEATED = 20, 0.30

#: Spread that each statistic always has, so that a group of look-alikes rejects no ordinary text.
LEAST_SPREAD = (0.10, 0.06, 0.06, 0.06, 0.08)
#: Documents' worth of that spread mixed into each group's estimate.
PRIOR_ROWS = 10
#: Share of a group's documents that the estimate rests on, and the factor that makes up for the tails left out.
COVERAGE, TAIL_FACTOR = 0.75, 1.4
#: Squared distance beyond which a document is rejected.
CUTOFF = 60.0
STEPS = 5


def repeated_words(tokens: Column) -> Column:
    """Words that lie in a window of eight found twice or more in the text."""

    def covered(found: Column) -> Column:
        same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
        starts = F.sort_array(F.transform(
            F.filter(found, lambda x, i: same(x, F.get(found, i - 1)) | same(x, F.get(found, i + 1))), lambda x: x["i"]))
        return let(starts, lambda at: F.aggregate(
            F.transform(at, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW)))),
            F.lit(0), lambda total, n: total + n))

    def count(hashes: Column) -> Column:
        sorted_hashes = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(sorted_hashes, covered))

    def windows(of: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(of) - WINDOW + 1), lambda i: F.xxhash64(F.slice(of, i, WINDOW)))

    each = F.transform(tokens, lambda w: F.xxhash64(w))
    return F.when(F.size(tokens) <= WINDOW, 0).otherwise(let(each, lambda of: let(windows(of), count))).cast("long")


def text_statistics(text: Column) -> dict[str, Column]:
    """Counts of one text, each a long; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE_CHARS)) != "")

    def of_words(w: Column) -> Column:
        return F.struct(F.size(w).cast("long").alias("n_words"), F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
                        repeated_words(w).alias("n_repeat_words"), F.size(F.array_distinct(w)).cast("long").alias("n_distinct"))

    return {
        "counts": let(words(text), of_words),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_upper": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
        "n_dup_lines": let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x)))).cast("long"),
    }


def statistic_vector() -> list[Column]:
    """The statistics that the outlier test looks at, on scales where ordinary texts
    of any length lie close together (short texts are drawn towards the middle)."""
    n = F.col("n_words") + 50.0
    share = lambda c: F.sqrt(F.col(c) / n)
    return [F.log((F.col("word_chars") + 250.0) / n), share("n_symbols"), F.sqrt(F.col("n_upper") / (F.col("word_chars") + 250.0)),
            share("n_repeat_words"), F.sqrt(F.col("n_dup_lines") / (F.col("n_dup_lines") + 20.0))]


def _distance(p: int) -> Column:
    """Squared Mahalanobis distance of x0.. from a group's centre m0.. under the inverse factor w00.."""
    total = F.lit(0.0)
    for i in range(p):
        z = F.lit(0.0)
        for j in range(i + 1):
            z = z + F.col(f"w{i}{j}") * (F.col(f"x{j}") - F.col(f"m{j}"))
        total = total + z * z
    return total


def _factors(moments: DataFrame, p: int, keys: list[str]) -> DataFrame:
    """Centre and inverse Cholesky factor of each group's covariance from its sums."""
    out = moments.withColumns({f"m{i}": F.col(f"s{i}") / F.col("n") for i in range(p)})
    cov = {}
    for i in range(p):
        for j in range(i + 1):
            spread = F.lit(PRIOR_ROWS * LEAST_SPREAD[i] ** 2 if i == j else 0.0)
            floor = F.lit(LEAST_SPREAD[i] ** 2 if i == j else 0.0)
            cov[f"c{i}{j}"] = floor + TAIL_FACTOR * (F.col(f"q{i}{j}") - F.col("n") * F.col(f"m{i}") * F.col(f"m{j}") + spread) / (F.col("n") + PRIOR_ROWS)
    out = out.withColumns(cov)
    for j in range(p):  # lower triangular factor l of the covariance, column by column
        known = F.lit(0.0)
        for k in range(j):
            known = known + F.col(f"l{j}{k}") ** 2
        out = out.withColumn(f"l{j}{j}", F.sqrt(F.greatest(F.col(f"c{j}{j}") - known, F.lit(1e-9))))
        below = {}
        for i in range(j + 1, p):
            dot = F.lit(0.0)
            for k in range(j):
                dot = dot + F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            below[f"l{i}{j}"] = (F.col(f"c{i}{j}") - dot) / F.col(f"l{j}{j}")
        out = out.withColumns(below) if below else out
    for i in range(p):  # w = inverse of l
        row = {f"w{i}{i}": 1 / F.col(f"l{i}{i}")}
        for j in range(i):
            dot = F.lit(0.0)
            for k in range(j, i):
                dot = dot + F.col(f"l{i}{k}") * F.col(f"w{k}{j}")
            row[f"w{i}{j}"] = -dot / F.col(f"l{i}{i}")
        out = out.withColumns(row)
    return out.select(*keys, *[f"m{i}" for i in range(p)], *[f"w{i}{j}" for i in range(p) for j in range(i + 1)])


def covariance_estimates(vectors: DataFrame, p: int) -> DataFrame:
    """Minimum-covariance-determinant estimate per ``(group_lang, group_source)``.

    Each step keeps the ``COVERAGE`` share of documents nearest to the centre and
    estimates centre and covariance from them, which never raises the determinant.
    Documents are counted in fine bins of distance with their sums, so one
    aggregation per step serves every group, however large.  Equal vectors count
    once: copies cannot become the bulk.
    """
    keys = ["group_lang", "group_source"]
    xs = [f"x{i}" for i in range(p)]
    once = stored(vectors.groupBy(*keys, *xs).agg(F.count("*").alias("copies")).drop("copies"))
    middle = once.groupBy(*keys).agg(*[F.percentile_approx(x, 0.5, 1000).alias(f"m{i}") for i, x in enumerate(xs)])
    start = middle.select(*keys, *[f"m{i}" for i in range(p)], *[
        F.lit(1 / LEAST_SPREAD[i] if i == j else 0.0).alias(f"w{i}{j}") for i in range(p) for j in range(i + 1)])
    estimate = stored(start)
    sums = {"n": F.count("*").cast("double")} | {f"s{i}": F.sum(x) for i, x in enumerate(xs)} | {
        f"q{i}{j}": F.sum(F.col(xs[i]) * F.col(xs[j])) for i in range(p) for j in range(i + 1)}
    whole = Window.partitionBy(*keys)
    for _ in range(STEPS):
        placed = with_estimates(once, estimate, keys).withColumn("bin", F.floor(F.log(_distance(p) + 1e-3) * 10))
        binned = placed.groupBy(*keys, "bin").agg(*[c.alias(n) for n, c in sums.items()])
        nearer = F.coalesce(F.sum("n").over(whole.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        kept = binned.withColumns({"nearer": nearer, "all": F.sum("n").over(whole)}).filter(F.col("nearer") < COVERAGE * F.col("all"))
        estimate = stored(_factors(kept.groupBy(*keys).agg(*[F.sum(n).alias(n) for n in sums]), p, keys))
    return estimate


def with_estimates(rows: DataFrame, estimates: DataFrame, keys: list[str]) -> DataFrame:
    named = estimates.select(*[F.col(k).alias(f"of_{k}") for k in keys], *[c for c in estimates.columns if c not in keys])
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"of_{k}"))
    return rows.join(named, same).drop(*[f"of_{k}" for k in keys])


def judge(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row with its counts, ``base_failed``, ``distance``
    (squared) and ``kept``.

    ``base_failed``: under 20 words, or over 30% of them in repeated windows.
    ``kept``: passed that, and lies within ``CUTOFF`` of its language and source.
    A null or blank text has no words and fails; null languages and sources form
    groups of their own.  Repeated rows are judged alike.  An empty table gives
    an empty result.
    """
    row = F.struct(*keep)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    stats = docs.select(row.alias("row"), F.col("lang").alias("group_lang"), F.col("source").alias("group_source"),
                        *[c.alias(n) for n, c in text_statistics(F.col("text")).items()]).select("*", "counts.*").drop("counts")
    xs = statistic_vector()
    vectors = stored(stats.withColumns({f"x{i}": F.round(x, 6) for i, x in enumerate(xs)}).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 100 * MAX_REPEATED * F.col("n_words"))))
    usable = vectors.filter(~F.col("base_failed"))
    estimates = covariance_estimates(usable, len(xs))
    failed = F.col("base_failed")
    far = with_estimates(usable, estimates, ["group_lang", "group_source"]).withColumn("distance", _distance(len(xs)))
    both = far.unionByName(vectors.filter(failed), allowMissingColumns=True)
    return both.select(*add_columns("row", keep, {c: F.col(c) for c in counts} | {
        "base_failed": failed, "kept": ~failed & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF), "distance": F.col("distance")}))


def passing(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, unchanged."""
    inner = docs.select(F.struct("*").alias("given"), "text", "lang", "source")
    return judge(inner, ["given"]).filter("kept").select("given.*")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by the fixed limits and the robust outlier test."""
    return judge(read_table(spark, tables_dir, "documents"), ["doc_id"])
