"""Quality classifier: regularised quadratic discriminant analysis.

Documents become vectors of transformed text statistics.  Each class gets a
mean and a covariance shrunk towards a diagonal; the score of a document is the
probability that follows from the difference of the two log densities, computed
from Mahalanobis distances with cached Cholesky factors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecast.llm.common import add_columns, read_table, stored
from linecast.llm.quality_rules import text_statistics

#: Weight of the diagonal in each class covariance, and the least variance of a statistic.
SHRINKAGE, LEAST_VARIANCE = 0.1, 1e-3


def features(text: Column) -> Column:
    """The vector of one text; null and blank texts give the vector of no words."""
    return F.transform(F.array(F.struct(*[c.alias(n) for n, c in text_statistics(text).items()])), _vector)[0]


def _vector(s: Column) -> Column:
    c = s["counts"]
    words, chars = c["n_words"] + 20.0, c["word_chars"] + 100.0
    return F.array(
        F.log(words), F.log(chars / words), F.sqrt(s["n_symbols"] / words), F.sqrt(s["n_upper"] / chars),
        F.sqrt(c["n_repeat_words"] / words), F.log((c["n_distinct"] + 20.0)) / F.log(words),
        F.sqrt(s["n_dup_lines"] / (s["n_dup_lines"] + 5.0)),
    )


@dataclass
class Discriminant:
    """Per class (0, 1): mean, lower Cholesky factor of the covariance, log prior minus half log determinant."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    offsets: list[float]

    def probability(self, x: np.ndarray) -> np.ndarray:
        density = []
        for mean, factor, offset in zip(self.means, self.factors, self.offsets):
            z = np.linalg.solve(factor, (x - mean).T)
            density.append(offset - 0.5 * (z * z).sum(axis=0))
        return 1.0 / (1.0 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(rows: DataFrame, vector: str, label: str) -> Discriminant:
    """Fit from all rows with a 0/1 label; rows without one are left out.

    Only sums and products per class leave the cluster.  A class without rows
    takes the moments of all rows and the prior of one row, so a fit on no rows
    at all gives one half everywhere.
    """
    size = F.size(vector)
    product = F.flatten(F.transform(vector, lambda a: F.transform(vector, lambda b: a * b)))
    known = rows.filter(F.col(label).isin(0, 1)).select(F.col(label).alias("y"), F.concat(F.array(F.lit(1.0)), F.col(vector), product).alias("v"),
                                                        size.alias("p"))
    parts = known.select("y", "p", F.posexplode("v").alias("i", "v")).groupBy("y", "p", "i").agg(F.sum("v").alias("v")).collect()
    p = parts[0].p if parts else 1
    sums = np.zeros((2, 1 + p + p * p))
    for r in parts:
        sums[r.y, r.i] = r.v
    count = sums[:, 0].copy()
    total = sums.sum(axis=0)

    def moments(s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = max(s[0], 1.0)
        mean = s[1 : 1 + p] / n
        return mean, s[1 + p :].reshape(p, p) / n - np.outer(mean, mean)

    means, factors, offsets = [], [], []
    for k in (0, 1):
        mean, cov = moments(sums[k] if count[k] else total)
        diagonal = np.diag(np.diag(cov) + LEAST_VARIANCE)
        cov = (1 - SHRINKAGE) * cov + SHRINKAGE * diagonal + LEAST_VARIANCE * np.eye(p)
        factor = np.linalg.cholesky(cov)
        means.append(mean)
        factors.append(factor)
        offsets.append(float(np.log(max(count[k], 1.0)) - np.log(np.diag(factor)).sum()))
    return Discriminant(means, factors, offsets)


def score(rows: DataFrame, vector: str, model: Discriminant) -> DataFrame:
    """Add ``score``: the probability, 0 to 1, that a row belongs to class 1.
    An input column of that name is replaced."""

    @F.pandas_udf("double")
    def probability(x: pd.Series) -> pd.Series:
        return pd.Series(model.probability(np.stack(x.to_numpy())) if len(x) else np.empty(0))

    return rows.select(F.struct("*").alias("row"), probability(vector).alias("p")).select(
        *add_columns("row", rows.columns, {"score": F.col("p")}))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality with a model fitted on three quarters of the
    labelled documents; the rest, chosen by a checksum of the id, is held out."""
    docs = read_table(spark, tables_dir, "documents")
    rows = stored(docs.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"),
                              features(F.col("text")).alias("x")))
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    model = fit(rows.filter(~F.col("held_out")).join(labels, "doc_id"), "x", "quality")
    return score(rows, "x", model).select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
