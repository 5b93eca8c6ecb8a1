"""Language identification with unigram pieces, summed over segmentations.

A fixed public vocabulary gives the pieces; each language has its own piece
probabilities.  A word's probability in a language is the sum over all ways to
cut it into pieces, found by a forward pass, and a text's is the product over
its words.  The piece probabilities come from expectation maximisation over the
words of a bounded sample of labelled documents.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from linecast.llm.common import add_columns, read_table

#: Longest piece, and longest stretch of letters scored at once (longer runs are scored in stretches).
LONGEST_PIECE, STRETCH = 6, 32
#: Labelled documents per language that the model learns from, at most.
SAMPLE = 1000
#: Slices of a language that are ranked apart when the sample is picked.
SLICES = 64
ROUNDS = 4
#: Pseudo-count of every piece, and probability of a character that is no piece.
SMOOTHING, UNKNOWN = 0.02, 1e-7
#: Characters of text handled at once within a task.
CHUNK = 1_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)
NOT_LETTER = re.compile(r"[\W\d_]+")


def vocabulary(path: str) -> list[str]:
    """The lower-case letter pieces of a SentencePiece model file, without word marks."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).replace("▁", "") for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p.isalpha() and p == p.lower() and len(p) <= LONGEST_PIECE)


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points as a matrix (word, position) and the word lengths."""
    fixed = np.array(words, dtype=f"<U{max(map(len, words), default=1)}")
    codes = fixed.view(np.uint32).reshape(len(words), -1).astype(np.uint64)
    return codes, (codes != 0).sum(axis=1)


class Pieces:
    """Looks up which piece, if any, each substring is."""

    def __init__(self, pieces: list[str]):
        hashes = np.array([self.hash(p) for p in pieces], dtype=np.uint64)
        self.order = np.argsort(hashes)
        self.sorted = hashes[self.order]
        self.unknown, self.none = len(pieces), len(pieces) + 1

    @staticmethod
    def hash(piece: str) -> int:
        h = 0
        for c in piece:
            h = (h * int(BASE) + ord(c)) % 2**64
        return h

    def ids(self, hashes: np.ndarray, single: bool) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.sorted, hashes), len(self.sorted) - 1)
        return np.where(self.sorted[at] == hashes, self.order[at], self.unknown if single else self.none)


def segment_ids(pieces: Pieces, codes: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
    """Piece id of the substring that ends at t and is k long, for every word, by (t, k)."""
    found, ending = {}, []
    for t in range(1, codes.shape[1] + 1):
        c = codes[:, t - 1]
        ending = [c] + [h * BASE + c for h in ending[: LONGEST_PIECE - 1]]
        for k, h in enumerate(ending, 1):
            found[t, k] = pieces.ids(h, k == 1)
    return found


def forward(ids: dict[tuple[int, int], np.ndarray], probs: np.ndarray, longest: int) -> list[np.ndarray]:
    """Probability of each word's first t characters, summed over segmentations."""
    alpha = [np.ones((len(next(iter(ids.values()))), probs.shape[1]))]
    for t in range(1, longest + 1):
        alpha.append(sum(alpha[t - k] * probs[ids[t, k]] for k in range(1, min(t, LONGEST_PIECE) + 1)))
    return alpha


def word_scores(words: list[str], pieces: Pieces, probs: np.ndarray) -> np.ndarray:
    """Log probability of each word (at most ``STRETCH`` letters) in each language."""
    out = np.zeros((len(words), probs.shape[1]))
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    for low, high in ((1, 4), (5, 8), (9, 14), (15, STRETCH)):
        rows = np.flatnonzero((lengths >= low) & (lengths <= high))
        if len(rows):
            codes, n = _codes([words[i] for i in rows])
            alpha = np.stack(forward(segment_ids(pieces, codes), probs, codes.shape[1]))
            out[rows] = np.log(alpha[n, np.arange(len(rows))])
    return out


def learn(words: list[str], counts: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Piece probabilities of one language by expectation maximisation."""
    size = pieces.unknown
    probs = np.r_[np.full(size, 1.0 / max(size, 1)), UNKNOWN, 0.0][:, None]
    groups = {}
    for w, c in zip(words, counts):
        groups.setdefault(len(w), []).append((w, c))
    ready = []
    for n, group in groups.items():
        codes, _ = _codes([w for w, _ in group])
        ready.append((n, segment_ids(pieces, codes), np.array([c for _, c in group], dtype=float)))
    for _ in range(ROUNDS):
        expected = np.zeros(size + 2)
        for n, ids, weight in ready:
            alpha = forward(ids, probs, n)
            beta = [None] * n + [np.ones_like(alpha[0])]
            for t in range(n - 1, -1, -1):
                beta[t] = sum(beta[t + k] * probs[ids[t + k, k]] for k in range(1, min(n - t, LONGEST_PIECE) + 1))
            share = weight[:, None] / alpha[n]
            for (t, k), at in ids.items():
                if k <= t:
                    use = (alpha[t - k] * probs[at] * beta[t] * share)[:, 0]
                    expected += np.bincount(at, use, size + 2)
        known = expected[:size] + SMOOTHING
        probs = np.r_[known / known.sum(), UNKNOWN, 0.0][:, None]
    return probs[:size, 0]


@dataclass
class LanguageModel:
    languages: list[str]
    pieces: list[str]
    probabilities: np.ndarray  # piece by language


def letter_words(text: str) -> list[str]:
    """Lower-case words with everything but letters taken out, in stretches of bounded length."""
    out = []
    for w in text.lower().split():
        if not w.isalpha():
            w = NOT_LETTER.sub("", w)
        if len(w) <= STRETCH:
            if w:
                out.append(w)
        else:
            out += [w[i : i + STRETCH] for i in range(0, len(w), STRETCH)]
    return out


def fit(docs: DataFrame, pieces: list[str]) -> LanguageModel:
    """Learn from ``text`` and non-null ``lang``, at most ``SAMPLE`` documents per
    language (those whose text hashes lowest, copies once).  What reaches the
    Spark driver is one probability per piece and language."""
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = known.select("lang", F.xxhash64("text").alias("place")).distinct().withColumn("slice", F.pmod("place", F.lit(SLICES)))
    for group in (["lang", "slice"], ["lang"]):  # the lowest of each slice first, so no task ranks a whole language
        rank = F.row_number().over(Window.partitionBy(*group).orderBy("place"))
        chosen = chosen.withColumn("rank", rank).filter(F.col("rank") <= SAMPLE).drop("rank")
    sample = known.withColumn("place", F.xxhash64("text")).join(chosen, ["lang", "place"], "left_semi").dropDuplicates(["lang", "place"])

    def estimate(group: pd.DataFrame) -> pd.DataFrame:
        words, counts = np.unique(np.array([w for t in group.text for w in letter_words(t)] or ["a"], dtype=object), return_counts=True)
        return pd.DataFrame({"lang": group.lang.iloc[0], "p": [learn(list(words), counts, Pieces(pieces))]})

    rows = sorted(sample.select("lang", "text").groupBy("lang").applyInPandas(estimate, "lang string, p array<double>").collect())
    return LanguageModel([r.lang for r in rows], pieces, np.array([r.p for r in rows]).reshape(len(rows), len(pieces)).T)


def _text_scores(texts: list[str], pieces: Pieces, probs: np.ndarray) -> np.ndarray:
    lists = [letter_words(t) for t in texts]
    sizes = np.fromiter(map(len, lists), dtype=np.int64, count=len(lists))
    at, words = pd.factorize(np.array([w for x in lists for w in x], dtype=object))
    total = np.zeros((len(texts), probs.shape[1]))
    if len(at):
        each = word_scores(list(words), pieces, probs)[at]
        full = np.flatnonzero(sizes)
        total[full] = np.add.reduceat(each, np.r_[0, np.cumsum(sizes[full])[:-1]], axis=0)
    return total


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language among the learned ones.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text when no language was learned.  Of equally likely languages the first in
    code-point order wins.  Input columns with the new names are replaced.
    """
    languages, names, table = model.languages, model.pieces, model.probabilities

    @F.pandas_udf("lang string, score double")
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = Pieces(names)
        probs = np.vstack([table, np.full((1, len(languages)), UNKNOWN), np.zeros((1, len(languages)))])
        for batch in batches:
            texts = [t or "" for t in batch]
            parts, start, held = [], 0, 0
            for i, t in enumerate(texts, 1):
                held += len(t)
                if held >= CHUNK or i == len(texts):
                    parts.append(_text_scores(texts[start:i], pieces, probs))
                    start, held = i, 0
            logs = np.concatenate(parts) if parts else np.zeros((0, len(languages)))
            has = np.array([any(c.isalpha() for c in t) for t in texts], dtype=bool) & bool(languages)
            best = logs.argmax(axis=1) if languages else np.zeros(len(texts), dtype=int)
            odds = np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1) if languages else np.ones(len(texts))
            yield pd.DataFrame({"lang": [languages[b] if h else "und" for b, h in zip(best, has)],
                                "score": np.where(has, 1.0 / odds, 0.0)})

    guessed = docs.select(F.struct(*[c for c in docs.columns if c != text]).alias("row"), F.col(text).alias("whole"), guess(text).alias("g"))
    kept = add_columns("row", [c for c in docs.columns if c != text], {text: F.col("whole"), "lang_pred": F.col("g.lang"), "score": F.col("g.score")})
    return guessed.select(*kept)


def predict_languages(spark: SparkSession, tables_dir: str, pieces_file: str | None = None) -> DataFrame:
    """Predict every document's language; a fifth of the documents, chosen by a
    checksum of the id, is never learned from.

    ``pieces_file`` is a SentencePiece model; by default ``piece_bpe_32k.model``
    in the folder that the environment variable TOKENIZER_DIR names."""
    docs = read_table(spark, tables_dir, "documents")
    held_out: Column = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    pieces = vocabulary(pieces_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model = fit(docs.filter(~held_out).select("text", "lang"), pieces)
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select("doc_id", "held_out", "lang_pred", "score")
