"""Importance resampling against a plain count, with odd rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from linecast.llm import resampling


def brute_force(docs, target, percent, longest, buckets, least, seed):
    def features(text):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    docs = [(i, *features(t)) for i, t in docs]
    s = Counter(f for _, _, fs in docs for f in fs)
    t = Counter(f for x in target for f in features(x)[1])
    S, T = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets)))) for b in range(buckets)]
    rows = []
    for i, words, fs in docs:
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[f] for f in fs)
        rows.append([i, len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words >= least])
    able = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    place = {r[0]: k + 1 for k, r in enumerate(able[: percent * len(able) // 100])}
    return sorted((*r[:4], place.get(r[0])) for r in rows)


@pytest.mark.parametrize("longest, buckets, percent", [(1, 10_000, 10), (3, 97, 40), (2, 1000, 100)])
def test_scores_and_draws_match_a_plain_count(spark, longest, buckets, percent):
    rng = random.Random(longest)
    vocabulary = ["tea", "Tea", "über", "Ünder", "x1", "2", "你好", "a_b", "don't", " ", "end.", "\x7f", "the"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(150)]
    texts += [None, "", " \n ", "one", "...", "the " * 100_000, *texts[:5]]
    target = [" ".join(rng.choices(vocabulary[:5], k=30)) for _ in range(4)] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.importance(docs, goal, percent=percent, longest=longest, buckets=buckets, seed=7)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(enumerate(texts), target, percent, longest, buckets, 20, 7)


def test_odd_tables(spark):
    rows = [(1, "w " * 25, 5), (1, "w " * 25, 5), (None, "v " * 25, 6), (None, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rank int")
    found = resampling.importance(docs, docs.select("text").limit(0), percent=100)
    assert sorted(r.rank or 0 for r in found.collect()) == [0, 1, 2, 3]
    kept = resampling.resample(docs, docs.select("text"), percent=100)
    assert [tuple(r) for r in kept.collect()] == rows[:2]  # a row without id cannot be drawn by it
    assert resampling.importance(docs.limit(0), docs).count() == 0


def test_drawn_documents_resemble_the_target(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcdefgh" if i % 4 else "stuvwxyz", k=50)) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    goal = spark.createDataFrame([(" ".join("stuvwxyz" * 9),)], "text string")
    assert {r.doc_id % 4 for r in resampling.resample(docs, goal).collect()} == {0}
