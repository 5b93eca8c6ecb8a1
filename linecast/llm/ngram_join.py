"""Documents that share most of their word shingles, by T-occurrence search.

Two sets of sizes m and n with Jaccard similarity t or more share at least
``T = t * max(m, n)`` shingles, so a partner of a document turns up in T of the
document's inverted lists.  As in the DivideSkip algorithm the lists are divided:
the T - 1 longest are skipped, the short rest are merged (here by Spark's sorted
shuffle on the shingle), and a partner must turn up at least once among them.
Candidates found that way are probed in the long lists by binary search.

Two things keep the work in proportion to the documents.  A first pass over part
of each set drops the documents whose shingles are nearly all their own.  And the
documents of a short list are first compared with one of them only: in a large
group of near copies that already links all, and only documents that are still
apart are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecast.llm.common import ReplacedTables, read_table, stored
from linecast.llm.components import components
from linecast.llm.wordhash import MULTIPLIERS, chunks, hashed_words, mixed, run_hashes

SHINGLE = 5
#: Similarity in hundredths, compared in whole numbers.
SIMILAR = 75
#: Hundredths of a set that the first pass looks at beyond the part that must meet a partner at all.
EXTRA = 15
#: Documents of a list that the others are compared with before all that are still apart meet.
LEADERS = 8


def hundredths(n: int, percent: int) -> int:
    """``percent`` of n, rounded up."""
    return -(-percent * n // 100)


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer than five
    words is one shingle, a text without words has none."""
    words, starts = hashed_words(texts)
    runs = run_hashes(words, SHINGLE)
    out = []
    for a, b in zip(starts[:-1], starts[1:]):
        if b - a >= SHINGLE:
            out.append(np.unique(runs[a : b - SHINGLE + 1]))
        elif b > a:
            short = sum((words[a + k] * MULTIPLIERS[k] for k in range(b - a)), np.uint64(b - a))
            out.append(mixed(np.array([short], dtype=np.uint64)))
        else:
            out.append(np.empty(0, np.uint64))
    return out


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part in chunks(batch):
            sets = shingle_sets(list(part.text))
            first = [len(s) - hundredths(len(s), SIMILAR) + hundredths(len(s), EXTRA) for s in sets]
            name = [int(mixed(np.array([mixed(s).sum() + np.uint64(len(s))], dtype=np.uint64)).view(np.int64)[0]) for s in sets]
            yield pd.DataFrame({"doc_id": part.doc_id, "n": [len(s) for s in sets], "set_id": name,
                                "part": [s[:k].view(np.int64) for s, k in zip(sets, first)]})


def _full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part in chunks(batch):
            yield pd.DataFrame({"doc": part.doc_id, "shingles": [np.sort(s.view(np.int64)) for s in shingle_sets(list(part.text))]})


def shared(a: pd.Series, b: pd.Series) -> pd.Series:
    """Shingles of the smaller sorted set found in the larger one by binary search."""

    def probe(x: np.ndarray, y: np.ndarray) -> int:
        few, many = (x, y) if len(x) <= len(y) else (y, x)
        return int((many[np.minimum(np.searchsorted(many, few), len(many) - 1)] == few).sum()) if len(few) else 0

    return pd.Series([probe(x, y) for x, y in zip(a, b)], dtype="int32")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs ``(a, b)`` that are similar enough."""
    left = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", (F.size("x") + F.size("y")).alias("sizes"), F.pandas_udf(shared, "int")("x", "y").alias("common"))
    return both.filter(100 * F.col("common") >= SIMILAR * (F.col("sizes") - F.col("common"))).select("a", "b")


def _close_in_size(m: Column, n: Column) -> Column:
    return 100 * F.least(m, n) >= SIMILAR * F.greatest(m, n)


def _can_reach(m: Column, m_left: Column, n: Column, n_left: Column) -> Column:
    """Whether sets of these sizes can be similar when this is the first shingle they share:
    no more than what is left from here on can be common."""
    return _close_in_size(m, n) & ((100 + SIMILAR) * F.least(m_left, n_left) >= SIMILAR * (m + n))


def _candidates(sketches: DataFrame) -> DataFrame:
    """The ids of the documents that may have a partner: one per distinct set."""
    one = sketches.filter("n > 0").groupBy("set_id", "n").agg(F.min("doc_id").alias("doc"))
    entries = sketches.select("doc_id", F.explode("part").alias("shingle"))
    alone = entries.groupBy("shingle").agg(F.min("doc_id").alias("doc"), F.max("doc_id").alias("last")).filter("doc = last").groupBy("doc").agg(
        F.count("*").alias("own"))
    least_partner = F.ceil(F.col("n") * SIMILAR / 100)
    needed = F.ceil(least_partner * EXTRA / 100)
    looked_at = F.col("n") - least_partner + F.ceil(F.col("n") * EXTRA / 100)
    return one.join(alone, "doc", "left").filter(looked_at - F.coalesce("own", F.lit(0)) >= needed).select(F.col("doc").alias("doc_id"))


def _short_lists(sets: DataFrame) -> DataFrame:
    """``(shingle, doc, n, left, leader)``: each document's lists but for the T - 1 longest, where others are on them too.

    ``left`` counts the document's shared shingles from this list on, in order of length."""
    entries = sets.select("doc", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    lists = entries.groupBy("shingle").agg(F.count("*").alias("length"), F.min("doc").alias("leader")).filter("length > 1")
    by_length = Window.partitionBy("doc").orderBy("length", "shingle")
    common = entries.join(lists, "shingle").withColumns({
        "nth": F.row_number().over(by_length), "met": F.count("*").over(Window.partitionBy("doc"))})
    return common.filter(F.col("nth") <= F.col("met") - F.ceil(F.col("n") * SIMILAR / 100) + 1).select(
        "shingle", "doc", "n", (F.col("met") - F.col("nth") + 1).alias("left"), "leader")


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    A component is named by the smallest ``doc_id`` that links reach.  Null and
    blank texts have no shingles and link with nothing, equal texts always link.
    Rows that repeat a ``doc_id`` share its component; a null ``doc_id`` gets a null
    component.  An empty table gives an empty result; other columns are not
    looked at.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    tables = ReplacedTables(docs.sparkSession)
    sketches = tables.store(texts.mapInPandas(_sketches, "doc_id long, n int, set_id long, part array<long>"))
    maybe = stored(_candidates(sketches.filter("doc_id is not null")))
    sketches = tables.store(sketches.drop("part"))  # the parts are most of the table
    known = sketches.filter("doc_id is not null")
    sets = stored(texts.join(maybe, "doc_id", "left_semi").mapInPandas(_full_sets, "doc long, shingles array<long>"))
    short = stored(_short_lists(sets))
    sizes = sets.select(F.col("doc").alias("leader"), F.size("shingles").alias("m"))
    first = short.filter("doc <> leader").select(F.col("doc").alias("a"), "n", "leader").distinct().join(sizes, "leader").filter(
        _close_in_size(F.col("n"), F.col("m"))).select("a", F.col("leader").alias("b"))
    groups = stored(components(_linked(first, sets)))
    links = _stars(groups).unionByName(_linked(_more_leaders(short, groups), sets))
    groups = stored(components(links))
    equal = known.filter("n > 0").join(known.filter("n > 0").groupBy("set_id", "n").agg(F.min("doc_id").alias("b")), ["set_id", "n"])
    links = _stars(groups).unionByName(_linked(_still_apart(short, groups), sets)).unionByName(equal.select(F.col("doc_id").alias("a"), "b"))
    return sketches.join(components(links), F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def _stars(groups: DataFrame) -> DataFrame:
    """Links that join the same documents as all links so far, one per document."""
    return groups.select(F.col("node").alias("a"), F.col("component").alias("b"))


def _mixed_lists(short: DataFrame, groups: DataFrame) -> DataFrame:
    """``(shingle, doc, n, left, group, main)`` of the short lists whose documents are not all
    joined yet; ``main`` is the largest group on the list."""
    named = stored(short.join(groups, F.col("doc") == F.col("node"), "left").select(
        "shingle", "doc", "n", "left", F.coalesce("component", "doc").alias("group")))
    counted = named.groupBy("shingle", "group").agg(F.count("*").alias("size"))
    main = counted.groupBy("shingle").agg(F.max(F.struct("size", "group")).alias("top"), F.count("*").alias("groups")).filter("groups > 1").select(
        "shingle", F.col("top.group").alias("main"))
    return named.join(main, "shingle")


def _more_leaders(short: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of each document on a mixed list with a few others on it.

    The others are picked by hash, so the lists of one group of near copies pick the
    same ones.  This joins groups whose copies drifted apart from the first leader.
    """
    mixed_lists = stored(_mixed_lists(short, groups))
    picked = mixed_lists.groupBy("shingle").agg(F.array_distinct(F.array(*[
        F.min_by(F.struct(F.col("doc").alias("b"), F.col("n").alias("m"), F.col("left").alias("m_left"), F.col("group").alias("own")), F.xxhash64("doc", F.lit(i))) for i in range(LEADERS)])).alias("picked"))
    met = mixed_lists.join(picked, "shingle").select("doc", "n", "left", "group", F.explode("picked").alias("p")).filter(
        (F.col("group") != F.col("p.own")) & _can_reach(F.col("n"), F.col("left"), F.col("p.m"), F.col("p.m_left")))
    return met.select(F.greatest("doc", "p.b").alias("a"), F.least("doc", "p.b").alias("b")).distinct()


def _still_apart(short: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs on a common short list that no chain of links joins yet.

    On each list the documents outside its largest group meet all the others, so a
    list whose documents are all joined costs nothing.
    """
    mixed_lists = stored(_mixed_lists(short, groups))
    outside = mixed_lists.filter("group <> main").select("shingle", F.col("doc").alias("a"), F.col("n").alias("m"), F.col("left").alias("m_left"), F.col("group").alias("own"))
    met = outside.join(mixed_lists, "shingle").filter((F.col("group") != F.col("own")) & ((F.col("group") == F.col("main")) | (F.col("doc") < F.col("a")))
                                                      & _can_reach(F.col("n"), F.col("left"), F.col("m"), F.col("m_left")))
    return met.select("a", F.col("doc").alias("b")).distinct()


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near copies: of each component only the row with the
    smallest id stays.  Rows without an id stay; of repeated rows one does."""
    groups = similar_documents(docs).filter("doc_id = component_id").select(F.col("doc_id").alias("kept")).distinct()
    ids = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"))
    unnamed = ids.filter("id is null").select("row.*")
    return ids.join(groups, F.col("id") == F.col("kept"), "left_semi").select("row.*").dropDuplicates(["doc_id"]).unionByName(unnamed)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its number of shingles and the group of similar documents it belongs to."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
