"""Benchmark decontamination: find benchmark items inside documents.

Documents are cut into consecutive windows of a few words and benchmark items
into all their windows of the same length; an item is at least about twice as
long as its windows, so wherever it appears it covers a whole document window.
Windows get 64-bit SimHash fingerprints.  Two fingerprints within ``RADIUS``
bits agree in at least one of ``RADIUS`` + 1 blocks, so joining on the blocks
finds every such pair.  Each hit lines the item up with an item-sized stretch of
the document, and their exact weighted shingle similarity decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecast.llm.common import let, read_table, stored

RADIUS, BLOCKS = 3, 4
SHINGLE, SIMILARITY = 5, 0.75
#: Window length in words, and the shortest item it serves: wherever that lies, a whole window remains when its first
#: or last word is changed.  Items under seven words are ordinary phrases and never match.
WINDOWS = {8: 16, 4: 7}
#: Scripts without spaces between words: South-East Asian ones, kana and Chinese characters.
UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}])"
#: One range around them all, which is quicker to rule out.
MAY_BE_UNSPACED = r"[\u0E00-\x{3FFFF}]"
#: Hash slots that stand for the documents with hits.
SLOTS = 262_144


def plain_words(text: Column) -> Column:
    """Lower-case letter and digit runs, so that case, symbols and line ends do not hide a passage.

    In scripts without spaces between words, every character counts as a word.
    """
    text = F.coalesce(text, F.lit(""))
    spaced = F.when(text.rlike(MAY_BE_UNSPACED), F.regexp_replace(text, UNSPACED, " $1 ")).otherwise(text)
    return F.array_remove(F.split(F.lower(spaced), r"[^\p{L}\p{N}]+"), "")


def with_simhash(rows: DataFrame, hashes: str, start: Column, length: int, name: str = "print") -> DataFrame:
    """Add column ``name``: for each of 64 bits, whether at least half of the ``length``
    word hashes from ``start`` have it set.  Null where the words end before that.

    The 64 counts are kept side by side, one column per binary digit, and added
    with bitwise operations only.
    """
    digits: dict[int, list[str]] = {1: [f"d{i}" for i in range(length)]}
    rows = rows.withColumns({f"d{i}": F.get(hashes, (start + i).cast("int")) for i in range(length)})
    made = length
    while any(len(x) > 1 for x in digits.values()):
        new: dict[str, Column] = {}
        after: dict[int, list[str]] = {}
        for weight, names in digits.items():
            while len(names) > 1:
                a, b, *rest = names
                c, names = (rest[0], rest[1:]) if rest else (None, rest)
                odd, both = F.col(a).bitwiseXOR(F.col(b)), F.col(a).bitwiseAND(F.col(b))
                total, carry = f"d{made}", f"d{made + 1}"
                made += 2
                new[total] = odd.bitwiseXOR(F.col(c)) if c else odd
                new[carry] = both.bitwiseOR(odd.bitwiseAND(F.col(c))) if c else both
                after.setdefault(weight, []).append(total)
                after.setdefault(2 * weight, []).append(carry)
            after.setdefault(weight, []).extend(names)
        rows = rows.withColumns(new)
        digits = after
    high = [F.col(digits[w][0]) for w in digits if w >= length // 2]
    most = high[0]
    for h in high[1:]:
        most = most.bitwiseOR(h)
    return rows.withColumn(name, most).drop(*[f"d{i}" for i in range(made)])


def blocks_of(prints: Column, length: int) -> Column:
    """The fingerprint's blocks: each holds the window length's place, its own number and its 16 bits."""
    bits, first = 64 // BLOCKS, BLOCKS * list(WINDOWS).index(length)
    return F.array(*[F.shiftrightunsigned(prints, i * bits).bitwiseAND(F.lit(2**bits - 1)) + (first + i) * 2**bits for i in range(BLOCKS)])


def document_windows(texts: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, at, print, block)``: consecutive windows of every length in ``WINDOWS``, by block.

    The words are hashed once.  Each stretch of the longest length also gives the
    shorter windows within it.
    """
    whole, least = max(WINDOWS), min(WINDOWS)
    # The sequence is null for texts under one window, so no filter makes Spark hash the words again.
    last = F.ceil(F.floor(F.size("h") / least) * least / whole).cast("int") - 1
    rows = texts.select("doc_id", "text_hash", "h", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("nth"))
    found = []
    for length in WINDOWS:
        for k in range(0, whole, length):
            name, at = f"print_{length}_{k}", F.col("nth") * whole + k
            rows = with_simhash(rows, "h", at, length, name)
            found.append(F.when(F.col(name).isNotNull(), F.struct(at.alias("at"), F.col(name).alias("print"), blocks_of(F.col(name), length).alias("blocks"))))
    windows = rows.select("doc_id", "text_hash", F.explode(F.array(*found)).alias("w")).filter("w is not null")
    return windows.select("doc_id", "text_hash", "w.at", "w.print", F.explode("w.blocks").alias("block"))


def _weighted_similarity(a: Column, b: Column) -> Column:
    """Shared over all distinct five-word shingles, each weighted by its length in characters."""

    def shingles(w: Column) -> Column:
        return F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(w) - SHINGLE + 1)),
                                            lambda i: F.array_join(F.slice(w, i, SHINGLE), " ")))

    weight = lambda s: F.aggregate(s, F.lit(0.0), lambda t, x: t + F.char_length(x))
    return let(F.struct(shingles(a).alias("a"), shingles(b).alias("b")),
               lambda s: weight(F.array_intersect(s["a"], s["b"])) / weight(F.array_union(s["a"], s["b"])))


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item found in a document: ``doc_id``, ``text_hash``, ``item_id``,
    ``start_word`` (of the best place) and ``similarity``.

    Null and empty texts, on either side, and items under seven words match
    nothing.  Equal rows give one result.  Other columns are not looked at.
    """
    items = benchmark.select("item_id", plain_words(F.col("text")).alias("item_words")).withColumn("n", F.size("item_words"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), plain_words(F.col("text")).alias("doc_words"))
    hashes = lambda c: F.transform(c, lambda w: F.xxhash64(w))
    index = None
    longer = 2**31 - 1
    for length, least in WINDOWS.items():
        served = items.filter((F.col("n") >= least) & (F.col("n") < longer))
        longer = least
        # Hashed before exploding: what stands beside an explode is computed for each row it makes.
        hashed = served.select("item_id", "n", hashes(F.col("item_words")).alias("h"))
        at = hashed.select("item_id", "h", F.explode(F.sequence(F.lit(0), F.col("n") - length)).alias("offset"))
        part = with_simhash(at, "h", F.col("offset"), length, "item_print").select(
            "item_id", "offset", "item_print", F.explode(blocks_of(F.col("item_print"), length)).alias("block"))
        index = part if index is None else index.unionByName(part)
    index = stored(index)
    # At most 65,536 values per block and window length exist, whatever the benchmark's size.
    possible = F.broadcast(index.select("block").distinct())
    windows = document_windows(texts.select("doc_id", "text_hash", hashes(F.col("doc_words")).alias("h")))
    hits = windows.join(possible, "block", "left_semi").join(index, "block").filter(
        F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
    near = stored(hits.select("doc_id", "text_hash", "item_id", (F.col("at") - F.col("offset")).alias("start_word")).distinct())
    # Only texts that may have a hit are shuffled; at most SLOTS rows are broadcast to tell which.
    slot = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(SLOTS))
    wanted = F.broadcast(near.select(slot.alias("slot")).distinct())
    whole = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").withColumn("slot", slot).join(wanted, "slot", "left_semi").drop("slot")
    places = near.join(whole, ["doc_id", "text_hash"]).withColumn("doc_words", plain_words(F.col("text"))).join(items, "item_id")
    stretch = F.slice("doc_words", F.greatest(F.lit(1), F.col("start_word") + 1), F.col("n") + F.least(F.lit(0), F.col("start_word")))
    checked = places.withColumn("similarity", _weighted_similarity(stretch, F.col("item_words"))).filter(F.col("similarity") >= SIMILARITY)
    best = F.max(F.struct("similarity", (-F.col("start_word")).alias("before"))).alias("best")
    return checked.groupBy("doc_id", "text_hash", "item_id").agg(best).select(
        "doc_id", "text_hash", "item_id", (-F.col("best.before")).alias("start_word"), "best.similarity")


def without_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, unchanged."""
    found = stored(find_items(docs, benchmark).select(F.col("doc_id").alias("found_id"), "text_hash").distinct())
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("hash"))
    return rows.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("hash") == F.col("text_hash")), "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item, its place and how close it is."""
    found = find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "item_id", "start_word", "similarity")
