"""Personal data: patterns first, then terms that give a protected value away.

E-mail and IP addresses, card and phone numbers are found by pattern and check
rules, passwords and keys by the name they are assigned to.  These values are the
protected entities.  The other words of their documents are measured over the
whole corpus: a term whose pointwise mutual information with an entity comes close
to the entity's own information content reveals it even after the entity is masked,
and is masked too, wherever it stands in a document with the entity.

Most values occur once, which says nothing about their terms.  So all values of a
kind also count as one entity, whose terms are the labels: the words right before
its values.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecast.llm.common import add_columns, let, read_table, stored

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "A-Za-z0-9._%+-"
SPANS = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"
#: A run is only tried from its start, or from the end of the match before, so long runs cost one pass.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Names that passwords and keys are assigned to, and what stands between a name and its value.
SECRET_NAMES = "token|secret|password|passwd|pwd|credentials?|(?:api|access|private|auth)[_-]?key"
_ASSIGNED = rf"""(?:{SECRET_NAMES})["']?\x20{{0,2}}[:=]"""
#: A secret has eight characters or more, a digit among them.
SECRET = rf"""(?i)(?<={_ASSIGNED}\x20{{0,2}}["']?)(?=[A-Z+/=_.~-]*+[0-9])[A-Z0-9+/=_.~-]{{8,}}+"""
#: Spans that the method adds, in their order after ``KINDS``.
ADDED = ("secret", "term")
TERM = r"\p{L}[\p{L}'-]*+"
#: Different texts in which a term must stand with an entity, and the share of the entity's information it must carry.
SUPPORT, DISCLOSURE = 3, 0.95
#: The last word before a value, at most six other characters away; words over 60 letters are no labels.
LABEL, LABEL_REACH = r"(?<![\p{L}'-])(\p{L}[\p{L}'-]{0,59}+)[^\p{L}]{0,6}$", 80
#: Hash slots that stand for the entities and terms, or the documents, that a later step looks at.
SLOTS = 65_536


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    def total(reversed_digits: Column) -> Column:
        value = lambda i: F.substring(reversed_digits, i, F.lit(1)).cast("int")
        weigh = lambda i: F.when(i % 2 == 1, value(i)).when(value(i) > 4, 2 * value(i) - 9).otherwise(2 * value(i))
        return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(reversed_digits)), weigh), F.lit(0), lambda a, x: a + x)

    return let(F.reverse(_digits(match)), total) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = F.length(_digits(match))
    if kind == "ip":
        part = lambda p: F.ltrim(p, F.lit("0"))
        return F.forall(F.split(match, r"\."), lambda p: (F.length(part(p)) < 3) | ((F.length(part(p)) == 3) & (part(p) <= "255")))
    if kind == "card":
        return digits.between(12, 19) & F.when(digits.between(12, 19), _luhn(match)).otherwise(False)
    return digits.between(9, 15) if kind == "phone" else F.lit(True)


def _located(text: Column, pattern: str, wanted: Callable[[Column], Column] | None = None) -> Column:
    """All matches of a pattern, or the wanted ones, with their places: the text between them tells how far each lies."""
    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def walk(parts: Column) -> Column:
        def step(state: Column, pair: Column) -> Column:
            start = state["at"] + F.char_length(pair["gap"])
            end = start + F.char_length(pair["hit"])
            found = F.struct(start.alias("start"), end.alias("end"), pair["hit"].alias("value"))
            more = F.concat(state["found"], F.array(found))
            return F.struct(end.alias("at"), (F.when(wanted(pair["hit"]), more).otherwise(state["found"]) if wanted else more).alias("found"))

        pairs = F.filter(F.arrays_zip(parts["gap"], parts["hit"]), lambda p: p["hit"].isNotNull())
        return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("found")), step, lambda s: s["found"])

    parts = F.struct(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    return let(parts, walk)


def _spans(matches: Column, kind: str) -> Column:
    return F.transform(matches, lambda m: F.struct(
        m["start"].alias("start"), F.lit((KINDS + ADDED).index(kind)).alias("rank"), F.lit(kind).alias("kind"),
        m["end"].alias("end"), m["value"].alias("value"))).cast(SPANS)


def _of_kind(text: Column, kind: str) -> Column:
    return _spans(F.filter(_located(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"])), kind)


def find_patterns(text: Column) -> Column:
    """Spans ``(start, rank, kind, end, value)`` of one text by start, then by order of
    ``KINDS``; positions count code points and ``end`` is exclusive."""
    text = F.coalesce(text, F.lit(""))
    needs = {"email": F.contains(text, F.lit("@")), "ip": text.rlike(r"[0-9]\.[0-9]"),
             "card": text.rlike(r"[0-9](?:[\x20-]?[0-9]){11}"), "phone": F.contains(text, F.lit("+"))}
    return F.sort_array(F.concat(*[F.when(needs[k], _of_kind(text, k)).otherwise(F.array().cast(SPANS)) for k in KINDS]))


def find_secrets(text: Column) -> Column:
    """Spans of the values that a text assigns to a password, key or token."""
    text = F.coalesce(text, F.lit(""))
    return F.when(text.rlike(rf"(?i)[:=](?<={_ASSIGNED})"), _spans(_located(text, SECRET), "secret")).otherwise(F.array().cast(SPANS))


def _label(text: Column, span: Column) -> Column:
    """The lower-case word right before a span, or an empty string."""
    start = F.greatest(F.lit(0), span["start"] - LABEL_REACH)
    return F.lower(F.regexp_extract(F.substring(text, start + 1, span["start"] - start), LABEL, 1))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _slot(*names: str) -> Column:
    return F.pmod(F.xxhash64(*names), F.lit(SLOTS))


def _among(rows: DataFrame, wanted: DataFrame, *names: str) -> DataFrame:
    """The rows whose ``names`` may be in ``wanted``; at most SLOTS rows are broadcast to tell."""
    slots = F.broadcast(wanted.select(_slot(*names).alias("slot")).distinct())
    return rows.withColumn("slot", _slot(*names)).join(slots, "slot", "left_semi").drop("slot")


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def revealing_terms(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs ``(entity, term)`` in which the term reveals the entity.

    ``found`` holds one row per document and entity: ``entity``, ``terms`` that stand
    with it, and ``witness``, equal for rows that are copies.  Probabilities are shares of documents.  With
    ``PMI(e, t) = log(N n(e, t) / (n(e) n(t)))`` and information content
    ``IC(e) = log(N / n(e))``, a term reveals an entity when ``PMI >= DISCLOSURE * IC``.
    """
    # An entity with fewer witnesses than SUPPORT has no term in enough of them.
    entities = stored(found.groupBy("entity", "witness").agg(F.count("*").alias("docs")).groupBy("entity").agg(
        F.sum("docs").alias("with_entity"), F.count("*").alias("witnesses")).filter(F.col("witnesses") >= SUPPORT).drop("witnesses"))
    # Copies of a text meet before their terms are listed.
    by_text = _among(found, entities, "entity").groupBy("entity", "witness").agg(F.count("*").alias("docs"), F.first("terms").alias("terms"))
    pairs = stored(by_text.select("entity", "docs", F.explode("terms").alias("term")).groupBy("entity", "term").agg(
        F.sum("docs").alias("together"), F.count("*").alias("witnesses")).filter(F.col("witnesses") >= SUPPORT))
    counted = _among(docs.select(F.explode(_terms(F.col("text"))).alias("term")), pairs, "term").groupBy("term").agg(F.count("*").alias("with_term"))
    total = docs.agg(F.count("*").alias("all"))
    rated = pairs.join(counted, "term").join(entities, "entity").join(F.broadcast(total))
    information = F.log(F.col("all") / F.col("with_entity"))
    shared = F.log(F.col("all") * F.col("together") / (F.col("with_entity") * F.col("with_term")))
    return rated.filter((information > 0) & (shared >= DISCLOSURE * information)).select("entity", "term")


def _by_kind(found: DataFrame) -> DataFrame:
    """One row per document and kind of value, with the labels of its values.

    Near copies repeat a value under the same labels, so they are one witness.
    """
    kinds = F.array_distinct(F.transform("labels", lambda x: x["kind"]))
    rows = found.select("doc_id", "text_hash", "labels", F.explode(kinds).alias("kind"))
    own = rows.withColumn("labels", F.filter("labels", lambda x: x["kind"] == F.col("kind")))
    terms = F.array_sort(F.array_remove(F.array_distinct(F.transform("labels", lambda x: x["label"])), ""))
    first = F.array_min(F.transform("labels", lambda x: x["value"]))
    return own.select("doc_id", "text_hash", F.xxhash64(first, terms).alias("witness"), terms.alias("terms"),
                      F.concat(F.lit("any "), F.col("kind")).alias("entity"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``base`` (pattern spans) and ``spans`` (those, secrets, and every
    place of the revealing terms, as kind ``term``) of every row.

    A null text counts as empty and has no spans.  Repeated rows get equal
    results.  An empty table gives an empty result.  Other columns are not
    looked at.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    other_words = _terms(masked(F.col("text"), F.col("known"), lambda kind: F.lit(" ")))
    labels = F.transform("known", lambda s: F.struct(s["kind"].alias("kind"), F.lower(s["value"]).alias("value"), _label(F.col("text"), s).alias("label")))
    spotted = texts.withColumn("base", find_patterns(F.col("text"))).withColumn("known", F.sort_array(F.concat("base", find_secrets(F.col("text")))))
    found = stored(spotted.select("doc_id", "text_hash", "base", "known", F.when(F.size("known") > 0, other_words).alias("terms"),
                                  F.when(F.size("known") > 0, labels).alias("labels")))
    values = found.select("doc_id", "text_hash", F.col("text_hash").alias("witness"), "terms",
                          F.explode(F.array_distinct(F.transform("known", lambda s: F.lower(s["value"])))).alias("entity"))
    entities = values.unionByName(_by_kind(found))
    telling = stored(revealing_terms(entities, docs))
    hidden = stored(entities.join(telling, "entity").filter(F.array_contains("terms", F.col("term")))
                    .groupBy("doc_id", "text_hash").agg(F.collect_set("term").alias("hidden")))
    names = hidden.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "hidden")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    places = _located(F.col("text"), TERM, lambda w: F.array_contains("hidden", F.lower(w)))
    extra = _among(texts, hidden, "doc_id", "text_hash").distinct().join(names, same).select("id", "hash", _spans(places, "term").alias("extra"))
    outside = F.filter("extra", lambda w: ~F.exists("known", lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"])))
    return found.join(extra, same, "left").select("doc_id", "text_hash", "base", F.when(F.col("extra").isNull(), F.col("known")).otherwise(
        F.sort_array(F.concat("known", outside))).alias("spans"))


def _in_brackets(kind: Column) -> Column:
    return F.concat(F.lit("["), F.upper(kind), F.lit("]"))


def masked(text: Column, spans: Column, sign: Callable[[Column], Column] = _in_brackets) -> Column:
    """The text with every span replaced by its kind in brackets, or another sign for it; overlapping spans become one."""

    def step(state: Column, s: Column) -> Column:
        more = F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), sign(s["kind"]))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(s["start"] >= state["at"], more).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and revealing terms masked in ``text``."""
    found = find_personal_data(docs).select(F.col("doc_id").alias("id"), "text_hash", "spans").distinct()
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", F.xxhash64("text").alias("hash"))
    joined = rows.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("text_hash")))
    return joined.select(*add_columns("row", docs.columns, {"text": masked(F.col("text"), F.col("spans"))})).select(*docs.columns)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where personal data lies in every document, with counts by kind and of all spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
                        F.size("spans").cast("long").alias("n_spans"))
