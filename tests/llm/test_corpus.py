"""The corpus operators on small made-up documents: results, odd rows and empty tables."""

import os
import random

import pytest
from pyspark.sql import functions as F

from linecast.llm import (decontamination, language, mixing, ngram_join, privacy, quality_model, quality_rules,
                          sharding, warc)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, size string, n string"


def prose(seed, n):
    """Made-up words from few letters, so that documents share words but not phrases."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n))


def changed(text, every, seed=0):
    words = text.split()
    return " ".join("new%d" % (i + seed) if i % every == every - 1 else w for i, w in enumerate(words))


def frame(spark, texts, lang="en"):
    rows = [(i, t, lang, "web" if i % 2 else None, len(t or ""), "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


BASE = prose(1, 200)
ODD = [None, "", "  \n\t ", "one", "one", "über \U0001f600", prose(2, 20_000), BASE, BASE, changed(BASE, 60)]


@pytest.fixture(scope="module")
def odd(spark):
    docs = frame(spark, ODD)
    return docs.unionByName(docs.filter("doc_id = 7"))  # a repeated row


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(0, " ".join(BASE.split()[50:150])), (1, None), (2, "")], "item_id long, text string")


def test_near_copies_match_brute_force(spark, odd):
    texts = [prose(s, 80) for s in range(4)] + [changed(prose(s, 80), e, s) for s in range(4) for e in (15, 25, 40, 70)] + ["a b", "A b", "a b c"]
    docs = frame(spark, texts)
    sets = []
    for t in texts:
        w = t.lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))})
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    found = {r.doc_id: r.component_id for r in ngram_join.similar_documents(odd).collect()}
    assert found == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3, 5: 5, 6: 6, 7: 7, 8: 7, 9: 7}
    assert ngram_join.one_of_each(odd).count() == 7


def test_benchmark_items_are_found(odd, items):
    assert {(r.doc_id, r.item_id) for r in decontamination.find_items(odd, items).collect()} == {(7, 0), (8, 0), (9, 0)}
    assert decontamination.without_items(odd, items).count() == 7
    assert decontamination.find_items(odd, items.limit(0)).count() == 0


def test_short_items_with_a_changed_end_are_found_at_every_place(spark):
    item = prose(77, 15).split()
    texts = [" ".join([prose(80, 16 + i), *words, prose(81, 20)]) for i in range(8) for words in (["new", *item[1:]], [*item[:-1], "new"])]
    items = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    assert {r.doc_id for r in decontamination.find_items(frame(spark, texts), items).collect()} == set(range(16))


def test_items_without_spaces_between_words_are_found(spark):
    rng = random.Random(5)
    signs = lambda n: "".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(n))
    item = signs(30)
    docs = frame(spark, [f"{signs(45)}{item}\u3002{signs(20)}", signs(90), f"{signs(3)} {item[:12]}\uff0c{item[12:]}", item[:10]])
    items = spark.createDataFrame([(0, item)], "item_id long, text string")
    assert sorted((r.doc_id, r.start_word) for r in decontamination.find_items(docs, items).collect()) == [(0, 45), (2, 3)]


def test_a_new_shard_only_takes_rows(spark, odd):
    keys = spark.range(2000)
    for shards in (1, 8, 100):
        rows = keys.select(sharding.jump_shard(F.col("id"), shards).alias("a"), sharding.jump_shard(F.col("id"), shards + 1).alias("b")).collect()
        assert all(r.a == r.b or r.b == shards for r in rows) and {r.a for r in rows} == set(range(shards))
    placed = sharding.assign_shards(odd, 3)
    assert placed.columns.count("shard") == 1 and placed.count() == 11
    for r in placed.groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("s")).collect():
        assert r.s == list(range(len(r.s)))


def test_mix_comes_near_its_targets(spark, odd):
    docs = frame(spark, [prose(i, 300) for i in range(60)])
    got = mixing.plan_mix(docs).groupBy("source").agg(F.first("target").alias("t"), F.sum("taken").alias("n")).collect()
    assert all(abs(r.t - r.n) <= 200 for r in got)
    mixed = mixing.mix(docs)
    words = sum(len(r.text.split()) for r in mixed.collect())
    assert mixed.columns == docs.columns and words == sum(r.n for r in got)
    assert mixing.plan_mix(odd).filter(F.col("taken") > 2 * F.col("size")).count() == 0


def test_mix_never_cuts_a_text(spark):
    docs = frame(spark, [prose(i, 170 + 31 * i) for i in range(20)])
    texts = {r.doc_id: r.text for r in docs.collect()}
    mixed = mixing.mix(docs).collect()
    assert mixed and all(r.text == texts[r.doc_id] for r in mixed)


def test_quality_rules_reject_junk(spark, odd):
    junk = " ".join(w + "###%%%" for w in prose(99, 200).split())
    docs = frame(spark, [prose(i, 100 + i) for i in range(80)] + [junk, junk.replace("#", "$"), "short text", "la " * 50])
    kept = {r.doc_id for r in quality_rules.judge(docs, ["doc_id"]).filter("kept").collect()}
    assert kept == set(range(80))
    assert quality_rules.judge(odd, ["doc_id"]).count() == 11


def test_quality_model_separates_held_out_rows(spark):
    junk = lambda i: " ".join(w.upper() + "!!" for w in prose(500 + i, 80 + i).split())
    docs = frame(spark, [prose(i, 80 + i) if i % 2 else junk(i) for i in range(80)] + [None])
    rows = docs.select("doc_id", quality_model.features(F.col("text")).alias("x"), F.when(F.col("doc_id") < 80, F.col("doc_id") % 2).cast("int").alias("y"))
    model = quality_model.fit(rows.filter("doc_id < 40"), "x", "y")
    scored = quality_model.score(rows, "x", model).collect()
    assert all((r.score > 0.5) == bool(r.y) for r in scored if r.y is not None) and all(0 <= r.score <= 1 for r in scored)


def test_languages_are_told_apart(spark):
    a, b = (lambda i: prose(i, 60).replace("a", "o"), lambda i: prose(i, 60).replace("e", "u").replace("b", "z"))
    docs = frame(spark, [a(i) for i in range(20)], "aa").unionByName(frame(spark, [b(i) for i in range(20)], "bb"))
    pieces = language.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model = language.fit(docs, pieces)
    test = frame(spark, [a(100), b(100), None, "", "123 !?", "x" * 5000])
    found = [r.lang_pred for r in language.identify(test, model).orderBy("doc_id").collect()]
    assert found[:5] == ["aa", "bb", "und", "und", "und"] and found[5] in ("aa", "bb")


def test_personal_data_is_masked(spark, odd):
    # The addresses and numbers are made up; the card number is a well-known test number.
    text = "Mail éva ann.b@mail.example.com, from 10.0.0.255 not 10.0.0.256; card 4111 1111 1111 1111 call +1 (555) 010-9999."
    found = privacy.find_personal_data(frame(spark, [text])).select(privacy.written(F.col("base")).alias("s")).first().s
    spans = [s.split(":") for s in found.split(",")]
    assert [(k, text[int(a) : int(b)]) for k, a, b in spans] == [
        ("email", "ann.b@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert privacy.sanitise(frame(spark, [text])).first().text == "Mail éva [EMAIL], from [IP] not 10.0.0.256; card [CARD] call [PHONE]."
    assert privacy.find_personal_data(odd).count() == 11


def test_secrets_and_their_labels_are_masked(spark):
    # The keys and passwords are made up for this test.  Each occurs once, always after the same name.
    keys = [f"{prose(i, 20)} token = \"{i}f33e61083db5dbdf4bd23\" {prose(i + 50, 20)}" for i in range(5)]
    others = [f"{prose(i, 20)} a word" for i in range(100, 130)] + ["password: required, pwd=short1, 'api_key': 'ab-12345678'!"]
    found = [r.text for r in privacy.sanitise(frame(spark, keys + others)).orderBy("doc_id").collect()]
    assert found[:5] == [f"{prose(i, 20)} [TERM] = \"[SECRET]\" {prose(i + 50, 20)}" for i in range(5)]
    assert found[5:] == others[:-1] + ["password: required, pwd=short1, 'api_key': '[SECRET]'!"]


def test_terms_that_give_a_person_away(spark):
    # Made-up address and nickname: the nickname only ever stands near the address.
    near = [f"{prose(i, 20)} zorblax wrote from z@mail.example.com {prose(i + 50, 20)}" for i in range(5)]
    others = [f"{prose(i, 20)} wrote from home" for i in range(100, 130)]
    found = privacy.sanitise(frame(spark, near + others)).collect()
    assert not any("zorblax" in r.text or "@" in r.text for r in found) and all("wrote from" in r.text for r in found)


def test_revealing_terms_are_masked_in_the_whole_text(spark):
    # Made-up address and nickname: the nickname stands far from the address, and twice.
    texts = [f"Zorblax {prose(i, 60)} z@mail.example.com {prose(i + 50, 60)} zorblax." for i in range(5)]
    found = privacy.sanitise(frame(spark, texts + [prose(i, 40) for i in range(100, 130)])).orderBy("doc_id").limit(5).collect()
    assert [r.text for r in found] == [f"[TERM] {prose(i, 60)} [EMAIL] {prose(i + 50, 60)} [TERM]." for i in range(5)]


def test_audit_finds_the_damaged_records(spark):
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", "<p>%d</p>" % i if i % 7 else None) for i in range(300)], "page_id long, url string, html string")
    good = warc.warc_records(pages, 150)
    bad = good.filter("page_id <> 20").withColumn("record", F.when(F.col("page_id") == 170, F.encode(F.lit("?"), "UTF-8")).otherwise(F.col("record")))
    assert {(r.file, r.nth, r.problem) for r in warc.audit_replicas(good, bad).collect()} == {("pages-0", 20, "missing"), ("pages-1", 20, "changed")}
    assert warc.audit_replicas(good, good).count() == 0


@pytest.mark.parametrize("run", [
    ngram_join.similar_documents, mixing.plan_mix, mixing.mix, privacy.find_personal_data,
    lambda d: quality_rules.judge(d, ["doc_id"]), lambda d: sharding.assign_shards(d, 4)])
def test_empty_tables_give_empty_results(spark, run):
    assert run(frame(spark, ["x"]).limit(0)).count() == 0
