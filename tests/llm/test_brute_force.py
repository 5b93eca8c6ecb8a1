"""The corpus jobs against plain statements of what they count, on made-up documents."""

import random
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from linecast.llm import decontamination, mixing, privacy, quality_rules, sharding

SPACE = r"[ \t\n\x0b\x0c\r]+"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n))


def with_changes(text, every):
    return " ".join("zz" if i % every == every // 2 else w for i, w in enumerate(text.split()))


def words(text):
    return [w for w in re.split(SPACE, text or "") if w]


ITEMS = [prose(900 + i, 20 + 9 * i) for i in range(4)]
#: Addresses and numbers are made up; some fail the rules for their kind.
PERSONAL = ["a.b@x.example.com", "10.0.0.1", "1.2.3.400", "4111 1111 1111 1111", "4111 1111 1111 1112", "+1 (555) 010-9999", "+12", "x@y", "1.2.3.4.5"]
TEXTS = (
    [prose(i, 60 + 7 * i) for i in range(40)]
    + [f"{prose(50 + i, 30)} {with_changes(item, every)} {prose(60 + i, 25)}" for i, item in enumerate(ITEMS) for every in (10, 25, 1000)]
    + [" ".join(w for pair in zip(prose(i, 30).split(), random.Random(i).choices(PERSONAL, k=30)) for w in pair) for i in range(70, 76)]
    + [with_changes(prose(39, 60 + 7 * 39), 150), "a b\na b\n\n \nc#$ é x " * 9, prose(80, 9) + " " + prose(81, 5) + " " + prose(80, 9), "one", "", "\n \t", None])


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", ("web", "books", "code", None)[i % 4], len(t or "")) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(enumerate(ITEMS)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_text_counts(spark, tables):
    def counts(text):
        ws, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        windows = Counter(tuple(ws[i : i + 8]) for i in range(len(ws) - 7))
        repeated = {i + k for i in range(len(ws) - 7) if windows[tuple(ws[i : i + 8])] > 1 for k in range(8)}
        failed = len(ws) < 20 or 100 * len(repeated) > 30 * len(ws)
        return len(ws), sum(map(len, ws)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed

    found = quality_rules.quality_verdicts(spark, tables).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found} == {
        i: counts(t) for i, t in enumerate(TEXTS)}
    assert not any(r.kept and r.base_failed for r in found)


def test_personal_data_spans(spark, tables):
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }

    def spans(text):
        hits = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, (pattern, valid)) in enumerate(rules.items())
                for m in re.finditer(pattern, text or "") if valid(m.group())]
        return ",".join(h[2] for h in sorted(hits))

    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = privacy.find_personal_data(docs).select("doc_id", privacy.written("base").alias("s")).collect()
    assert {r.doc_id: r.s for r in found} == {i: spans(t) for i, t in enumerate(TEXTS)}


def test_shards(spark, tables):
    found = sharding.shard_documents(spark, tables).collect()
    raw = {i: (t or "").encode() for i, t in enumerate(TEXTS)}
    assert {r.doc_id: (r.size, r.text_crc32) for r in found} == {
        i: (len(b) + 1, None if TEXTS[i] is None else zlib.crc32(b)) for i, b in raw.items()}
    for shard in range(8):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 8) for r in found)


def test_mix_targets(spark, tables):
    sizes = Counter()
    for i, t in enumerate(TEXTS):
        sizes[("web", "books", "code", None)[i % 4]] += len(words(t))
    weight = {"books": 3, "code": 1, "web": 2, None: 3}
    left, open_, target = 1.5 * sum(sizes.values()), set(sizes), {}
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * sizes[s]}
        target |= {s: 2.0 * sizes[s] for s in full} if full else share
        left, open_ = left - sum(2 * sizes[s] for s in full), open_ - full
        if not full or not open_:
            break
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = mixing.plan_mix(docs).collect()
    assert {r.doc_id: r["size"] for r in found} == {i: len(words(t)) for i, t in enumerate(TEXTS)}
    assert all(r.target == pytest.approx(target[r.source]) and 0 <= r.taken <= 2 * r["size"] for r in found)


def test_benchmark_items(spark, tables):
    def shingles(ws):
        return {" ".join(ws[i : i + 5]) for i in range(max(1, len(ws) - 4))}

    def closest(text, item):
        ws, n, wanted = words(text), len(item.split()), shingles(item.split())
        weight = lambda s: sum(map(len, s))
        parts = (shingles(ws[i : i + n]) for i in range(max(0, len(ws) - n + 1)))
        return max((weight(p & wanted) / weight(p | wanted) for p in parts), default=0)

    expected = {(d, i) for d, t in enumerate(TEXTS) for i, item in enumerate(ITEMS) if closest(t, item) >= 0.75}
    assert len(expected) >= 4
    assert {(r.doc_id, r.item_id) for r in decontamination.contaminated_documents(spark, tables).collect()} == expected


def test_pipeline_keeps_one_clean_copy(spark, tables):
    kept = corpus_pipeline.run(spark, tables).collect()
    ids = {r.doc_id for r in kept}
    verbatim, copies, poor = set(range(42, 52, 3)), {39, 58}, set(range(59, len(TEXTS)))
    assert ids and not ids & (verbatim | poor) and len(ids & copies) <= 1
    assert all(r.text == TEXTS[r.doc_id] for r in kept)
    for shard in {r.shard for r in kept}:
        slots = sorted(r.slot for r in kept if r.shard == shard)
        assert slots == list(range(len(slots)))
