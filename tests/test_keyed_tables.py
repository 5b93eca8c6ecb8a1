"""Keyed tables: only touched buckets are written, and writers at the same time lose nothing."""

import subprocess
import sys
import threading
from pathlib import Path

from pyspark.sql import functions as F

from linecast.sources import keyed

SCHEMA = "k int, g string, v int"


def rows(df):
    return sorted((r.k, r.g, r.v) for r in df.collect())


def table(spark, *values):
    return spark.createDataFrame([(k, g, v) for k, g, v in values], SCHEMA)


def data_files(path):
    return {f for f in Path(path).glob("data/*/bucket=*/*.parquet")}


def test_an_upsert_writes_only_the_buckets_it_touches(spark, tmp_path):
    path = str(tmp_path)
    keyed.upsert(spark, path, spark.range(400).select(F.col("id").cast("int").alias("k"), F.lit("a").alias("g"), F.lit(0).alias("v")), ["k"])
    before = data_files(path)
    assert len(before) == keyed.BUCKETS
    out = keyed.upsert(spark, path, table(spark, (7, "b", 1), (1000, None, 2)), ["k"])
    assert 1 <= len(data_files(path) - before) <= 2 and before <= data_files(path)
    assert out.count() == 401 and out.filter("v > 0").count() == 2
    assert keyed.upsert(spark, path, table(spark).limit(0), ["k"]).count() == 401
    assert not list(Path(path).glob("staged/*"))


def test_null_keys_and_grown_tables(spark, tmp_path, monkeypatch):
    path = str(tmp_path)
    keyed.upsert(spark, path, table(spark, (None, "a", 1), (1, "a", 1)), ["k", "g"])
    monkeypatch.setattr(keyed, "BUCKET_BYTES", 1)
    out = keyed.upsert(spark, path, table(spark, (None, "a", 2), (2, None, 3), (2, None, 3)), ["k", "g"])
    assert sorted(map(str, out.collect())) == sorted(map(str, table(spark, (None, "a", 2), (1, "a", 1), (2, None, 3)).collect()))
    assert keyed._newest(spark, path).count == 2 * keyed.BUCKETS


def test_writers_at_the_same_time(spark, tmp_path):
    path, failed = str(tmp_path), []

    def write(writer):
        try:
            for i in range(3):
                values = [(k, f"{writer}", i) for k in range(writer * 100, writer * 100 + 20)] + [(-1, "shared", writer)]
                keyed.upsert(spark, path, table(spark, *values), ["k"])
        except Exception as error:  # shown by the assertion below
            failed.append(error)

    threads = [threading.Thread(target=write, args=(w,)) for w in (1, 2, 3)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    assert not failed
    found = rows(keyed.read_keyed(spark, path))
    assert found[0][:2] == (-1, "shared")
    assert found[1:] == [(k, str(w), 2) for w in (1, 2, 3) for k in range(w * 100, w * 100 + 20)]


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    path = str(tmp_path)
    keyed.upsert(spark, path, table(spark, (1, "a", 1)), ["k"], batch=("s", 0))
    keyed.upsert(spark, path, table(spark, (1, "a", 2)), ["k"], batch=("s", 1))
    keyed.upsert(spark, path, table(spark, (1, "a", 1)), ["k"], batch=("s", 0))
    keyed.upsert(spark, path, table(spark, (2, "a", 5)), ["k"], batch=("other", 0))
    assert rows(keyed.read_keyed(spark, path)) == [(1, "a", 2), (2, "a", 5)]


def test_groups_are_replaced_whole(spark, tmp_path):
    path = str(tmp_path)
    keyed.replace_groups(spark, path, table(spark, (1, "a", 1), (2, "a", 1), (3, "b", 1)), table(spark, (0, "a", 0), (0, "b", 0)), ["g"])
    keyed.replace_groups(spark, path, table(spark, (4, "a", 2)), table(spark, (0, "a", 0), (0, "c", 0)), ["g"])
    assert rows(keyed.read_keyed(spark, path)) == [(3, "b", 1), (4, "a", 2)]
    keyed.replace_groups(spark, path, table(spark).limit(0), table(spark, (0, "b", 0)), ["g"])
    assert rows(keyed.read_keyed(spark, path)) == [(4, "a", 2)]


def test_a_new_session_finds_and_updates_the_table(spark, tmp_path):
    """Two separate processes with the same configured folder write to one table."""
    code = """if True:
        import sys
        from linecast.session import local_session
        from linecast.sources import keyed, sinks
        spark = local_session(cores="2", checkpoint_dir=sys.argv[1])
        rows = spark.createDataFrame([(int(k), "p", 1) for k in sys.argv[2:]], "k int, g string, v int")
        keyed.upsert(spark, sinks.output_dir(spark, "shared"), rows, ["k"])
        print(sorted(r.k for r in keyed.read_keyed(spark, sinks.output_dir(spark, "shared")).collect()))
    """
    run = lambda *keys: subprocess.run([sys.executable, "-c", code, str(tmp_path), *keys], capture_output=True, text=True,
                                       cwd=Path(keyed.__file__).parents[2], timeout=300)
    first, second = run("1", "2"), run("2", "3")
    assert first.stdout.strip().endswith("[1, 2]"), first.stderr
    assert second.stdout.strip().endswith("[1, 2, 3]"), second.stderr


def test_amounts_are_added_once_per_batch(spark, tmp_path):
    path = str(tmp_path)
    amounts = lambda *values: spark.createDataFrame(values, "k int, n long")
    keyed.add(spark, path, amounts((1, 2), (None, 5)), ["k"], batch=("s", 0))
    keyed.add(spark, path, amounts((1, 3), (2, 1), (None, 1)), ["k"], batch=("s", 1))
    keyed.add(spark, path, amounts((1, 3), (2, 1), (None, 1)), ["k"], batch=("s", 1))  # delivered again
    assert {(r.k, r.n) for r in keyed.read_keyed(spark, path).collect()} == {(1, 5), (2, 1), (None, 6)}
