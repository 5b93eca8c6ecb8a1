"""The per-series booster against a direct, unvectorised statement of the
same tree rule, and against the worked examples."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linecast.operators import modeling, treeboost
from linecast.operators.treeboost import HOLDOUT, SCORE, TRAIN, BoostParams, boost, boost_many


def brute_force(X, y, rounds, depth, eta, logistic=False, lam=1.0, mcw=1.0):
    """Grow each tree node by node, trying every feature and every midpoint
    between adjacent distinct values in the node."""
    n, F = X.shape
    margin = np.zeros(n) if logistic else np.full(n, 0.5)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-margin)) if logistic else margin
        g = p - y
        h = p * (1 - p) if logistic else np.ones(n)
        step = np.zeros(n)

        def grow(rows, d):
            G, H = g[rows].sum(), h[rows].sum()
            best = None
            if d < depth:
                for f in range(F):
                    vals = np.unique(X[rows, f])
                    for a, b in zip(vals[:-1], vals[1:]):
                        t = (a + b) / 2
                        left = rows[X[rows, f] < t]
                        right = rows[X[rows, f] >= t]
                        GL, HL, GR, HR = g[left].sum(), h[left].sum(), g[right].sum(), h[right].sum()
                        if HL < mcw - 1e-9 or HR < mcw - 1e-9:
                            continue
                        gain = GL**2 / (HL + lam) + GR**2 / (HR + lam) - G**2 / (H + lam)
                        if gain > 0 and (best is None or gain > best[0] * (1 + 1e-9)):
                            best = (gain, left, right)
            if best is None:
                step[rows] = -eta * G / (H + lam)
            else:
                grow(best[1], d + 1)
                grow(best[2], d + 1)

        grow(np.arange(n), 0)
        margin = margin + step
    return 1 / (1 + np.exp(-margin)) if logistic else margin


def test_worked_examples():
    X = np.arange(1, 5, dtype=float)[:, None]
    r = boost(X, np.array([0, 0, 20, 20.0]), np.zeros(4, int), BoostParams(eta=0.1, max_depth=1, max_rounds=1))
    assert np.allclose(r.prediction, [0.466667, 0.466667, 1.8, 1.8], atol=1e-6)
    r = boost(X, np.array([10, 10, 20, 20.0]), np.zeros(4, int), BoostParams(eta=0.1, max_depth=1, max_rounds=1))
    assert np.allclose(r.prediction, 1.66)
    X = np.arange(1, 9, dtype=float)[:, None]
    y = np.array([0, 0, 0, 0, 1, 1, 1, 1.0])
    r = boost(X, y, np.zeros(8, int), BoostParams(objective="logistic", eta=0.1, max_depth=1, max_rounds=1))
    assert np.allclose(r.prediction[:4], 0.475021, atol=1e-6) and np.allclose(r.prediction[4:], 0.524979, atol=1e-6)
    r = boost(X, y, np.zeros(8, int), BoostParams(objective="logistic", eta=0.001, max_depth=1, max_rounds=1))
    assert np.allclose(r.prediction[:4], 0.49975, atol=1e-6) and np.allclose(r.prediction[4:], 0.50025, atol=1e-6)


@settings(max_examples=40, deadline=None)
@given(
    data=st.lists(st.tuples(st.integers(1, 6), st.integers(0, 3), st.integers(1, 31), st.integers(-50, 50)),
                  min_size=2, max_size=40),
    depth=st.integers(1, 3),
    logistic=st.booleans(),
)
def test_matches_brute_force(data, depth, logistic):
    arr = np.array(data, dtype=float)
    X, y = arr[:, :3], arr[:, 3]
    if logistic:
        y = (y > 0).astype(float)
    params = BoostParams(objective="logistic" if logistic else "squared", eta=0.3, max_depth=depth, max_rounds=4)
    got = boost(X, y, np.zeros(len(y), int), params).prediction
    want = brute_force(X, y, 4, depth, 0.3, logistic)
    assert np.allclose(got, want, rtol=1e-9, atol=1e-9)


def test_constant_labels_take_the_scalar_path_consistently():
    rng = np.random.default_rng(3)
    X = rng.integers(1, 20, (60, 4)).astype(float)
    y = np.zeros(60)
    fast = boost(X, y, np.zeros(60, int), BoostParams(objective="logistic", eta=0.01, max_depth=3, max_rounds=25)).prediction
    slow = brute_force(X, y, 25, 3, 0.01, logistic=True)
    assert np.allclose(fast, slow, rtol=1e-12)


def test_early_stopping_predicts_with_the_best_round():
    rng = np.random.default_rng(5)
    X = rng.integers(1, 30, (300, 3)).astype(float)
    y = 100 + 5 * X[:, 0] + rng.normal(0, 30, 300)
    role = np.where(rng.random(300) < 0.75, TRAIN, HOLDOUT)
    role[:10] = SCORE
    res = boost(X, y, role, BoostParams(eta=0.3, max_depth=4, max_rounds=5000, patience=20))
    assert res.rounds_run - res.best_round == 20
    assert res.holdout_rmse[res.best_round - 1] == np.nanmin(res.holdout_rmse)
    # refitting for exactly best_round rounds reproduces the kept predictions
    again = boost(X, y, np.where(role == HOLDOUT, SCORE, role), BoostParams(eta=0.3, max_depth=4, max_rounds=res.best_round))
    assert np.allclose(again.prediction, res.prediction)


def test_short_series_end_once_nothing_changes():
    """Without a holdout all rounds count, but those that change no prediction need not be grown."""
    rng = np.random.default_rng(1)
    model, X = np.repeat(np.arange(4), 5), rng.integers(1, 30, (20, 3)).astype(float)
    y = rng.integers(1, 50, 20).astype(float)
    y[model == 2] = 7.0  # one constant series
    params = BoostParams(eta=0.1, max_depth=3, max_rounds=100_000, patience=100)
    for m, res in enumerate(boost_many(X, y, np.zeros(20, int), model, [params] * 4, [0] * 4, keep_trees=True)):
        assert res.rounds_run == res.best_round == 100_000
        assert len(res.train_rmse) == len(res.holdout_rmse) < 2_000 and len(res.trees.root) < 2_000
        assert np.allclose(res.prediction, brute_force(X[model == m], y[model == m], 1_000, 3, 0.1), rtol=1e-12)


def test_curves_hold_every_round_of_a_short_series(spark):
    rows = spark.range(8).selectExpr("id div 4 as series", "id as day", "cast(id div 4 * id + 1 as double) as label", "0 as role")
    curves = modeling.fit_curves(rows, ["series"], ["day"], ["day"], "label", BoostParams(max_rounds=3_000, max_depth=2)).toPandas()
    for _, curve in curves.groupby("series"):
        assert list(curve["round"]) == list(range(1, 3_001)) and (curve.best_round == 3_000).all()
        assert curve.train_rmse.iloc[-1] == curve.train_rmse.iloc[-1_000] < 1e-9


def test_missing_values_sort_below_present_ones():
    X = np.array([[np.nan], [1.0], [2.0], [3.0]])
    y = np.array([10.0, 0.0, 0.0, 0.0])
    r = boost(X, y, np.zeros(4, int), BoostParams(eta=1.0, max_depth=1, max_rounds=1))
    assert r.prediction[0] > r.prediction[1] == pytest.approx(r.prediction[3])


def test_batched_models_equal_models_fitted_alone():
    rng = np.random.default_rng(11)
    Xs, ys, roles, mods, params, seeds = [], [], [], [], [], []
    for m in range(7):
        n = int(rng.integers(20, 120))
        X = rng.integers(1, 12, (n, 4)).astype(float)
        if m == 3:
            X[rng.random(n) < 0.2, 1] = np.nan
        y = (rng.random(n) < 0.3).astype(float) if m % 2 else 50 + 3 * X[:, 0] + rng.normal(0, 5, n)
        if m == 5:
            y = np.ones(n)  # constant labels
        role = np.where(rng.random(n) < 0.7, TRAIN, np.where(rng.random(n) < 0.5, HOLDOUT, SCORE))
        Xs.append(X), ys.append(y), roles.append(role), mods.append(np.full(n, m))
        params.append(BoostParams(objective="logistic" if m % 2 else "squared", eta=0.2 + 0.05 * m,
                                  max_depth=1 + m % 3, max_rounds=60, patience=5 if m != 4 else None,
                                  colsample_bytree=0.5 if m in (2, 6) else 1.0))
        seeds.append(100 + m)
    from linecast.operators.treeboost import boost_many

    squared = [m for m in range(7) if m % 2 == 0]
    logistic = [m for m in range(7) if m % 2 == 1]
    for group in (squared, logistic):
        many = boost_many(np.vstack([Xs[m] for m in group]), np.concatenate([ys[m] for m in group]),
                          np.concatenate([roles[m] for m in group]),
                          np.concatenate([np.full(len(ys[m]), j) for j, m in enumerate(group)]),
                          [params[m] for m in group], [seeds[m] for m in group])
        for j, m in enumerate(group):
            alone = boost(Xs[m], ys[m], roles[m], params[m], seeds[m])
            assert many[j].rounds_run == alone.rounds_run and many[j].best_round == alone.best_round
            assert np.allclose(many[j].prediction, alone.prediction, rtol=1e-12, atol=1e-12)
            assert np.allclose(many[j].train_rmse, alone.train_rmse, rtol=1e-12)


@pytest.mark.parametrize("objective", ["squared", "logistic"])
def test_kept_trees_give_the_predictions(objective):
    rng = np.random.default_rng(4)
    model = np.repeat(np.arange(4), 60)
    X = rng.integers(0, 9, size=(240, 3)).astype(float)
    X[rng.random((240, 3)) < 0.1] = np.nan
    y = (np.nan_to_num(X[:, 0]) * 3 + model > 12) * 1.0
    y[model == 3] = 1.0  # a constant label grows no trees
    params = [BoostParams(objective, eta=0.3, max_depth=d, max_rounds=200, patience=5) for d in (3, 2, 5, 4)]
    for m, res in enumerate(boost_many(X, y, rng.integers(0, 3, 240), model, params, [0] * 4, keep_trees=True)):
        t = res.trees
        for row, want in zip(X[model == m], res.prediction):
            total = t.base
            for node in t.root:
                while t.feature[node] >= 0:
                    node = t.left[node] + (row[t.feature[node]] >= t.number[node])
                total += t.number[node]
            assert want == (total if objective == "squared" else 1 / (1 + np.exp(-total)))
        assert len(t.root) == (res.best_round if m < 3 else 0)


def test_fits_of_the_same_rows_share_the_memory_limit():
    """Twenty fits per series must not hold twenty times the rows at once."""
    batches = [pd.DataFrame({"series": np.repeat(np.arange(k, k + 40), 300)}) for k in range(0, 400, 40)]
    chunks = list(modeling._model_chunks(iter(batches), ["series"], fits=20))
    assert max(len(c) for c in chunks) * 20 <= modeling.ROWS_PER_CHUNK
    assert np.array_equal(pd.concat(chunks).series, pd.concat(batches).series)


def test_few_models_are_held_with_their_trees(spark):
    """The memory for trees must not grow with the number of series in a task."""
    rows = spark.range(100 * 8).selectExpr("id div 8 as series", "id % 8 as day", "cast(id % 5 as double) as label", "cast(id % 8 = 7 as int) as role")
    params = treeboost.BoostParams(max_rounds=3, max_depth=2)
    assert modeling.fit_models(rows, ["series"], ["day"], ["day"], "label", params, partitions=1).count() == 100
    batch = pd.DataFrame({"series": np.repeat(np.arange(100), 8)})
    chunks = list(modeling._model_chunks(iter([batch]), ["series"], models=modeling.MODELS_WITH_TREES))
    assert max(c.series.nunique() for c in chunks) <= 32 and sum(map(len, chunks)) == len(batch)


def test_unfilled_vector_entries_take_no_memory():
    """A model over a text column sees the categories of its own rows, not those of the whole table."""
    rows = pd.DataFrame({"inputs": [np.array([2.0, 1.0]), np.array([3.0]), np.array([])], "inputs_at": [np.array([0, 90_000]), np.array([7]), np.array([])]})
    assert modeling._matrix(rows, ["inputs"]).tolist() == [[2, 0, 1], [0, 3, 0], [0, 0, 0]]


def test_models_that_take_turns_equal_models_fitted_alone(monkeypatch):
    """Models start as others stop, so the number of rounds with few models left stays small."""
    monkeypatch.setattr(treeboost, "ROWS_AT_ONCE", 200)
    rng = np.random.default_rng(8)
    model = np.repeat(np.arange(12), 60)
    X, role = rng.integers(0, 6, (720, 3)).astype(float), rng.integers(0, 3, 720)
    y = (rng.random(720) < 0.2 + 0.1 * X[:, 0]).astype(float)
    params = [treeboost.BoostParams("logistic", 0.1, 2, 40 * (1 + m % 4), patience=15 if m % 2 else None) for m in range(12)]
    most = []
    children = treeboost._below
    monkeypatch.setattr(treeboost, "_below", lambda groups, rows, *rest: most.append(len(rows)) or children(groups, rows, *rest))
    together = treeboost.boost_many(X, y, role, model, params, [0] * 12, keep_trees=True)
    assert max(most) <= 200
    for m, result in enumerate(together):
        mine = model == m
        alone = treeboost.boost_many(X[mine], y[mine], role[mine], model[mine] * 0, [params[m]], [0], keep_trees=True)[0]
        assert result.rounds_run == alone.rounds_run and result.best_round == alone.best_round
        assert np.allclose(result.prediction, alone.prediction, rtol=1e-12)
        inner = alone.trees.feature >= 0
        assert np.array_equal(result.trees.feature, alone.trees.feature)
        assert np.array_equal(result.trees.left[inner], alone.trees.left[inner])


@pytest.mark.parametrize("joint_values", [1, 12, 1000])
def test_sums_by_joint_values_equal_sums_by_feature(monkeypatch, joint_values):
    monkeypatch.setattr(treeboost, "JOINT_VALUES", joint_values)
    rng = np.random.default_rng(5)
    X = rng.integers(0, [7, 3, 40, 2], (300, 4)).astype(float)
    node, weights = rng.integers(0, 3, 300), rng.random(300)
    values, feature_of, groups = treeboost._bins(X, np.ones(300, dtype=bool))
    [sums] = treeboost._below(groups, np.arange(300), node, 3, weights)
    for k in range(3):
        for b, (value, f) in enumerate(zip(values, feature_of)):
            assert sums[k, b] == pytest.approx(weights[(node == k) & (X[:, f] <= value)].sum())


def test_every_task_gets_its_share_of_the_models(spark):
    rows = spark.range(1600).selectExpr("id as item", "id as date")
    tasks = modeling._by_model(rows, ["item"], ["date"], 16).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == 16 and max(r["count"] for r in tasks) < 150
