"""Per-series gradient-boosted trees, run inside a Spark grouped task.

Every forecasting job trains one small model per series (a warehouse, an
equipment type, a tier and seed, an item).  A series is bounded by the
working-day calendar: a few hundred rows per year, times eleven operating
hours for the hourly job.  Spark shuffles the rows by series key and this
routine fits the series' model inside its group, so the number of models,
not the size of one model, is what scales out.

The trees follow the second-order boosting rules of Chen and Guestrin
(KDD 2016):

* squared loss: g = prediction - y, h = 1, first prediction 0.5;
* logistic loss: g = p - y, h = p (1 - p), first margin 0;
* a split threshold lies midway between adjacent distinct values present in
  the node, rows below it go left, and the split maximises
  GL^2/(HL+lambda) + GR^2/(HR+lambda) - G^2/(H+lambda), which must exceed
  gamma, with both children holding at least min_child_weight of hessian;
* ties go to the earlier feature, then the lower threshold;
* a leaf adds -eta G / (H + lambda).

Early stopping watches the holdout RMSE (of probabilities for the logistic
loss) and stops after ``patience`` rounds without a strict improvement; the
holdout and horizon predictions are those of the best round.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np

TRAIN, HOLDOUT, SCORE = 0, 1, 2
# Joint values of neighbouring features up to which rows are summed by them.
JOINT_VALUES = 1024
# Rows whose trees grow at the same time: enough to share the cost of a round, few enough for a
# processor's cache and a worker's memory.
ROWS_AT_ONCE = 50_000


@dataclass(frozen=True)
class BoostParams:
    objective: str = "squared"  # or "logistic"
    eta: float = 0.1
    max_depth: int = 6
    max_rounds: int = 100
    patience: int | None = None
    reg_lambda: float = 1.0
    gamma: float = 0.0
    min_child_weight: float = 1.0
    colsample_bytree: float = 1.0
    subsample: float = 1.0


@dataclass
class Trees:
    """The trees of one model up to its best round.  A node with a feature sends a row to
    ``left`` or, if its value reaches ``number``, to the node after that; a leaf
    (feature -1) adds ``number``.  Missing values go left."""

    base: float  # prediction (logistic: margin) before the first tree
    root: np.ndarray
    feature: np.ndarray
    number: np.ndarray
    left: np.ndarray


@dataclass
class BoostResult:
    prediction: np.ndarray  # per input row, at the best round (probability for logistic)
    # Once the leaves are too small to change a prediction, later rounds are not grown: they repeat the last RMSE.
    train_rmse: np.ndarray  # per round
    holdout_rmse: np.ndarray  # per round, NaN when there is no holdout
    rounds_run: int
    best_round: int
    trees: Trees | None = None


def stable_seed(*parts) -> int:
    """A 63-bit seed from the text of ``parts``, identical on every machine."""
    digest = hashlib.md5(":".join(str(p) for p in parts).encode()).digest()
    return int.from_bytes(digest[:8], "little") & ((1 << 63) - 1)


def _encode_missing(X):
    X = np.array(X, dtype=np.float64)
    for f in range(X.shape[1]):
        miss = np.isnan(X[:, f])
        if miss.any():
            present = X[~miss, f]
            X[miss, f] = (present.min() - 1.0) if present.size else 0.0
    return X


def boost(X: np.ndarray, y: np.ndarray, role: np.ndarray, params: BoostParams, seed: int = 0) -> BoostResult:
    """Fit on rows with role TRAIN, watch rows with role HOLDOUT, score all rows.

    ``X`` is (n, F) float with NaN for missing values, which are placed below
    every present value.  Rows are processed in the given order, so callers
    sort a group by its date (and hour) first for reproducible sums.
    """
    return boost_many(X, y, role, np.zeros(len(y), dtype=np.int64), [params], [seed])[0]


def boost_many(X, y, role, model, params: list[BoostParams], seeds: list[int], keep_trees: bool = False) -> list[BoostResult]:
    """Fit one model per value of ``model`` (0..M-1, rows of a model in
    their processing order) and return a result per model, its
    ``prediction`` holding that model's rows in input order, and its trees if kept.

    The trees of all models grow together: at every level the nodes of all
    models share one histogram pass, while each node keeps its own model's
    depth limit, learning rate and column sample, so a model's result does
    not depend on which other models share the batch.  Models whose rows
    exceed ``ROWS_AT_ONCE`` together take turns: the next ones start as others stop,
    so a model that needs many rounds does not hold up the rest.
    """
    X = _encode_missing(X)
    y = np.asarray(y, dtype=np.float64)
    role = np.asarray(role).astype(np.int64)
    model = np.asarray(model).astype(np.int64)
    M = len(params)
    rows_of = [np.flatnonzero(model == m) for m in range(M)]
    results: list[BoostResult | None] = [None] * M
    tree_models, constant = [], {}
    for m in range(M):
        r = rows_of[m]
        tr = r[role[r] == TRAIN]
        base = 0.0 if params[m].objective == "logistic" else 0.5
        if tr.size == 0:
            results[m] = BoostResult(np.full(r.size, 0.5), np.array([]), np.array([]), 0, 0, _no_trees(base))
        elif np.all(y[tr] == y[tr[0]]):
            order = np.argsort(role[r], kind="stable")
            rr = r[order]
            res = _boost_constant(y[rr], role[rr] == HOLDOUT, tr.size, params[m], base, constant)
            back = np.empty(r.size)
            back[order] = res.prediction
            res.prediction = back
            results[m] = res
        else:
            tree_models.append(m)
    for depth in {params[m].max_depth for m in tree_models}:
        alike = [m for m in tree_models if params[m].max_depth == depth]
        idx = np.concatenate([rows_of[m] for m in alike])
        local = np.repeat(np.arange(len(alike)), [rows_of[m].size for m in alike])
        with np.errstate(divide="ignore", invalid="ignore"):
            outs = _boost_trees(X[idx], y[idx], role[idx], local, [params[m] for m in alike], [seeds[m] for m in alike], keep_trees)
        for m, out in zip(alike, outs):
            results[m] = out
    return results


def _no_trees(base):
    none = np.empty(0, np.int32)
    return Trees(float(base), none, none, np.empty(0), none)


def _trees(grown, m, best_round, base):
    """The nodes of model ``m``, numbered anew."""
    rnd, model, depth, feature, number, left = grown
    mine = (model == m) & (rnd <= best_round)
    place = (np.cumsum(mine) - 1).astype(np.int32)
    return Trees(base, place[mine & (depth == 0)], feature[mine].astype(np.int32), number[mine],
                 place[np.where(feature >= 0, left, 0)[mine]])


def _boost_constant(y, ho, n_tr, params, base, known):
    """Constant training labels: every gradient is equal, so no split ever has
    positive gain and each tree is a single leaf.  The margin is then one
    number per series, advanced by the same rule without building trees.
    ``known`` keeps the outcome: many series have no demand at all, and the same days."""
    yh = y[ho]
    case = float(y[0]), n_tr, len(yh), float(np.sum(yh)), float(np.sum(yh * yh)), params, base
    if case not in known:
        known[case] = _constant_rounds(*case)
    final, best_m, best_round, rounds_run, *curves = known[case]
    return BoostResult(np.full(len(y), final), *curves, rounds_run, best_round, _no_trees(best_m))


def _constant_rounds(y0, n_tr, n_ho, s1, s2, params, base):
    """Prediction and margin of the best round, its number, that of the last, and the RMSE of every round, for
    ``n_tr`` labels ``y0`` and a holdout of ``n_ho`` with sum ``s1`` and sum of squares ``s2``."""
    obj, eta, lam = params.objective, params.eta, params.reg_lambda
    m = base
    best, best_round, best_m = np.inf, 0, m
    tr_curve, ho_curve = [], []
    logistic = obj == "logistic"
    rnd = 0
    for rnd in range(1, params.max_rounds + 1):
        if logistic:
            p = 1.0 / (1.0 + math.exp(-m))
            g, h = p - y0, p * (1.0 - p)
        else:
            g, h = m - y0, 1.0
        leaf = -eta * (n_tr * g) / (n_tr * h + lam)
        still = m + leaf == m
        m = m + leaf
        pr = 1.0 / (1.0 + math.exp(-m)) if logistic else m
        tr_curve.append(abs(pr - y0))
        if n_ho:
            r = math.sqrt(max((s2 - 2.0 * pr * s1 + n_ho * pr * pr) / n_ho, 0.0))
            ho_curve.append(r)
            if r < best:
                best, best_round, best_m = r, rnd, m
            elif params.patience is not None and rnd - best_round >= params.patience:
                break
        else:
            ho_curve.append(np.nan)
        if still:  # the leaves are too small to change the margin, so all later rounds repeat this one
            last = params.max_rounds
            if n_ho and params.patience is not None:
                last = min(last, best_round + max(params.patience, 1))
            rnd = last
            break
    if not n_ho or params.patience is None:
        best_round, best_m = rnd, m
    final = 1.0 / (1.0 + math.exp(-best_m)) if logistic else best_m
    return final, best_m, best_round, rnd, np.array(tr_curve), np.array(ho_curve)


def _bins(X, tr):
    """The distinct training values of every feature, side by side, as bins: their
    values, their features, and the groups of :func:`_joint` to sum rows by."""
    uniq = [np.unique(x) for x in X[tr].T]
    feats = [f for f in range(X.shape[1]) if len(uniq[f]) > 1] or [0]
    bins = np.stack([np.minimum(np.searchsorted(uniq[f], X[:, f]), len(uniq[f]) - 1) for f in feats], axis=1)
    widths = [len(uniq[f]) for f in feats]
    return np.concatenate([uniq[f] for f in feats]), np.repeat(feats, widths), _joint(bins, widths)


def _joint(bins, widths):
    """Neighbouring features in groups with few joint values, as the features of a
    calendar have few dates: for each group the joint value of every row, and the bins
    that each joint value lies at or below (None: the values are the bins)."""
    groups = []
    for f in reversed(range(len(widths))):
        if groups:
            features, value, _ = groups[0]
            _, first, both = np.unique(value * widths[f] + bins[:, f], return_index=True, return_inverse=True)
            if len(first) <= JOINT_VALUES:
                groups[0] = [f, *features], both, first
                continue
        groups.insert(0, ([f], bins[:, f].copy(), None))
    below = lambda rows, features: np.hstack([bins[rows, f, None] <= np.arange(widths[f]) for f in features]).astype(float)
    return [(value, widths[features[0]], None) if first is None else (value, len(first), below(first, features))
            for features, value, first in groups]


def _below(groups, rows, node, K, *weights):
    """Per node and bin the sums of each weight over the node's rows at or below the bin."""
    weights = [w.take(rows) for w in weights]
    parts = []
    for value, size, below in groups:
        at = node * size
        at += value.take(rows)
        tables = [np.bincount(at, w, K * size).reshape(K, size) for w in weights]
        parts.append([t.cumsum(axis=1) if below is None else t @ below for t in tables])
    return parts[0] if len(parts) == 1 else [np.hstack(p) for p in zip(*parts)]


def _children(left, both):
    """Values of left and right children in turn, from those of the left ones and of their parents."""
    out = np.empty((2 * len(left), *left.shape[1:]))
    out[::2] = left
    np.subtract(both, left, out=out[1::2])
    return out


def _boost_trees(X, y, role, mod, params, seeds, keep_trees):
    """Level-wise growth of the trees of M models of one depth at once (rows grouped by model)."""
    p0 = params[0]
    lam, gamma, max_depth = p0.reg_lambda, p0.gamma, p0.max_depth
    # the hessian test allows for rounding in the sums; an empty side never passes
    least = max(p0.min_child_weight - 1e-9, 1e-9)
    logistic = p0.objective == "logistic"
    value_of = (lambda margin: 1.0 / (1.0 + np.exp(-margin))) if logistic else (lambda margin: margin)
    n, F = X.shape
    M = len(params)
    eta_m = np.array([p.eta for p in params])
    rounds_m = np.array([p.max_rounds for p in params])
    patience_m = np.array([-1 if p.patience is None else p.patience for p in params])
    ncols_m = np.array([max(1, int(np.floor(p.colsample_bytree * F + 1e-9))) for p in params])
    rngs = [np.random.default_rng(s) for s in seeds]
    sampled = np.flatnonzero(ncols_m < F)
    values, feature_of, all_groups = _bins(X, role == TRAIN)
    tr, ho = (role == TRAIN).astype(float), (role == HOLDOUT).astype(float)
    start = np.searchsorted(mod, np.arange(M + 1))  # of each model's rows

    def by_model(w):
        total = np.zeros(M)
        total[mod[first_row]] = np.add.reduceat(w, first_row)
        return total

    n_tr_m, n_ho_m = np.bincount(mod, tr, M), np.bincount(mod, ho, M)
    has_ho = n_ho_m > 0
    all_rounds = ~has_ho | (patience_m < 0)
    settles = all_rounds & (ncols_m == F)  # with the same columns, a round that changes nothing is followed by more of them
    settled = np.zeros(M, dtype=bool)
    all_margin = np.full(n, 0.0 if logistic else 0.5)
    all_best = all_margin.copy()
    # The working set: rows of the models that grow now.  Once a quarter of these have
    # stopped, their rows leave it and those of the next models take the room.
    every = X, mod, y, tr, ho
    W = np.empty(0, dtype=np.int64)
    margin, best_pred = all_margin[W], all_best[W]
    begun = work_models = 0
    best = np.full(M, np.inf)
    best_round = np.zeros(M, dtype=np.int64)
    rounds_run = np.zeros(M, dtype=np.int64)
    live_m = np.zeros(M, dtype=bool)
    curves = []  # per round the live models and their RMSE on training and holdout rows
    grown, n_grown = [], 0
    while begun < M or live_m.any():
        if 4 * int(live_m.sum()) <= 3 * work_models:
            all_margin[W], all_best[W] = margin, best_pred
            W = W[live_m[every[1][W]]]
            upto = int(np.searchsorted(start, start[begun] + ROWS_AT_ONCE - W.size, side="right")) - 1
            upto = max(upto, begun if W.size else begun + 1)
            live_m[begun:upto] = True
            W = np.concatenate([W, np.arange(start[begun], start[upto])])
            begun = upto
            X, mod, y, tr, ho = (column[W] for column in every)
            margin, best_pred = all_margin[W], all_best[W]
            p = value_of(margin)
            groups = [(value[W], size, below) for value, size, below in all_groups]
            first_row = np.flatnonzero(np.diff(mod, prepend=-1))
            n, work_models = W.size, int(live_m.sum())
        # rows that do not train weigh nothing
        g = (p - y) * tr
        h = p * (1.0 - p) * tr if logistic else tr
        if sampled.size:
            allowed = np.ones((M, F), dtype=bool)
            for m in sampled:
                if live_m[m]:
                    allowed[m, rngs[m].permutation(F)[ncols_m[m]:]] = False
            barred = ~allowed[:, feature_of]
        node_model = np.flatnonzero(live_m)
        root = np.full(M, -1)
        root[node_model] = np.arange(node_model.size)
        node = root.take(mod)
        rows = np.flatnonzero(node >= 0)
        node = node.take(rows)
        GT, HT = (by_model(w)[node_model] for w in (g, h))
        step = np.zeros(n)
        for depth in range(max_depth + 1):
            K = node_model.size
            leaf = -eta_m[node_model] * GT / (HT + lam)
            splits = np.zeros(K, dtype=bool)
            if depth < max_depth and HT.max() >= 2 * least:  # else no node can have two children
                if depth == 0:
                    GL, HL = _below(groups, rows, node, K, g, h)
                else:  # what is not in the left child of a node is in its right one
                    left = np.flatnonzero(~right)
                    sides = _below(groups, rows.take(left), node.take(left) >> 1, K // 2, g, h)
                    GL, HL = (_children(side, whole[sk]) for side, whole in zip(sides, (GL, HL)))
                GR, HR = GT[:, None] - GL, HT[:, None] - HL
                bad = np.minimum(HL, HR) < least
                if sampled.size:
                    bad |= barred[node_model]
                gain = GL * GL / (HL + lam) + GR * GR / (HR + lam)
                gain[bad] = -np.inf
                most = gain.max(axis=1)
                top = most - GT * GT / (HT + lam)
                splits = top > gamma
            sk = np.flatnonzero(splits)
            if sk.size:
                # first candidate within tolerance of the node's best: earlier
                # feature, then lower threshold
                cut = (gain[sk] >= (most - 1e-9 * np.abs(top))[sk, None]).argmax(axis=1)
                # the next bin that holds rows of the node is the next value present
                after = (HL[sk] > HL[sk, cut][:, None] + 1e-9) & (np.arange(len(values)) > cut[:, None])
                threshold = 0.5 * (values[cut] + values[after.argmax(axis=1)])
            if keep_trees:
                feature, number, child = np.full(K, -1, np.int16), leaf.copy(), np.full(K, -1, np.int32)
                if sk.size:
                    feature[sk], number[sk], child[sk] = feature_of[cut], threshold, n_grown + K + 2 * np.arange(sk.size)
                grown.append(((rounds_run[node_model] + 1).astype(np.int32), node_model.astype(np.int32), np.full(K, depth, np.int16), feature, number, child))
                n_grown += K
            if sk.size < K:
                ends = ~splits.take(node)
                done, on = np.flatnonzero(ends), np.flatnonzero(~ends)
                step[rows.take(done)] = leaf.take(node.take(done))
                rows, node = rows.take(on), node.take(on)
            if not sk.size:
                break
            node = (np.cumsum(splits) - 1).take(node)
            right = X.take(rows * F + feature_of[cut].take(node)) >= threshold.take(node)
            node *= 2
            node += right
            node_model = np.repeat(node_model[sk], 2)
            GT, HT = (_children(L[sk, cut], T[sk]) for L, T in ((GL, GT), (HL, HT)))
        if (live_m & settles).any():
            settled |= live_m & settles & (by_model(margin + step != margin) == 0)
        margin += step
        # per-model RMSE on training and holdout rows
        p = value_of(margin)
        miss = (p - y) ** 2
        tr_rmse = np.sqrt(by_model(miss * tr) / np.maximum(n_tr_m, 1))
        ho_rmse = np.sqrt(by_model(miss * ho) / n_ho_m)
        ho_rmse[~has_ho] = np.nan
        live = np.flatnonzero(live_m)
        curves.append((live, tr_rmse[live], ho_rmse[live]))
        rounds_run[live] += 1
        improved = live_m & has_ho & (ho_rmse < best)
        if improved.any():
            best[improved] = ho_rmse[improved]
            best_round[improved] = rounds_run[improved]
            sel = improved[mod]
            best_pred[sel] = margin[sel]
        stop = live_m & (((patience_m >= 0) & has_ho & (rounds_run - best_round >= patience_m)) | (rounds_run >= rounds_m) | settled)
        live_m &= ~stop
    all_margin[W], all_best[W] = margin, best_pred
    mod = every[1]
    n_rounds = np.where(settled, rounds_m, rounds_run)
    best_round[all_rounds] = n_rounds[all_rounds]
    sel = all_rounds[mod]
    all_best[sel] = all_margin[sel]
    pred = 1.0 / (1.0 + np.exp(-all_best)) if logistic else all_best
    base = 0.0 if logistic else 0.5
    grown = [np.concatenate(column) for column in zip(*grown)]
    of, *curves = (np.concatenate(column) for column in zip(*curves))
    order, ends = np.argsort(of, kind="stable"), np.cumsum(rounds_run)
    curves = [[curve[order[end - run:end]] for curve in curves] for run, end in zip(rounds_run, ends)]
    return [BoostResult(pred[mod == m], *curves[m], int(n_rounds[m]), int(best_round[m]),
                        _trees(grown, m, best_round[m], base) if keep_trees else None) for m in range(M)]
