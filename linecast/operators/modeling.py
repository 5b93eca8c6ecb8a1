"""Fit one boosted model per series and score its rows, as one Spark job.

Input rows carry the series key columns, the row key (date, and hour for
hourly series), the features, the label and a ``role``: 0 trains, 1 is the
watched holdout, 2 is only scored (horizon or cross-validation fold).  The
rows are hash-partitioned by series key into an explicit number of
partitions (see :func:`_by_model`) and sorted by key and row order; each
task then streams its partition through ``mapInPandas`` and fits runs of
consecutive models together with
:func:`linecast.operators.treeboost.boost_many`, at most
``MODELS_PER_CHUNK`` models at a time.

A model's rows are bounded by the calendar (one row per working day, times
eleven operating hours), which is what makes an in-task fit safe: facts are
always aggregated to series cells before they reach this job.

:func:`fit_models` returns the models themselves, one row per series with the
trees as arrays.  Saved as a table they outlive the session, and :func:`predict`
scores any later rows from that table alone, in Spark expressions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

import linecast
from linecast.operators.treeboost import BoostParams, boost_many, stable_seed

TRAIN_ROLE, HOLDOUT_ROLE, SCORE_ROLE = 0, 1, 2
# Per-model parameter columns that override the job's parameters (tuning runs).
PARAM_COLUMNS = ("eta", "max_depth", "colsample_bytree", "rounds")
# Models fitted together in one pass of the booster, and the rows they may hold: enough to
# share the cost of a round, and few enough for a processor's cache and a worker's memory.
MODELS_PER_CHUNK = 256
ROWS_PER_CHUNK = 50_000
# Models fitted together when their trees are kept, which take far more memory than their rows.
MODELS_WITH_TREES = 32
# How many times as many may wait for their turn where only forecasts are kept: a few models need
# many more rounds than the others, and those rounds cost little while other models grow too.
TURNS = 8

cloudpickle.register_pickle_by_value(linecast)  # ship the package with the tasks


def _model_partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(16, 4 * df.sparkSession.sparkContext.defaultParallelism)


def _group_params(first_row: pd.DataFrame, params: BoostParams) -> BoostParams:
    over = {}
    for c in PARAM_COLUMNS:
        if c in first_row.columns:
            value = first_row[c].iloc[0]
            if c == "rounds":
                over["max_rounds"] = int(value)
            elif c == "max_depth":
                over["max_depth"] = int(value)
            else:
                over[c] = float(value)
    if not over:
        return params
    return BoostParams(**{**params.__dict__, **over})


def _by_model(data: DataFrame, keys: list[str], order: list[str], partitions: int | None) -> DataFrame:
    """Shuffle rows by model key behind a dedicated exchange and sort each
    partition by (key, row order).

    A hash of the key is the number of the partition, so every partition gets
    its share of the models.  Adaptive execution never coalesces an
    explicit-count repartition, so the CPU-heavy fits spread over
    ``partitions`` tasks even when the input is tiny.
    """
    n = _model_partitions(data, partitions)
    rows = data.repartitionById(n, F.pmod(F.xxhash64(*keys), F.lit(n)).cast("int")).sortWithinPartitions(*keys, *order)
    vectors = [f.name for f in data.schema.fields if isinstance(f.dataType, VectorUDT)]
    # A text column with many categories gives wide vectors, so they stay sparse: values and their places.
    for c in vectors:
        parts = F.unwrap_udt(c)
        places = F.coalesce(parts["indices"], F.sequence(F.lit(0), F.size(parts["values"]) - 1))
        rows = rows.withColumns({f"{c}_at": places, c: parts["values"]})
    return rows


def _matrix(pdf: pd.DataFrame, features: list[str]) -> np.ndarray:
    """The inputs of a chunk.  Of a vector column, only the entries that some row of the chunk fills."""
    if f"{features[0]}_at" not in pdf:
        return pdf[features].astype("float64").to_numpy()
    places = pdf[f"{features[0]}_at"]
    filled, column = np.unique(np.concatenate([[0], *places]).astype(np.int64), return_inverse=True)
    X = np.zeros((len(pdf), len(filled)))
    X[np.repeat(np.arange(len(pdf)), places.map(len)), column[1:]] = np.concatenate(pdf[features[0]].to_list())
    return X


def _model_starts(pdf: pd.DataFrame, keys: list[str]) -> np.ndarray:
    change = np.zeros(len(pdf), dtype=bool)
    if len(pdf):
        change[0] = True
    for k in keys:
        v = pdf[k].to_numpy()
        change[1:] |= v[1:] != v[:-1]
    return np.flatnonzero(change)


def _model_chunks(batches, keys, fits=1, turns=1, models=None):
    """Regroup a sorted partition's Arrow batches into chunks of whole models,
    at most MODELS_PER_CHUNK models and about ROWS_PER_CHUNK rows each, so
    memory per call stays bounded however many models a task holds.  ``fits``
    tells how often the rows of a chunk are fitted together, ``turns`` how many
    times those numbers a chunk may hold because its models take turns, and
    ``models`` replaces MODELS_PER_CHUNK."""
    most_models, most_rows = max(1, turns * (models or MODELS_PER_CHUNK) // fits), turns * ROWS_PER_CHUNK // fits
    pending = None
    for pdf in batches:
        pending = pdf if pending is None else pd.concat([pending, pdf], ignore_index=True)
        while True:
            starts = _model_starts(pending, keys)
            if len(starts) <= 1 or (len(starts) <= most_models and len(pending) <= most_rows):
                break
            # emit whole models only: the last one may continue in the next batch
            fits_rows = int(np.searchsorted(starts, most_rows, side="right")) - 1
            cut_model = max(1, min(most_models, len(starts) - 1, fits_rows))
            cut = int(starts[cut_model])
            yield pending.iloc[:cut].reset_index(drop=True)
            pending = pending.iloc[cut:].reset_index(drop=True)
    if pending is not None and len(pending):
        yield pending


def _fit_chunk(pdf, keys, features, label, params, keep_trees=False):
    starts = _model_starts(pdf, keys)
    model = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(pdf))))
    X = _matrix(pdf, features)
    y = pdf[label].astype("float64").fillna(0.0).to_numpy()
    role = pdf["role"].to_numpy().astype(np.int64)
    firsts = pdf.iloc[starts]
    plist = [_group_params(firsts.iloc[[j]], params) for j in range(len(starts))]
    seeds = [stable_seed(*[firsts[k].iloc[j] for k in keys]) for j in range(len(starts))]
    return starts, model, boost_many(X, y, role, model, plist, seeds, keep_trees)


def fit_and_score(rows: DataFrame, keys: list[str], order: list[str], features: list[str], label: str,
                  params: BoostParams, partitions: int | None = None) -> DataFrame:
    """Per-row predictions at each model's best round: the input's key,
    order, role and label columns plus ``forecast``.  ``features`` are numeric
    columns, or one vector column (see :mod:`formula`)."""
    keep = list(dict.fromkeys([*keys, *order, "role", label]))
    extra = [c for c in PARAM_COLUMNS if c in rows.columns]
    fields = {f.name: f for f in rows.schema.fields}
    schema = T.StructType([fields[c] for c in keep] + [T.StructField("forecast", T.DoubleType())])

    wide = isinstance(fields[features[0]].dataType, VectorUDT)

    def run(batches):
        for pdf in _model_chunks(batches, keys, turns=1 if wide else TURNS):
            _, model, results = _fit_chunk(pdf, keys, features, label, params)
            pred = np.empty(len(pdf))
            for j, res in enumerate(results):
                pred[model == j] = res.prediction
            out = pdf[keep].copy()
            out["forecast"] = pred
            yield out

    data = rows.select(*dict.fromkeys([*keep, *features, *extra]))
    return _by_model(data, keys, order, partitions).mapInPandas(run, schema)


def fit_curves(rows: DataFrame, keys: list[str], order: list[str], features: list[str], label: str,
               params: BoostParams, partitions: int | None = None) -> DataFrame:
    """Per-round training and holdout RMSE of each model, with the number of
    rounds grown and the best round."""
    fields = {f.name: f for f in rows.schema.fields}
    schema = T.StructType([fields[c] for c in keys] + [
        T.StructField("round", T.IntegerType()), T.StructField("train_rmse", T.DoubleType()),
        T.StructField("holdout_rmse", T.DoubleType()), T.StructField("rounds_run", T.IntegerType()),
        T.StructField("best_round", T.IntegerType()),
    ])
    extra = [c for c in PARAM_COLUMNS if c in rows.columns]

    def run(batches):
        for pdf in _model_chunks(batches, keys):
            starts, _, results = _fit_chunk(pdf, keys, features, label, params)
            parts = []
            for j, res in enumerate(results):
                n = res.rounds_run
                same = 0, n - len(res.train_rmse)
                out = pd.DataFrame({k: [pdf[k].iloc[starts[j]]] * n for k in keys})
                out["round"] = np.arange(1, n + 1, dtype=np.int32)
                out["train_rmse"] = np.pad(res.train_rmse, same, "edge") if n else res.train_rmse
                out["holdout_rmse"] = np.pad(res.holdout_rmse, same, "edge") if n else res.holdout_rmse
                out["rounds_run"] = np.int32(res.rounds_run)
                out["best_round"] = np.int32(res.best_round)
                parts.append(out)
            if parts:
                yield pd.concat(parts, ignore_index=True)

    data = rows.select(*dict.fromkeys([*keys, *order, "role", label, *features, *extra]))
    return _by_model(data, keys, order, partitions).mapInPandas(run, schema)


def fit_models(rows: DataFrame, keys: list[str], order: list[str], features: list[str], label: str,
               params: BoostParams, partitions: int | None = None) -> DataFrame:
    """The model of every series as a row: its keys, rows seen, best round and
    holdout RMSE, and its trees.  Rows with the score role are ignored.

    ``root`` lists the first node of each tree; ``feature``, ``number`` and ``left``
    describe the nodes of all trees (see :class:`treeboost.Trees`).
    """
    fields = {f.name: f for f in rows.schema.fields}
    schema = T.StructType.fromDDL(
        "objective string, features array<string>, train_rows long, holdout_rows long, best_round int, holdout_rmse double, "
        "depth int, base double, root array<int>, feature array<int>, number array<double>, left array<int>")
    schema = T.StructType([fields[c] for c in keys] + schema.fields)
    extra = [c for c in PARAM_COLUMNS if c in rows.columns]

    def run(batches):
        for pdf in _model_chunks(batches, keys, models=MODELS_WITH_TREES):
            starts, model, results = _fit_chunk(pdf, keys, features, label, params, keep_trees=True)
            seen = np.zeros((len(starts), 2), dtype=np.int64)
            np.add.at(seen, (model, pdf["role"].to_numpy()), 1)
            out = pdf.iloc[starts][keys].reset_index(drop=True)
            trees = [r.trees for r in results]
            out["objective"] = params.objective
            out["features"] = [features] * len(out)
            out["train_rows"], out["holdout_rows"] = seen.T
            out["best_round"] = [r.best_round for r in results]
            out["holdout_rmse"] = [r.holdout_rmse[:r.best_round][-1] if r.best_round else None for r in results]
            out["depth"] = [_group_params(pdf.iloc[[at]], params).max_depth for at in starts]
            for name in ("base", "root", "feature", "number", "left"):
                out[name] = [getattr(t, name) for t in trees]
            yield out

    data = rows.filter(F.col("role") != SCORE_ROLE).select(*dict.fromkeys([*keys, *order, "role", label, *features, *extra]))
    return _by_model(data, keys, order, partitions).mapInPandas(run, schema)


def _value(row: Column, features: list[str]) -> Column:
    """The sum of a model's leaves that a row reaches, tree by tree from the base."""
    # a missing value is below every threshold
    x = F.array(*[F.nullif(row[c].cast("double"), F.lit(float("nan"))) for c in features])

    def step(node: Column, _: Column) -> Column:
        reaches = F.get(x, F.get("feature", node)) >= F.get("number", node)
        return F.when(F.get("feature", node) < 0, node).otherwise(F.get("left", node) + F.coalesce(reaches.cast("int"), F.lit(0)))

    leaf = lambda root: F.aggregate(F.sequence(F.lit(1), F.col("depth")), root, step)
    return F.aggregate("root", F.col("base"), lambda total, root: total + F.get("number", leaf(root)))


def predict(rows: DataFrame, models: DataFrame, keys: list[str], features: list[str]) -> DataFrame:
    """Add ``forecast`` to the rows of every series that has a saved model; other rows are left out.

    The rows of a series meet its model together, so a model is moved once per
    series instead of once per row."""
    series = rows.select(*keys, F.struct("*").alias("_row")).groupBy(*keys).agg(F.collect_list("_row").alias("_rows"))
    model = models.select(*keys, "objective", "depth", "base", "root", "feature", "number", "left")
    scored = F.transform("_rows", lambda row: F.struct(row.alias("row"), _value(row, features).alias("value")))
    found = series.join(model, keys).select("objective", F.explode(scored).alias("s"))
    value = F.col("s.value")
    return found.select("s.row.*", F.when(F.col("objective") == "logistic", 1 / (1 + F.exp(-value))).otherwise(value).alias("forecast"))


def model_rows(split: DataFrame, horizon: DataFrame | None, keys: list[str], order: list[str],
               features: list[str], label: str) -> DataFrame:
    """Stack split training/holdout rows and horizon rows into one frame with
    ``role`` and ``label`` columns, ready for :func:`fit_and_score`."""
    cols = list(dict.fromkeys([*keys, *order, *features]))
    parts = split.select(*cols, F.col(label).cast("double").alias("label"),
                         F.when(F.col("is_train"), TRAIN_ROLE).otherwise(HOLDOUT_ROLE).alias("role"))
    if horizon is not None:
        parts = parts.unionByName(horizon.select(*cols, F.lit(None).cast("double").alias("label"),
                                                 F.lit(SCORE_ROLE).alias("role")))
    return parts


def cross_validate(rows: DataFrame, keys: list[str], order: list[str], features: list[str], label: str,
                   candidates: list[dict], folds: int, params: BoostParams,
                   partitions: int | None = None) -> DataFrame:
    """Fold RMSE of every candidate for every series, one row per
    (keys, candidate_id, cv_fold).

    ``rows`` hold each series' training rows once, with a ``fold`` column.
    All candidate fits of a series use the same rows, so the rows are
    shuffled once per series and expanded to the fits inside the task,
    instead of being copied once per candidate before the shuffle.  When
    ``keys`` include ``cv_fold`` (rows copied once per fold), a group fits
    only that fold, which spreads few series over more tasks.  A fit trains
    on the rows outside its fold and scores the fold.
    """
    fields = {f.name: f for f in rows.schema.fields}
    series_keys = [k for k in keys if k != "cv_fold"]
    schema = T.StructType([fields[c] for c in series_keys] + [
        T.StructField("candidate_id", T.IntegerType()), T.StructField("cv_fold", T.IntegerType()),
        T.StructField("rmse", T.DoubleType()),
    ])

    def run(batches):
        for pdf in _model_chunks(batches, keys, len(candidates) * (1 if "cv_fold" in keys else folds)):
            starts = _model_starts(pdf, keys)
            bounds = np.append(starts, len(pdf))
            Xs, ys, roles, models, plist, seeds, meta = [], [], [], [], [], [], []
            for j in range(len(starts)):
                part = pdf.iloc[bounds[j]:bounds[j + 1]]
                X = part[features].astype("float64").to_numpy()
                y = part[label].astype("float64").to_numpy()
                fold = part["fold"].to_numpy()
                key_vals = [part[k].iloc[0] for k in series_keys]
                fold_list = [int(part["cv_fold"].iloc[0])] if "cv_fold" in keys else range(1, folds + 1)
                for cand, k in [(c, f) for c in candidates for f in fold_list]:
                    Xs.append(X)
                    ys.append(y)
                    roles.append(np.where(fold == k, SCORE_ROLE, TRAIN_ROLE))
                    models.append(np.full(len(y), len(plist)))
                    plist.append(BoostParams(**{**params.__dict__, "eta": float(cand["eta"]),
                                                "max_depth": int(cand["max_depth"]),
                                                "colsample_bytree": float(cand["colsample_bytree"]),
                                                "max_rounds": int(cand["rounds"])}))
                    seeds.append(stable_seed(*key_vals, cand["candidate_id"], k))
                    meta.append((*key_vals, cand["candidate_id"], k))
            if not plist:
                continue
            role = np.concatenate(roles)
            y = np.concatenate(ys)
            model = np.concatenate(models)
            results = boost_many(np.vstack(Xs), y, role, model, plist, seeds)
            out = []
            for m, res in enumerate(results):
                sel = model == m
                scored = role[sel] == SCORE_ROLE
                err = res.prediction[scored] - y[sel][scored]
                if err.size:
                    out.append((*meta[m], float(np.sqrt(np.mean(err * err)))))
            yield pd.DataFrame(out, columns=[*series_keys, "candidate_id", "cv_fold", "rmse"]).astype(
                {"candidate_id": "int32", "cv_fold": "int32"})

    data = rows.select(*dict.fromkeys([*keys, *order, "fold", label, *features]))
    return _by_model(data, keys, order, partitions).mapInPandas(run, schema)
