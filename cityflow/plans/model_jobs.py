"""Census model jobs: fit on training records, score the test records."""

from __future__ import annotations

import os

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.operators import census, learners as lr
from cityflow.operators.boosting import Setting, validated_accuracies
from cityflow.operators.ordering import rank_rows
from cityflow.plans import census_jobs
from cityflow.session import output_path


def _split(spark: SparkSession, base_dir: str):
    vectors, encoder = census_jobs.encoded(spark, base_dir)
    return vectors.where(~F.col("is_test")), vectors.where(F.col("is_test")), encoder


def _save_history(spark: SparkSession, job: str, base_dir: str, rows: list[dict]) -> None:
    if rows:
        path = os.path.join(output_path(spark, job, base_dir), "history")
        spark.createDataFrame(rows).write.mode("overwrite").parquet(path)


def income_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    train, test, _ = _split(spark, base_dir)
    fitted = lr.fit_logistic(train)
    _save_history(spark, "income_logistic", base_dir,
                  [{"iteration": i, "loss": float(x)} for i, x in enumerate(fitted.history)])
    return fitted.score(test)


def income_linear_svm(spark: SparkSession, base_dir: str) -> DataFrame:
    train, test, _ = _split(spark, base_dir)
    return lr.fit_linear_svm(train).score(test)


def income_ridge_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    train, test, _ = _split(spark, base_dir)
    return lr.fit_ridge_classifier(train).score(test)


def income_decision_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    train, test, _ = _split(spark, base_dir)
    return lr.fit_tree(train, 6).score(test)


def income_random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    train, test, _ = _split(spark, base_dir)
    return lr.fit_forest(train, 100).score(test)


def income_boosted_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    train, test, _ = _split(spark, base_dir)
    return lr.fit_boosted_trees(train, 0.15, 500, 3).score(test)


def income_adaboost(spark: SparkSession, base_dir: str) -> DataFrame:
    train, test, _ = _split(spark, base_dir)
    return lr.fit_adaboost(train, 50, 1).score(test)


def income_mlp(spark: SparkSession, base_dir: str) -> DataFrame:
    train, test, _ = _split(spark, base_dir)
    fitted = lr.fit_mlp(train)
    _save_history(spark, "income_mlp", base_dir, fitted.history)
    return fitted.score(test)


def income_multinomial_nb(spark: SparkSession, base_dir: str) -> DataFrame:
    train, test, _ = _split(spark, base_dir)
    return lr.fit_multinomial_nb(train).score(test).select("record_id", "prediction")


def _folded(train: DataFrame, k: int, seed: int = 42) -> DataFrame:
    return census.assign_folds(train, k, seed).select("record_id", "features", "label", "fold")


def _league_frame(spark: SparkSession, rows: list[tuple[str, float, float]]) -> DataFrame:
    df = spark.createDataFrame(rows, "model string, mean_train_acc double, mean_valid_acc double")
    return rank_rows(df, F.col("mean_valid_acc").desc(), F.col("model").asc(), kind="int")


def income_model_league(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Mean training and validation accuracy of eight learners over k folds."""
    train, _, _ = _split(spark, base_dir)
    folded = _folded(train, k).cache()
    return _league_frame(spark, lr.cross_validate(folded, lr.LEAGUE, k))


GRID = [(s, r, d) for s in (0.05, 0.15) for r in (100, 500) for d in (2, 3)]


#: Learning rates of the short search: 100 rounds of depth 3 each.
STEP_GRID = [(s, 100, 3) for s in (0.15, 0.1, 0.05, 0.01, 0.005, 0.001)]


def grid_search(train: DataFrame, k: int = 6, grid=GRID) -> DataFrame:
    """Cross-validated boosted-tree grid; all its models grow together.
    ``best`` marks the first row with the top mean accuracy."""
    settings = [Setting(step, depth, f) for step, depth in dict.fromkeys((s, d) for s, _, d in grid) for f in range(k)]
    found = validated_accuracies(_folded(train, k), settings, sorted({r for _, r, _ in grid}))
    means = []
    for step, rounds, depth in grid:
        accs = [found[key] for f in range(k) if (key := (Setting(step, depth, f), rounds)) in found]
        means.append(sum(accs) / len(accs))
    best_i = means.index(max(means))
    rows = [(float(s), int(r), int(d), float(m), i == best_i)
            for i, ((s, r, d), m) in enumerate(zip(grid, means))]
    return train.sparkSession.createDataFrame(
        rows, "step double, rounds int, depth int, mean_valid_acc double, best boolean")


def income_step_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The learning rate at which boosted trees predict incomes best."""
    train, _, _ = _split(spark, base_dir)
    return grid_search(train, grid=STEP_GRID).select("step", "mean_valid_acc", "best")


def income_grid_search(spark: SparkSession, base_dir: str) -> DataFrame:
    train, _, _ = _split(spark, base_dir)
    return grid_search(train)


def income_learning_curve(spark: SparkSession, base_dir: str, sizes=(1000, 5000, 20000),
                          seed: int = 42) -> DataFrame:
    """Test accuracy of logistic regression on nested seeded training subsets."""
    train, test, _ = _split(spark, base_dir)
    ranked = rank_rows(train.withColumn("_h", F.xxhash64(F.lit(seed), F.col("record_id"))),
                       F.col("_h"), F.col("record_id"), name="_pos").cache()
    n = ranked.count()
    rows = []
    for size in [s for s in sizes if s <= n] + [n]:
        sub = ranked.where(F.col("_pos") <= size)
        acc = lr.accuracy(lr.fit_logistic(sub, balance=False).score(test), test)
        rows.append((int(size), float(acc)))
    return spark.createDataFrame(sorted(set(rows)), "n_train long, test_acc double")


def _subset(df: DataFrame, keep: list[int]) -> DataFrame:
    return df.withColumn("features", F.array(*[F.col("features")[i] for i in keep]))


REFIT_PASSES = 100


def eliminate_features(data: DataFrame, names: list[str], n_keep: int) -> DataFrame:
    """Drop the feature with the smallest absolute logistic coefficient and
    refit, until ``n_keep`` remain.

    Iteratively reweighted least squares converges in a few passes over the
    data; a fit that hasn't converged is an error.
    """
    keep, dropped = list(range(len(names))), {}
    while len(keep) > n_keep:
        sub = lr.as_vectors(_subset(data, keep))
        model = GeneralizedLinearRegression(featuresCol="fv", labelCol="label", family="binomial",
                                            regParam=0.01, maxIter=REFIT_PASSES).fit(sub)
        if model.summary.numIterations >= REFIT_PASSES:
            raise RuntimeError(f"no convergence with {len(keep)} features")
        coefs = [abs(c) for c in model.coefficients]
        weakest = min(range(len(keep)), key=lambda i: (coefs[i], i))
        dropped[keep.pop(weakest)] = len(dropped) + 1
    rows = [(names[i], i not in dropped, dropped.get(i)) for i in range(len(names))]
    return data.sparkSession.createDataFrame(rows, "feature string, kept boolean, dropped_at int")


def feature_recursive_elimination(spark: SparkSession, base_dir: str, n_keep: int = 10) -> DataFrame:
    """The encoded census features that survive repeated elimination."""
    train, _, encoder = _split(spark, base_dir)
    data = train.select("features", F.col("label").cast("double")).cache()
    kept = eliminate_features(data, encoder.names, n_keep)
    data.unpersist()
    return kept


def feature_importance_selection(spark: SparkSession, base_dir: str, n_trees: int = 100) -> DataFrame:
    train, _, encoder = _split(spark, base_dir)
    imp = lr.fit_forest(train, n_trees).model.featureImportances.toArray()
    mean = float(imp.mean())
    rows = [(n, float(v), bool(v >= mean)) for n, v in zip(encoder.names, imp)]
    return spark.createDataFrame(rows, "feature string, importance double, kept boolean")


def income_naive_bayes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categorical naive Bayes with add-one smoothing over the eight category
    columns: count tables by (column, value, label), joined to the test rows."""
    cleaned = census_jobs.cleaned(spark, base_dir)
    train = cleaned.where(census.is_training())
    test = cleaned.where(~census.is_training())
    cols = census.CATEGORY_COLUMNS

    def long(df):
        return df.select("record_id", "label", F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols])).alias("kv")
        ).select("record_id", "label", "kv.column", "kv.value")

    n = train.agg(F.count(F.lit(1))).scalar()
    per_label = train.groupBy("label").agg(F.count(F.lit(1)).alias("n_label"))
    labels = per_label.select("label", "n_label",
                              F.log((F.col("n_label") + 1) / (n + 2)).alias("log_prior"))
    tl = long(train)
    counts = tl.groupBy("column", "value", "label").agg(F.count(F.lit(1)).alias("n_vl"))
    vocab = tl.groupBy("column").agg((F.count_distinct("value") + 1).alias("V"))
    te = long(test).drop("label")
    cand = te.select("record_id", "column", "value").crossJoin(F.broadcast(labels.select("label")))
    scored = (cand.join(counts, ["column", "value", "label"], "left")
              .join(F.broadcast(vocab), "column").join(F.broadcast(labels), "label")
              .withColumn("lp", F.log((F.coalesce("n_vl", F.lit(0)) + 1) / (F.col("n_label") + F.col("V")))))
    per = scored.groupBy("record_id", "label").agg((F.sum("lp") + F.first("log_prior")).alias("s"))
    wide = per.groupBy("record_id").agg(
        F.max(F.when(F.col("label") == 0, F.col("s"))).alias("score0"),
        F.max(F.when(F.col("label") == 1, F.col("s"))).alias("score1"))
    return wide.select("record_id",
                       F.when(F.col("score1") > F.col("score0"), 1).otherwise(0).alias("prediction"),
                       "score0", "score1")


def income_smote_balance(spark: SparkSession, base_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Training rows plus synthetic minority rows interpolated towards one of
    each minority row's k nearest minority neighbours, until labels balance."""
    from cityflow.operators import neighbours as nb

    train, _, _ = _split(spark, base_dir)
    counts = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    minority = min(counts, key=lambda c: (counts[c], c))
    need = max(counts.values()) - counts[minority]
    base = train.select("record_id", "features", "label", F.lit(False).alias("synthetic"))
    if need <= 0:
        return base
    mino = train.where(F.col("label") == minority)
    n_min = counts[minority]
    nbrs = nb.knn_join(mino, mino, k, 2, query_id="record_id", train_id="record_id",
                       vec="features", exclude_self=True)
    order = rank_rows(mino.select("record_id"), F.col("record_id"), name="slot")
    draws = spark.range(need).withColumnRenamed("id", "i").select(
        "i", (F.col("i") % n_min + 1).cast("int").alias("slot"),
        (F.pmod(F.xxhash64(F.lit(seed), F.col("i")), F.lit(k)) + 1).cast("int").alias("rank"),
        (F.xxhash64(F.lit(seed + 1), F.col("i")).bitwiseAND(F.lit((1 << 53) - 1)).cast("double")
         / float(1 << 53)).alias("t"))
    avail = nbrs.groupBy("test_id").agg(F.max("rank").alias("kmax"))
    chosen = (draws.join(order, "slot").withColumnRenamed("record_id", "a_id")
              .join(avail, F.col("a_id") == F.col("test_id"))
              .withColumn("rank", ((F.col("rank") - 1) % F.col("kmax") + 1).cast("int"))
              .join(nbrs.select(F.col("test_id").alias("a_id"), "rank", F.col("train_id").alias("b_id")),
                    ["a_id", "rank"]))
    vec = mino.select("record_id", "features")
    pairs = (chosen.join(vec.withColumnRenamed("record_id", "a_id").withColumnRenamed("features", "a"), "a_id")
             .join(vec.withColumnRenamed("record_id", "b_id").withColumnRenamed("features", "b"), "b_id"))
    synth = pairs.select(
        F.lit(None).cast("long").alias("record_id"),
        F.zip_with("a", "b", lambda x, y: x + F.col("t") * (y - x)).alias("features"),
        F.lit(minority).cast("int").alias("label"), F.lit(True).alias("synthetic"))
    return base.unionByName(synth)


def income_classification_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole census job: clean and encode (statistics from training rows
    only), compare the league, tune boosted trees, refit the best setting on
    all training rows, save the league, the model and the test scores."""
    from pyspark.ml.classification import GBTClassifier

    train, test, _ = _split(spark, base_dir)
    out = output_path(spark, "income_classification_job", base_dir)
    league = _league_frame(spark, lr.cross_validate(_folded(train, 10).cache(), lr.LEAGUE, 10))
    league.write.mode("overwrite").parquet(os.path.join(out, "league"))
    grid = grid_search(train)
    grid.write.mode("overwrite").parquet(os.path.join(out, "grid"))
    best = grid.where("best").first()
    gbt = GBTClassifier(featuresCol="fv", labelCol="label", stepSize=best["step"],
                        maxIter=best["rounds"], maxDepth=best["depth"], seed=42)
    model = gbt.fit(lr.as_vectors(train).cache())
    model.write().overwrite().save(os.path.join(out, "model"))
    scores = lr._scored(model, test)
    scores.write.mode("overwrite").parquet(os.path.join(out, "scores"))
    return spark.read.parquet(os.path.join(out, "scores"))
