"""Census-style person records: cleaning, encoding, profiles, splits,
probability tables and feature scores.

Records arrive with categories padded by a leading space, ``'?'`` for a
missing category and an income label that may end with a period.  Every
statistic a later step applies (modes, min/max, vocabularies, means) is
fitted on training rows only and then applied to any table.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.operators.ordering import rank_rows, running_sum

INTEGER_COLUMNS = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss",
                   "hours_per_week"]
CATEGORY_COLUMNS = ["workclass", "education", "marital_status", "occupation",
                    "relationship", "race", "sex", "native_country"]
TABLE_COLUMNS = ["age", "workclass", "fnlwgt", "education", "education_num",
                 "marital_status", "occupation", "relationship", "race", "sex",
                 "capital_gain", "capital_loss", "hours_per_week", "native_country"]
MISSING = "?"
POSITIVE = ">50K"


def is_training(col: str = "record_id") -> Column:
    """The fixed training rule of the census jobs: ``record_id % 5 != 0``."""
    return F.col(col) % 5 != 0


def income_value(col: Column | str = "income") -> Column:
    """The income label trimmed, with one trailing period removed."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.regexp_replace(c, r"\.$", "")


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per record_id (rows sharing it are copies)."""
    return raw.dropDuplicates(["record_id"])


def trimmed(raw: DataFrame) -> DataFrame:
    """Distinct records with trimmed categories, ``'?'`` as NULL, and ``label``."""
    df = distinct_records(raw)
    df = df.withColumns({c: F.nullif(F.trim(F.col(c)), F.lit(MISSING))
                         for c in CATEGORY_COLUMNS})
    return df.withColumn("label", (income_value() == POSITIVE).cast("int"))


def category_modes(df: DataFrame, cols: list[str] = CATEGORY_COLUMNS) -> dict[str, str]:
    """Most frequent non-NULL value per column; ties go to the smallest value.

    One unpivot, one grouped count and one arg-max per column; only the
    winning value of each column reaches the driver.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols])).alias("kv")
    ).select("kv.column", "kv.value").where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("column").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value"))).alias("b"))
    return {r["column"]: r["b"]["value"] for r in best.collect()}


def clean(raw: DataFrame) -> DataFrame:
    """Trimmed records with missing categories filled by the column mode and
    records at the largest capital_gain dropped as capped."""
    df = trimmed(raw)
    modes = category_modes(df)
    df = df.withColumns({c: F.coalesce(F.col(c), F.lit(modes.get(c))) for c in CATEGORY_COLUMNS})
    cap = df.agg(F.max("capital_gain")).scalar()
    df = df.where(F.col("capital_gain") != cap)
    return df.select("record_id", *INTEGER_COLUMNS, *CATEGORY_COLUMNS, "label")


def column_profile(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Missing count, extremes and quartiles per column.

    Quartiles use ``percentile_approx``; with ``accuracy`` 10,000 the rank
    error is at most 0.01% of the rows, at constant memory per column.
    """
    df = distinct_records(raw)
    aggs = []
    for c in TABLE_COLUMNS:
        if c in INTEGER_COLUMNS:
            q = F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy)
            aggs.append(F.struct(F.lit(c).alias("column"), F.lit(0).cast("long").alias("n_missing"),
                                 F.min(c).cast("double").alias("min"),
                                 q[0].cast("double").alias("q1"),
                                 q[1].cast("double").alias("median"),
                                 q[2].cast("double").alias("q3"),
                                 F.max(c).cast("double").alias("max")))
        else:
            none = F.lit(None).cast("double")
            aggs.append(F.struct(F.lit(c).alias("column"),
                                 F.count_if(F.trim(F.col(c)) == MISSING).cast("long").alias("n_missing"),
                                 none.alias("min"), none.alias("q1"), none.alias("median"),
                                 none.alias("q3"), none.alias("max")))
    return df.agg(F.array(*aggs).alias("p")).select(F.explode("p").alias("p")).select("p.*")


def value_counts(raw: DataFrame) -> DataFrame:
    """Count and share of each trimmed value of the category columns and income."""
    df = distinct_records(raw)
    cols = [(c, F.trim(F.col(c))) for c in CATEGORY_COLUMNS] + [("income", income_value())]
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("column"), expr.alias("value")) for name, expr in cols])
    ).alias("kv")).select("kv.*")
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.withColumn("share", F.col("n") / total)


def _label_positions(df: DataFrame, seed: int) -> DataFrame:
    """0-based position of each record within its label, in a seeded random
    order (a hash of seed and id), computed as a global two-level rank."""
    h = F.xxhash64(F.lit(seed), F.col("record_id"))
    ranked = rank_rows(df.withColumn("_h", h), F.col("label"), F.col("_h"), F.col("record_id"),
                       name="_pos")
    first = ranked.groupBy("label").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    return (ranked.join(F.broadcast(first), "label")
            .withColumn("label_pos", F.col("_pos") - F.col("_first"))
            .withColumnRenamed("_n", "label_n")
            .drop("_h", "_pos", "_first"))


def assign_folds(df: DataFrame, k: int = 6, seed: int = 42) -> DataFrame:
    """Shuffled folds stratified by ``label``: fold sizes within a label differ
    by at most one."""
    return _label_positions(df, seed).withColumn("fold", (F.col("label_pos") % k).cast("int"))


def holdout_split(df: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded stratified split: per label, round(fraction * n) test rows."""
    pos = _label_positions(df, seed)
    n_test = F.floor(F.col("label_n") * test_fraction + 0.5)
    return pos.withColumn("is_test", F.col("label_pos") < n_test)


class FeatureEncoder:
    """Min-max scaled integer columns followed by one-hot category indicators.

    ``fit`` learns bounds and vocabularies from training rows; ``transform``
    applies them to any rows as one JVM-side array expression.  Indicators
    follow ascending binary order of the training values, none dropped; an
    unseen value gives all zeros.
    """

    def __init__(self, ints: list[str] = INTEGER_COLUMNS, cats: list[str] = CATEGORY_COLUMNS):
        self.ints, self.cats = ints, cats
        self.bounds: dict[str, tuple[float, float]] = {}
        self.vocab: dict[str, list[str]] = {}

    def fit(self, train: DataFrame) -> FeatureEncoder:
        row = train.agg(*[F.min(c).alias(f"min_{c}") for c in self.ints],
                        *[F.max(c).alias(f"max_{c}") for c in self.ints],
                        *[F.sort_array(F.collect_set(c)).alias(f"v_{c}") for c in self.cats]).first()
        self.bounds = {c: (row[f"min_{c}"], row[f"max_{c}"]) for c in self.ints}
        self.vocab = {c: list(row[f"v_{c}"]) for c in self.cats}
        return self

    @property
    def names(self) -> list[str]:
        return self.ints + [f"{c}={v}" for c in self.cats for v in self.vocab[c]]

    def vector(self) -> Column:
        parts = []
        for c in self.ints:
            lo, hi = self.bounds[c]
            if lo is None or hi is None or hi == lo:
                parts.append(F.lit(0.0))
            else:
                parts.append((F.col(c) - F.lit(lo)) / F.lit(float(hi - lo)))
        for c in self.cats:
            for v in self.vocab[c]:
                parts.append((F.col(c) == F.lit(v)).cast("double"))
        return F.array(*[p.cast("double") for p in parts])

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("features", self.vector())


def feature_vectors(cleaned: DataFrame) -> tuple[DataFrame, FeatureEncoder]:
    """Encode cleaned records; training rows are those of :func:`is_training`."""
    encoder = FeatureEncoder().fit(cleaned.where(is_training()))
    out = encoder.transform(cleaned).select(
        "record_id", "features", "label", (~is_training()).alias("is_test"))
    return out, encoder


def standard_scaled(raw: DataFrame, cols: list[str] = INTEGER_COLUMNS) -> DataFrame:
    """Z-scores with training means and population deviations; a constant
    column scales to 0."""
    df = distinct_records(raw)
    stats = df.where(is_training()).agg(
        *[F.avg(c).alias(f"m_{c}") for c in cols],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = []
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        if not s:
            out.append(F.lit(0.0).alias(c))
        else:
            out.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(c))
    return df.select("record_id", *out)


def _ranked_scores(scores: DataFrame, score: str, keep_fraction: float | None) -> DataFrame:
    ranked = rank_rows(scores, F.col(score).desc_nulls_last(), F.col("feature").asc(), kind="int")
    if keep_fraction is None:
        return ranked
    n = scores.agg(F.count(F.lit(1))).scalar()
    return ranked.withColumn("kept", F.col("rank") <= F.ceil(n * F.lit(keep_fraction)))


def anova_scores(train: DataFrame, cols: list[str] = INTEGER_COLUMNS,
                 keep_fraction: float = 0.7) -> DataFrame:
    """One-way F statistic of each column against ``label``.

    Per (feature, label): count, mean and population variance; per feature:
    between-class and within-class sums of squares from those.
    """
    long = train.select("label", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in cols])
    ).alias("kv")).select("label", "kv.*")
    per_class = long.groupBy("feature", "label").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("m"), F.var_pop("x").alias("v"))
    per_feature = per_class.groupBy("feature").agg(
        F.sum("n").alias("N"), F.count(F.lit(1)).alias("k"),
        F.sum(F.col("n") * F.col("m")).alias("sx"),
        F.sum(F.col("n") * F.col("m") * F.col("m")).alias("smm"),
        F.sum(F.col("n") * F.col("v")).alias("ssw"))
    ssb = F.col("smm") - F.col("sx") * F.col("sx") / F.col("N")
    f_stat = F.when((F.col("ssw") > 0) & (F.col("k") > 1) & (F.col("N") > F.col("k")),
                    (ssb / (F.col("k") - 1)) / (F.col("ssw") / (F.col("N") - F.col("k"))))
    scores = per_feature.select("feature", f_stat.alias("f_stat"))
    return _ranked_scores(scores, "f_stat", keep_fraction).select("feature", "f_stat", "rank", "kept")


def chi2_scores(train_vectors: DataFrame, names: list[str], keep_fraction: float = 0.6) -> DataFrame:
    """Chi-square of per-class feature sums against class shares."""
    names_col = F.array(*[F.lit(n) for n in names])
    long = train_vectors.select("label", F.posexplode("features").alias("j", "x"))
    sums = long.groupBy("j", "label").agg(F.sum("x").alias("O"))
    shares = train_vectors.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"))
    total_rows = train_vectors.agg(F.count(F.lit(1))).scalar()
    per = sums.join(F.broadcast(shares), "label").withColumn("share", F.col("n_c") / total_rows)
    tot = per.groupBy("j").agg(F.sum("O").alias("T"))
    per = per.join(tot, "j").withColumn("E", F.col("T") * F.col("share"))
    chi = per.groupBy("j").agg(
        F.sum(F.when(F.col("E") > 0, (F.col("O") - F.col("E")) ** 2 / F.col("E"))).alias("c"),
        F.first("T").alias("T"))
    scores = chi.select(F.element_at(names_col, F.col("j") + 1).alias("feature"),
                        F.when(F.col("T") != 0, F.col("c")).alias("chi2"))
    return _ranked_scores(scores, "chi2", keep_fraction).select("feature", "chi2", "rank", "kept")


def information_gain(train: DataFrame, bins: int = 10) -> DataFrame:
    """Information gain (bits) of each column about ``label``; integer
    columns are cut into equal-width bins between their training extremes."""
    bounds = train.agg(*[F.min(c).alias(f"lo_{c}") for c in INTEGER_COLUMNS],
                       *[F.max(c).alias(f"hi_{c}") for c in INTEGER_COLUMNS]).first()
    values = []
    for c in INTEGER_COLUMNS:
        lo, hi = bounds[f"lo_{c}"], bounds[f"hi_{c}"]
        if lo is None or hi == lo:
            b = F.lit("0")
        else:
            b = F.least(F.floor((F.col(c) - lo) / F.lit((hi - lo) / bins)),
                        F.lit(bins - 1)).cast("string")
        values.append(F.struct(F.lit(c).alias("feature"), b.alias("value")))
    for c in CATEGORY_COLUMNS:
        values.append(F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")))
    long = train.select("label", F.explode(F.array(*values)).alias("kv")).select("label", "kv.*")
    counts = long.groupBy("feature", "value", "label").agg(F.count(F.lit(1)).alias("n"))
    per_value = counts.groupBy("feature", "value").agg(
        F.sum("n").alias("nv"),
        F.sum(F.col("n") * F.log2("n")).alias("s"))
    # H(label | v) * nv = nv * log2(nv) - sum n log2 n
    cond = per_value.groupBy("feature").agg(
        F.sum(F.col("nv") * F.log2("nv") - F.col("s")).alias("wh"), F.sum("nv").alias("N"))
    label_counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    total = train.agg(F.count(F.lit(1))).scalar()
    h_label = label_counts.agg(
        -F.sum((F.col("n") / total) * F.log2(F.col("n") / total))).scalar()
    gain = cond.select("feature", (h_label - F.col("wh") / F.col("N")).alias("gain"))
    return rank_rows(gain, F.col("gain").desc(), F.col("feature").asc(), kind="int").select(
        "feature", "gain", "rank")


def minimal_determinants(df: DataFrame, cols: list[str] = CATEGORY_COLUMNS,
                         max_size: int = 3) -> DataFrame:
    """Smallest column sets that functionally determine ``label``.

    For each size, every record is expanded once per column subset of that
    size into (subset, values) keys; a subset determines the label when no
    key group has two labels.  Sizes are tried in order and the first size
    with a determining set is returned.
    """
    spark = df.sparkSession
    for size in range(1, max_size + 1):
        subsets = list(combinations(sorted(cols), size))
        keys = F.array(*[F.struct(F.lit(i).alias("s"), F.array(*[F.col(c) for c in sub]).alias("k"))
                         for i, sub in enumerate(subsets)])
        long = df.select("label", F.explode(keys).alias("sk")).select("label", "sk.s", "sk.k")
        groups = long.groupBy("s", "k").agg((F.max("label") != F.min("label")).alias("conflict"))
        good = groups.groupBy("s").agg(F.max(F.col("conflict").cast("int")).alias("bad")) \
            .where(F.col("bad") == 0).select("s")
        names = F.array(*[F.array(*[F.lit(c) for c in sub]) for sub in subsets])
        found = good.select(F.element_at(names, F.col("s") + 1).alias("attrs"))
        if not found.isEmpty():
            return found
    return spark.createDataFrame([], "attrs array<string>")


DOMAINS = {
    "sex": ["Male", "Female"],
    "race": ["Group-A", "Group-B", "Group-C", "Group-D", "Group-E"],
    "income": [">50K", "<=50K"],
}


def domain_violations(raw: DataFrame, domains: dict[str, list[str]] = DOMAINS,
                      forbidden: dict[str, list[str]] | None = None) -> DataFrame:
    """Every (record, column) whose trimmed value is outside its allowed set.

    ``domains`` lists allowed values; ``forbidden`` lists values that are
    never allowed (by default ``'?'`` in workclass).
    """
    forbidden = {"workclass": [MISSING]} if forbidden is None else forbidden
    df = distinct_records(raw)
    checks = []
    for c, allowed in domains.items():
        v = F.trim(F.col(c))
        checks.append(F.struct(F.lit(c).alias("column"), v.alias("value"),
                               (~v.isin(allowed) | v.isNull()).alias("bad")))
    for c, banned in forbidden.items():
        v = F.trim(F.col(c))
        checks.append(F.struct(F.lit(c).alias("column"), v.alias("value"),
                               v.isin(banned).alias("bad")))
    long = df.select("record_id", F.explode(F.array(*checks)).alias("ck")).select("record_id", "ck.*")
    return long.where("bad").select("record_id", "column", "value")


def joint_distribution(df: DataFrame, variables: list[str], weight: str | None = None) -> DataFrame:
    """Probability of each combination of ``variables`` (counts or weights)."""
    amount = F.sum(weight).cast("long") if weight else F.count(F.lit(1))
    joint = df.groupBy(*variables).agg(amount.alias("n"))
    total = joint.agg(F.sum("n")).scalar()
    return joint.withColumn("p", F.col("n") / total)


def conditional_label(df: DataFrame, given: str, alpha: int = 1) -> DataFrame:
    """Smoothed ``P(label | given)`` for labels 0 and 1."""
    counts = df.groupBy(given).agg(F.count_if(F.col("label") == 1).alias("n1"),
                                   F.count(F.lit(1)).alias("n"))
    return counts.select(given, F.explode(F.array(
        F.struct(F.lit(0).alias("label"), ((F.col("n") - F.col("n1") + alpha)
                                            / (F.col("n") + 2 * alpha)).alias("p")),
        F.struct(F.lit(1).alias("label"), ((F.col("n1") + alpha)
                                           / (F.col("n") + 2 * alpha)).alias("p")))).alias("lp")
    ).select(given, "lp.label", "lp.p")


def independence_gap(df: DataFrame, var: str) -> DataFrame:
    """Largest ``|P(v, l) - P(v) P(l)|`` over values of ``var`` and labels 0, 1."""
    total = df.agg(F.count(F.lit(1))).scalar()
    ones = df.agg(F.count_if(F.col("label") == 1)).scalar()
    per = df.groupBy(var).agg(F.count_if(F.col("label") == 1).alias("n1"),
                              F.count(F.lit(1)).alias("n"))
    p_v = F.col("n") / total
    p1 = ones / total
    gap1 = F.abs(F.col("n1") / total - p_v * p1)
    gap0 = F.abs((F.col("n") - F.col("n1")) / total - p_v * (1 - p1))
    return per.agg(F.coalesce(F.max(F.greatest(gap1, gap0)), F.lit(0.0)).alias("gap"))


def majority_label(df: DataFrame, by: str, weight: str = "fnlwgt") -> DataFrame:
    """Per ``by`` value, the label with the largest total weight (ties to 0)."""
    per = df.groupBy(by).agg(
        F.coalesce(F.sum(F.when(F.col("label") == 0, F.col(weight))), F.lit(0)).cast("long").alias("w0"),
        F.coalesce(F.sum(F.when(F.col("label") == 1, F.col(weight))), F.lit(0)).cast("long").alias("w1"))
    pick = F.col("w1") > F.col("w0")
    return per.select(by, F.when(pick, 1).otherwise(0).alias("label"),
                      F.when(pick, F.col("w1")).otherwise(F.col("w0")).alias("weight"))


def _uniform(seed: int, col: Column) -> Column:
    """A reproducible uniform number in [0, 1) from a hash of seed and key."""
    bits = F.xxhash64(F.lit(seed), col).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def _pointers_to_rows(rows: DataFrame, pointers: DataFrame, total: float, buckets: int) -> DataFrame:
    """Match each pointer ``u`` to the row whose interval [lo, hi) holds it.

    A bucketed range join: intervals are exploded over the equal-width
    buckets they overlap and pointers fall in one bucket, so the join is an
    equi-join on the bucket followed by the interval test.
    """
    width = total / buckets

    def bucket(x: Column) -> Column:
        return F.least(F.floor(x / F.lit(width)), F.lit(buckets - 1)).cast("long")

    spans = rows.withColumn("bucket", F.explode(F.sequence(
        bucket(F.col("lo")), F.greatest(bucket(F.col("hi")), bucket(F.col("lo"))))))
    ptrs = pointers.withColumn("bucket", bucket(F.col("u")))
    return (ptrs.join(spans, "bucket")
            .where((F.col("u") >= F.col("lo")) & (F.col("u") < F.col("hi")))
            .drop("bucket"))


def weighted_sample(df: DataFrame, weight: str, n: int, seed: int = 42,
                    method: str = "independent", key: str = "record_id") -> DataFrame:
    """Draw ``n`` rows with replacement in proportion to ``weight``.

    Methods: ``independent`` draws, ``systematic`` evenly spaced pointers
    advancing by total / n from one random start, or ``remainder``: whole
    copies of floor(n * w / total) plus independent draws over what is left.
    Row intervals come from a two-level running sum; pointers are matched to
    intervals by a bucketed range join.  Rows with weight <= 0 are never
    drawn.
    """
    spark = df.sparkSession
    rows = df.where(F.col(weight) > 0).select(key, F.col(weight).cast("double").alias("w"))
    if method == "remainder":
        total = rows.agg(F.sum("w")).first()[0] or 0.0
        whole = rows.withColumn("c", F.floor(F.col("w") * n / total).cast("long"))
        copies = whole.where(F.col("c") > 0).select(
            key, F.explode(F.sequence(F.lit(1), F.col("c"))).alias("copy"))
        left = n - (whole.agg(F.sum("c")).first()[0] or 0)
        rest = whole.select(key, (F.col("w") * n / total - F.col("c")).alias(weight))
        extra = weighted_sample(rest, weight, int(left), seed, "independent", key) if left > 0 else None
        picked = copies.select(key, F.lit(0).alias("phase"), "copy")
        if extra is not None:
            picked = picked.unionByName(extra.select(key, F.lit(1).alias("phase"),
                                                     F.col("draw").cast("long").alias("copy")))
        ranked = rank_rows(picked, F.col("phase"), F.col(key), F.col("copy"), name="draw")
        return ranked.select(F.col("draw").cast("int"), key)
    cum = running_sum(rows, "w", F.col(key)).select(
        key, (F.col("cum") - F.col("w")).alias("lo"), F.col("cum").alias("hi"))
    total = rows.agg(F.sum("w")).first()[0] or 0.0
    draws = spark.range(1, n + 1).withColumnRenamed("id", "draw")
    if method == "systematic":
        start = spark.range(1).select(_uniform(seed, F.lit(0))).first()[0]
        u = (F.lit(start) + F.col("draw") - 1) * F.lit(total / n)
    else:
        u = _uniform(seed, F.col("draw")) * F.lit(total)
    pointers = draws.withColumn("u", u)
    buckets = max(1, min(n, 1 << 20))
    matched = _pointers_to_rows(cum, pointers, total, buckets)
    return matched.select(F.col("draw").cast("int"), key)


# Reference SQL (DuckDB dialect) for the exactly stated census queries.
_DISTINCT_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id) AS _r
                          FROM income_records) WHERE _r = 1),
t AS (SELECT record_id, age, fnlwgt, education_num, capital_gain, capital_loss, hours_per_week,
        nullif(trim(workclass), '?') AS workclass, nullif(trim(education), '?') AS education,
        nullif(trim(marital_status), '?') AS marital_status, nullif(trim(occupation), '?') AS occupation,
        nullif(trim(relationship), '?') AS relationship, nullif(trim(race), '?') AS race,
        nullif(trim(sex), '?') AS sex, nullif(trim(native_country), '?') AS native_country,
        CAST(regexp_replace(trim(income), '\\.$', '') = '>50K' AS INTEGER) AS label
      FROM d)
"""


def _mode_sql(c: str) -> str:
    return (f"(SELECT {c} FROM t WHERE {c} IS NOT NULL GROUP BY {c} "
            f"ORDER BY count(*) DESC, {c} LIMIT 1)")


CLEAN_SQL = _DISTINCT_SQL + "SELECT record_id, " + ", ".join(INTEGER_COLUMNS) + ", " + ", ".join(
    f"coalesce({c}, {_mode_sql(c)}) AS {c}" for c in CATEGORY_COLUMNS) + \
    ", label FROM t WHERE capital_gain <> (SELECT max(capital_gain) FROM t)"

VALUE_COUNTS_SQL = _DISTINCT_SQL.replace("WITH d AS", "WITH d0 AS", 1).replace(
    "WITH d0 AS", "WITH d AS", 1) + """,
long AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", trim({c}) AS value FROM d" for c in CATEGORY_COLUMNS) + """
  UNION ALL SELECT 'income', regexp_replace(trim(income), '\\.$', '') FROM d)
SELECT "column", value, count(*) AS n, count(*) / (SELECT count(*) FROM d) AS share
FROM long GROUP BY "column", value
"""

DOMAIN_VIOLATIONS_SQL = _DISTINCT_SQL + """
SELECT record_id, "column", value FROM (
  SELECT record_id, 'sex' AS "column", trim(sex) AS value FROM d WHERE trim(sex) NOT IN ('Male', 'Female')
  UNION ALL SELECT record_id, 'race', trim(race) FROM d
    WHERE trim(race) NOT IN ('Group-A', 'Group-B', 'Group-C', 'Group-D', 'Group-E')
  UNION ALL SELECT record_id, 'income', trim(income) FROM d WHERE trim(income) NOT IN ('>50K', '<=50K')
  UNION ALL SELECT record_id, 'workclass', trim(workclass) FROM d WHERE trim(workclass) = '?')
"""

JOINT_SQL = _DISTINCT_SQL + """
SELECT sex, marital_status, label, count(*) AS n, count(*) / (SELECT count(*) FROM t) AS p
FROM t GROUP BY sex, marital_status, label
"""

CONDITIONAL_SQL = _DISTINCT_SQL + """
SELECT e.education, l.label,
       (count(t.record_id) + 1) / (any_value(e.n) + 2) AS p
FROM (SELECT education, count(*) AS n FROM t GROUP BY education) e
CROSS JOIN (VALUES (0), (1)) l(label)
LEFT JOIN t ON t.education IS NOT DISTINCT FROM e.education AND t.label = l.label
GROUP BY e.education, l.label
"""

INDEPENDENCE_GAP_SQL = _DISTINCT_SQL + """,
n AS (SELECT count(*) AS total, sum(label) AS ones FROM t),
s AS (SELECT sex, count(*) AS ns, sum(label) AS n1 FROM t GROUP BY sex)
SELECT max(greatest(abs(n1 / total - (ns / total) * (ones / total)),
                    abs((ns - n1) / total - (ns / total) * (1 - ones / total)))) AS gap
FROM s, n
"""

MAJORITY_LABEL_SQL = _DISTINCT_SQL + """,
w AS (SELECT education, CAST(coalesce(sum(CASE WHEN label = 0 THEN fnlwgt END), 0) AS BIGINT) AS w0,
             CAST(coalesce(sum(CASE WHEN label = 1 THEN fnlwgt END), 0) AS BIGINT) AS w1
      FROM t GROUP BY education)
SELECT education, CASE WHEN w1 > w0 THEN 1 ELSE 0 END AS label,
       CASE WHEN w1 > w0 THEN w1 ELSE w0 END AS weight FROM w
"""

STANDARD_SCALED_SQL = _DISTINCT_SQL + ", s AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in INTEGER_COLUMNS) + \
    " FROM d WHERE record_id % 5 <> 0) SELECT record_id, " + ", ".join(
    f"CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} ELSE 0.0 END AS {c}" for c in INTEGER_COLUMNS) + \
    " FROM d, s"
