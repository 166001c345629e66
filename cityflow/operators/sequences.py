"""Probability over sequences: two-state hidden Markov smoothing and
decoding of station readings, and a belief-network posterior per row.

Hidden Markov sequences are cut into chunks (a station-day); every chunk is
summarised by one 2 x 2 transfer matrix (sum-product for smoothing,
max-product for decoding), the few matrices of an entity are chained in one
small task to give each chunk its incoming messages, and each chunk then
runs the standard recurrences (Rabiner, 1989) from those messages.  No task
ever holds more than one chunk of readings, however long an entity's
history grows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.session import cut_lineage, ship_package


class TwoStateModel:
    """Stay probability, P(obs | state) and the initial distribution."""

    def __init__(self, stay: float = 0.7, p_obs=(0.9, 0.2), prior=(0.5, 0.5)):
        self.T = np.array([[stay, 1 - stay], [1 - stay, stay]])
        self.p_obs = np.array(p_obs)
        self.prior = np.array(prior)

    def emission(self, obs: np.ndarray) -> np.ndarray:
        return np.where(obs[:, None], self.p_obs[None, :], 1 - self.p_obs[None, :])


def _chunk_matrix(model: TwoStateModel, e: np.ndarray, first: bool, maxplus: bool):
    """Product of the chunk's step matrices (T diag(e_t); diag(e_1) for the
    very first step), rescaled; returns (matrix, log scale)."""
    if maxplus:
        m = np.full((2, 2), -np.inf)
        np.fill_diagonal(m, 0.0)
        lt, le = np.log(model.T), np.log(e)
        for k in range(len(e)):
            step = np.diag(le[k]) + np.where(np.eye(2) > 0, 0, -np.inf) if (first and k == 0) \
                else lt + le[k][None, :]
            m = np.max(m[:, :, None] + step[None, :, :], axis=1)
        return m, 0.0
    m = np.eye(2)
    scale = 0.0
    for k in range(len(e)):
        step = np.diag(e[k]) if (first and k == 0) else model.T * e[k][None, :]
        m = m @ step
        s = m.sum()
        m /= s
        scale += np.log(s)
    return m, scale


def _summaries(model: TwoStateModel, maxplus: bool):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        e = model.emission(pdf["obs"].to_numpy(dtype=bool))
        first = int(pdf["t"].iloc[0]) == 1
        m, s = _chunk_matrix(model, e, first, maxplus)
        return pd.DataFrame({"entity": [pdf["entity"].iloc[0]], "chunk": [int(pdf["chunk"].iloc[0])],
                             "first_t": [int(pdf["t"].iloc[0])], "n": [len(pdf)],
                             "m": [m.tobytes()], "s": [s]})
    return run


def _chain(model: TwoStateModel, maxplus: bool):
    """Per entity: incoming forward message and outgoing backward message
    of every chunk (sum-product), or incoming scores and the forced end
    state of every chunk (max-product, decided from the last chunk back)."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("chunk").reset_index(drop=True)
        mats = [np.frombuffer(b, dtype=float).reshape(2, 2) for b in pdf["m"]]
        k = len(mats)
        if maxplus:
            d_in = [np.log(model.prior)]
            for c in range(k - 1):
                d_in.append(np.max(d_in[c][:, None] + mats[c], axis=0))
            d_end = [np.max(d_in[c][:, None] + mats[c], axis=0) for c in range(k)]
            end = [0] * k
            end[-1] = int(np.argmax(d_end[-1]))
            for c in range(k - 1, 0, -1):
                end[c - 1] = int(np.argmax(d_end[c - 1] + mats[c][:, end[c]]))
            return pd.DataFrame({"entity": pdf["entity"], "chunk": pdf["chunk"],
                                 "a_in": [x.tobytes() for x in d_in], "b_out": [
                                     np.array([float(e)]).tobytes() for e in end]})
        a_in = [model.prior.copy()]
        for c in range(k - 1):
            a = a_in[c] @ mats[c]
            a_in.append(a / a.sum())
        b_out = [np.ones(2)] * k
        for c in range(k - 1, 0, -1):
            b = mats[c] @ b_out[c]
            b_out[c - 1] = b / b.sum()
        return pd.DataFrame({"entity": pdf["entity"], "chunk": pdf["chunk"],
                             "a_in": [x.tobytes() for x in a_in], "b_out": [x.tobytes() for x in b_out]})
    return run


def _smooth_chunk(model: TwoStateModel):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        e = model.emission(pdf["obs"].to_numpy(dtype=bool))
        a = np.frombuffer(pdf["a_in"].iloc[0], dtype=float)
        b_end = np.frombuffer(pdf["b_out"].iloc[0], dtype=float)
        first = int(pdf["t"].iloc[0]) == 1
        n = len(e)
        alpha = np.zeros((n, 2))
        for k in range(n):
            a = a * e[k] if (first and k == 0) else (a @ model.T) * e[k]
            a = a / a.sum()
            alpha[k] = a
        beta = np.zeros((n, 2))
        b = b_end
        for k in range(n - 1, -1, -1):
            beta[k] = b
            b = model.T @ (e[k] * b)
            b = b / b.sum()
        post = alpha * beta
        post = post / post.sum(axis=1, keepdims=True)
        return pd.DataFrame({"entity": pdf["entity"], "t": pdf["t"], "ts": pdf["ts"],
                             "p_first": post[:, 0]})
    return run


def _filter_chunk(model: TwoStateModel):
    """State probabilities from the observations up to each step."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        e = model.emission(pdf["obs"].to_numpy(dtype=bool))
        a = np.frombuffer(pdf["a_in"].iloc[0], dtype=float)
        known = np.zeros(len(e))
        for k, t in enumerate(pdf["t"]):
            a = (a if t == 1 else a @ model.T) * e[k]
            a = a / a.sum()
            known[k] = a[0]
        return pdf[["entity", "t", "ts", "obs"]].assign(p_now=known)
    return run


def _decode_chunk(model: TwoStateModel):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        le = np.log(model.emission(pdf["obs"].to_numpy(dtype=bool)))
        lt = np.log(model.T)
        d = np.frombuffer(pdf["a_in"].iloc[0], dtype=float)
        end = int(np.frombuffer(pdf["b_out"].iloc[0], dtype=float)[0])
        first = int(pdf["t"].iloc[0]) == 1
        n = len(le)
        back = np.zeros((n, 2), dtype=int)
        for k in range(n):
            if first and k == 0:
                d = d + le[k]
                back[k] = [0, 1]
            else:
                cand = d[:, None] + lt
                back[k] = np.argmax(cand, axis=0)
                d = cand.max(axis=0) + le[k]
        states = np.zeros(n, dtype=int)
        s = end
        for k in range(n - 1, -1, -1):
            states[k] = s
            s = back[k][s]
        return pd.DataFrame({"entity": pdf["entity"], "t": pdf["t"], "ts": pdf["ts"],
                             "state": states + 1})
    return run


def _run_chunked(seq: DataFrame, model: TwoStateModel, maxplus: bool = False, forward: bool = False) -> DataFrame:
    """``seq`` has (entity, chunk, t, ts, obs) with t numbered 1.. per entity."""
    ship_package(seq.sparkSession)
    seq = cut_lineage(seq)
    summ = seq.groupBy("entity", "chunk").applyInPandas(
        _summaries(model, maxplus), "entity string, chunk long, first_t long, n long, m binary, s double")
    chain = summ.groupBy("entity").applyInPandas(
        _chain(model, maxplus), "entity string, chunk long, a_in binary, b_out binary")
    joined = seq.join(chain, ["entity", "chunk"])
    if maxplus:
        return joined.groupBy("entity", "chunk").applyInPandas(
            _decode_chunk(model), "entity string, t long, ts timestamp, state int")
    if forward:
        return joined.groupBy("entity", "chunk").applyInPandas(
            _filter_chunk(model), "entity string, t long, ts timestamp, obs boolean, p_now double")
    return joined.groupBy("entity", "chunk").applyInPandas(
        _smooth_chunk(model), "entity string, t long, ts timestamp, p_first double")


def hmm_posteriors(seq: DataFrame, model: TwoStateModel | None = None) -> DataFrame:
    """Smoothed P(first state at t | all observations) per entity and t."""
    return _run_chunked(seq, model or TwoStateModel(), maxplus=False)


def hmm_decode(seq: DataFrame, model: TwoStateModel | None = None) -> DataFrame:
    """A most likely state path (states 1 and 2) per entity."""
    return _run_chunked(seq, model or TwoStateModel(), maxplus=True)


def hmm_tracking(seq: DataFrame, model: TwoStateModel | None = None) -> DataFrame:
    """P(first state at t) as known at t (``p_now``) and two steps later
    (``p_lagged``, null where the sequence ends sooner).

    Each row is sent to the two steps before it, so a step meets the next two
    observations without a window over an entity's whole history.
    """
    model = model or TwoStateModel()
    known = _run_chunked(seq, model, forward=True)
    sent = known.withColumn("ahead", F.explode(F.array(*map(F.lit, range(3))))).withColumn("t", F.col("t") - F.col("ahead"))
    ahead = F.col("ahead")
    steps = sent.where("t > 0").groupBy("entity", "t").agg(
        F.max(F.when(ahead == 0, F.col("ts"))).alias("ts"), F.max(F.when(ahead == 0, F.col("p_now"))).alias("p_now"),
        F.max(F.when(ahead == 1, F.col("obs"))).alias("next"), F.max(F.when(ahead == 2, F.col("obs"))).alias("second"))

    def back(obs, later):
        """What ``obs`` and all after it say about each state one step before."""
        seen = [F.when(F.col(obs), float(p)).otherwise(float(1 - p)) * x for p, x in zip(model.p_obs, later)]
        return [float(stay[0]) * seen[0] + float(stay[1]) * seen[1] for stay in model.T]

    first, second = back("next", back("second", (F.lit(1.0), F.lit(1.0))))
    p = F.col("p_now")
    return steps.select("entity", "t", "ts", "p_now", F.when(
        F.col("second").isNotNull(), p * first / (p * first + (1 - p) * second)).alias("p_lagged"))


def station_sequences(raw: DataFrame) -> DataFrame:
    """Usable readings per station, numbered t in (ts, bikes desc) order, with
    a station-day chunk and obs = no bikes.  The global number t comes from
    per-chunk counts chained per station, so no window spans a station's
    whole history."""
    from pyspark.sql import Window

    from cityflow.sources.bike import usable_by_station_day

    rows = usable_by_station_day(raw).select(
        F.col("name").alias("entity"), "ts", "bikes_available",
        F.datediff("day", F.lit("1970-01-01").cast("date")).cast("long").alias("chunk"))
    w = Window.partitionBy("entity", "chunk").orderBy(F.col("ts"), F.col("bikes_available").desc())
    local = rows.withColumn("k", F.row_number().over(w))
    sizes = local.groupBy("entity", "chunk").agg(F.count(F.lit(1)).alias("n"))
    offs = sizes.withColumn("off", F.coalesce(F.sum("n").over(
        Window.partitionBy("entity").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)))
    return (local.join(offs.select("entity", "chunk", "off"), ["entity", "chunk"])
            .select("entity", "chunk", (F.col("off") + F.col("k")).cast("long").alias("t"), "ts",
                    (F.col("bikes_available") == 0).alias("obs")))


# ------------------------------------------------------------ belief network

def burglary_network():
    """The five-variable alarm network: (B, E, A, J, M) with its CPTs."""
    return {
        "B": 0.001, "E": 0.002,
        "A": {(True, True): 0.95, (True, False): 0.94, (False, True): 0.29, (False, False): 0.001},
        "J": {True: 0.90, False: 0.05}, "M": {True: 0.70, False: 0.01},
    }


def joint_table(net) -> list[tuple[bool, bool, bool, bool, bool, float]]:
    """All 32 assignments of the network with their joint probability."""
    rows = []
    for b in (True, False):
        for e in (True, False):
            for a in (True, False):
                for j in (True, False):
                    for m in (True, False):
                        p = (net["B"] if b else 1 - net["B"]) * (net["E"] if e else 1 - net["E"])
                        pa = net["A"][(b, e)]
                        p *= pa if a else 1 - pa
                        p *= net["J"][a] if j else 1 - net["J"][a]
                        p *= net["M"][a] if m else 1 - net["M"][a]
                        rows.append((b, e, a, j, m, p))
    return rows


def bayes_net_posterior(cases: DataFrame, key: str, net=None) -> DataFrame:
    """P(B | evidence) for every row; NULL evidence columns (E, A, J, M) are
    unobserved and summed out.  Posteriors are computed once per distinct
    evidence pattern (a handful), by expanding each pattern over the 32
    joint assignments, and joined back to the rows."""
    joint = joint_table(net or burglary_network())
    entries = F.array(*[F.struct(F.lit(b).alias("b"), F.lit(e).alias("e"), F.lit(a).alias("a"),
                                 F.lit(j).alias("j"), F.lit(m).alias("m"), F.lit(p).alias("p"))
                        for b, e, a, j, m, p in joint])
    patterns = cases.select("E", "A", "J", "M").distinct()
    ex = patterns.select("E", "A", "J", "M", F.explode(entries).alias("x"))

    def ok(col, field):
        return F.col(col).isNull() | (F.col(col) == F.col(f"x.{field}"))
    ex = ex.where(ok("E", "e") & ok("A", "a") & ok("J", "j") & ok("M", "m"))
    post = ex.groupBy("E", "A", "J", "M").agg(
        (F.sum(F.when(F.col("x.b"), F.col("x.p")).otherwise(0.0)) / F.sum("x.p")).alias("p_burglary"))
    return cases.join(post, cases["E"].eqNullSafe(post["E"]) & cases["A"].eqNullSafe(post["A"])
                      & cases["J"].eqNullSafe(post["J"]) & cases["M"].eqNullSafe(post["M"])) \
        .select(key, "p_burglary")
