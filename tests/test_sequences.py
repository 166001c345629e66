import datetime

import pytest
from cityflow.operators import sequences as sq


def _seq(spark, obs, chunk):
    rows = [("x", i // chunk, i + 1, datetime.datetime(2024, 1, 1, 0, i), o) for i, o in enumerate(obs)]
    return spark.createDataFrame(rows, "entity string, chunk long, t long, ts timestamp, obs boolean")


@pytest.mark.parametrize("chunk", [5, 2, 1])
def test_hmm_known_answers_across_chunkings(spark, chunk):
    post = sorted(sq.hmm_posteriors(_seq(spark, [True, True, False, True, True], chunk)).collect(),
                  key=lambda r: r["t"])
    assert [round(r["p_first"], 4) for r in post] == [0.8673, 0.8204, 0.3075, 0.8204, 0.8673]
    path = sorted(sq.hmm_decode(_seq(spark, [True, False, True, False, True], chunk)).collect(),
                  key=lambda r: r["t"])
    assert [r["state"] for r in path] == [1, 2, 2, 2, 1]


def test_asymmetric_model_matches_dense_recurrence(spark):
    import numpy as np
    model = sq.TwoStateModel(stay=0.8, p_obs=(0.6, 0.1), prior=(0.3, 0.7))
    model.T = np.array([[0.8, 0.2], [0.35, 0.65]])
    obs = [True, False, False, True, True, False, True]
    got = sorted(sq.hmm_posteriors(_seq(spark, obs, 3), model).collect(), key=lambda r: r["t"])
    e = model.emission(np.array(obs))
    a = [model.prior * e[0]]
    for k in range(1, len(obs)):
        a.append((a[-1] @ model.T) * e[k])
    b = [np.ones(2)]
    for k in range(len(obs) - 1, 0, -1):
        b.insert(0, model.T @ (e[k] * b[0]))
    want = [(x * y)[0] / (x * y).sum() for x, y in zip(a, b)]
    assert np.allclose([r["p_first"] for r in got], want)


def test_burglary_known_answer(spark):
    cases = spark.createDataFrame([(1, None, None, True, True)],
                                  "id long, E boolean, A boolean, J boolean, M boolean")
    p = sq.bayes_net_posterior(cases, "id").first()["p_burglary"]
    assert round(p, 3) == 0.284


@pytest.mark.parametrize("size", [1, 2, 5])
def test_tracking_known_answer(spark, size):
    seq = spark.createDataFrame([("A", t // size, t + 1, None, t % 2 == 0) for t in range(5)],
                                "entity string, chunk long, t long, ts timestamp, obs boolean")
    got = sq.hmm_tracking(seq).orderBy("t").collect()
    assert [round(r.p_now, 4) for r in got] == [0.8182, 0.1738, 0.7251, 0.1525, 0.7177]
    assert [r.p_lagged and round(r.p_lagged, 4) for r in got] == [0.7251, 0.2259, 0.6072, None, None]
