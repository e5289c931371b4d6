"""The low-rank fit of metric series; all series are made up for the tests."""

import datetime as dt

import numpy as np

from pagelens.operators.anomalies import flag_anomalies, low_rank, robust_fit


def test_random_projection_finds_the_leading_factors():
    draw = np.random.default_rng(1)
    table = draw.normal(size=(90, 3)) @ np.diag([50, 20, 0.1]) @ draw.normal(size=(3, 24))
    _, size, _ = low_rank(table, 2, draw)
    assert np.allclose(size, np.linalg.svd(table)[1][:2], rtol=1e-6)


def test_exceptions_and_gaps_do_not_bend_the_fit():
    draw = np.random.default_rng(2)
    true = np.outer(np.linspace(1, 3, 60), 10 + np.sin(np.arange(24) / 4))
    table = true + draw.normal(0, 0.01, true.shape)
    table[draw.random(true.shape) < 0.03] += 25
    table[draw.random(true.shape) < 0.05] = np.nan
    assert np.abs(robust_fit(table, rank=1) - true).max() < 0.1


def test_a_spike_that_a_seasonal_median_misses(spark):
    draw = np.random.default_rng(3)
    start, days = dt.datetime(2026, 1, 1), 70
    # Traffic triples over ten weeks, so each hour of the day has a wide range of usual values.
    value = np.outer(np.linspace(100, 300, days), 2 + np.sin(np.arange(24) / 3.8)) * (1 + draw.normal(0, 0.005, (days, 24)))
    value[20, 7] *= 1.25
    seasonal = np.abs(value - np.median(value, 0))
    assert seasonal[20, 7] < 10 * 1.4826 * np.median(seasonal)
    rows = [(start + dt.timedelta(hours=i), "views", float(v)) for i, v in enumerate(value.ravel()) if i % 50 != 3]
    rows += [(start + dt.timedelta(hours=i), "flat", 5.0 if i != 40 else 6.0) for i in range(100)] + [(start, "single", 1.0), (start, "unknown", None)]
    flagged = flag_anomalies(spark.createDataFrame(rows, "dt timestamp, metric string, value double")).cache()
    assert flagged.count() == len(rows) - 1
    assert {(r.metric, r["dt"]) for r in flagged.filter("is_anomaly").collect()} == {("views", start + dt.timedelta(days=20, hours=7)), ("flat", start + dt.timedelta(hours=40))}
