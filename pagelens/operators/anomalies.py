"""Anomaly flags on data-quality metric series.

A series becomes a table of days by hours of the day. Traffic keeps its daily shape while it grows,
shrinks or pauses at weekends, so such a table is nearly a product of few profiles: it has low rank.
Robust principal component analysis splits it into a low-rank part and a few large exceptions, which
then don't bend the fit. Each round factorises the table by random projection. Deviations from the
fit are scaled by their median absolute size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOUR_COLS = ["year", "month", "day", "hour"]


def hourly_quality_series(pageviews: DataFrame, requests: DataFrame) -> DataFrame:
    """Long-form hourly metric series ``(dt, metric, value)`` from page views and requests."""
    ts = F.make_timestamp("year", "month", "day", "hour", F.lit(0), F.lit(0))
    pv = pageviews.groupBy(ts.alias("dt")).agg(
        F.sum("view_count").cast("double").alias("pageviews"),
        F.try_divide(F.sum(F.when(F.col("agent_type") == "spider", F.col("view_count")).otherwise(0)),
                     F.sum("view_count")).cast("double").alias("spider_share"),
        F.try_divide(F.sum(F.when(F.col("access_method") == "mobile web", F.col("view_count")).otherwise(0)),
                     F.sum("view_count")).cast("double").alias("mobile_web_share"),
        F.count_distinct("country_code").cast("double").alias("countries"))
    rq = requests.groupBy(ts.alias("dt")).agg(
        F.count(F.lit(1)).cast("double").alias("requests"),
        F.avg(F.col("http_status").startswith("5").cast("double")).alias("server_error_rate"))
    long_pv = pv.unpivot(["dt"], ["pageviews", "spider_share", "mobile_web_share", "countries"], "metric", "value")
    long_rq = rq.unpivot(["dt"], ["requests", "server_error_rate"], "metric", "value")
    return long_pv.unionByName(long_rq)


def low_rank(table: np.ndarray, rank: int, draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The leading ``rank`` singular vectors and values of a table, from a random projection of its columns."""
    width = min(rank + 5, *table.shape)
    basis = np.linalg.qr(table @ draw.standard_normal((table.shape[1], width)))[0]
    for _ in range(2):  # powers of the table sharpen the projection
        basis = np.linalg.qr(table @ (table.T @ basis))[0]
    left, size, right = np.linalg.svd(basis.T @ table, full_matrices=False)
    return (basis @ left)[:, :rank], size[:rank], right[:rank]


def robust_fit(table: np.ndarray, rank: int = 2, rounds: int = 100) -> np.ndarray:
    """The low-rank part of a table that also has a few large exceptions and missing (NaN) cells.

    Cells that are too far from the fit take no part in the next one. How far is told by the first factor
    that the fit leaves out: a pattern that many cells share makes a large factor with small cells, and an
    exception a small factor with one large cell. Factors join one by one, so that an exception is found
    before it can pass for a factor.
    """
    known = ~np.isnan(table)
    shorter = min(table.shape)
    rank = min(rank, max(1, shorter // 4), shorter - 1)  # more factors would fit a short series exactly
    fit, draw = np.full(table.shape, np.median(table[known])), np.random.default_rng(5)
    least = 1e-3 * np.median(np.abs(table[known]))  # smaller differences are never exceptions
    share, whole = 3 / np.sqrt(table.size), np.where(known, table, fit)
    exceptions = np.where(np.abs(whole) > share * low_rank(whole, 1, draw)[1], whole - fit, 0)
    for factors in range(1, rank + 1):
        for step in range(rounds):
            left, size, right = low_rank(np.where(known, table, fit) - exceptions, factors + 1, draw)
            fit = (left[:, :factors] * size[:factors]) @ right[:factors]
            rest = np.where(known, table - fit, 0)
            usual = 3 * 1.4826 * np.median(np.abs(rest[known]))
            exceptions = np.where(np.abs(rest) > max(share * (size[factors] + 0.5 ** step * size[factors - 1]), usual, least), rest, 0)
    return fit


def _deviations(series: pd.DataFrame) -> pd.DataFrame:
    """One series with its fit and scaled deviations."""
    hours = (series["dt"] - series["dt"].min().normalize()) // pd.Timedelta(hours=1)
    table = np.full((int(hours.max()) // 24 + 1, 24), np.nan)
    table[hours // 24, hours % 24] = series["value"]
    baseline = robust_fit(table)[hours // 24, hours % 24]
    apart = np.abs(series["value"].to_numpy(float) - baseline)
    apart[apart <= 1e-6 * np.abs(baseline)] = 0  # the fit is found step by step
    scale = 1.4826 * np.nanmedian(apart)
    deviation = apart / scale if scale > 0 else np.where(apart > 0, np.inf, 0.0)
    return series.assign(baseline=baseline, deviation=deviation)


def flag_anomalies(series: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Every point with its fitted ``baseline``, scaled ``deviation`` and whether that exceeds ``threshold``.

    ``series`` has one value per metric and hour (``dt, metric, value``); hours may be missing, and
    points without a value are left out. A series is fitted in one task: ten years have 90,000 hours. In a
    series without any spread every point that differs from the fit is flagged.
    """
    known = series.select("dt", "metric", F.col("value").cast("double").alias("value")).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    fitted = known.groupBy("metric").applyInPandas(_deviations, "dt timestamp, metric string, value double, baseline double, deviation double")
    return fitted.withColumn("is_anomaly", F.col("deviation") > threshold)
