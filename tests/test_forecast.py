"""Monthly forecasts against a plain version on made-up counts, and against the long-run mean on stored reports."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlake.operators.forecast import CAUTION, forecast_counts
from crashlake.plans.base import facts
from crashlake.plans.dashboards import cell_forecasts, forecast_cell_accidents


def test_forecasts_match_a_plain_version(spark):
    draw = np.random.default_rng(3)
    table = draw.poisson(np.array([[20.0], [3.0], [0.2], [0.05]]), (4, 30)).astype(float)
    table[:, 0], table[3, :25] = (1, 0, 0, 0), 0
    counts = [(s, 100 + m, int(n)) for s, row in enumerate(table) for m, n in enumerate(row) if n]
    last = max(m for _, m, _ in counts) - 100

    def past(s, m):
        seen = table[s, :m]
        return np.array([seen.mean(), seen[-12:].mean(), seen[-3:].mean(), seen[-12] if m >= 12 else seen.mean()])

    pairs = [(s, m) for s in range(4) for m in range(1, last + 2) if table[s, :m].any()]
    want = {}
    for s, m in pairs:
        if m > last - 12:
            x = np.array([past(*p) for p in pairs if p[1] < m])
            y = np.array([table[p] for p in pairs if p[1] < m])
            caution = CAUTION * (x * x).sum() + 1
            weights = np.linalg.solve(x.T @ x + caution * np.eye(4), x.T @ y + caution * np.eye(4)[0])
            want[s, 100 + m] = table[s, m] if m <= last else None, pytest.approx(max(0.0, past(s, m) @ weights))
    found = forecast_counts(spark.createDataFrame(counts, "s int, month int, n long"), ["s"], 100, 100 + last).collect()
    assert len(found) == len(want) and {(x.s, x.month): (x.n, x.expected) for x in found} == want


def test_forecasts_beat_the_long_run_mean(spark, sf_mid):
    rows = forecast_cell_accidents(spark, sf_mid).toPandas()
    months = sorted(rows.month.unique())
    assert len(months) == 13 and rows[rows.month == months[-1]].accidents.isna().all() and (rows.expected >= 0).all()
    counts = facts(spark, sf_mid).groupBy(
        F.date_format("start_time", "yyyy-MM").alias("month"), F.floor(F.col("start_lat") * 10).alias("y"), F.floor(F.col("start_lng") * 10).alias("x")
    ).count().toPandas()
    every = sorted(counts.month.unique())
    table = counts.pivot_table(index=["y", "x"], columns="month", values="count", fill_value=0)
    plain = ours = 0.0
    for month in months[:-1]:
        before = table[every[: every.index(month)]]
        before = before[before.sum(axis=1) > 0]
        now = rows[rows.month == month]
        assert len(now) == len(before)
        plain += ((table.loc[before.index, month] - before.mean(axis=1)) ** 2).sum()
        ours += ((now.accidents - now.expected) ** 2).sum()
    assert ours < plain


def test_no_facts_give_no_forecasts(spark):
    facts = spark.createDataFrame([], "start_time timestamp_ntz, start_lat double, start_lng double")
    assert cell_forecasts(facts).count() == 0
