"""Approximate jobs checked against exact, brute-force results over the same facts."""

from __future__ import annotations

import math

import pytest

from pyspark.sql import functions as F

from crashlake.plans import analysis
from crashlake.plans.base import facts_and_locations
from crashlake.functions import duration_seconds


def test_quantiles_are_data_values_within_rank_error(spark, sf_mid):
    got = {r["severity"]: r for r in analysis.approx_duration_quantiles(spark, sf_mid).collect()}
    f, _ = facts_and_locations(spark, sf_mid)
    values = {}
    for r in f.select("severity", duration_seconds("start_time", "end_time").alias("d")).collect():
        values.setdefault(r["severity"], []).append(r["d"])
    assert set(got) == set(values)
    for sev, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[sev]["facts"] == n
        for p, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[sev][col]
            assert v in vals
            target = math.ceil(p * n)
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert min(abs(r - target) for r in (lo, hi)) <= 0.01 * n or lo <= target <= hi


def test_distinct_locations_within_five_percent(spark, sf_mid):
    got = {r["state"]: r for r in analysis.approx_distinct_locations_by_state(spark, sf_mid).collect()}
    f, loc = facts_and_locations(spark, sf_mid)
    exact = {
        r["state"]: r for r in f.join(loc.select("coordinates", "state"), "coordinates")
        .groupBy("state").agg(F.count("*").alias("n"), F.countDistinct("coordinates").alias("d")).collect()
    }
    assert set(got) == set(exact)
    for s, r in exact.items():
        assert got[s]["accidents"] == r["n"]
        assert abs(got[s]["locations"] - r["d"]) <= 0.05 * r["d"]


def test_chi_square_statistic_matches_contingency_formula(spark, sf_mid):
    from crashlake.operators.features import attach_weather_category
    from crashlake.plans.base import joined_facts, weather_lookup

    res = analysis.weather_severity_chi_square(spark, sf_mid).first()
    df = attach_weather_category(joined_facts(spark, sf_mid), weather_lookup(spark, sf_mid))
    cells = df.where("weather_category IS NOT NULL").groupBy(F.col("weather_category").alias("w"), "severity").count().collect()
    n = sum(r["count"] for r in cells)
    rows, cols = {}, {}
    for r in cells:
        rows[r["w"]] = rows.get(r["w"], 0) + r["count"]
        cols[r["severity"]] = cols.get(r["severity"], 0) + r["count"]
    stat = n * (sum(r["count"] ** 2 / (rows[r["w"]] * cols[r["severity"]]) for r in cells) - 1)
    assert abs(res["statistic"] - stat) <= 1e-6 * max(1.0, stat)
    dof = (len(rows) - 1) * (len(cols) - 1)
    assert (res["facts"], res["dof"]) == (n, dof)
    assert res["p_value"] == pytest.approx(chi2_survival(stat, dof), abs=1e-9)


def chi2_survival(x: float, k: int) -> float:
    """P(X > x) for a chi-square variable with k degrees of freedom: the regularized upper
    incomplete gamma Q(k/2, x/2), by series below a + 1 and continued fraction above."""
    a, z = k / 2.0, x / 2.0
    if z <= 0:
        return 1.0
    log_front = a * math.log(z) - z - math.lgamma(a)
    if z < a + 1:
        term = total = 1.0 / a
        n = a
        while abs(term) > 1e-17 * abs(total):
            n += 1
            term *= z / n
            total += term
        return 1.0 - total * math.exp(log_front)
    b, c, d = z + 1 - a, 1e300, 1.0 / (z + 1 - a)
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = 1e-300 if abs(d) < 1e-300 else d
        c = b + an / c
        c = 1e-300 if abs(c) < 1e-300 else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-16:
            break
    return math.exp(log_front) * h


def test_chi2_survival_known_values():
    assert chi2_survival(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert chi2_survival(2.0, 2) == pytest.approx(math.exp(-1.0), abs=1e-12)
    assert chi2_survival(16.918977604620448, 9) == pytest.approx(0.05, abs=1e-9)
