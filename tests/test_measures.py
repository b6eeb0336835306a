"""Risk ratio, risk difference and the normal tail on count vectors."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cohortrisk.functions.measures import resolve_measure, with_measure
from cohortrisk.functions.normal import normal_two_sided_tail_sql

INF = float("inf")

# a, b, n1, n0, RR, RR p, RD, RD p.
COUNT_VECTORS = [
    (30, 10, 100, 100, 3.0, 0.000420798671, 0.2, 0.000260729633),
    (10, 30, 100, 100, 0.333333333, 0.000420798671, -0.2, 0.000260729633),
    (10, 20, 50, 100, 1.0, 1.0, 0.0, 1.0),
    (15, 9, 80, 90, 1.875, 0.10298413, 0.0875, 0.104454414),
    (5, 0, 50, 50, INF, 0.0224505375, 0.1, 0.0184221255),
    (0, 5, 50, 50, 0.0, 0.0224505375, -0.1, 0.0184221255),
    (20, 30, 20, 30, 1.0, None, 0.0, None),
    (10, 0, 10, 10, INF, 1.30718454e-05, 1.0, 0.0),
    (600, 200, 1000, 1000, 3.0, 1.96378053e-74, 0.4, 5.50724824e-89),
    (100500, 100000, 200000, 200000, 1.005, 0.11384562, 0.0025, 0.113844039),
]


def reference_values(a, b, n1, n0, ratio):
    """The same statistics in plain Python with math.erfc."""
    if ratio:
        m, t = a + b, n1 + n0
        num = a - m * n1 / t
        var = m * (t - m) * n1 * n0 / (t * t * (t - 1))
    else:
        num = a / n1 - b / n0
        var = a * (n1 - a) / n1**3 + b * (n0 - b) / n0**3
    if var == 0:
        return (None, None) if num == 0 else (0.0, INF)
    p = math.erfc(abs(num) / math.sqrt(var) / math.sqrt(2))
    return p, -math.log10(p)


@pytest.fixture(scope="module")
def measured(spark):
    df = spark.createDataFrame([v[:4] for v in COUNT_VECTORS], "a long, b long, n1 long, n0 long")
    out = {}
    for measure in ("RR", "RD"):
        rows = with_measure(df, measure, "a", "b", "n1", "n0").collect()
        out[measure] = {(r["a"], r["b"], r["n1"], r["n0"]): r for r in rows}
    return out


def approx(x, expected, rel):
    if expected is None:
        return x is None
    if math.isinf(expected):
        return x == expected
    return math.isclose(x, expected, rel_tol=rel, abs_tol=1e-300)


@pytest.mark.parametrize("vector", COUNT_VECTORS, ids=lambda v: "-".join(map(str, v[:4])))
def test_count_vector(measured, vector):
    a, b, n1, n0, rr, rr_p, rd, rd_p = vector
    for measure, est, p in (("RR", rr, rr_p), ("RD", rd, rd_p)):
        row = measured[measure][(a, b, n1, n0)]
        assert approx(row["estimate"], est, 1e-8)
        assert approx(row["pvalue"], p, 1e-7)
        exact_p, exact_logp = reference_values(a, b, n1, n0, measure == "RR")
        assert approx(row["pvalue"], exact_p, 1e-9)
        assert approx(row["logp"], exact_logp, 1e-9)
        if row["logp"] is not None:
            assert math.copysign(1.0, row["logp"]) == 1.0


def test_swapping_arms_inverts_ratio_and_negates_difference(measured):
    for a, b, n1, n0, *_ in COUNT_VECTORS:
        if (b, a, n0, n1) not in measured["RR"]:
            continue
        rr, rr_swapped = measured["RR"][(a, b, n1, n0)], measured["RR"][(b, a, n0, n1)]
        assert approx(rr["pvalue"], rr_swapped["pvalue"], 1e-12)
        assert approx(measured["RD"][(a, b, n1, n0)]["estimate"], -measured["RD"][(b, a, n0, n1)]["estimate"], 1e-12)


def test_measure_names():
    assert resolve_measure("RR") == resolve_measure("Risk Ratio") == "Risk Ratio"
    assert resolve_measure("RD") == resolve_measure("Risk Difference") == "Risk Difference"
    with pytest.raises(ValueError):
        resolve_measure("OR")


def test_normal_tail_matches_erfc(spark):
    zs = [i / 100 for i in range(0, 3701)]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    p, logp = map(F.expr, normal_two_sided_tail_sql("z"))
    rows = df.select("z", p.alias("p"), logp.alias("logp")).collect()
    worst = 0.0
    for r in rows:
        exact = math.erfc(r["z"] / math.sqrt(2))
        worst = max(worst, abs(r["p"] - exact) / exact, abs(r["logp"] + math.log10(exact)) / max(1e-300, -math.log10(exact) or 1.0))
    assert worst < 1e-10


def test_normal_tail_stays_finite_in_log_space(spark):
    zs = [38.0, 40.0, 60.0, 100.0, 1e4]
    df = spark.createDataFrame([(z,) for z in zs] + [(-40.0,), (None,)], "z double")
    p, logp = map(F.expr, normal_two_sided_tail_sql("z"))
    rows = {r["z"]: r for r in df.select("z", p.alias("p"), logp.alias("logp")).collect()}
    for z in zs:
        series = sum((-1) ** k * math.prod(range(1, 2 * k, 2)) / z ** (2 * k) for k in range(6))
        expected = -(math.log10(2 / math.sqrt(2 * math.pi) / z) - z * z / 2 / math.log(10) + math.log10(series))
        assert math.isfinite(rows[z]["logp"])
        assert math.isclose(rows[z]["logp"], expected, rel_tol=1e-12)
    assert rows[-40.0]["logp"] == rows[40.0]["logp"]
    assert rows[None]["p"] is None and rows[None]["logp"] is None


def test_score_keeps_its_digits_near_one(spark):
    zs = [k * 10.0**e for e in range(-9, -2) for k in (1, 2, 5)]
    _, logp = normal_two_sided_tail_sql("z")
    for z, found in spark.createDataFrame([(z,) for z in zs], "z double").select("z", F.expr(logp)).collect():
        assert math.isclose(found, -math.log1p(-math.erf(z / math.sqrt(2))) / math.log(10), rel_tol=1e-8)


def test_no_difference_between_very_large_arms_has_no_pvalue(spark):
    counts = [(509_314_931, 837_106_430, 509_314_931, 837_106_430)]
    df = spark.createDataFrame(counts, "eventN_comparison long, eventN_ref long, N_comparison long, N_ref long")
    row = with_measure(df, "RR").first()
    assert row.estimate == 1 and row.pvalue is None and row.logp is None
