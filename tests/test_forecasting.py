"""Forecast jobs against plain-Python versions computed from the same survey tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from jobsift.plans import forecasting
from tests.conftest import data_dir

ALPHA, BETA, PHI, HORIZON = 0.3, 0.1, 0.8, 12


def _points(folder):
    h = pd.read_parquet(f"{folder}/salary_history.parquet")
    fx = pd.read_parquet(f"{folder}/fx_rates.parquet")
    rate = dict(zip(fx.currency, fx.rate_to_usd))
    conv = h.salary * h.salary_currency.map(rate).fillna(1.0)
    sal = h.salary_in_usd.where(h.salary_in_usd.notna(), conv)
    df = pd.DataFrame({"country_code": h.employee_residence, "year": h.work_year, "salary": sal})
    return df[df.salary > 0]


def _month(i):
    return dt.date(i // 12, i % 12 + 1, 1)


def _monthly(folder):
    out = {}
    means = _points(folder).groupby(["country_code", "year"]).salary.mean()
    for cc, s in means.groupby(level=0):
        anchors = [(int(y) * 12 + 5, v) for (_, y), v in s.sort_index().items()]
        series = [(anchors[0][0], anchors[0][1], True)]
        for (m0, v0), (m1, v1) in zip(anchors, anchors[1:]):
            for m in range(m0 + 1, m1 + 1):
                series.append((m, v0 + (v1 - v0) * (m - m0) / (m1 - m0), m == m1))
        out[cc] = series
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_interpolate_monthly(spark, folder):
    want = sorted((cc, _month(m), obs, v) for cc, s in _monthly(folder).items() for m, v, obs in s)
    got = sorted((r.country_code, r.month, r.observed, r.salary)
                 for r in forecasting.interpolate_monthly(spark, folder).collect())
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert np.allclose([g[3] for g in got], [w[3] for w in want], rtol=1e-9)


def test_holt_forecast(spark, folder):
    want = []
    for cc, s in _monthly(folder).items():
        if len(s) < 2:
            continue
        y = [v for _, v, _ in s]
        level, trend = y[0], y[1] - y[0]
        for t in range(1, len(y)):
            prev = level
            level = ALPHA * y[t] + (1 - ALPHA) * (prev + PHI * trend)
            trend = BETA * (level - prev) + (1 - BETA) * PHI * trend
        for h in range(1, HORIZON + 1):
            f = level + sum(PHI ** i for i in range(1, h + 1)) * trend
            want.append((cc, h, _month(s[-1][0] + h), f))
    got = sorted((r.country_code, r.h, r.month, r.forecast)
                 for r in forecasting.holt_forecast(spark, folder).collect())
    want.sort()
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert np.allclose([g[3] for g in got], [w[3] for w in want], rtol=1e-9)


def test_trend_suitability(spark, folder):
    pts = _points(folder)
    want = {}
    for cc, g in pts.groupby("country_code"):
        yearly = g.groupby("year").salary.agg(["mean", "count"]).sort_index()
        x = np.arange(len(yearly), dtype=float)
        y = yearly["mean"].to_numpy()
        top = yearly["count"].max() / yearly["count"].sum()
        if len(y) >= 2:
            slope = float(np.polyfit(x, y, 1)[0])
            fitted = y.mean() + slope * (x - x.mean())
            rv = float(np.var(y - fitted))
            tnr = float(np.var(fitted)) / rv if rv > 1e-9 * max(1.0, float(np.var(y))) else None
        else:
            slope, tnr = None, None
        want[cc] = (len(y), slope, tnr, top)
    rows = forecasting.trend_suitability(spark, folder).collect()
    assert sorted(r.country_code for r in rows) == sorted(want)
    for r in rows:
        years, slope, tnr, top = want[r.country_code]
        assert r.years == years and r.top_share == pytest.approx(top)
        if slope is not None and r.slope is not None:
            assert r.slope == pytest.approx(slope, rel=1e-6, abs=1e-6)
        if tnr is not None and r.tnr is not None:
            assert r.tnr == pytest.approx(tnr, rel=1e-6)
        fail = years < 3 or top > 0.8 or (tnr is not None and tnr < 0.3)
        weak = top > 0.6 or (tnr is not None and tnr < 0.6)
        if r.tnr is not None or tnr is not None:
            assert r.status == ("FAIL" if fail else "WEAK" if weak else "PASS")
