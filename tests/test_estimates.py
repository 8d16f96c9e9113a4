"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import bisect
import os

import pytest

from motorledger.plans import estimates as E
from tests.conftest import data_root
from tests.oracle import duckdb_rows


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_distinct_buyers_within_five_percent(spark, dataset):
    d = os.path.join(data_root(), dataset)
    got = {r.mes: r.clientes for r in E.approx_distinct_buyers_per_month(spark, d).collect()}
    exact = dict(duckdb_rows(d, "SELECT CAST(date_trunc('month', fecha) AS DATE), count(DISTINCT id_cliente) FROM venta GROUP BY 1"))
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_quantile_ranks_within_one_percent(spark, dataset):
    d = os.path.join(data_root(), dataset)
    vals = sorted(float(v) for (v,) in duckdb_rows(
        d, "SELECT sum(cantidad * precio_unit) FROM (SELECT DISTINCT * FROM reparacion_repuesto) GROUP BY id_reparacion"))
    n = len(vals)
    got = {r.q: r.valor for r in E.approx_repair_total_quantiles(spark, d).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, v in got.items():
        lo, hi = bisect.bisect_left(vals, v), bisect.bisect_right(vals, v)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_top_parts(spark, dataset):
    d = os.path.join(data_root(), dataset)
    exact = dict(duckdb_rows(d, "SELECT id_repuesto, count(*) FROM (SELECT DISTINCT * FROM reparacion_repuesto) GROUP BY 1"))
    got = {r.id_repuesto: r.lineas for r in E.approx_top_parts(spark, d).collect()}
    assert len(got) == 10
    for p, c in got.items():
        assert abs(c - exact[p]) <= 0.01 * exact[p]
    eleventh = sorted(exact.values(), reverse=True)[10]
    for p, c in exact.items():
        if c > eleventh * 1.02:
            assert p in got
