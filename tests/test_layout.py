"""Stored layouts, the stored client view, cascades and stock jobs."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest

from motorledger.plans import layout as L
from motorledger.plans import stock_jobs as S
from motorledger.schema import STORED_TABLES
from motorledger.sources.tables import read_table
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duckdb_rows
from tests.sequential import replay_clients, rows

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("job,sql", [
    (S.delete_sales_cascade, S.DELETE_SALES_CASCADE_SQL),
    (S.delete_repairs_cascade, S.DELETE_REPAIRS_CASCADE_SQL),
    (L.materialize_client_view, L.MATERIALIZE_CLIENT_VIEW_SQL),
    (L.store_tables_by_access_path, L.STORE_TABLES_BY_ACCESS_PATH_SQL),
], ids=["delete_sales_cascade", "delete_repairs_cascade", "materialize_client_view", "store_tables_by_access_path"])
def test_job_matches_sql(spark, job, sql, dataset):
    d = os.path.join(data_root(), dataset)
    assert_same_rows(job(spark, d).collect(), duckdb_rows(d, sql), job.__name__)


@pytest.mark.parametrize("dataset", DATASETS)
def test_stored_tables_read_back_unchanged(spark, dataset):
    d = os.path.join(data_root(), dataset)
    out = tempfile.mkdtemp(prefix="layout-")
    for name in STORED_TABLES:
        src = read_table(spark, d, name)
        path = os.path.join(out, name)
        L.write_table(src, name, path)
        back = L.read_stored(spark, name, path)
        assert back.schema == src.schema
        assert src.exceptAll(back).count() == 0 and back.exceptAll(src).count() == 0, name


def test_vehicle_layout_splits_by_status_and_prunes(spark, sf001):
    out = tempfile.mkdtemp(prefix="layout-")
    path = os.path.join(out, "vehiculo")
    L.write_table(read_table(spark, sf001, "vehiculo"), "vehiculo", path)
    dirs = {p for p in os.listdir(path) if p.startswith(L.VEHICLE_SPLIT + "=")}
    assert f"{L.VEHICLE_SPLIT}=vendido" in dirs
    plan = spark.read.parquet(path).where("estado_norm = 'vendido'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "vendido" in plan


def test_view_lookups_push_filters(spark, sf001):
    out = tempfile.mkdtemp(prefix="view-")
    L.materialize_client_view(spark, sf001, out_dir=out)
    q = L.lookup_by_dni(spark, out, "20000123")
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(_dni" in plan
    q2 = L.lookup_by_surname(spark, out, "Alando ")
    assert "EqualTo(_ap" in q2._jdf.queryExecution().executedPlan().toString()
    want = duckdb_rows(sf001, "SELECT id_cliente, dni, nombre, apellido FROM cliente WHERE lower(rtrim(apellido, ' ')) = 'alando' "
                              "AND dni NOT IN (SELECT dni FROM cliente GROUP BY dni HAVING count(*) > 1)")
    assert_same_rows(q2.collect(), want, "lookup_by_surname")


@pytest.mark.parametrize("dataset", DATASETS)
def test_refresh_client_view(spark, dataset):
    d = os.path.join(data_root(), dataset)
    clients = rows(os.path.join(d, "cliente.parquet"))
    reqs = rows(os.path.join(d, "solicitud_cliente.parquet"))
    refs = {r[0] for r in duckdb_rows(d, "SELECT id_cliente FROM venta UNION SELECT id_cliente FROM turno UNION SELECT id_cliente FROM reparacion")}
    state, _, _, _ = replay_clients(clients, reqs, refs)
    counts = Counter(c["dni"] for c in state.values())
    want = [(c["id_cliente"], c["dni"], c["nombre"], c["apellido"], c["email"]) for c in state.values()
            if c["dni"] is None or counts[c["dni"]] == 1]
    assert_same_rows(L.refresh_client_view(spark, d).collect(), want, "refresh_client_view")


@pytest.mark.parametrize("dataset", DATASETS)
def test_stock_jobs_write_and_match(spark, dataset):
    d = os.path.join(data_root(), dataset)
    assert_same_rows(S.mark_vehicles_sold(spark, d).collect(), duckdb_rows(d, S.MARK_VEHICLES_SOLD_SQL), "mark")
    assert_same_rows(S.release_vehicles(spark, d).collect(), duckdb_rows(d, S.RELEASE_VEHICLES_SQL), "release")


@pytest.mark.parametrize("dni", ["20000123", "20000123  "])
def test_client_lookup_paths_agree(spark, sf001, dni):
    rows_ = L.client_lookup_paths(spark, sf001, dni=dni).collect()
    view, table = (sorted(tuple(r)[1:] for r in rows_ if r.camino == path) for path in ("vista", "tabla"))
    assert view == table and len(view) == 1


@pytest.mark.parametrize("dataset", DATASETS)
def test_available_vehicles(spark, tmp_path, dataset):
    d, stored = os.path.join(data_root(), dataset), str(tmp_path / "vehiculo")
    L.write_table(read_table(spark, d, "vehiculo"), "vehiculo", stored)
    want = duckdb_rows(d, L.AVAILABLE_VEHICLES_SQL)
    assert_same_rows(L.available_vehicles(spark, d).collect(), want, "tables")
    found = L.available_vehicles(spark, d, stored_dir=stored)
    assert_same_rows(found.collect(), want, "stored copy")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "(estado_norm#" in plan.split("PartitionFilters")[1] and "id_marca" in plan.split("PushedFilters")[1]
    model = want[0][2]
    assert_same_rows(L.available_vehicles(spark, d, modelo=model.upper() + " ").collect(), [w for w in want if w[2].strip().lower() == model.strip().lower()], "model")
