"""Client maintenance jobs against a sequential replay of the same requests."""

from __future__ import annotations

import os

import pytest

from motorledger.plans import clients as P
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duckdb_rows
from tests.sequential import replay_clients, rows

DATASETS = ["sf0.01", "odd"]
COLUMNS = ("dni", "nombre", "apellido", "telefono", "email", "direccion")


def _inputs(d, via=None, op=None):
    clients = rows(os.path.join(d, "cliente.parquet"))
    sql = "SELECT * FROM t WHERE true"
    if via:
        sql += f" AND via = '{via}'"
    if op:
        sql += f" AND operacion = '{op}'"
    reqs = rows(os.path.join(d, "solicitud_cliente.parquet"), sql)
    refs = {r[0] for r in duckdb_rows(d, "SELECT id_cliente FROM venta UNION SELECT id_cliente FROM turno UNION SELECT id_cliente FROM reparacion")}
    return clients, reqs, refs


@pytest.mark.parametrize("dataset", DATASETS)
def test_apply_client_requests(spark, dataset):
    d = os.path.join(data_root(), dataset)
    state, _, _, _ = replay_clients(*_inputs(d))
    want = [tuple(c[k] for k in ("id_cliente", "dni", "nombre", "apellido", "telefono", "email", "direccion")) for c in state.values()]
    assert_same_rows(P.apply_client_requests(spark, d).collect(), want, "apply_client_requests")


@pytest.mark.parametrize("dataset", DATASETS)
def test_client_request_log(spark, dataset):
    d = os.path.join(data_root(), dataset)
    _, log, _, _ = replay_clients(*_inputs(d))
    want = [(k, v["motivo"] is None, v["motivo"], v["id_insertado"], v["filas"]) for k, v in log.items()]
    assert_same_rows(P.client_request_log(spark, d).collect(), want, "client_request_log")


@pytest.mark.parametrize("dataset", DATASETS)
def test_client_versions(spark, dataset):
    d = os.path.join(data_root(), dataset)
    state, _, _, versions = replay_clients(*_inputs(d))
    found = P.client_versions(spark, d)
    want = [(i, n, since, until, *(c[k] for k in COLUMNS)) for i, all_ in versions.items() for n, (since, until, c) in enumerate(all_, 1)]
    assert_same_rows(found.collect(), want, "client_versions")
    assert {r.id_cliente for r in found.where("hasta IS NULL").collect()} == set(state)


@pytest.mark.parametrize("dataset", DATASETS)
def test_insert_clients(spark, dataset):
    d = os.path.join(data_root(), dataset)
    _, log, _, _ = replay_clients(*_inputs(d, "procedimiento", "insertar"))
    want = [(k, v["id_insertado"]) for k, v in log.items()]
    assert_same_rows(P.insert_clients(spark, d).collect(), want, "insert_clients")


@pytest.mark.parametrize("dataset", DATASETS)
def test_insert_clients_via_view(spark, dataset):
    d = os.path.join(data_root(), dataset)
    _, log, _, _ = replay_clients(*_inputs(d, "vista", "insertar"))
    want = [(k, v["id_insertado"]) for k, v in log.items()]
    assert_same_rows(P.insert_clients_via_view(spark, d).collect(), want, "insert_clients_via_view")


@pytest.mark.parametrize("dataset", DATASETS)
def test_update_client_contacts(spark, dataset):
    d = os.path.join(data_root(), dataset)
    state, _, touched, _ = replay_clients(*_inputs(d, "procedimiento", "modificar"))
    want = [(i, state[i]["telefono"], state[i]["email"], state[i]["direccion"]) for i in touched]
    assert_same_rows(P.update_client_contacts(spark, d).collect(), want, "update_client_contacts")


@pytest.mark.parametrize("dataset", DATASETS)
def test_update_clients_via_view(spark, dataset):
    d = os.path.join(data_root(), dataset)
    state, _, touched, _ = replay_clients(*_inputs(d, "vista", "modificar"))
    want = [(i, state[i]["nombre"], state[i]["apellido"], state[i]["email"]) for i in touched]
    assert_same_rows(P.update_clients_via_view(spark, d).collect(), want, "update_clients_via_view")


@pytest.mark.parametrize("dataset", DATASETS)
def test_delete_clients(spark, dataset):
    d = os.path.join(data_root(), dataset)
    _, log, _, _ = replay_clients(*_inputs(d, "procedimiento", "eliminar"))
    want = [(k, v["id_cliente"], v["filas"], v["bloqueada"]) for k, v in log.items()]
    assert_same_rows(P.delete_clients(spark, d).collect(), want, "delete_clients")


@pytest.mark.parametrize("dataset", DATASETS)
def test_delete_clients_via_view(spark, dataset):
    d = os.path.join(data_root(), dataset)
    _, log, _, _ = replay_clients(*_inputs(d, "vista", "eliminar"))
    want = [(k, v["filas"]) for k, v in log.items()]
    assert_same_rows(P.delete_clients_via_view(spark, d).collect(), want, "delete_clients_via_view")


@pytest.mark.parametrize("dataset", DATASETS)
def test_assign_surrogate_ids(spark, dataset):
    d = os.path.join(data_root(), dataset)
    want = duckdb_rows(d, P.ASSIGN_SURROGATE_IDS_SQL)
    assert_same_rows(P.assign_surrogate_ids(spark, d).collect(), want, "assign_surrogate_ids")


def test_ids_do_not_depend_on_input_split(spark, sf001):
    from pyspark.sql import functions as F

    from motorledger.operators.ids import consecutive_ids

    df = spark.read.parquet(os.path.join(sf001, "reparacion_repuesto.parquet")).select("id_detalle", "id_reparacion")
    a = consecutive_ids(df.repartition(3), ["id_reparacion", "id_detalle"], "n", start=10, num_partitions=5)
    b = consecutive_ids(df.repartition(11, "id_detalle"), ["id_reparacion", "id_detalle"], "n", start=10, num_partitions=2)
    assert a.select("id_detalle", "n").exceptAll(b.select("id_detalle", "n")).count() == 0
    total = df.count()
    stats = a.agg(F.min("n"), F.max("n"), F.countDistinct("n")).first()
    assert tuple(stats) == (11, 10 + total, total)


def test_insert_client_batch(spark, sf001):
    import datetime as dt

    clients, _, refs = _inputs(sf001)
    at = dt.datetime(2025, 6, 15, 12)
    reqs = [{
        "id_solicitud": i, "solicitado_en": at, "recibido_en": at, "via": "procedimiento", "operacion": "insertar",
        "id_cliente": None, "dni": str(30000000 + i), "nombre": f"Nombre{i}", "apellido": f"Apellido{i}",
        "telefono": "15" + str(i).zfill(8), "email": f"cliente{i}@mail.com", "direccion": f"Calle {i}",
        "campos": ["dni", "nombre", "apellido", "telefono", "email", "direccion"],
    } for i in range(1, 5001)]
    _, log, _, _ = replay_clients(clients, reqs, refs)
    want = [(k, v["id_insertado"]) for k, v in log.items()]
    assert_same_rows(P.insert_client_batch(spark, sf001).collect(), want, "insert_client_batch")
