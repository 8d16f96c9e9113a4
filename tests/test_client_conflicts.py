"""Small client feeds full of conflicts, built here, against a one-at-a-time replay."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from motorledger.operators.clients import apply_client_feed, versions
from motorledger.plans.layout import BY_DNI, BY_NAME, add_view_changes, client_view_rows, lookup_by_dni, read_view_copy, view_changes, write_view
from motorledger.schema import FEEDS, TABLES
from tests.sequential import replay_clients

START = dt.datetime(2025, 1, 1)
COLUMNS = ("dni", "nombre", "apellido", "telefono", "email", "direccion")


def client(i, dni):
    return {"id_cliente": i, "dni": dni, "nombre": "N", "apellido": "A", "telefono": None, "email": None, "direccion": None}


def request(i, via, op, cid=None, dni=None):
    given = {"dni": dni, "nombre": f"n{i}", "apellido": "a", "telefono": None, "email": f"e{i}", "direccion": None}
    at = START + dt.timedelta(minutes=i)
    return {"id_solicitud": i, "solicitado_en": at, "recibido_en": at, "via": via, "operacion": op, "id_cliente": cid, **given,
            "campos": [c for c in COLUMNS if given[c] is not None]}


def frame(spark, rows, schema):
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)


def applied(spark, clients, requests, referenced=()):
    empty = {n: spark.createDataFrame([], TABLES[n].struct) for n in ("venta", "turno", "reparacion")}
    sales = spark.createDataFrame([(i, c, 1, START, 1, None) for i, c in enumerate(referenced)], TABLES["venta"].struct)
    return apply_client_feed(frame(spark, clients, TABLES["cliente"].struct), frame(spark, requests, FEEDS["solicitud_cliente"]),
                             sales, empty["turno"], empty["reparacion"])


def test_a_client_deleted_by_id_and_by_dni_dies_once(spark):
    clients = [client(5, "20000005")]
    requests = [request(1, "procedimiento", "eliminar", cid=5), request(2, "procedimiento", "insertar", dni="20000005"),
                request(3, "vista", "eliminar", dni="20000005"), request(4, "procedimiento", "insertar", dni="20000005")]
    result = applied(spark, clients, requests)
    assert [r.id_cliente for r in result.clients.collect()] == [7]
    assert {r.id_solicitud: r.filas for r in result.log.collect()} == {1: 1, 2: 1, 3: 1, 4: 1}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_conflicts(spark, seed):
    draw = random.Random(seed)
    dnis = [f"2000000{k}" for k in range(5)]
    clients = [client(i, draw.choice([*dnis, dnis[0] + " "])) for i in range(1, 7)]
    kinds = [("procedimiento", "insertar"), ("procedimiento", "eliminar"), ("vista", "eliminar"), ("vista", "modificar"), ("procedimiento", "modificar")]
    requests = [request(i, *draw.choice(kinds), cid=draw.randint(1, 9), dni=draw.choice([*dnis, dnis[1] + "  "])) for i in range(1, 61)]
    for r in requests:  # made-up faults: names taken away, over-long and repeated values
        fault = draw.randint(1, 8)
        r["nombre"] = {1: None, 2: "n" * 51}.get(fault, r["nombre"])
        r["email"] = "same" if fault > 5 else r["email"]
    state, log, _, history = replay_clients(clients, requests, {2})
    result = applied(spark, clients, requests, referenced=[2])
    want = sorted(tuple(str(c[k]) for k in ("id_cliente", *COLUMNS)) for c in state.values())
    assert sorted(tuple(str(r[k]) for k in ("id_cliente", *COLUMNS)) for r in result.clients.collect()) == want
    assert {r.id_solicitud: (r.filas, r.motivo) for r in result.log.collect()} == {i: (r["filas"], r["motivo"]) for i, r in log.items()}
    stored = frame(spark, clients, TABLES["cliente"].struct)
    want = sorted(str((i, n, a, b, *(c[k] for k in COLUMNS))) for i, all_ in history.items() for n, (a, b, c) in enumerate(all_, 1))
    assert sorted(str(tuple(r)) for r in versions(stored, result).collect()) == want


def test_every_reason(spark):
    clients = [client(1, "20000001 "), client(2, "20000002")]
    requests = [
        request(1, "vista", "modificar", dni="2999999"), request(2, "vista", "modificar", dni="20000001") | {"nombre": None},
        request(3, "procedimiento", "insertar", dni="20.000.003"), request(4, "procedimiento", "modificar", cid=1) | {"email": "e" * 101},
        request(5, "vista", "insertar", dni="20000001"), request(6, "vista", "eliminar", dni="20000002"), request(7, "vista", "modificar", dni="20000001"),
    ]
    requests[1]["campos"] = ["nombre"]
    log = {r.id_solicitud: r.motivo for r in applied(spark, clients, requests, referenced=[2]).log.collect()}
    assert log == {1: "inexistente", 2: "nulo", 3: "dni", 4: "largo", 5: "duplicado", 6: "referenciado", 7: None}


def test_view_refresh_writes_only_changed_rows(spark, tmp_path):
    old = frame(spark, [client(1, "20000001"), client(2, "20000001"), client(3, "20000003"), client(4, "20000004"), client(5, "20000005 ")], TABLES["cliente"].struct)
    out = str(tmp_path / "view")
    view, left_out = client_view_rows(old)
    assert left_out.count() == 2
    write_view(view, out)

    def refresh(before, after, touched, number):
        ids = spark.createDataFrame([(i,) for i in touched], "id_cliente bigint")
        add_view_changes(view_changes(read_view_copy(spark, out, BY_DNI), before, after, ids), out, number)

    # Client 1 goes, so 2 comes back; 3 changes its name; 4 only its phone, which the view does not show.
    new = old.where("id_cliente <> 1").withColumns({
        "nombre": F.when(F.col("id_cliente") == 3, "M").otherwise(F.col("nombre")), "telefono": F.when(F.col("id_cliente") == 4, "1")})
    refresh(old, new, [1, 3, 4], 1)
    for copy in (BY_DNI, BY_NAME):
        assert sorted(r.id_cliente for r in spark.read.parquet(f"{out}/{copy}/cambios").collect()) == [2, 3]
        assert spark.read.parquet(f"{out}/{copy}/base").count() == 3
        assert sorted((r.id_cliente, r.nombre) for r in read_view_copy(spark, out, copy).collect()) == [(2, "N"), (3, "M"), (4, "N"), (5, "N")]
    # A second refresh replaces the first one's rows; client 3 goes and 5 is found without its space.
    refresh(new, new.where("id_cliente <> 3"), [3], 2)
    assert sorted(r.id_cliente for r in read_view_copy(spark, out, BY_NAME).collect()) == [2, 4, 5]
    assert [lookup_by_dni(spark, out, d).count() for d in ("20000003", "20000001", "20000005")] == [0, 1, 1]
