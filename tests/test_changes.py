"""Appending batches: defaults, ids in a stated order, and refusal of a whole batch."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from motorledger.operators.changes import BatchRejected, append_rows
from motorledger.schema import STORED_TABLES
from motorledger.sources.tables import Tables

AS_OF = dt.datetime(2025, 6, 15, 12)


@pytest.fixture(scope="module")
def tables(spark, sf001):
    t = Tables(spark, sf001)
    return {n: t[n] for n in STORED_TABLES}


def test_defaults_and_ids(spark, tables):
    base = tables["vehiculo"].agg({"id_vehiculo": "max"}).first()[0]
    # Made-up vehicles for the test; both omit their mileage.
    rows = spark.createDataFrame(
        [(1, "Modelo Prueba A", 2020, "ZZZZZZZZZZZZZ0001", "QQQ001", Decimal("1000.00"), "disponible"),
         (2, "Modelo Prueba B", 2021, "ZZZZZZZZZZZZZ0002", "QQ002QQ", Decimal("2000.00"), "disponible")],
        "id_marca long, modelo string, anio int, vin string, patente string, precio decimal(12,2), estado string")
    new, inserted = append_rows(tables, "vehiculo", rows, AS_OF, order_by=["vin"])
    got = sorted((r.id_vehiculo, r.vin, r.kilometraje) for r in inserted.collect())
    assert got == [(base + 1, "ZZZZZZZZZZZZZ0001", 0), (base + 2, "ZZZZZZZZZZZZZ0002", 0)]
    assert new.count() == tables["vehiculo"].count() + 2


def test_one_bad_row_refuses_the_batch(spark, tables):
    # Made-up parts for the test; the second repeats the first name up to case.
    rows = spark.createDataFrame(
        [("Pieza de prueba", Decimal("10.00"), 1), ("PIEZA DE PRUEBA ", Decimal("11.00"), 1)],
        "nombre string, precio decimal(12,2), id_proveedor long")
    with pytest.raises(BatchRejected) as err:
        append_rows(tables, "repuesto", rows, AS_OF, order_by=["nombre"])
    rules = {(r.regla, r.columna) for r in err.value.violations.collect()}
    assert rules == {("unique", "nombre")}


def test_explicit_null_is_not_defaulted(spark, tables):
    rows = spark.createDataFrame(
        [(999999, 1, 1, AS_OF, 1, None)],
        "id_venta long, id_cliente long, id_usuario long, fecha timestamp_ntz, id_medio_pago long, total decimal(14,2)")
    with pytest.raises(BatchRejected) as err:
        append_rows(tables, "venta", rows, AS_OF)
    assert ("not_null", "total") in {(r.regla, r.columna) for r in err.value.violations.collect()}
