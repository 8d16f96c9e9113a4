"""Edge cases on small rows built here (all made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from motorledger.functions.columns import age_in_years
from motorledger.operators import integrity as I
from motorledger.operators import line_feed as LF
from motorledger.schema import SALE_TOTAL, TABLES


def _table(spark, name, rows):
    return spark.createDataFrame(rows, TABLES[name].struct)


def test_ages_and_leap_day_birthdays(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2000, 6, 15)), (2, dt.date(2000, 6, 16)), (3, dt.date(2026, 1, 1)), (4, None), (5, dt.date(2000, 2, 29))],
        "id int, b date")
    on = {r.id: r.e for r in df.select("id", age_in_years("b", dt.date(2025, 6, 15)).alias("e")).collect()}
    assert on == {1: 25, 2: 24, 3: -1, 4: None, 5: 25}
    feb28 = df.where("id = 5").select(age_in_years("b", dt.date(2025, 2, 28))).first()[0]
    mar1 = df.where("id = 5").select(age_in_years("b", dt.date(2025, 3, 1))).first()[0]
    assert (feb28, mar1) == (24, 25)


def _violations(spark, name, rows, rules):
    t = {name: _table(spark, name, rows)}
    return {(r.columna, r.id_fila) for r in I.rule_report(t, rules, names=[name]).collect()}


def test_dni_formats(spark):
    dnis = ["1234567", "123456789", "123456", "1234567890", "12.345.678", "12345678 ", "12345678\n", ""]
    rows = [(i, d, "Ana", "Prueba", None, None, None) for i, d in enumerate(dnis, 1)]
    bad = {i for _, i in _violations(spark, "cliente", rows, [I.DNI])}
    assert bad == {3, 4, 5, 6, 7, 8}


def test_plates_vins_years_and_statuses(spark):
    plates = ["ABC123", "AB123CD", "AB1234", "ABC-123", "abc123", " ABC123", "ABC123 ", None]
    vins = ["V" * 17, "V" * 16, "V" * 18, "V" * 16 + " ", "V" * 17, "V" * 17, "V" * 17, "V" * 17]
    years = [1899, 1900, 2026, 2027, 2028, 2020, 2020, 2020]
    states = ["disponible", "VENDIDO ", "cancelado", "baja", "reservado", "Disponible", "vendido", "x"]
    rows = [(i, 1, "M", years[i - 1], vins[i - 1], plates[i - 1], Decimal("1.00"), states[i - 1], 0) for i in range(1, 9)]
    got = _violations(spark, "vehiculo", rows, [I.PLATE, I.VIN, I.YEAR, I.STATUS])
    assert {i for c, i in got if c == "patente"} == {3, 4, 6}
    assert {i for c, i in got if c == "vin"} == {2, 3, 4}
    assert {i for c, i in got if c == "anio"} == {1, 5}
    assert {i for c, i in got if c == "estado"} == {3, 8}


def test_each_table_has_its_own_cancelled_spelling(spark):
    turnos = [(1, 1, 1, dt.datetime(2025, 1, 1), "cancelada", None), (2, 1, 1, dt.datetime(2025, 1, 1), "cancelado", None)]
    reps = [(1, 1, 1, 1, dt.date(2025, 1, 1), None, "cancelado", Decimal("0")), (2, 1, 1, 1, dt.date(2025, 1, 1), None, "cancelada", Decimal("0"))]
    assert _violations(spark, "turno", turnos, [I.STATUS]) == {("estado", 1)}
    assert _violations(spark, "reparacion", reps, [I.STATUS]) == {("estado", 1)}


def _sale_world(spark):
    vehicles = _table(spark, "vehiculo", [
        (1, 1, "M", 2020, "V" * 17, None, Decimal("10.00"), "disponible", 0),
        (2, 1, "M", 2020, "W" * 17, None, Decimal("10.00"), "reservado", 0),
        (3, 1, "M", 2020, "X" * 17, None, Decimal("10.00"), "baja", 0),
        (4, 1, "M", 2020, "Y" * 17, None, Decimal("10.00"), "vendido", 0),
    ])
    sales = _table(spark, "venta", [
        (1, 1, 1, dt.datetime(2025, 1, 1), 1, Decimal("7.00")),
        (2, 1, 1, dt.datetime(2025, 1, 2), 1, Decimal("7.00")),
    ])
    lines = spark.createDataFrame(
        [(10, 2, 4, 1, Decimal("5.00"))], "id_detalle long, id_venta long, id_vehiculo long, cantidad int, precio_unit decimal(12,2)")
    return vehicles, sales, lines


def _change(cid, lote, op, line=None, sale=None, vehicle=None, qty=None, price=None):
    return (cid, lote, dt.datetime(2025, 1, 1) + dt.timedelta(minutes=cid), "venta", op, line, sale, vehicle,
            None, None, None, qty, None if price is None else Decimal(price))


def test_sale_guard_statement_is_all_or_nothing(spark):
    from motorledger.schema import FEEDS

    vehicles, sales, lines = _sale_world(spark)
    changes = spark.createDataFrame([
        _change(1, 1, "alta", sale=1, vehicle=1, qty=1, price="3.00"),   # refused with the next: vehicle 3 is retired
        _change(2, 1, "alta", sale=1, vehicle=3, qty=1, price="3.00"),
        _change(3, 2, "alta", sale=1, vehicle=2, qty=1, price="4.00"),   # a reserved vehicle can be sold
        _change(4, 3, "alta", sale=2, vehicle=1, qty=1, price="6.00"),   # the same vehicle twice in one statement
        _change(5, 3, "alta", sale=2, vehicle=1, qty=1, price="6.00"),
        _change(6, 4, "baja", line=10),                                  # releases sold vehicle 4
    ], FEEDS["cambio_linea"])
    res = LF.apply_line_feed(LF.SALES, changes, lines, sales, vehicles, SALE_TOTAL, vehicles)
    totals = {r.id_venta: r.total for r in res.totals.collect()}
    assert totals == {1: Decimal("4.00"), 2: Decimal("12.00")}
    states = {r.id_vehiculo: r.estado for r in res.vehicles.collect()}
    assert states == {1: "vendido", 2: "vendido", 3: "baja", 4: "disponible"}
    accepted = {(r.lote, r.operacion): r.aceptada for r in res.statements.collect()}
    assert accepted == {(1, "alta"): False, (2, "alta"): True, (3, "alta"): True, (4, "baja"): True}
    assert sorted(r.id_detalle for r in res.lines.collect()) == [11, 12, 13]


def test_emptied_sale_totals_zero_and_retired_vehicle_stays(spark):
    from motorledger.schema import FEEDS

    vehicles, sales, _ = _sale_world(spark)
    lines = spark.createDataFrame(
        [(10, 1, 3, 1, Decimal("5.00"))], "id_detalle long, id_venta long, id_vehiculo long, cantidad int, precio_unit decimal(12,2)")
    changes = spark.createDataFrame([_change(1, 1, "baja", line=10), _change(2, 2, "baja", line=99)], FEEDS["cambio_linea"])
    res = LF.apply_line_feed(LF.SALES, changes, lines, sales, vehicles, SALE_TOTAL, vehicles)
    assert {r.id_venta: r.total for r in res.totals.collect()} == {1: Decimal("0.00"), 2: Decimal("7.00")}
    assert res.vehicles.where(F.col("id_vehiculo") == 3).first().estado == "baja"
