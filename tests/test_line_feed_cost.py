"""The line feed reads its tables once and settles dependent statements before it judges all of them."""

from __future__ import annotations

import pytest

from motorledger.operators import line_feed as LF
from motorledger.schema import FEEDS, MONEY, SALE_TOTAL

CHANGE = [f.name for f in FEEDS["cambio_linea"].fields]


def feed(spark, rows: list[dict]):
    """Made-up changes, one statement each."""
    rows = [dict.fromkeys(CHANGE) | {"id_cambio": i, "lote": i} | row for i, row in enumerate(rows, 1)]
    return spark.createDataFrame([tuple(r[c] for c in CHANGE) for r in rows], ", ".join(f"{f.name} {'int' if f.name == 'precio_unit' else f.dataType.simpleString()}" for f in FEEDS["cambio_linea"].fields))


@pytest.fixture
def foreseen(monkeypatch):
    """Keeps what the first guess refused, by lote."""
    kept, real = [], LF.foreseen_refusals

    def spy(*args):
        out = real(*args)
        kept.extend(r.so.lote for r in out.collect())
        return out

    monkeypatch.setattr(LF, "foreseen_refusals", spy)
    return kept


def test_sales_that_hang_on_each_other_are_foreseen(spark, foreseen):
    sale = {"destino": "venta", "operacion": "alta", "id_venta": 1, "id_vehiculo": 1, "cantidad": 1, "precio_unit": 5}
    move = {"destino": "venta", "operacion": "modificacion", "id_detalle_venta": 1, "id_vehiculo": 2}
    drop = {"destino": "venta", "operacion": "baja", "id_detalle_venta": 1}
    changes = feed(spark, [sale, sale, sale | {"id_vehiculo": 2}, move, drop, sale | {"id_vehiculo": 2}, sale | {"id_vehiculo": 2}, sale])
    lines = spark.createDataFrame([(1, 1, 3, 1, 5)], "id_detalle bigint, id_venta bigint, id_vehiculo bigint, cantidad int, precio_unit int")
    vehicles = spark.createDataFrame([(1, "disponible"), (2, "vendido"), (3, "vendido")], "id_vehiculo bigint, estado string")
    sales = spark.createDataFrame([(1, 5)], "id_venta bigint, total int")
    res = LF.apply_line_feed(LF.SALES, changes, lines, sales, vehicles, SALE_TOTAL, vehicles)
    assert sorted(r.lote for r in res.statements.where("NOT aceptada").collect()) == sorted(foreseen) == [2, 3, 7, 8]
    res.release()


def test_changes_that_mend_a_stored_line_are_foreseen(spark, foreseen):
    change = {"destino": "reparacion", "operacion": "modificacion", "id_detalle_reparacion": 1}
    changes = feed(spark, [change | {"precio_unit": 7}, change | {"cantidad": 2}, change | {"precio_unit": 8}])
    line = (1, 1, 1, 0, 5)  # a quantity of 0 is not allowed
    lines = spark.createDataFrame([line, line, (2, 1, 1, 1, 4)], "id_detalle bigint, id_reparacion bigint, id_repuesto bigint, cantidad int, precio_unit int")
    repairs = spark.createDataFrame([(1, 0)], "id_reparacion bigint, total int")
    res = LF.apply_line_feed(LF.REPAIRS, changes, lines, repairs, spark.createDataFrame([(1,)], "id_repuesto bigint"), MONEY, repeated_lines=True)
    assert [r.lote for r in res.statements.where("NOT aceptada").collect()] == foreseen == [1]
    assert sorted((r.id_detalle, r.cantidad, r.precio_unit) for r in res.lines.collect()) == [(1, 2, 8), (2, 1, 4)]
    assert [int(r.total) for r in res.totals_of(res.lines).collect()] == [20]
    res.release()


def test_copies_are_dropped_without_sorting(spark, monkeypatch):
    plans, real = [], LF.pin
    monkeypatch.setattr(LF, "pin", lambda df: plans.append(df._jdf.queryExecution().toString()) or real(df))
    change = {"id_cambio": 1, "lote": 1, "destino": "reparacion", "operacion": "alta", "id_reparacion": 1, "id_repuesto": 1, "cantidad": 1, "precio_unit": 5}
    lines = spark.createDataFrame([], "id_detalle bigint, id_reparacion bigint, id_repuesto bigint, cantidad int, precio_unit int")
    repairs = spark.createDataFrame([(1, 0)], "id_reparacion bigint, total int")
    res = LF.apply_line_feed(LF.REPAIRS, feed(spark, [change, change]), lines, repairs, spark.createDataFrame([(1,)], "id_repuesto bigint"), MONEY)
    assert "HashAggregate" in plans[0] and "SortAggregate" not in plans[0]
    assert [tuple(r) for r in res.statements.collect()] == [("reparacion", 1, "alta", True, None, 1)]
    res.release()
