"""Line change jobs against a sequential replay of the same statements: totals, lines, vehicle
states and the outcome of every statement."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from motorledger.operators import line_feed as LF
from motorledger.plans import line_changes as P
from motorledger.schema import FEEDS, MONEY, SALE_TOTAL
from tests.conftest import data_root
from tests.oracle import assert_same_rows
from tests.sequential import replay_lines, rows

DATASETS = ["sf0.01", "odd"]


def _p(d, name):
    return os.path.join(d, f"{name}.parquet")


def _lines(found, parent, item):
    return {r["id_detalle"]: {"parent": r[parent], "item": r[item], "qty": r["cantidad"], "price": r["precio_unit"]} for r in found}


def replay_sales(d):
    vehicles = {r["id_vehiculo"]: r["estado"] for r in rows(_p(d, "vehiculo"))}
    parents = {r["id_venta"]: r["total"] for r in rows(_p(d, "venta"))}
    return replay_lines("venta", _lines(rows(_p(d, "detalle_venta")), "id_venta", "id_vehiculo"), parents, set(vehicles), rows(_p(d, "cambio_linea")), vehicles)


def replay_repairs(d):
    lines = _lines(rows(_p(d, "reparacion_repuesto"), "SELECT DISTINCT * FROM t"), "id_reparacion", "id_repuesto")
    parents = {r["id_reparacion"]: r["total"] for r in rows(_p(d, "reparacion"))}
    return replay_lines("reparacion", lines, parents, {r["id_repuesto"] for r in rows(_p(d, "repuesto"))}, rows(_p(d, "cambio_linea")))


def plain(lines):
    return [(i, v["parent"], v["item"], v["qty"], v["price"]) for i, v in lines.items()]


def plain_log(log):
    return [(*key, *outcome) for key, outcome in log.items()]


@pytest.mark.parametrize("dataset", DATASETS)
def test_apply_sale_line_changes(spark, tmp_path, dataset):
    d, out = os.path.join(data_root(), dataset), str(tmp_path / "out")
    totals, lines, vehicles, log = replay_sales(d)
    assert_same_rows(P.apply_sale_line_changes(spark, d, out_dir=out).collect(), list(totals.items()), "totals")
    assert_same_rows(spark.read.parquet(f"{out}/detalle_venta").collect(), plain(lines), "lines")
    assert_same_rows(spark.read.parquet(f"{out}/vehiculo").select("id_vehiculo", "estado").collect(), list(vehicles.items()), "vehicles")
    assert_same_rows(spark.read.parquet(f"{out}/sentencias").collect(), plain_log(log), "statements")


@pytest.mark.parametrize("dataset", DATASETS)
def test_apply_repair_line_changes(spark, tmp_path, dataset):
    d, out = os.path.join(data_root(), dataset), str(tmp_path / "out")
    totals, lines, _, log = replay_repairs(d)
    assert_same_rows(P.apply_repair_line_changes(spark, d, out_dir=out).collect(), list(totals.items()), "totals")
    assert_same_rows(spark.read.parquet(f"{out}/reparacion_repuesto").collect(), plain(lines), "lines")
    assert_same_rows(spark.read.parquet(f"{out}/sentencias").collect(), plain_log(log), "statements")


def test_line_statement_log(spark):
    d = os.path.join(data_root(), "odd")
    want = plain_log(replay_sales(d)[3]) + plain_log(replay_repairs(d)[3])
    assert_same_rows(P.line_statement_log(spark, d).collect(), want, "line_statement_log")


@pytest.mark.parametrize("spec", [LF.SALES, LF.REPAIRS], ids=["sales", "repairs"])
def test_random_statements(spark, spec):
    """Made-up statements over a handful of lines and vehicles, so that they keep meeting each other."""
    draw, sale = random.Random(7), spec is LF.SALES
    price = [r[1] for r in ((0, None), (1, 10), (2, 20), (3, 30))]
    at = dt.datetime(2025, 1, 1)
    changes = []
    for i in range(1, 90):
        op = draw.choice(["alta", "modificacion", "modificacion", "baja"])
        values = {"parent": draw.choice([1, 2, 3, 9]), "item": draw.choice([1, 2, 3, 4, 5, 9]), "cantidad": draw.choice([1, 1, 1, 1, 2, 0]), "precio_unit": draw.choice(price[1:])}
        if op != "alta":
            values = {k: v if op == "modificacion" and draw.random() < 0.4 else None for k, v in values.items()}
        change = {f.name: None for f in FEEDS["cambio_linea"].fields} | {
            "id_cambio": i, "lote": i // 2, "recibido_en": at, "destino": spec.destino, "operacion": op, spec.parent_col: values["parent"],
            spec.item_col: values["item"], "cantidad": values["cantidad"], "precio_unit": values["precio_unit"]}
        change[spec.line_change_col] = None if op == "alta" else draw.randint(1, 9)
        changes.append(change)
    lines = {i: {"parent": i % 3 + 1, "item": i, "qty": 1, "price": 5} for i in (1, 2, 3)}
    vehicles = {1: "vendido", 2: "Vendido ", 3: "reservado", 4: "disponible", 5: "baja"}
    totals, end, states, log = replay_lines(spec.destino, lines, {1: 0, 2: 0, 3: 0}, set(vehicles), changes, dict(vehicles) if sale else None)

    feed = spark.createDataFrame([tuple(c.values()) for c in changes], ", ".join(f"{f.name} {'int' if f.name == 'precio_unit' else f.dataType.simpleString()}" for f in FEEDS["cambio_linea"].fields))
    stored = spark.createDataFrame([(i, v["parent"], v["item"], 1, 5) for i, v in lines.items()], f"id_detalle bigint, {spec.parent_col} bigint, {spec.item_col} bigint, cantidad int, precio_unit int")
    parents = spark.createDataFrame([(1, 0), (2, 0), (3, 0)], f"{spec.parent_col} bigint, total int")
    items = spark.createDataFrame(list(vehicles.items()), f"{spec.item_col} bigint, estado string")
    res = LF.apply_line_feed(spec, feed, stored, parents, items, SALE_TOTAL if sale else MONEY, items if sale else None)
    assert_same_rows(res.statements.collect(), plain_log(log), "statements")
    assert_same_rows(res.lines.collect(), plain(end), "lines")
    assert_same_rows([(k, int(v)) for k, v in res.totals.collect()], [(k, int(v)) for k, v in totals.items()], "totals")
    if sale:
        assert_same_rows(res.vehicles.collect(), list(states.items()), "vehicles")
    res.release()
