"""Large tables are dealt out in parts whose size does not grow with the table."""

from __future__ import annotations

import pytest

from motorledger.operators import integrity as I
from motorledger.operators import reports as R
from motorledger.operators import stock
from motorledger.schema import FEEDS, TABLES
from motorledger.sources import tables as S

NUMBERED = "REPARTITION_BY_NUM"  # a number of parts that adaptive execution leaves alone


@pytest.fixture
def made_up(spark, monkeypatch):
    """A few invented rows, counted as a large table."""
    monkeypatch.setattr(S, "ROWS_PER_TASK", 1)
    lines = [(i, i % 7, i % 3, 1, None) for i in range(40)]
    rows = {"reparacion_repuesto": lines, "reparacion": [(i, *[None] * 7) for i in range(5)], "repuesto": [(i, None, None, 1) for i in range(3)]}
    return {name: spark.createDataFrame(r, TABLES[name].struct) for name, r in rows.items()}


def plan(df) -> str:
    return df._jdf.queryExecution().toString()


def test_references(made_up, monkeypatch):
    monkeypatch.setattr(I, "CATALOG_ROWS", 4)
    repairs, parts = I.foreign_key_violations_of(made_up, "reparacion_repuesto")
    assert NUMBERED in plan(repairs) and "BroadcastHashJoin" in plan(parts)
    assert sorted(r.id_fila for r in repairs.collect()) == [i for i in range(40) if i % 7 > 4]
    assert parts.count() == 0


def test_part_usage(made_up):
    assert NUMBERED in plan(R.part_usage(made_up["reparacion_repuesto"], made_up["repuesto"]))


def test_refresh_repair_totals(spark, made_up):
    changes = spark.createDataFrame([], FEEDS["cambio_linea"])
    assert NUMBERED in plan(stock.refresh_repair_totals(made_up["reparacion"], made_up["reparacion_repuesto"], changes))


def test_supplier_parts_by_month(made_up):
    assert NUMBERED in plan(R.supplier_parts_by_month(made_up["reparacion_repuesto"], made_up["reparacion"], made_up["repuesto"]))


def test_delete_repairs_cascade(made_up):
    removed = stock.delete_repairs_cascade(made_up["reparacion"], made_up["reparacion_repuesto"], made_up["reparacion"])[2]
    assert NUMBERED in plan(removed)
