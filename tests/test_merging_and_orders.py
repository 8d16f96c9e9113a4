"""Merged client records and repair orders opened from appointments."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from motorledger.operators.changes import append_batches
from motorledger.plans import appointments as A
from motorledger.plans import duplicates as D
from motorledger.schema import TABLES
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duckdb_rows

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_merge_duplicate_clients(spark, tmp_path, dataset):
    d, out = os.path.join(data_root(), dataset), str(tmp_path / "out")
    merged = D.merge_duplicate_clients(spark, d, out_dir=out).collect()
    assert_same_rows(merged, duckdb_rows(d, D.MERGE_DUPLICATE_CLIENTS_SQL), "merge_duplicate_clients")
    clients = spark.read.parquet(f"{out}/cliente")
    assert clients.where("rtrim(dni) <> ''").groupBy("dni").count().where("count > 1").isEmpty()
    gone = {r.id_cliente: r.id_conservado for r in merged}
    for name in D.REFERRING.values():
        old, new = (dict(spark.read.parquet(path).select(TABLES[name].key, "id_cliente").collect()) for path in (f"{d}/{name}.parquet", f"{out}/{name}"))
        assert new == {k: gone.get(c, c) for k, c in old.items()}, name


def test_kept_client_takes_missing_contacts(spark):
    rows = [(5, "1x", "a", "a", None, "e5", None), (3, "1X ", "b", "b", None, None, None), (9, "1x", "c", "c", "t9", "e9", None), (4, " ", "d", "d", None, None, None), (6, "", "e", "e", None, None, None)]
    clients = spark.createDataFrame(rows, TABLES["cliente"].struct)
    removed = D.D.removed_clients(clients)
    assert sorted(map(tuple, removed.collect())) == [(5, 3), (9, 3)]
    kept = {r.id_cliente: tuple(r)[1:] for r in D.D.merged_clients(clients, removed).collect()}
    assert kept == {3: ("1X ", "b", "b", "t9", "e5", None), 4: rows[3][1:], 6: rows[4][1:]}


@pytest.mark.parametrize("dataset", DATASETS)
def test_open_repairs_for_appointments(spark, tmp_path, dataset):
    d, out = os.path.join(data_root(), dataset), str(tmp_path / "out")
    opened = A.open_repairs_for_appointments(spark, d, out_dir=out)
    assert_same_rows(opened.collect(), duckdb_rows(d, A.OPEN_REPAIRS_FOR_APPOINTMENTS_SQL), "open_repairs_for_appointments")
    assert spark.read.parquet(f"{out}/reparacion").count() == spark.read.parquet(f"{d}/reparacion.parquet").count() + opened.count()
    assert A.open_repairs_for_appointments(spark, d, id_usuario=-1).count() == 0


def test_batches_are_refused_whole(spark):
    day = dt.date(2025, 12, 1)
    tables = {n: spark.createDataFrame([], TABLES[n].struct) for n in ("reparacion", "venta")}
    for name, column in (("vehiculo", "id_vehiculo"), ("cliente", "id_cliente"), ("usuario", "id_usuario")):
        tables[name] = spark.createDataFrame([(1,), (2,)], f"{column} bigint")
    rows = spark.createDataFrame(
        [(1, 1, 1, day, "pendiente", 9, 1), (2, 7, 1, day, "pendiente", 9, 2), (2, 2, 1, day, "pendiente", 10, 3), (2, 2, 1, day, "pendiente", 10, 4), (None, 2, 1, day, "x", 11, 5)],
        "id_vehiculo bigint, id_cliente bigint, id_usuario bigint, fecha_inicio date, estado string, hora int, n int")
    table, opened, refused = append_batches(tables, "reparacion", rows, ["fecha_inicio", "hora"], dt.datetime(2025, 12, 1), ["n"])
    assert sorted((r.id_reparacion, r.id_cliente, r.fecha_fin, int(r.total)) for r in opened.collect()) == [(1, 2, None, 0), (2, 2, None, 0)]
    reasons = {r.hora: r.motivo for r in refused.collect()}
    assert set(reasons) == {9, 11} and reasons[9].startswith("id_cliente ") and "estado" in reasons[11] and "id_vehiculo" in reasons[11]
    assert table.count() == 2
    with pytest.raises(ValueError, match="unique"):
        append_batches(tables, "cliente", rows, ["hora"], dt.datetime(2025, 12, 1), ["n"])
