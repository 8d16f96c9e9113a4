"""Streaming jobs over a table split into arriving files, with a stop and a restart.

The chunk files are made up for the test: the given table cut into consecutive row ranges
in file order, the second half added only after the first run stopped.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from motorledger.plans import reports as R
from motorledger.plans import stock_jobs
from motorledger.streaming import jobs as S
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duckdb_rows
from tests.sequential import replay_clients, replay_lines, rows


def chunks(src_dir: str, name: str, parts: int) -> list:
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    return [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]


def run_with_restart(spark, job, src_dir: str, name: str, parts: int = 4, **options):
    """Run a stream job on the first half of the files, stop, add the rest, run again."""
    feed = tempfile.mkdtemp(prefix="feed-")
    out = tempfile.mkdtemp(prefix="stream-")
    pieces = chunks(src_dir, name, parts)
    for i, piece in enumerate(pieces[: parts // 2]):
        pq.write_table(piece, os.path.join(feed, f"part-{i:03d}.parquet"))
    job(spark, src_dir, out_dir=out, glob="part-*.parquet", max_files=1, stream_dir=feed, **options).collect()
    for i, piece in enumerate(pieces[parts // 2:], start=parts // 2):
        pq.write_table(piece, os.path.join(feed, f"part-{i:03d}.parquet"))
    return job(spark, src_dir, out_dir=out, glob="part-*.parquet", max_files=1, stream_dir=feed, **options).collect()


@pytest.fixture(scope="module")
def d():
    return os.path.join(data_root(), "sf0.01")


def test_stream_sale_totals(spark, d):
    got = run_with_restart(spark, S.stream_sale_totals, d, "detalle_venta")
    want = duckdb_rows(d, "SELECT v.id_venta, coalesce(s.lineas, 0), s.suma FROM venta v LEFT JOIN "
                          "(SELECT id_venta, count(*) lineas, sum(cantidad * precio_unit) suma FROM detalle_venta GROUP BY 1) s USING (id_venta)")
    assert_same_rows(got, want, "stream_sale_totals")


def test_stream_repair_totals(spark, d):
    got = run_with_restart(spark, S.stream_repair_totals, d, "reparacion_repuesto")
    want = duckdb_rows(d, "SELECT id_reparacion, count(*), sum(cantidad * precio_unit) FROM "
                          "(SELECT DISTINCT * FROM reparacion_repuesto) GROUP BY 1")
    assert_same_rows(got, want, "stream_repair_totals")


def test_stream_vehicle_status(spark, d):
    got = run_with_restart(spark, S.stream_vehicle_status, d, "detalle_venta")
    assert_same_rows(got, duckdb_rows(d, stock_jobs.MARK_VEHICLES_SOLD_SQL), "stream_vehicle_status")


def test_stream_appointments_per_day(spark, d):
    got = run_with_restart(spark, S.stream_appointments_per_day, d, "turno")
    assert_same_rows(got, duckdb_rows(d, R.APPOINTMENTS_PER_DAY_SQL), "stream_appointments_per_day")


def test_stream_requests_per_day(spark, d):
    got = run_with_restart(spark, S.stream_requests_per_day, d, "solicitud_cliente")
    want = duckdb_rows(d, """
        SELECT CAST(solicitado_en AS DATE), operacion, count(*),
               count(*) FILTER (WHERE recibido_en > solicitado_en + INTERVAL 1 HOUR)
        FROM (SELECT DISTINCT ON (id_solicitud) * FROM solicitud_cliente)
        WHERE recibido_en < solicitado_en + INTERVAL 10 DAY GROUP BY 1, 2""")
    assert_same_rows(got, want, "stream_requests_per_day")


def test_stream_client_requests(spark, d):
    got = run_with_restart(spark, S.stream_client_requests, d, "solicitud_cliente", parts=3)
    refs = {r[0] for r in duckdb_rows(d, "SELECT id_cliente FROM venta UNION SELECT id_cliente FROM turno UNION SELECT id_cliente FROM reparacion")}
    state, _, _, _ = replay_clients(rows(os.path.join(d, "cliente.parquet")), rows(os.path.join(d, "solicitud_cliente.parquet")), refs)
    want = [tuple(c[k] for k in ("id_cliente", "dni", "nombre", "apellido", "telefono", "email", "direccion")) for c in state.values()]
    assert_same_rows(got, want, "stream_client_requests")


def test_stream_line_changes(spark, d):
    got = run_with_restart(spark, S.stream_line_changes, d, "cambio_linea", parts=3)
    ch = rows(os.path.join(d, "cambio_linea.parquet"))
    sale_lines = {r["id_detalle"]: {"parent": r["id_venta"], "item": r["id_vehiculo"], "qty": r["cantidad"], "price": r["precio_unit"]}
                  for r in rows(os.path.join(d, "detalle_venta.parquet"))}
    vehicles = {r["id_vehiculo"]: r["estado"] for r in rows(os.path.join(d, "vehiculo.parquet"))}
    sales = {r["id_venta"]: r["total"] for r in rows(os.path.join(d, "venta.parquet"))}
    st, *_ = replay_lines("venta", sale_lines, sales, set(vehicles), ch, vehicles)
    rep_lines = {r["id_detalle"]: {"parent": r["id_reparacion"], "item": r["id_repuesto"], "qty": r["cantidad"], "price": r["precio_unit"]}
                 for r in rows(os.path.join(d, "reparacion_repuesto.parquet"), "SELECT DISTINCT * FROM t")}
    reps = {r["id_reparacion"]: r["total"] for r in rows(os.path.join(d, "reparacion.parquet"))}
    parts_ = {r["id_repuesto"] for r in rows(os.path.join(d, "repuesto.parquet"))}
    rt, *_ = replay_lines("reparacion", rep_lines, reps, parts_, ch)
    want = [("venta", k, v) for k, v in st.items()] + [("reparacion", k, v) for k, v in rt.items()]
    assert_same_rows(got, want, "stream_line_changes")
