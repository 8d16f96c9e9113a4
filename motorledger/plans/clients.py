"""Client maintenance jobs over the request feed.

Each job applies a part of the feed (or all of it) to the client table with the ordered
semantics of `motorledger.operators.clients`, writes the new client table and the request
log to a fresh folder, and returns the rows its question asks for.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorledger.operators import clients as C
from motorledger.sources import generate as G
from motorledger.sources.tables import Tables, new_output_dir, write_parquet


def _run(spark: SparkSession, tables_dir: str, via: str | None, op: str | None, job: str, out_dir: str | None):
    t = Tables(spark, tables_dir)
    req = t["solicitud_cliente"]
    if via is not None:
        req = req.where(F.col("via") == via)
    if op is not None:
        req = req.where(F.col("operacion") == op)
    res = C.apply_client_feed(t["cliente"], req, t["venta"], t["turno"], t["reparacion"])
    out = out_dir or new_output_dir(spark, job)
    clients = write_parquet(res.clients, os.path.join(out, "cliente"))
    log = write_parquet(res.log, os.path.join(out, "solicitudes"))
    return res, clients, log, req


def apply_client_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole client maintenance feed applied in order; returns the new client table."""
    _, clients, _, _ = _run(spark, tables_dir, None, None, "apply_client_requests", out_dir)
    return clients


def client_request_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """What became of every client request: whether it applied, the first rule that stopped it, the
    new client's id and how many clients it inserted, found to change, or deleted."""
    _, _, log, _ = _run(spark, tables_dir, None, None, "client_request_log", out_dir)
    return log.select("id_solicitud", "aplicada", "motivo", "id_insertado", F.col("filas").cast("bigint").alias("filas_afectadas"))


def client_versions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The history of every client: one row per version with its period of validity, for questions
    such as which address a client had on a given day."""
    t = Tables(spark, tables_dir)
    res = C.apply_client_feed(t["cliente"], t["solicitud_cliente"], t["venta"], t["turno"], t["reparacion"])
    return write_parquet(C.versions(t["cliente"], res), os.path.join(out_dir or new_output_dir(spark, "client_versions"), "versiones"))


def insert_clients(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Insert-client procedure calls: the new id of each request, NULL when refused."""
    _, _, log, _ = _run(spark, tables_dir, "procedimiento", "insertar", "insert_clients", out_dir)
    return log.select("id_solicitud", "id_insertado")


def insert_clients_via_view(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Inserts written through the basic client view (no phone or address)."""
    _, _, log, _ = _run(spark, tables_dir, "vista", "insertar", "insert_clients_via_view", out_dir)
    return log.select("id_solicitud", "id_insertado")


def update_client_contacts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Contact-update procedure calls: phone, email and address overwritten, omitted ones NULL."""
    res, clients, _, _ = _run(spark, tables_dir, "procedimiento", "modificar", "update_client_contacts", out_dir)
    touched = res.touched.select("id_cliente")
    return clients.join(touched, "id_cliente", "left_semi").select("id_cliente", "telefono", "email", "direccion")


def update_clients_via_view(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Updates through the view by DNI: only the columns given change."""
    res, clients, _, _ = _run(spark, tables_dir, "vista", "modificar", "update_clients_via_view", out_dir)
    touched = res.touched.select("id_cliente")
    return clients.join(touched, "id_cliente", "left_semi").select("id_cliente", "nombre", "apellido", "email")


def delete_clients(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete-client procedure calls, refused while the client is referenced."""
    _, _, log, req = _run(spark, tables_dir, "procedimiento", "eliminar", "delete_clients", out_dir)
    return C.delete_outcomes(log, req)


def delete_clients_via_view(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deletes through the view by DNI: all matching clients, or none while one is referenced."""
    _, _, log, _ = _run(spark, tables_dir, "vista", "eliminar", "delete_clients_via_view", out_dir)
    return log.select("id_solicitud", F.col("filas").alias("filas_eliminadas"))


def assign_surrogate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive ids for every insert request, after the highest client id, in order."""
    t = Tables(spark, tables_dir)
    return C.surrogate_ids_for_inserts(t["cliente"], t["solicitud_cliente"])


ASSIGN_SURROGATE_IDS_SQL = """
SELECT id_solicitud, (SELECT max(id_cliente) FROM cliente) + row_number() OVER (ORDER BY recibido_en, id_solicitud) AS id_cliente
FROM (SELECT DISTINCT ON (id_solicitud) id_solicitud, recibido_en FROM solicitud_cliente WHERE operacion = 'insertar')
"""


def insert_client_batch(spark: SparkSession, tables_dir: str, n: int = 5000, out_dir: str | None = None) -> DataFrame:
    """Insert the generated volume batch of n clients after the existing ones, in batch
    order, with the insert rules (DNI format, limits, no DNI already taken); writes the new
    client table and returns each batch row's new id, NULL when refused."""
    t = Tables(spark, tables_dir)
    batch = G.generate_client_batch(spark, n)
    requests = batch.select(
        F.col("i").alias("id_solicitud"),
        F.lit("2025-06-15 12:00:00").cast("timestamp_ntz").alias("solicitado_en"),
        F.lit("2025-06-15 12:00:00").cast("timestamp_ntz").alias("recibido_en"),
        F.lit("procedimiento").alias("via"),
        F.lit("insertar").alias("operacion"),
        F.lit(None).cast("bigint").alias("id_cliente"),
        "dni", "nombre", "apellido", "telefono", "email", "direccion",
        F.array(*[F.lit(c) for c in ("dni", "nombre", "apellido", "telefono", "email", "direccion")]).alias("campos"),
    )
    res = C.apply_client_feed(t["cliente"], requests, t["venta"], t["turno"], t["reparacion"])
    out = out_dir or new_output_dir(spark, "insert_client_batch")
    write_parquet(res.clients, os.path.join(out, "cliente"))
    log = write_parquet(res.log, os.path.join(out, "solicitudes"))
    return log.select(F.col("id_solicitud").alias("i"), F.col("id_insertado").alias("id_cliente"))
