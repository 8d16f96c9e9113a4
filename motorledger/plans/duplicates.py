"""Jobs that find, merge and keep out duplicate client records."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from motorledger.operators import duplicates as D
from motorledger.operators import near_records as N
from motorledger.sources.tables import Tables, new_output_dir, pin, write_parquet

REFERRING = {"ventas": "venta", "turnos": "turno", "reparaciones": "reparacion"}


def merge_duplicate_clients(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge clients that share a DNI: writes the client table without duplicates and the three tables
    that refer to clients with their references moved. Returns each removed record with the record
    kept and the numbers of rows moved, as a list for whoever has to tell the branches."""
    t, out = Tables(spark, tables_dir), out_dir or new_output_dir(spark, "merge_duplicate_clients")
    removed = pin(D.removed_clients(t["cliente"]))
    write_parquet(D.merged_clients(t["cliente"], removed), os.path.join(out, "cliente"))
    for name in REFERRING.values():
        write_parquet(D.moved_references(t[name], removed), os.path.join(out, name))
    return write_parquet(D.moved_counts(removed, {c: t[name] for c, name in REFERRING.items()}), os.path.join(out, "unidos"))


MERGE_DUPLICATE_CLIENTS_SQL = """
WITH named AS (SELECT id_cliente, min(id_cliente) OVER (PARTITION BY lower(rtrim(dni, ' '))) AS id_conservado
               FROM cliente WHERE rtrim(dni, ' ') <> '')
SELECT id_cliente, id_conservado,
       (SELECT count(*) FROM venta v WHERE v.id_cliente = n.id_cliente) AS ventas,
       (SELECT count(*) FROM turno t WHERE t.id_cliente = n.id_cliente) AS turnos,
       (SELECT count(*) FROM reparacion r WHERE r.id_cliente = n.id_cliente) AS reparaciones
FROM named n WHERE id_cliente <> id_conservado
"""


def client_duplicates_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of client records, own and of the other branch, that probably are one person: names and
    addresses nearly agree, though neither id number, email nor phone is shared."""
    t = Tables(spark, tables_dir)
    return N.duplicates_by_name(t["cliente"], t["cliente_sucursal"])


def import_branch_clients(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take the other branch's records into the client table. Known clients are linked, likely duplicates
    held back for review and invalid records refused; the rest is inserted. Writes the new client table
    and the decisions; returns the decision on each branch record."""
    t, out = Tables(spark, tables_dir), out_dir or new_output_dir(spark, "import_branch_clients")
    decided = pin(N.import_decisions(t["cliente"], t["cliente_sucursal"]))
    write_parquet(N.with_imported(t["cliente"], decided), os.path.join(out, "cliente"))
    return write_parquet(decided.select("id_registro", "decision", "id_cliente"), os.path.join(out, "decisiones"))
