"""The job that corrects badly typed stored values."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from motorledger.operators import corrections as K
from motorledger.sources.tables import Tables, new_output_dir, write_parquet


def correct_stored_values(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Correct id numbers, licence plates and statuses that break their rules where only one correction
    is possible. Writes the five tables as corrected and the list of changes, which it returns."""
    t, out = Tables(spark, tables_dir), out_dir or new_output_dir(spark, "correct_stored_values")
    changes = write_parquet(K.corrections(t), os.path.join(out, "cambios"))
    for name in K.CORRECTED:
        write_parquet(K.corrected(t[name], name, changes), os.path.join(out, name))
    return changes


def _unique_values_sql(table: str, key: str, column: str, cleaned: str, valid: str, padding: str = "") -> str:
    """Corrections of a column whose values must not be shared. `valid` is the pattern of allowed values,
    `padding` what may follow a stored one."""
    return f"""
SELECT '{table}' AS tabla, '{column}' AS columna, {key} AS id_fila, {column} AS antes, {cleaned} AS despues FROM {table} a
WHERE NOT regexp_full_match({column}, '{valid}{padding}') AND regexp_full_match({cleaned}, '{valid}')
  AND NOT EXISTS (SELECT 1 FROM (SELECT {key} AS other, lower(rtrim({column}, ' ')) AS v, lower({cleaned}) AS w FROM {table}) b
                  WHERE b.other <> a.{key} AND (b.v = lower({cleaned}) OR b.w = lower({cleaned})))"""


def _status_sql(table: str, key: str, allowed: str, wrong: str, right: str) -> str:
    cleaned = f"CASE regexp_replace(lower(estado), '^\\s+|\\s+$', '', 'g') WHEN '{wrong}' THEN '{right}' ELSE regexp_replace(lower(estado), '^\\s+|\\s+$', '', 'g') END"
    return f"""
SELECT '{table}', 'estado', {key}, estado, {cleaned} FROM {table}
WHERE lower(rtrim(estado, ' ')) NOT IN ({allowed}) AND {cleaned} IN ({allowed})"""


_DIGITS, _PLATE = "regexp_replace(dni, '[^0-9]', '', 'g')", "upper(regexp_replace(patente, '[^A-Za-z0-9]', '', 'g'))"
CORRECT_STORED_VALUES_SQL = " UNION ALL ".join([
    _unique_values_sql("usuario", "id_usuario", "dni", _DIGITS, "[0-9]{7,9}"),
    _unique_values_sql("cliente", "id_cliente", "dni", _DIGITS, "[0-9]{7,9}"),
    _unique_values_sql("vehiculo", "id_vehiculo", "patente", _PLATE, "([A-Za-z]{3}[0-9]{3}|[A-Za-z]{2}[0-9]{3}[A-Za-z]{2})", " *"),
    _status_sql("vehiculo", "id_vehiculo", "'disponible', 'reservado', 'vendido', 'baja'", "", ""),
    _status_sql("turno", "id_turno", "'pendiente', 'realizado', 'cancelado'", "cancelada", "cancelado"),
    _status_sql("reparacion", "id_reparacion", "'pendiente', 'en_proceso', 'finalizada', 'cancelada'", "cancelado", "cancelada"),
])
