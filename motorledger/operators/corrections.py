"""Evident corrections of badly typed id numbers, licence plates and statuses.

A value that breaks its rule takes its cleaned form if that form keeps the rule. Id numbers and plates
name one person or vehicle, so they change only if no other row of the table has the cleaned form or
would take it: two rows with one claim are left for somebody to look at. Claims are counted only for
cleaned forms that are wanted, which are few beside the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorledger.functions.columns import norm, valid_dni, valid_plate
from motorledger.schema import TABLES

#: Spellings of "cancelled" that belong to another table, with the table's own.
RESPELLED = {"turno": ("cancelada", "cancelado"), "reparacion": ("cancelado", "cancelada")}
#: The columns looked at in each table.
CORRECTED = {"usuario": ["dni"], "cliente": ["dni"], "vehiculo": ["patente", "estado"], "turno": ["estado"], "reparacion": ["estado"]}


def _cleaned(name: str, column: str) -> Column:
    if column == "dni":
        return F.regexp_replace(column, "[^0-9]", "")
    if column == "patente":
        return F.upper(F.regexp_replace(column, "[^A-Za-z0-9]", ""))
    status = F.regexp_replace(F.lower(column), r"^\s+|\s+$", "")
    wrong, right = RESPELLED.get(name, ("", ""))
    return F.when(status == wrong, right).otherwise(status)


def _valid(name: str, column: str, value: str) -> Column:
    if column == "dni":
        return valid_dni(value)
    return valid_plate(value) if column == "patente" else norm(value).isin(*TABLES[name].statuses)


def column_corrections(rows: DataFrame, name: str, column: str) -> DataFrame:
    """(tabla, columna, id_fila, antes, despues) for each value of one column that has an evident correction."""
    values = rows.select(F.col(TABLES[name].key).alias("id_fila"), F.col(column), _cleaned(name, column).alias("despues"))
    wrong = values.where(~_valid(name, column, column) & _valid(name, column, "despues"))
    if column != "estado":
        wanted = wrong.select(norm("despues").alias("k")).distinct()
        claims = values.select(F.explode(F.array_distinct(F.array(norm(column), norm("despues")))).alias("k"))
        free = claims.join(wanted, "k", "left_semi").groupBy("k").count().where("count = 1")
        wrong = wrong.join(free, norm("despues") == F.col("k"), "left_semi")
    return wrong.select(F.lit(name).alias("tabla"), F.lit(column).alias("columna"), "id_fila", F.col(column).alias("antes"), "despues")


def corrections(tables) -> DataFrame:
    """The corrections of all columns in CORRECTED."""
    found = [column_corrections(tables[name], name, column) for name, columns in CORRECTED.items() for column in columns]
    return reduce(DataFrame.unionByName, found)


def corrected(rows: DataFrame, name: str, changes: DataFrame) -> DataFrame:
    """The rows of one table with its share of `changes` made."""
    for column in CORRECTED[name]:
        new = changes.where((F.col("tabla") == name) & (F.col("columna") == column)).select(F.col("id_fila").alias(TABLES[name].key), F.col("despues").alias("_new"))
        rows = rows.join(new, TABLES[name].key, "left").withColumn(column, F.coalesce("_new", column)).drop("_new")
    return rows.select(TABLES[name].names)
