"""Merging client records that share a national id number.

Of the records with one DNI (case and trailing spaces ignored, empty DNIs left alone) the one
with the smallest id stays. It keeps its values and takes missing contact data from the others,
in order of their ids; whatever refers to a removed record refers to the kept one afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorledger.functions.columns import norm
from motorledger.operators.clients import CONTACT_COLUMNS


def removed_clients(cliente: DataFrame) -> DataFrame:
    """(id_cliente, id_conservado) for every record to remove."""
    named = cliente.select("id_cliente", norm("dni").alias("k")).where("k <> ''")
    shared = named.groupBy("k").agg(F.min("id_cliente").alias("id_conservado"), F.count("*").alias("n")).where("n > 1")
    return named.join(shared, "k").where("id_cliente <> id_conservado").select("id_cliente", "id_conservado")


def merged_clients(cliente: DataFrame, removed: DataFrame) -> DataFrame:
    """The client table without the removed records; kept ones have their gaps filled."""
    gone = cliente.join(removed, "id_cliente")
    first = [F.min(F.when(F.col(c).isNotNull(), F.struct("id_cliente", F.col(c).alias("v")))).getField("v").alias("_" + c) for c in CONTACT_COLUMNS]
    spare = gone.groupBy(F.col("id_conservado").alias("id_cliente")).agg(*first)
    kept = cliente.join(removed, "id_cliente", "left_anti").join(spare, "id_cliente", "left")
    return kept.select(*[F.coalesce(c, "_" + c).alias(c) if c in CONTACT_COLUMNS else F.col(c) for c in cliente.columns])


def moved_references(rows: DataFrame, removed: DataFrame) -> DataFrame:
    """`rows` with references to removed clients moved to the records kept."""
    moved = rows.join(removed, "id_cliente", "left")
    return moved.select(*[F.coalesce("id_conservado", "id_cliente").alias(c) if c == "id_cliente" else F.col(c) for c in rows.columns])


def moved_counts(removed: DataFrame, referring: dict[str, DataFrame]) -> DataFrame:
    """`removed` with the number of rows moved from each record, one column per entry of `referring`."""
    for name, rows in referring.items():
        counts = rows.join(removed.select("id_cliente"), "id_cliente", "left_semi").groupBy("id_cliente").agg(F.count("*").alias(name))
        removed = removed.join(counts, "id_cliente", "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("bigint"))
    return removed
