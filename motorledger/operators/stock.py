"""Vehicle stock and the effects of sale-line changes on it and on stored totals.

These are the stock and total rules as set operations: a sold or retired vehicle blocks new sale
lines, a new line marks its vehicle sold, a deleted line releases a sold vehicle, and a
change to lines re-sums exactly the parents it touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorledger.functions.columns import norm
from motorledger.operators.lines import distinct_lines, refreshed_totals
from motorledger.schema import MONEY, SALE_TOTAL

UNSELLABLE = ("vendido", "baja")


def sale_changes(cambio_linea: DataFrame) -> DataFrame:
    return cambio_linea.where(F.col("destino") == "venta")


def repair_changes(cambio_linea: DataFrame) -> DataFrame:
    return cambio_linea.where(F.col("destino") == "reparacion")


def dedupe_changes(changes: DataFrame) -> DataFrame:
    """A change delivered twice counts once (copies share id_cambio)."""
    return changes.dropDuplicates(["id_cambio"])


def unsellable_lines(candidates: DataFrame, vehiculo: DataFrame) -> DataFrame:
    """Requested new lines whose vehicle is sold or retired (state before any change)."""
    blocked = vehiculo.where(norm("estado").isin(*UNSELLABLE)).select("id_vehiculo", "estado")
    return candidates.join(blocked, "id_vehiculo", "inner")


def unsellable_sale_lines(cambio_linea: DataFrame, vehiculo: DataFrame) -> DataFrame:
    alta = dedupe_changes(sale_changes(cambio_linea).where(F.col("operacion") == "alta"))
    return unsellable_lines(alta.select("id_cambio", "lote", "id_vehiculo"), vehiculo).select(
        "id_cambio", "lote", "id_vehiculo", "estado"
    )


def mark_vehicles_sold(vehiculo: DataFrame, sold_ids: DataFrame) -> DataFrame:
    """Vehicles whose id is in `sold_ids` become 'vendido'; the others keep their row.

    The ids are made distinct first, so several lines on one vehicle never fan out rows.
    """
    ids = sold_ids.select("id_vehiculo").where(F.col("id_vehiculo").isNotNull()).distinct()
    flagged = ids.withColumn("_hit", F.lit(True))
    return vehiculo.join(flagged, "id_vehiculo", "left").select(
        *[
            F.when(F.col("_hit"), F.lit("vendido")).otherwise(F.col("estado")).alias("estado")
            if c == "estado" else F.col(c)
            for c in vehiculo.columns
        ]
    )


def release_vehicles(vehiculo: DataFrame, released_ids: DataFrame) -> DataFrame:
    """Sold vehicles whose id is in `released_ids` become 'disponible'; other states stay."""
    ids = released_ids.select("id_vehiculo").where(F.col("id_vehiculo").isNotNull()).distinct()
    flagged = ids.withColumn("_hit", F.lit(True))
    release = F.col("_hit") & (norm("estado") == "vendido")
    return vehiculo.join(flagged, "id_vehiculo", "left").select(
        *[
            F.when(release, F.lit("disponible")).otherwise(F.col("estado")).alias("estado")
            if c == "estado" else F.col(c)
            for c in vehiculo.columns
        ]
    )


def deleted_sale_lines(detalle_venta: DataFrame, cambio_linea: DataFrame) -> DataFrame:
    named = (
        sale_changes(cambio_linea)
        .where((F.col("operacion") == "baja") & F.col("id_detalle_venta").isNotNull())
        .select(F.col("id_detalle_venta").alias("id_detalle"))
        .distinct()
    )
    return detalle_venta.join(named, "id_detalle", "left_semi")


def affected_parent_ids(changes: DataFrame, lines: DataFrame, line_col: str, parent_col: str) -> DataFrame:
    """Parents named by changes plus the current parents of the lines they name (id_padre)."""
    direct = changes.where(F.col(parent_col).isNotNull()).select(F.col(parent_col).alias("id_padre"))
    named = changes.where(F.col(line_col).isNotNull()).select(F.col(line_col).alias("id_detalle")).distinct()
    old = lines.select("id_detalle", parent_col).join(named, "id_detalle", "left_semi").select(
        F.col(parent_col).alias("id_padre")
    )
    return direct.unionByName(old).where(F.col("id_padre").isNotNull()).distinct()


def affected_parents(cambio_linea: DataFrame, detalle_venta: DataFrame, reparacion_repuesto: DataFrame) -> DataFrame:
    """Parents of the old and new versions of every changed line, as (destino, id_padre).

    A line moved to another parent touches both parents."""
    sales = affected_parent_ids(sale_changes(cambio_linea), detalle_venta, "id_detalle_venta", "id_venta")
    repairs = affected_parent_ids(
        repair_changes(cambio_linea), reparacion_repuesto, "id_detalle_reparacion", "id_reparacion"
    )
    return sales.select(F.lit("venta").alias("destino"), "id_padre").unionByName(
        repairs.select(F.lit("reparacion").alias("destino"), "id_padre")
    )


def refresh_sale_totals(venta, detalle_venta, cambio_linea) -> DataFrame:
    aff = affected_parent_ids(sale_changes(cambio_linea), detalle_venta, "id_detalle_venta", "id_venta")
    return refreshed_totals(venta, detalle_venta, "id_venta", aff.select(F.col("id_padre").alias("id_venta")), SALE_TOTAL)


def refresh_repair_totals(reparacion, reparacion_repuesto, cambio_linea) -> DataFrame:
    lines = distinct_lines(reparacion_repuesto)
    aff = affected_parent_ids(repair_changes(cambio_linea), lines, "id_detalle_reparacion", "id_reparacion")
    return refreshed_totals(
        reparacion, lines, "id_reparacion", aff.select(F.col("id_padre").alias("id_reparacion")), MONEY
    )


def delete_sales_cascade(venta: DataFrame, detalle_venta: DataFrame, vehiculo: DataFrame, doomed: DataFrame):
    """Delete the sales in `doomed` (column id_venta) with their lines and release vehicles.

    Returns (venta, detalle_venta, vehiculo, changed) where `changed` lists the vehicles whose
    status changed: id_vehiculo, estado_antes, estado.
    """
    ids = doomed.select("id_venta").distinct()
    kept_sales = venta.join(ids, "id_venta", "left_anti")
    gone_lines = detalle_venta.join(ids, "id_venta", "left_semi")
    kept_lines = detalle_venta.join(ids, "id_venta", "left_anti")
    released = gone_lines.select("id_vehiculo").where(F.col("id_vehiculo").isNotNull()).distinct()
    changed = (
        vehiculo.select("id_vehiculo", F.col("estado").alias("estado_antes"))
        .join(released, "id_vehiculo", "left_semi")
        .where(norm("estado_antes") == "vendido")
        .withColumn("estado", F.lit("disponible"))
    )
    return kept_sales, kept_lines, release_vehicles(vehiculo, released), changed


def delete_repairs_cascade(reparacion: DataFrame, reparacion_repuesto: DataFrame, doomed: DataFrame):
    """Delete the repairs in `doomed` (column id_reparacion) with their part lines.

    Returns (reparacion, reparacion_repuesto, removed) where `removed` has one row per
    deleted repair with lineas, its distinct lines removed.
    """
    ids = doomed.select("id_reparacion").distinct()
    lines = distinct_lines(reparacion_repuesto)
    counts = lines.join(ids, "id_reparacion", "left_semi").groupBy("id_reparacion").agg(
        F.count(F.lit(1)).alias("n")
    )
    removed = (
        reparacion.select("id_reparacion")
        .join(ids, "id_reparacion", "left_semi")
        .distinct()
        .join(counts, "id_reparacion", "left")
        .select("id_reparacion", F.coalesce("n", F.lit(0)).cast("bigint").alias("lineas"))
    )
    return (
        reparacion.join(ids, "id_reparacion", "left_anti"),
        reparacion_repuesto.join(ids, "id_reparacion", "left_anti"),
        removed,
    )
