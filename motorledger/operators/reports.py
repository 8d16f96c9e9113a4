"""Read-only reports over the dealership tables: views, lookups and summaries.

Each function takes table DataFrames and returns a DataFrame; nothing is collected. Line
amounts are always pre-aggregated per sale or repair before they meet the headers, so hot
clients, sellers and parts are folded by partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorledger.functions.columns import age_in_years, date_lit, norm, rtrim_key, ts_lit
from motorledger.operators.lines import distinct_lines, line_sums, money0
from motorledger.schema import SUM_MONEY

CLIENT_VIEW_COLUMNS = ["id_cliente", "dni", "nombre", "apellido", "email"]


def client_basic(cliente: DataFrame) -> DataFrame:
    """The basic client view: identity and email, without phone and address."""
    return cliente.select(*CLIENT_VIEW_COLUMNS)


def client_by_dni(source: DataFrame, dni: str) -> DataFrame:
    """Clients holding one national id number, trailing spaces ignored on both sides.

    The prefix test is redundant with the exact one but reaches the Parquet scan, so row
    groups whose DNI range cannot hold the number are skipped."""
    key = dni.rstrip(" ")
    return source.where(F.col("dni").startswith(key) & (rtrim_key("dni") == F.lit(key))).select(
        "id_cliente", "nombre", "apellido", "email"
    )


def clients_by_dnis(source: DataFrame, dnis: DataFrame) -> DataFrame:
    """Clients whose number is in a DataFrame of wanted numbers (column dni): a semi join,
    so each client appears once however often its number is wanted."""
    wanted = dnis.where(F.col("dni").isNotNull()).select(rtrim_key("dni").alias("_k")).distinct()
    return (
        source.join(wanted, rtrim_key(source["dni"]) == wanted["_k"], "left_semi")
        .select(*CLIENT_VIEW_COLUMNS)
    )


def clients_by_surname(source: DataFrame, apellido: str) -> DataFrame:
    """Clients with a surname, ignoring case and trailing spaces only."""
    return source.where(norm("apellido") == norm(F.lit(apellido))).select(
        "id_cliente", "dni", "nombre", "apellido"
    )


def reference_counts(venta: DataFrame, turno: DataFrame, reparacion: DataFrame) -> DataFrame:
    """(id_cliente, ventas, turnos, reparaciones) for every client id referenced anywhere."""
    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col("id_cliente").isNotNull()).groupBy("id_cliente").agg(
            F.count(F.lit(1)).alias(name)
        )

    return (
        counts(venta, "ventas")
        .join(counts(turno, "turnos"), "id_cliente", "full")
        .join(counts(reparacion, "reparaciones"), "id_cliente", "full")
        .select(
            "id_cliente",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("ventas", "turnos", "reparaciones")],
        )
    )


def delete_blockers(cliente, venta, turno, reparacion) -> DataFrame:
    """Per client, the sales, appointments and repairs that forbid deleting it."""
    refs = reference_counts(venta, turno, reparacion)
    return refs.join(cliente.select("id_cliente").distinct(), "id_cliente", "left_semi")


def referenced_client_ids(venta, turno, reparacion) -> DataFrame:
    ids = (
        venta.select("id_cliente")
        .unionByName(turno.select("id_cliente"))
        .unionByName(reparacion.select("id_cliente"))
    )
    return ids.where(F.col("id_cliente").isNotNull()).distinct()


def deletable_clients(cliente, venta, turno, reparacion) -> DataFrame:
    refs = referenced_client_ids(venta, turno, reparacion)
    return cliente.join(refs, "id_cliente", "left_anti").select("id_cliente", "dni", "nombre", "apellido")


def vehicles_per_brand(marca: DataFrame, vehiculo: DataFrame) -> DataFrame:
    """Vehicles of every brand, any status; 0 for a brand with none."""
    counts = vehiculo.groupBy("id_marca").agg(F.count(F.lit(1)).alias("n"))
    return marca.join(counts, "id_marca", "left").select(
        "id_marca", "nombre", F.coalesce("n", F.lit(0)).cast("int").alias("vehiculos")
    )


def user_ages(usuario: DataFrame, as_of) -> DataFrame:
    return usuario.select(
        "id_usuario", "fecha_nacimiento", age_in_years("fecha_nacimiento", as_of).alias("edad")
    )


def double_sold_vehicles(detalle_venta: DataFrame, vehiculo: DataFrame) -> DataFrame:
    """Vehicles on two or more sale lines."""
    per_vehicle = (
        detalle_venta.groupBy("id_vehiculo")
        .agg(F.count(F.lit(1)).alias("lineas"), F.countDistinct("id_venta").alias("ventas"))
        .where(F.col("lineas") >= 2)
    )
    states = vehiculo.select("id_vehiculo", "estado")
    return per_vehicle.join(states, "id_vehiculo", "left").select(
        "id_vehiculo", "lineas", "ventas", "estado"
    )


def vehicles_on_lines(detalle_venta: DataFrame) -> DataFrame:
    return detalle_venta.where(F.col("id_vehiculo").isNotNull()).select("id_vehiculo").distinct()


def stock_status_mismatch(vehiculo: DataFrame, detalle_venta: DataFrame) -> DataFrame:
    on_line = vehicles_on_lines(detalle_venta).withColumn("en_venta", F.lit(True))
    v = vehiculo.select("id_vehiculo", "estado").join(on_line, "id_vehiculo", "left")
    sold = norm("estado") == "vendido"
    en_venta = F.coalesce(F.col("en_venta"), F.lit(False))
    problema = (
        F.when(sold & ~en_venta, "vendido_sin_linea")
        .when(en_venta & ~F.coalesce(sold, F.lit(False)), "linea_sin_vendido")
    )
    return v.select("id_vehiculo", "estado", problema.alias("problema")).where(F.col("problema").isNotNull())


def total_drift(venta, detalle_venta, reparacion, reparacion_repuesto) -> DataFrame:
    """Headers whose stored total differs from the sum of their lines (0 when none)."""
    def drift(headers, lines, key, destino):
        sums = line_sums(lines, key).select(key, "suma")
        h = headers.select(key, F.col("total").cast(SUM_MONEY).alias("total")).join(sums, key, "left")
        calc = money0(F.col("suma"))
        return h.select(
            F.lit(destino).alias("destino"),
            F.col(key).alias("id"),
            F.col("total"),
            calc.alias("calc"),
            (F.col("total") - calc).cast(SUM_MONEY).alias("diferencia"),
        ).where(~F.col("total").eqNullSafe(calc))

    return drift(venta, detalle_venta, "id_venta", "venta").unionByName(
        drift(reparacion, distinct_lines(reparacion_repuesto), "id_reparacion", "reparacion")
    )


def stock_by_brand_and_status(vehiculo: DataFrame, marca: DataFrame) -> DataFrame:
    groups = vehiculo.groupBy("id_marca", norm("estado").alias("estado")).agg(
        F.count(F.lit(1)).alias("vehiculos"), F.sum("precio").cast("decimal(22,2)").alias("valor")
    )
    names = marca.select("id_marca", F.col("nombre").alias("marca"))
    return groups.join(names, "id_marca", "left").select("id_marca", "marca", "estado", "vehiculos", "valor")


def client_activity_summary(cliente, venta, detalle_venta, reparacion, reparacion_repuesto, turno) -> DataFrame:
    sale_sums = line_sums(detalle_venta, "id_venta").select("id_venta", "suma")
    per_client_sales = (
        venta.select("id_venta", "id_cliente")
        .join(sale_sums, "id_venta", "left")
        .groupBy("id_cliente")
        .agg(F.count(F.lit(1)).alias("ventas"), F.sum("suma").alias("importe_ventas"))
    )
    repair_sums = line_sums(distinct_lines(reparacion_repuesto), "id_reparacion").select("id_reparacion", "suma")
    per_client_repairs = (
        reparacion.select("id_reparacion", "id_cliente")
        .join(repair_sums, "id_reparacion", "left")
        .groupBy("id_cliente")
        .agg(F.count(F.lit(1)).alias("reparaciones"), F.sum("suma").alias("importe_reparaciones"))
    )
    per_client_turns = turno.groupBy("id_cliente").agg(F.count(F.lit(1)).alias("turnos"))
    return (
        cliente.select("id_cliente")
        .join(per_client_sales, "id_cliente", "left")
        .join(per_client_repairs, "id_cliente", "left")
        .join(per_client_turns, "id_cliente", "left")
        .select(
            "id_cliente",
            F.coalesce("ventas", F.lit(0)).cast("bigint").alias("ventas"),
            money0(F.col("importe_ventas")).alias("importe_ventas"),
            F.coalesce("reparaciones", F.lit(0)).cast("bigint").alias("reparaciones"),
            money0(F.col("importe_reparaciones")).alias("importe_reparaciones"),
            F.coalesce("turnos", F.lit(0)).cast("bigint").alias("turnos"),
        )
    )


def vehicle_service_history(reparacion: DataFrame, reparacion_repuesto: DataFrame) -> DataFrame:
    sums = line_sums(distinct_lines(reparacion_repuesto), "id_reparacion").select("id_reparacion", "suma")
    return (
        reparacion.select("id_reparacion", "id_vehiculo", "fecha_inicio")
        .join(sums, "id_reparacion", "left")
        .groupBy("id_vehiculo")
        .agg(
            F.count(F.lit(1)).alias("reparaciones"),
            F.min("fecha_inicio").alias("primera"),
            F.max("fecha_inicio").alias("ultima"),
            money0(F.sum("suma")).alias("importe"),
        )
    )


def part_usage(reparacion_repuesto: DataFrame, repuesto: DataFrame) -> DataFrame:
    lines = distinct_lines(reparacion_repuesto)
    from motorledger.functions.columns import subtotal

    usage = lines.groupBy("id_repuesto").agg(
        F.count(F.lit(1)).alias("lineas"),
        F.sum("cantidad").cast("bigint").alias("unidades"),
        F.sum(subtotal()).cast(SUM_MONEY).alias("importe"),
        F.countDistinct("id_reparacion").alias("reparaciones"),
    )
    return usage.join(repuesto.select("id_repuesto", "nombre"), "id_repuesto", "left").select(
        "id_repuesto", "nombre", "lineas", "unidades", "importe", "reparaciones"
    )


def supplier_parts_by_month(reparacion_repuesto: DataFrame, reparacion: DataFrame, repuesto: DataFrame) -> DataFrame:
    """Parts used per month of the repair's start and supplier. Lines are summed per repair day's
    month and part first, so a part on a large share of all lines is folded before the catalog join."""
    from motorledger.functions.columns import subtotal

    month = F.trunc("fecha_inicio", "month").alias("mes")
    started = reparacion.select("id_reparacion", month)
    by_part = distinct_lines(reparacion_repuesto).join(started, "id_reparacion", "left").groupBy("mes", "id_repuesto").agg(
        F.sum("cantidad").cast("bigint").alias("u"), F.sum(subtotal()).alias("i"))
    owned = by_part.join(repuesto.select("id_repuesto", "id_proveedor"), "id_repuesto", "left")
    return owned.groupBy("mes", "id_proveedor").agg(
        F.count("id_repuesto").alias("repuestos"), F.sum("u").alias("unidades"), F.sum("i").cast("decimal(38,2)").alias("importe"))


def seller_sales_summary(venta: DataFrame, detalle_venta: DataFrame) -> DataFrame:
    sums = line_sums(detalle_venta, "id_venta")
    return (
        venta.select("id_venta", "id_usuario")
        .join(sums, "id_venta", "left")
        .groupBy("id_usuario")
        .agg(
            F.count(F.lit(1)).alias("ventas"),
            F.coalesce(F.sum("lineas"), F.lit(0)).cast("bigint").alias("lineas"),
            money0(F.sum("suma")).alias("importe"),
        )
    )


def mechanic_workload(reparacion: DataFrame) -> DataFrame:
    return reparacion.groupBy("id_usuario", norm("estado").alias("estado")).agg(
        F.count(F.lit(1)).alias("reparaciones")
    )


def monthly_sales(venta: DataFrame, detalle_venta: DataFrame) -> DataFrame:
    sums = line_sums(detalle_venta, "id_venta")
    return (
        venta.select("id_venta", "id_cliente", F.trunc(F.to_date("fecha"), "month").alias("mes"))
        .join(sums, "id_venta", "left")
        .groupBy("mes")
        .agg(
            F.count(F.lit(1)).alias("ventas"),
            F.countDistinct("id_cliente").alias("clientes"),
            F.coalesce(F.sum("lineas"), F.lit(0)).cast("bigint").alias("lineas"),
            money0(F.sum("suma")).alias("importe"),
        )
    )


def sales_by_payment_method(venta: DataFrame, detalle_venta: DataFrame) -> DataFrame:
    sums = line_sums(detalle_venta, "id_venta")
    return (
        venta.select("id_venta", "id_medio_pago")
        .join(sums, "id_venta", "left")
        .groupBy("id_medio_pago")
        .agg(F.count(F.lit(1)).alias("ventas"), money0(F.sum("suma")).alias("importe"))
    )


def open_repairs_backlog(reparacion: DataFrame, as_of) -> DataFrame:
    on = date_lit(as_of)
    st = norm("estado")
    return reparacion.where(st.isin("pendiente", "en_proceso") & (F.col("fecha_inicio") <= on)).select(
        "id_reparacion", "id_vehiculo", st.alias("estado"), F.datediff(on, "fecha_inicio").cast("int").alias("dias")
    )


def upcoming_appointments(turno: DataFrame, as_of) -> DataFrame:
    return turno.where((F.col("fecha_hora") >= ts_lit(as_of)) & (norm("estado") == "pendiente")).select(
        "id_turno", "id_cliente", "id_vehiculo", "fecha_hora", "notas"
    )


def appointments_per_day(turno: DataFrame) -> DataFrame:
    return turno.groupBy(F.to_date("fecha_hora").alias("dia"), norm("estado").alias("estado")).agg(
        F.count(F.lit(1)).alias("turnos")
    )


def repairs_after_sale(reparacion: DataFrame, reparacion_repuesto: DataFrame, venta: DataFrame, detalle_venta: DataFrame) -> DataFrame:
    """Each repair with the latest sale of its vehicle up to the day it began.

    Sales and repairs are first reduced to one row per vehicle and day, so the ordered part is as small
    as the calendar for any vehicle, and repairs find their sale by vehicle and day."""
    sold = (
        detalle_venta.select("id_venta", "id_vehiculo").join(venta.select("id_venta", "fecha", F.col("id_cliente").alias("comprador")), "id_venta")
        .groupBy("id_vehiculo", F.to_date("fecha").alias("dia")).agg(F.max(F.struct("fecha", "id_venta", "comprador")).alias("venta")))
    repaired = reparacion.select("id_vehiculo", F.col("fecha_inicio").alias("dia")).distinct()
    so_far = Window.partitionBy("id_vehiculo").orderBy("dia")
    latest = repaired.join(sold, ["id_vehiculo", "dia"], "full").withColumn("venta", F.last("venta", ignorenulls=True).over(so_far)).where("venta IS NOT NULL")
    sums = line_sums(distinct_lines(reparacion_repuesto), "id_reparacion").select("id_reparacion", "suma")
    return (
        reparacion.select("id_reparacion", "id_vehiculo", "id_cliente", F.col("fecha_inicio").alias("dia"))
        .join(latest, ["id_vehiculo", "dia"]).join(sums, "id_reparacion", "left")
        .select(
            "id_reparacion", "id_vehiculo", "venta.id_venta", F.datediff("dia", F.to_date("venta.fecha")).alias("dias"),
            F.coalesce(F.col("id_cliente") == F.col("venta.comprador"), F.lit(False)).alias("mismo_cliente"), money0(F.col("suma")).alias("importe")))


def parts_used_together(reparacion_repuesto: DataFrame, least: int) -> DataFrame:
    """Pairs of parts used in the same `least` or more repairs, with how often one brings the other and
    how much more often than by chance (lift).

    Parts in fewer repairs than that can be in no pair and go first. Pairs are counted where they are
    joined, so what is shuffled is bounded by the catalog of parts and not by the repairs."""
    used = reparacion_repuesto.select("id_reparacion", "id_repuesto").where("id_reparacion IS NOT NULL")
    repairs = used.agg(F.countDistinct("id_reparacion")).first()[0]
    used = used.where("id_repuesto IS NOT NULL").distinct()
    parts = used.groupBy("id_repuesto").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    frequent = used.join(parts, "id_repuesto", "left_semi")
    a, b = (frequent.select("id_reparacion", F.col("id_repuesto").alias(c)) for c in ("id_a", "id_b"))
    pairs = a.join(b, "id_reparacion").where("id_a < id_b").groupBy("id_a", "id_b").agg(F.count(F.lit(1)).alias("reparaciones")).where(F.col("reparaciones") >= least)
    of_a, of_b = (parts.select(F.col("id_repuesto").alias(c), F.col("n").cast("double").alias(n)) for c, n in (("id_a", "n_a"), ("id_b", "n_b")))
    both = F.col("reparaciones")
    return pairs.join(of_a, "id_a").join(of_b, "id_b").select(
        "id_a", "id_b", "reparaciones", (both / F.col("n_a")).alias("confianza_ab"), (both / F.col("n_b")).alias("confianza_ba"),
        (both * F.lit(float(repairs)) / (F.col("n_a") * F.col("n_b"))).alias("lift"))


def as_date(value) -> dt.date:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return value.date() if isinstance(value, dt.datetime) else value
