"""Report jobs: each reads the tables of one database folder and returns a DataFrame.

Beside each job stands the same question written as plain SQL over tables registered as
views under their own names; the test suite runs that SQL in DuckDB and compares.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorledger.operators import lines as L
from motorledger.operators import reports as R
from motorledger.operators import stock as S
from motorledger.operators.lines import with_new_totals
from motorledger.sources.tables import Tables, new_output_dir, write_parquet

# Sale and repair line amounts, shared by the SQL below.
_SALE_SUMS = "(SELECT id_venta, count(*) AS lineas, sum(cantidad * precio_unit) AS suma FROM detalle_venta GROUP BY id_venta)"
_REPAIR_SUMS = (
    "(SELECT id_reparacion, count(*) AS lineas, sum(cantidad * precio_unit) AS suma "
    "FROM (SELECT DISTINCT * FROM reparacion_repuesto) GROUP BY id_reparacion)"
)


def client_basic_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity and email of every client; phone and address are not shown."""
    return R.client_basic(Tables(spark, tables_dir)["cliente"])


CLIENT_BASIC_VIEW_SQL = "SELECT id_cliente, dni, nombre, apellido, email FROM cliente"


def client_by_dni(spark: SparkSession, tables_dir: str, dni: str = "20000123") -> DataFrame:
    """The client or clients holding one national id number."""
    return R.client_by_dni(Tables(spark, tables_dir)["cliente"], dni)


CLIENT_BY_DNI_SQL = (
    "SELECT id_cliente, nombre, apellido, email FROM cliente WHERE rtrim(dni, ' ') = rtrim('20000123', ' ')"
)


def clients_by_dnis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In one pass, the clients for every national id number named in the request feed."""
    t = Tables(spark, tables_dir)
    return R.clients_by_dnis(t["cliente"], t["solicitud_cliente"].select("dni"))


CLIENTS_BY_DNIS_SQL = """
SELECT id_cliente, dni, nombre, apellido, email FROM cliente
WHERE rtrim(dni, ' ') IN (SELECT rtrim(dni, ' ') FROM solicitud_cliente WHERE dni IS NOT NULL)
"""


def clients_by_surname(spark: SparkSession, tables_dir: str, apellido: str = "Alando") -> DataFrame:
    """All clients with a surname, ignoring case and trailing spaces."""
    return R.clients_by_surname(Tables(spark, tables_dir)["cliente"], apellido)


CLIENTS_BY_SURNAME_SQL = (
    "SELECT id_cliente, dni, nombre, apellido FROM cliente WHERE lower(rtrim(apellido, ' ')) = lower(rtrim('Alando', ' '))"
)


def delete_blockers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client, the sales, appointments and repairs that forbid deleting it."""
    t = Tables(spark, tables_dir)
    return R.delete_blockers(t["cliente"], t["venta"], t["turno"], t["reparacion"])


DELETE_BLOCKERS_SQL = """
WITH v AS (SELECT id_cliente, count(*) n FROM venta GROUP BY 1),
     t AS (SELECT id_cliente, count(*) n FROM turno GROUP BY 1),
     r AS (SELECT id_cliente, count(*) n FROM reparacion GROUP BY 1)
SELECT c.id_cliente, coalesce(v.n, 0) AS ventas, coalesce(t.n, 0) AS turnos, coalesce(r.n, 0) AS reparaciones
FROM (SELECT DISTINCT id_cliente FROM cliente) c
LEFT JOIN v USING (id_cliente) LEFT JOIN t USING (id_cliente) LEFT JOIN r USING (id_cliente)
WHERE v.n IS NOT NULL OR t.n IS NOT NULL OR r.n IS NOT NULL
"""


def deletable_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients no sale, appointment or repair references, so they could be deleted now."""
    t = Tables(spark, tables_dir)
    return R.deletable_clients(t["cliente"], t["venta"], t["turno"], t["reparacion"])


DELETABLE_CLIENTS_SQL = """
SELECT id_cliente, dni, nombre, apellido FROM cliente c
WHERE NOT EXISTS (SELECT 1 FROM venta v WHERE v.id_cliente = c.id_cliente)
  AND NOT EXISTS (SELECT 1 FROM turno t WHERE t.id_cliente = c.id_cliente)
  AND NOT EXISTS (SELECT 1 FROM reparacion r WHERE r.id_cliente = c.id_cliente)
"""


def sale_lines_with_subtotal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale lines with subtotal = cantidad * precio_unit."""
    return L.with_subtotal(Tables(spark, tables_dir)["detalle_venta"])


SALE_LINES_WITH_SUBTOTAL_SQL = "SELECT *, cantidad * precio_unit AS subtotal FROM detalle_venta"


def repair_lines_with_subtotal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct repair part lines with their subtotal."""
    return L.with_subtotal(L.distinct_lines(Tables(spark, tables_dir)["reparacion_repuesto"]))


REPAIR_LINES_WITH_SUBTOTAL_SQL = (
    "SELECT *, cantidad * precio_unit AS subtotal FROM (SELECT DISTINCT * FROM reparacion_repuesto)"
)


def sales_with_calc_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale beside total_calc, the sum of its lines (NULL without lines)."""
    t = Tables(spark, tables_dir)
    return L.headers_with_calc_total(t["venta"], t["detalle_venta"], "id_venta")


SALES_WITH_CALC_TOTAL_SQL = f"SELECT v.*, s.suma AS total_calc FROM venta v LEFT JOIN {_SALE_SUMS} s USING (id_venta)"


def repairs_with_calc_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every repair beside total_calc, the sum of its distinct part lines."""
    t = Tables(spark, tables_dir)
    return L.headers_with_calc_total(t["reparacion"], L.distinct_lines(t["reparacion_repuesto"]), "id_reparacion")


REPAIRS_WITH_CALC_TOTAL_SQL = (
    f"SELECT r.*, s.suma AS total_calc FROM reparacion r LEFT JOIN {_REPAIR_SUMS} s USING (id_reparacion)"
)


def vehicles_per_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles of every brand, any status, 0 for brands with none."""
    t = Tables(spark, tables_dir)
    return R.vehicles_per_brand(t["marca"], t["vehiculo"])


VEHICLES_PER_BRAND_SQL = """
SELECT m.id_marca, m.nombre, coalesce(c.n, 0) AS vehiculos FROM marca m
LEFT JOIN (SELECT id_marca, count(*) n FROM vehiculo GROUP BY 1) c USING (id_marca)
"""


def user_ages(spark: SparkSession, tables_dir: str, as_of: str = "2026-01-01") -> DataFrame:
    """Age in whole years of every staff user on a date."""
    return R.user_ages(Tables(spark, tables_dir)["usuario"], as_of)


USER_AGES_SQL = """
SELECT id_usuario, fecha_nacimiento,
  2026 - year(fecha_nacimiento)
  - CASE WHEN month(fecha_nacimiento) * 100 + day(fecha_nacimiento) > 101 THEN 1 ELSE 0 END AS edad
FROM usuario
"""


def double_sold_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles found on more than one sale line."""
    t = Tables(spark, tables_dir)
    return R.double_sold_vehicles(t["detalle_venta"], t["vehiculo"])


DOUBLE_SOLD_VEHICLES_SQL = """
SELECT d.id_vehiculo, d.lineas, d.ventas, v.estado FROM
 (SELECT id_vehiculo, count(*) lineas, count(DISTINCT id_venta) ventas FROM detalle_venta GROUP BY 1 HAVING count(*) >= 2) d
LEFT JOIN vehiculo v USING (id_vehiculo)
"""


def stock_status_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles whose status disagrees with the sale lines."""
    t = Tables(spark, tables_dir)
    return R.stock_status_mismatch(t["vehiculo"], t["detalle_venta"])


STOCK_STATUS_MISMATCH_SQL = """
SELECT id_vehiculo, estado, problema FROM (
  SELECT v.id_vehiculo, v.estado,
    CASE WHEN lower(rtrim(v.estado, ' ')) = 'vendido' AND l.id_vehiculo IS NULL THEN 'vendido_sin_linea'
         WHEN l.id_vehiculo IS NOT NULL AND lower(rtrim(v.estado, ' ')) IS DISTINCT FROM 'vendido' THEN 'linea_sin_vendido'
    END AS problema
  FROM vehiculo v LEFT JOIN (SELECT DISTINCT id_vehiculo FROM detalle_venta) l USING (id_vehiculo)
) WHERE problema IS NOT NULL
"""


def total_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and repairs whose stored total differs from the sum of their lines."""
    t = Tables(spark, tables_dir)
    return R.total_drift(t["venta"], t["detalle_venta"], t["reparacion"], t["reparacion_repuesto"])


TOTAL_DRIFT_SQL = f"""
SELECT 'venta' AS destino, id_venta AS id, total, coalesce(s.suma, 0) AS calc, total - coalesce(s.suma, 0) AS diferencia
FROM venta LEFT JOIN {_SALE_SUMS} s USING (id_venta) WHERE total <> coalesce(s.suma, 0)
UNION ALL
SELECT 'reparacion', id_reparacion, total, coalesce(s.suma, 0), total - coalesce(s.suma, 0)
FROM reparacion LEFT JOIN {_REPAIR_SUMS} s USING (id_reparacion) WHERE total <> coalesce(s.suma, 0)
"""


def stock_by_brand_and_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles and list value per brand and normalized status."""
    t = Tables(spark, tables_dir)
    return R.stock_by_brand_and_status(t["vehiculo"], t["marca"])


STOCK_BY_BRAND_AND_STATUS_SQL = """
SELECT g.id_marca, m.nombre AS marca, g.estado, g.vehiculos, g.valor FROM
 (SELECT id_marca, lower(rtrim(estado, ' ')) AS estado, count(*) vehiculos, sum(precio) valor FROM vehiculo GROUP BY 1, 2) g
LEFT JOIN marca m USING (id_marca)
"""


def client_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per client: purchases, sale amounts, repairs, repair amounts, appointments."""
    t = Tables(spark, tables_dir)
    return R.client_activity_summary(
        t["cliente"], t["venta"], t["detalle_venta"], t["reparacion"], t["reparacion_repuesto"], t["turno"]
    )


CLIENT_ACTIVITY_SUMMARY_SQL = f"""
WITH sv AS (SELECT v.id_cliente, count(*) n, sum(s.suma) imp FROM venta v LEFT JOIN {_SALE_SUMS} s USING (id_venta) GROUP BY 1),
     sr AS (SELECT r.id_cliente, count(*) n, sum(s.suma) imp FROM reparacion r LEFT JOIN {_REPAIR_SUMS} s USING (id_reparacion) GROUP BY 1),
     st AS (SELECT id_cliente, count(*) n FROM turno GROUP BY 1)
SELECT c.id_cliente, coalesce(sv.n, 0) ventas, coalesce(sv.imp, 0) importe_ventas,
       coalesce(sr.n, 0) reparaciones, coalesce(sr.imp, 0) importe_reparaciones, coalesce(st.n, 0) turnos
FROM cliente c LEFT JOIN sv USING (id_cliente) LEFT JOIN sr USING (id_cliente) LEFT JOIN st USING (id_cliente)
"""


def vehicle_service_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle: repairs, first and last repair dates and parts spend."""
    t = Tables(spark, tables_dir)
    return R.vehicle_service_history(t["reparacion"], t["reparacion_repuesto"])


VEHICLE_SERVICE_HISTORY_SQL = f"""
SELECT r.id_vehiculo, count(*) reparaciones, min(fecha_inicio) primera, max(fecha_inicio) ultima,
       coalesce(sum(s.suma), 0) importe
FROM reparacion r LEFT JOIN {_REPAIR_SUMS} s USING (id_reparacion) GROUP BY 1
"""


def supplier_parts_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spare parts used in repairs per month and supplier: parts, units and amount."""
    t = Tables(spark, tables_dir)
    return R.supplier_parts_by_month(t["reparacion_repuesto"], t["reparacion"], t["repuesto"])


SUPPLIER_PARTS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', r.fecha_inicio) AS DATE) AS mes, p.id_proveedor, count(DISTINCT l.id_repuesto) AS repuestos,
  CAST(sum(l.cantidad) AS BIGINT) AS unidades, CAST(sum(l.cantidad * l.precio_unit) AS DECIMAL(38,2)) AS importe
FROM (SELECT DISTINCT * FROM reparacion_repuesto) l LEFT JOIN reparacion r USING (id_reparacion) LEFT JOIN repuesto p USING (id_repuesto)
GROUP BY ALL
"""


def part_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Use of each spare part across repair lines."""
    t = Tables(spark, tables_dir)
    return R.part_usage(t["reparacion_repuesto"], t["repuesto"])


PART_USAGE_SQL = """
SELECT u.id_repuesto, p.nombre, u.lineas, u.unidades, u.importe, u.reparaciones FROM
 (SELECT id_repuesto, count(DISTINCT id_detalle) lineas, sum(cantidad) unidades, sum(cantidad * precio_unit) importe,
         count(DISTINCT id_reparacion) reparaciones
  FROM (SELECT DISTINCT * FROM reparacion_repuesto) GROUP BY 1) u
LEFT JOIN repuesto p USING (id_repuesto)
"""


def seller_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller: sales, sale lines and amount sold from the lines."""
    t = Tables(spark, tables_dir)
    return R.seller_sales_summary(t["venta"], t["detalle_venta"])


SELLER_SALES_SUMMARY_SQL = f"""
SELECT v.id_usuario, count(*) ventas, coalesce(sum(s.lineas), 0) lineas, coalesce(sum(s.suma), 0) importe
FROM venta v LEFT JOIN {_SALE_SUMS} s USING (id_venta) GROUP BY 1
"""


def mechanic_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair orders per mechanic and normalized status."""
    return R.mechanic_workload(Tables(spark, tables_dir)["reparacion"])


MECHANIC_WORKLOAD_SQL = (
    "SELECT id_usuario, lower(rtrim(estado, ' ')) estado, count(*) reparaciones FROM reparacion GROUP BY 1, 2"
)


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales, lines, distinct buyers and amount from the lines."""
    t = Tables(spark, tables_dir)
    return R.monthly_sales(t["venta"], t["detalle_venta"])


MONTHLY_SALES_SQL = f"""
SELECT CAST(date_trunc('month', fecha) AS DATE) mes, count(*) ventas, count(DISTINCT id_cliente) clientes,
       coalesce(sum(s.lineas), 0) lineas, coalesce(sum(s.suma), 0) importe
FROM venta v LEFT JOIN {_SALE_SUMS} s USING (id_venta) GROUP BY 1
"""


def sales_by_payment_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales count and amount per payment method."""
    t = Tables(spark, tables_dir)
    return R.sales_by_payment_method(t["venta"], t["detalle_venta"])


SALES_BY_PAYMENT_METHOD_SQL = f"""
SELECT id_medio_pago, count(*) ventas, coalesce(sum(s.suma), 0) importe
FROM venta v LEFT JOIN {_SALE_SUMS} s USING (id_venta) GROUP BY 1
"""


def open_repairs_backlog(spark: SparkSession, tables_dir: str, as_of: str = "2026-01-01") -> DataFrame:
    """Repairs still open on a date and how many days they have been open."""
    return R.open_repairs_backlog(Tables(spark, tables_dir)["reparacion"], as_of)


OPEN_REPAIRS_BACKLOG_SQL = """
SELECT id_reparacion, id_vehiculo, lower(rtrim(estado, ' ')) estado, DATE '2026-01-01' - fecha_inicio AS dias
FROM reparacion WHERE lower(rtrim(estado, ' ')) IN ('pendiente', 'en_proceso') AND fecha_inicio <= DATE '2026-01-01'
"""


def upcoming_appointments(spark: SparkSession, tables_dir: str, as_of: str = "2025-12-01 00:00:00") -> DataFrame:
    """Pending workshop appointments from a moment on."""
    return R.upcoming_appointments(Tables(spark, tables_dir)["turno"], as_of)


UPCOMING_APPOINTMENTS_SQL = """
SELECT id_turno, id_cliente, id_vehiculo, fecha_hora, notas FROM turno
WHERE fecha_hora >= TIMESTAMP '2025-12-01 00:00:00' AND lower(rtrim(estado, ' ')) = 'pendiente'
"""


def appointments_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workshop appointment load per day and normalized status."""
    return R.appointments_per_day(Tables(spark, tables_dir)["turno"])


APPOINTMENTS_PER_DAY_SQL = (
    "SELECT CAST(fecha_hora AS DATE) dia, lower(rtrim(estado, ' ')) estado, count(*) turnos FROM turno GROUP BY 1, 2"
)


def unsellable_sale_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested new sale lines whose vehicle is already sold or retired."""
    t = Tables(spark, tables_dir)
    return S.unsellable_sale_lines(t["cambio_linea"], t["vehiculo"])


UNSELLABLE_SALE_LINES_SQL = """
SELECT c.id_cambio, c.lote, c.id_vehiculo, v.estado
FROM (SELECT DISTINCT id_cambio, lote, id_vehiculo FROM cambio_linea WHERE destino = 'venta' AND operacion = 'alta') c
JOIN vehiculo v USING (id_vehiculo) WHERE lower(rtrim(v.estado, ' ')) IN ('vendido', 'baja')
"""


def affected_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and repairs whose totals a batch of line changes can alter."""
    t = Tables(spark, tables_dir)
    return S.affected_parents(t["cambio_linea"], t["detalle_venta"], t["reparacion_repuesto"])


AFFECTED_PARENTS_SQL = """
SELECT DISTINCT 'venta' destino, id_venta id_padre FROM cambio_linea WHERE destino = 'venta' AND id_venta IS NOT NULL
UNION SELECT 'venta', d.id_venta FROM detalle_venta d
  WHERE d.id_venta IS NOT NULL AND d.id_detalle IN (SELECT id_detalle_venta FROM cambio_linea WHERE destino = 'venta')
UNION SELECT 'reparacion', id_reparacion FROM cambio_linea WHERE destino = 'reparacion' AND id_reparacion IS NOT NULL
UNION SELECT 'reparacion', r.id_reparacion FROM reparacion_repuesto r
  WHERE r.id_reparacion IS NOT NULL AND r.id_detalle IN (SELECT id_detalle_reparacion FROM cambio_linea WHERE destino = 'reparacion')
"""


def refresh_sale_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Re-sum the stored totals of exactly the sales a set of line changes touches. Only their new
    totals are written; returns every sale's total as it is then."""
    t, out = Tables(spark, tables_dir), out_dir or new_output_dir(spark, "refresh_sale_totals")
    refreshed = write_parquet(S.refresh_sale_totals(t["venta"], t["detalle_venta"], t["cambio_linea"]), os.path.join(out, "venta_totales"))
    return with_new_totals(t["venta"], refreshed, "id_venta")


REFRESH_SALE_TOTALS_SQL = f"""
WITH a AS (
  SELECT id_venta FROM cambio_linea WHERE destino = 'venta' AND id_venta IS NOT NULL
  UNION SELECT d.id_venta FROM detalle_venta d WHERE d.id_detalle IN (SELECT id_detalle_venta FROM cambio_linea WHERE destino = 'venta'))
SELECT v.id_venta, CASE WHEN v.id_venta IN (SELECT id_venta FROM a) THEN CAST(coalesce(s.suma, 0) AS DECIMAL(14,2)) ELSE v.total END total
FROM venta v LEFT JOIN {_SALE_SUMS} s USING (id_venta)
"""


def refresh_repair_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Re-sum the stored totals of exactly the repairs a set of part-line changes touches. Only their
    new totals are written; returns every repair's total as it is then."""
    t, out = Tables(spark, tables_dir), out_dir or new_output_dir(spark, "refresh_repair_totals")
    refreshed = write_parquet(S.refresh_repair_totals(t["reparacion"], t["reparacion_repuesto"], t["cambio_linea"]), os.path.join(out, "reparacion_totales"))
    return with_new_totals(t["reparacion"], refreshed, "id_reparacion")


REFRESH_REPAIR_TOTALS_SQL = f"""
WITH a AS (
  SELECT id_reparacion FROM cambio_linea WHERE destino = 'reparacion' AND id_reparacion IS NOT NULL
  UNION SELECT r.id_reparacion FROM reparacion_repuesto r
  WHERE r.id_detalle IN (SELECT id_detalle_reparacion FROM cambio_linea WHERE destino = 'reparacion'))
SELECT r.id_reparacion, CASE WHEN r.id_reparacion IN (SELECT id_reparacion FROM a)
  THEN CAST(coalesce(s.suma, 0) AS DECIMAL(12,2)) ELSE r.total END total
FROM reparacion r LEFT JOIN {_REPAIR_SUMS} s USING (id_reparacion)
"""


def repairs_after_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How soon sold vehicles come back to the workshop, for whom and at what parts cost: each repair
    with the latest sale of its vehicle before it."""
    t = Tables(spark, tables_dir)
    return R.repairs_after_sale(t["reparacion"], t["reparacion_repuesto"], t["venta"], t["detalle_venta"])


REPAIRS_AFTER_SALE_SQL = f"""
SELECT id_reparacion, id_vehiculo, id_venta, fecha_inicio - fecha::DATE AS dias, mismo_cliente, coalesce(suma, 0) AS importe
FROM (SELECT r.id_reparacion, r.id_vehiculo, v.id_venta, r.fecha_inicio, v.fecha, coalesce(r.id_cliente = v.id_cliente, false) AS mismo_cliente,
             row_number() OVER (PARTITION BY r.id_reparacion ORDER BY v.fecha DESC, v.id_venta DESC) AS n
      FROM reparacion r JOIN detalle_venta d USING (id_vehiculo) JOIN venta v ON v.id_venta = d.id_venta AND v.fecha::DATE <= r.fecha_inicio)
LEFT JOIN {_REPAIR_SUMS} s USING (id_reparacion) WHERE n = 1
"""


def parts_used_together(spark: SparkSession, tables_dir: str, minimo: int = 2) -> DataFrame:
    """Spare parts used in the same repairs, as a basis for service kits."""
    return R.parts_used_together(Tables(spark, tables_dir)["reparacion_repuesto"], minimo)


PARTS_USED_TOGETHER_SQL = """
WITH used AS (SELECT DISTINCT id_reparacion, id_repuesto FROM reparacion_repuesto WHERE id_reparacion IS NOT NULL),
     parts AS (SELECT id_repuesto, count(*) AS n FROM used GROUP BY id_repuesto)
SELECT a.id_repuesto AS id_a, b.id_repuesto AS id_b, count(*) AS reparaciones, count(*) / any_value(p.n) AS confianza_ab,
       count(*) / any_value(q.n) AS confianza_ba, count(*) * (SELECT count(DISTINCT id_reparacion) FROM used) / (any_value(p.n) * any_value(q.n)) AS lift
FROM used a JOIN used b ON a.id_reparacion = b.id_reparacion AND a.id_repuesto < b.id_repuesto
JOIN parts p ON p.id_repuesto = a.id_repuesto JOIN parts q ON q.id_repuesto = b.id_repuesto
GROUP BY 1, 2 HAVING count(*) >= 2
"""
