"""Deterministic synthetic tables built from a distributed number series.

Every generator is a projection of `spark.range`, so rows are produced in parallel on the
executors with no driver loop and no cross join; the same i always yields the same row.
Sizes scale with a whole factor f: row counts and cycle lengths grow with it, while the
literal catalogs (roles, staff, brands, payment methods) stay fixed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorledger.schema import MONEY, SALE_TOTAL, SUBTOTAL

DEFAULT_AS_OF = dt.datetime(2025, 6, 15, 12, 0, 0)
MAX_VEHICLES = 17_575_999  # beyond this, three base-26 letters no longer name i div 1000
MAX_CLIENT_BATCH = 10_000_000  # beyond this the batch's id numbers reach the seed's


def number_series(spark: SparkSession, n: int = 5000) -> DataFrame:
    """The whole numbers 1..n in column i (n = 0 gives no rows)."""
    if n < 0:
        raise ValueError("n must be at least 0")
    return spark.range(1, n + 1).select(F.col("id").alias("i"))


def _i() -> Column:
    return F.col("i")


def pad(c: Column, width: int) -> Column:
    """Zero-pad a whole number to a width."""
    return F.lpad(c.cast("string"), width, "0")


def cycle(m: int) -> Column:
    """(i - 1) % m + 1: round robin over 1..m."""
    return ((_i() - 1) % m + 1).cast("bigint")


def letter(k: int) -> Column:
    """The capital letter with code 65 + (i + k) % 26."""
    return F.char(F.lit(65) + (_i() + k) % 26)


def _check_factor(f: int) -> None:
    if f < 1 or int(f) != f:
        raise ValueError("the scale factor f is a whole number from 1")


def _ts(value) -> Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def generate_clients(spark: SparkSession, f: int = 1) -> DataFrame:
    """Seed clients: id numbers 40000000 + i, phones 1130 + pad(i, 7)."""
    _check_factor(f)
    s = _i().cast("string")
    return number_series(spark, 200 * f).select(
        _i().alias("id_cliente"),
        (F.lit(40000000) + _i()).cast("string").alias("dni"),
        F.concat(F.lit("Nombre"), s).alias("nombre"),
        F.concat(F.lit("Apellido"), s).alias("apellido"),
        F.concat(F.lit("1130"), pad(_i(), 7)).alias("telefono"),
        F.concat(F.lit("cliente"), s, F.lit("@mail.com")).alias("email"),
        F.concat(F.lit("Calle Falsa "), s).alias("direccion"),
    )


def generate_client_batch(spark: SparkSession, n: int = 5000) -> DataFrame:
    """The volume batch of clients: id numbers 30000000 + i, phones 15 + pad(i, 8).
    Ids are assigned when the batch is inserted."""
    if n < 0 or n > MAX_CLIENT_BATCH:
        raise ValueError(f"n must lie between 0 and {MAX_CLIENT_BATCH}")
    s = _i().cast("string")
    return number_series(spark, n).select(
        _i(),
        (F.lit(30000000) + _i()).cast("string").alias("dni"),
        F.concat(F.lit("Nombre"), s).alias("nombre"),
        F.concat(F.lit("Apellido"), s).alias("apellido"),
        F.concat(F.lit("15"), pad(_i(), 8)).alias("telefono"),
        F.concat(F.lit("cliente"), s, F.lit("@mail.com")).alias("email"),
        F.concat(F.lit("Calle "), s).alias("direccion"),
    )


def _plate() -> Column:
    """Old-format plates up to i = 50, new-format ones after; from i = 1000 the letters spell
    i div 1000 in base 26 so that every plate stays distinct."""
    q = F.floor(_i() / 1000)
    x = F.char(F.lit(65) + F.floor(q / 676) % 26)
    y = F.char(F.lit(65) + F.floor(q / 26) % 26)
    z = F.char(F.lit(65) + q % 26)
    return (
        F.when(_i() <= 50, F.concat(letter(0), letter(0), letter(0), pad(_i(), 3)))
        .when(_i() < 1000, F.concat(letter(0), letter(3), pad(_i(), 3), letter(5), letter(7)))
        .otherwise(F.concat(x, x, pad(_i() % 1000, 3), y, z))
    )


def generate_vehicles(spark: SparkSession, f: int = 1) -> DataFrame:
    """Vehicles: brand round robin, model-year cycle, VIN, two plate formats, price, mileage."""
    _check_factor(f)
    n = 400 * f
    if n > MAX_VEHICLES:
        raise ValueError(f"at most {MAX_VEHICLES} vehicles")
    return number_series(spark, n).select(
        _i().alias("id_vehiculo"),
        cycle(10).alias("id_marca"),
        F.concat(F.lit("Modelo "), _i().cast("string")).alias("modelo"),
        (F.lit(2010) + _i() % 12).cast("int").alias("anio"),
        F.concat(F.lit("V"), pad(_i(), 16)).alias("vin"),
        _plate().alias("patente"),
        (F.lit(1500000) + F.lit(1500) * _i()).cast(MONEY).alias("precio"),
        F.lit("disponible").alias("estado"),
        F.when(_i() <= 50, F.lit(0)).otherwise(F.lit(8000) + F.lit(20) * _i()).cast("int").alias("kilometraje"),
    )


def generate_suppliers(spark: SparkSession, f: int = 1) -> DataFrame:
    _check_factor(f)
    s = _i().cast("string")
    return number_series(spark, 100 * f).select(
        _i().alias("id_proveedor"),
        F.concat(F.lit("Proveedor "), s).alias("nombre"),
        F.concat(F.lit("1145"), pad(_i(), 7)).alias("telefono"),
        F.concat(F.lit("prov"), s, F.lit("@mail.com")).alias("email"),
    )


def generate_parts(spark: SparkSession, f: int = 1) -> DataFrame:
    _check_factor(f)
    return number_series(spark, 200 * f).select(
        _i().alias("id_repuesto"),
        F.concat(F.lit("Repuesto "), _i().cast("string")).alias("nombre"),
        (F.lit(500) + F.lit(10) * _i()).cast(MONEY).alias("precio"),
        cycle(100 * f).alias("id_proveedor"),
    )


def generate_appointments(spark: SparkSession, f: int = 1, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Pending appointments 0 to 19 days after as_of, time of day kept."""
    _check_factor(f)
    return number_series(spark, 400 * f).select(
        _i().alias("id_turno"),
        cycle(200 * f).alias("id_cliente"),
        cycle(100 * f).alias("id_vehiculo"),
        F.timestamp_add("DAY", (_i() % 20).cast("int"), _ts(as_of)).cast("timestamp_ntz").alias("fecha_hora"),
        F.lit("pendiente").alias("estado"),
        F.lit("Turno generado automaticamente").alias("notas"),
    )


def generate_sales(spark: SparkSession, f: int = 1, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sale headers 0 to 19 days before as_of, total 0 before any line exists."""
    _check_factor(f)
    return number_series(spark, 100 * f).select(
        _i().alias("id_venta"),
        cycle(200 * f).alias("id_cliente"),
        F.lit(2).cast("bigint").alias("id_usuario"),
        F.timestamp_add("DAY", -(_i() % 20).cast("int"), _ts(as_of)).cast("timestamp_ntz").alias("fecha"),
        F.lit(1).cast("bigint").alias("id_medio_pago"),
        F.lit(0).cast(SALE_TOTAL).alias("total"),
    )


def generate_sale_lines(spark: SparkSession, f: int = 1) -> DataFrame:
    """One line per sale, each selling the distinct vehicle 100f + i."""
    _check_factor(f)
    price = (F.lit(1600000) + F.lit(20) * _i()).cast(MONEY)
    return number_series(spark, 100 * f).select(
        _i().alias("id_detalle"),
        _i().alias("id_venta"),
        (F.lit(100 * f) + _i()).cast("bigint").alias("id_vehiculo"),
        F.lit(1).alias("cantidad"),
        price.alias("precio_unit"),
        (F.lit(1).cast("decimal(10,0)") * price).cast(SUBTOTAL).alias("subtotal"),
    )


def generate_repairs(spark: SparkSession, f: int = 1, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open repairs started 0 to 9 days before the date of as_of."""
    _check_factor(f)
    day = F.to_date(_ts(as_of))
    return number_series(spark, 200 * f).select(
        _i().alias("id_reparacion"),
        cycle(100 * f).alias("id_vehiculo"),
        cycle(200 * f).alias("id_cliente"),
        F.lit(3).cast("bigint").alias("id_usuario"),
        F.date_sub(day, (_i() % 10).cast("int")).alias("fecha_inicio"),
        F.lit(None).cast("date").alias("fecha_fin"),
        F.lit("en_proceso").alias("estado"),
        F.lit(0).cast(MONEY).alias("total"),
    )


def generate_repair_lines(spark: SparkSession, f: int = 1) -> DataFrame:
    """Two equal part lines per repair."""
    _check_factor(f)
    price = F.lit(800).cast(MONEY)
    return number_series(spark, 400 * f).select(
        _i().alias("id_detalle"),
        cycle(200 * f).alias("id_reparacion"),
        cycle(200 * f).alias("id_repuesto"),
        F.lit(1).alias("cantidad"),
        price.alias("precio_unit"),
        (F.lit(1).cast("decimal(10,0)") * price).cast(SUBTOTAL).alias("subtotal"),
    )


# Literal catalog rows of the seed load, in id order.
ROLE_NAMES = ["Administrador", "Vendedor", "Mecanico"]
BRAND_NAMES = ["Ford", "Chevrolet", "Toyota", "Honda", "Nissan", "BMW", "Audi", "Peugeot", "Renault", "Volkswagen"]
PAYMENT_METHOD_NAMES = ["Efectivo", "Tarjeta Débito", "Tarjeta Crédito", "Transferencia", "MercadoPago"]
# Seed staff: (nombre, apellido, dni, birth date, email, id_rol).
SEED_USERS = [
    ("Admin", "General", "12345678", dt.date(1990, 1, 1), "admin@mail.com", 1),
    ("Juan", "Ventas", "23456789", dt.date(1992, 5, 5), "ventas@mail.com", 2),
    ("Pedro", "Mecanico", "34567890", dt.date(1989, 9, 9), "mecanico@mail.com", 3),
]


def seed_dimensions(spark: SparkSession, as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The literal catalogs: roles, staff users, brands and payment methods, all columns."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    rol = spark.createDataFrame(list(enumerate(ROLE_NAMES, 1)), "id_rol bigint, nombre string")
    marca = spark.createDataFrame(list(enumerate(BRAND_NAMES, 1)), "id_marca bigint, nombre string")
    medio = spark.createDataFrame(list(enumerate(PAYMENT_METHOD_NAMES, 1)), "id_medio_pago bigint, nombre string")
    usuario = spark.createDataFrame(
        [(i, n, a, d, b, bytearray(b"\x00"), e, r, True, as_of) for i, (n, a, d, b, e, r) in enumerate(SEED_USERS, 1)],
        "id_usuario bigint, nombre string, apellido string, dni string, fecha_nacimiento date, "
        "password_hash binary, email string, id_rol bigint, is_activo boolean, creado_en timestamp_ntz",
    )
    return {"rol": rol, "usuario": usuario, "marca": marca, "medio_pago": medio}


# The same rows in SQL, at their smallest size.

NUMBER_SERIES_SQL = "SELECT range AS i FROM range(1, 5001)"

SEED_DIMENSIONS_SQL = """
SELECT * FROM (VALUES
 ('rol', 1, 'Administrador'), ('rol', 2, 'Vendedor'), ('rol', 3, 'Mecanico'),
 ('usuario', 1, 'Admin'), ('usuario', 2, 'Juan'), ('usuario', 3, 'Pedro'),
 ('marca', 1, 'Ford'), ('marca', 2, 'Chevrolet'), ('marca', 3, 'Toyota'), ('marca', 4, 'Honda'), ('marca', 5, 'Nissan'),
 ('marca', 6, 'BMW'), ('marca', 7, 'Audi'), ('marca', 8, 'Peugeot'), ('marca', 9, 'Renault'), ('marca', 10, 'Volkswagen'),
 ('medio_pago', 1, 'Efectivo'), ('medio_pago', 2, 'Tarjeta Débito'), ('medio_pago', 3, 'Tarjeta Crédito'),
 ('medio_pago', 4, 'Transferencia'), ('medio_pago', 5, 'MercadoPago')) t(tabla, id, nombre)
"""

GENERATE_CLIENTS_SQL = """
SELECT range AS id_cliente, CAST(40000000 + range AS VARCHAR) dni, 'Nombre' || range nombre, 'Apellido' || range apellido,
  '1130' || lpad(CAST(range AS VARCHAR), 7, '0') telefono, 'cliente' || range || '@mail.com' email, 'Calle Falsa ' || range direccion
FROM range(1, 201)
"""

GENERATE_CLIENT_BATCH_SQL = """
SELECT range AS i, CAST(30000000 + range AS VARCHAR) dni, 'Nombre' || range nombre, 'Apellido' || range apellido,
  '15' || lpad(CAST(range AS VARCHAR), 8, '0') telefono, 'cliente' || range || '@mail.com' email, 'Calle ' || range direccion
FROM range(1, 5001)
"""

GENERATE_VEHICLES_SQL = """
SELECT i AS id_vehiculo, (i - 1) % 10 + 1 id_marca, 'Modelo ' || i modelo, 2010 + i % 12 anio,
  'V' || lpad(CAST(i AS VARCHAR), 16, '0') vin,
  CASE WHEN i <= 50 THEN chr(65 + i % 26) || chr(65 + i % 26) || chr(65 + i % 26) || lpad(CAST(i AS VARCHAR), 3, '0')
       ELSE chr(65 + i % 26) || chr(65 + (i + 3) % 26) || lpad(CAST(i AS VARCHAR), 3, '0') || chr(65 + (i + 5) % 26) || chr(65 + (i + 7) % 26)
  END patente,
  CAST(1500000 + 1500 * i AS DECIMAL(12,2)) precio, 'disponible' estado,
  CASE WHEN i <= 50 THEN 0 ELSE 8000 + 20 * i END kilometraje
FROM (SELECT CAST(range AS INTEGER) AS i FROM range(1, 401))
"""

GENERATE_SUPPLIERS_SQL = """
SELECT range id_proveedor, 'Proveedor ' || range nombre, '1145' || lpad(CAST(range AS VARCHAR), 7, '0') telefono,
  'prov' || range || '@mail.com' email FROM range(1, 101)
"""

GENERATE_PARTS_SQL = """
SELECT range id_repuesto, 'Repuesto ' || range nombre, CAST(500 + 10 * range AS DECIMAL(12,2)) precio, (range - 1) % 100 + 1 id_proveedor
FROM range(1, 201)
"""

GENERATE_APPOINTMENTS_SQL = """
SELECT range id_turno, (range - 1) % 200 + 1 id_cliente, (range - 1) % 100 + 1 id_vehiculo,
  TIMESTAMP '2025-06-15 12:00:00' + (range % 20) * INTERVAL 1 DAY fecha_hora, 'pendiente' estado,
  'Turno generado automaticamente' notas
FROM range(1, 401)
"""

GENERATE_SALES_SQL = """
SELECT range id_venta, (range - 1) % 200 + 1 id_cliente, 2 id_usuario,
  TIMESTAMP '2025-06-15 12:00:00' - (range % 20) * INTERVAL 1 DAY fecha, 1 id_medio_pago, CAST(0 AS DECIMAL(14,2)) total
FROM range(1, 101)
"""

GENERATE_SALE_LINES_SQL = """
SELECT range id_detalle, range id_venta, 100 + range id_vehiculo, 1 cantidad,
  CAST(1600000 + 20 * range AS DECIMAL(12,2)) precio_unit, CAST(1600000 + 20 * range AS DECIMAL(23,2)) subtotal
FROM range(1, 101)
"""

GENERATE_REPAIRS_SQL = """
SELECT range id_reparacion, (range - 1) % 100 + 1 id_vehiculo, (range - 1) % 200 + 1 id_cliente, 3 id_usuario,
  CAST(DATE '2025-06-15' - CAST(range % 10 AS INTEGER) AS DATE) fecha_inicio, CAST(NULL AS DATE) fecha_fin,
  'en_proceso' estado, CAST(0 AS DECIMAL(12,2)) total
FROM range(1, 201)
"""

GENERATE_REPAIR_LINES_SQL = """
SELECT range id_detalle, (range - 1) % 200 + 1 id_reparacion, (range - 1) % 200 + 1 id_repuesto, 1 cantidad,
  CAST(800 AS DECIMAL(12,2)) precio_unit, CAST(800 AS DECIMAL(23,2)) subtotal
FROM range(1, 401)
"""
