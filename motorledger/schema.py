"""Declared model of the dealership and repair-workshop database.

Every stored table is described once here: its columns and Spark types, which columns are
required, the character limits of text columns, the unique columns, the references to other
tables and the value rules. Readers, the integrity audit, the change jobs and the layout
writer are all driven by these specs, so a rule is stated in one place only.

Column names and status values keep their Spanish names; they are the names shared with
the people who load and read these tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DATE = T.DateType()
TS = T.TimestampNTZType()
BOOL = T.BooleanType()
BIN = T.BinaryType()
MONEY = T.DecimalType(12, 2)
SALE_TOTAL = T.DecimalType(14, 2)
SUBTOTAL = T.DecimalType(23, 2)
SUM_MONEY = T.DecimalType(38, 2)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = True
    max_chars: int | None = None  # text limit in characters
    max_bytes: int | None = None  # binary limit in bytes


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str  # parent table name
    parent_key: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    # Columns that must hold a value of a literal catalog that has no table of its own.
    literal_refs: tuple[tuple[str, tuple[int, ...]], ...] = ()
    statuses: tuple[str, ...] = ()  # allowed values of `estado`, compared normalized
    positive: tuple[str, ...] = ()  # amounts that must be above 0
    non_negative: tuple[str, ...] = ()  # amounts that must be at least 0
    sort_by: tuple[str, ...] = ()  # columns the stored copy is range-sorted by

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")


def _c(name, dtype, required=True, chars=None, nbytes=None) -> Column:
    return Column(name, dtype, required, chars, nbytes)


# Allowed statuses per table (each table has its own spelling of "cancelled").
VEHICLE_STATUSES = ("disponible", "reservado", "vendido", "baja")
APPOINTMENT_STATUSES = ("pendiente", "realizado", "cancelado")
REPAIR_STATUSES = ("pendiente", "en_proceso", "finalizada", "cancelada")

# Literal catalogs without a table: staff roles (1 admin, 2 seller, 3 mechanic) and payment
# methods (1 cash, 2 debit, 3 credit, 4 transfer, 5 wallet).
ROLE_IDS = (1, 2, 3)
PAYMENT_METHOD_IDS = (1, 2, 3, 4, 5)

TABLES: dict[str, TableSpec] = {}


def _add(spec: TableSpec) -> None:
    TABLES[spec.name] = spec


_add(TableSpec(
    "marca",
    (_c("id_marca", LONG), _c("nombre", STR, chars=60)),
    unique=("nombre",),
))
_add(TableSpec(
    "usuario",
    (
        _c("id_usuario", LONG), _c("nombre", STR, chars=50), _c("apellido", STR, chars=50),
        _c("dni", STR, chars=15), _c("fecha_nacimiento", DATE), _c("password_hash", BIN, nbytes=256),
        _c("email", STR, chars=100), _c("id_rol", LONG), _c("is_activo", BOOL), _c("creado_en", TS),
    ),
    unique=("dni", "email"),
    literal_refs=(("id_rol", ROLE_IDS),),
))
_add(TableSpec(
    "repuesto",
    (_c("id_repuesto", LONG), _c("nombre", STR, chars=80), _c("precio", MONEY), _c("id_proveedor", LONG)),
    unique=("nombre",),
    non_negative=("precio",),
    sort_by=("id_proveedor",),
))
_add(TableSpec(
    "cliente",
    (
        _c("id_cliente", LONG), _c("dni", STR, chars=15), _c("nombre", STR, chars=50),
        _c("apellido", STR, chars=50), _c("telefono", STR, False, 30), _c("email", STR, False, 100),
        _c("direccion", STR, False, 150),
    ),
    unique=("dni",),
))
_add(TableSpec(
    "vehiculo",
    (
        _c("id_vehiculo", LONG), _c("id_marca", LONG), _c("modelo", STR, chars=80), _c("anio", INT),
        _c("vin", STR, chars=40), _c("patente", STR, False, 10), _c("precio", MONEY),
        _c("estado", STR, chars=20), _c("kilometraje", INT),
    ),
    unique=("vin", "patente"),
    foreign_keys=(ForeignKey("id_marca", "marca", "id_marca"),),
    statuses=VEHICLE_STATUSES,
    positive=("precio",),
    non_negative=("kilometraje",),
    sort_by=("id_marca", "modelo", "anio"),
))
_add(TableSpec(
    "venta",
    (
        _c("id_venta", LONG), _c("id_cliente", LONG), _c("id_usuario", LONG), _c("fecha", TS),
        _c("id_medio_pago", LONG), _c("total", SALE_TOTAL),
    ),
    foreign_keys=(
        ForeignKey("id_cliente", "cliente", "id_cliente"),
        ForeignKey("id_usuario", "usuario", "id_usuario"),
    ),
    literal_refs=(("id_medio_pago", PAYMENT_METHOD_IDS),),
    non_negative=("total",),
    sort_by=("fecha",),
))
_add(TableSpec(
    "detalle_venta",
    (
        _c("id_detalle", LONG), _c("id_venta", LONG), _c("id_vehiculo", LONG), _c("cantidad", INT),
        _c("precio_unit", MONEY),
    ),
    foreign_keys=(
        ForeignKey("id_venta", "venta", "id_venta"),
        ForeignKey("id_vehiculo", "vehiculo", "id_vehiculo"),
    ),
    positive=("precio_unit",),
    sort_by=("id_venta",),
))
_add(TableSpec(
    "turno",
    (
        _c("id_turno", LONG), _c("id_cliente", LONG), _c("id_vehiculo", LONG), _c("fecha_hora", TS),
        _c("estado", STR, chars=20), _c("notas", STR, False, 300),
    ),
    foreign_keys=(
        ForeignKey("id_cliente", "cliente", "id_cliente"),
        ForeignKey("id_vehiculo", "vehiculo", "id_vehiculo"),
    ),
    statuses=APPOINTMENT_STATUSES,
    sort_by=("fecha_hora",),
))
_add(TableSpec(
    "reparacion",
    (
        _c("id_reparacion", LONG), _c("id_vehiculo", LONG), _c("id_cliente", LONG),
        _c("id_usuario", LONG), _c("fecha_inicio", DATE), _c("fecha_fin", DATE, False),
        _c("estado", STR, chars=20), _c("total", MONEY),
    ),
    foreign_keys=(
        ForeignKey("id_vehiculo", "vehiculo", "id_vehiculo"),
        ForeignKey("id_cliente", "cliente", "id_cliente"),
        ForeignKey("id_usuario", "usuario", "id_usuario"),
    ),
    statuses=REPAIR_STATUSES,
    non_negative=("total",),
    sort_by=("fecha_inicio",),
))
_add(TableSpec(
    "reparacion_repuesto",
    (
        _c("id_detalle", LONG), _c("id_reparacion", LONG), _c("id_repuesto", LONG), _c("cantidad", INT),
        _c("precio_unit", MONEY),
    ),
    foreign_keys=(
        ForeignKey("id_reparacion", "reparacion", "id_reparacion"),
        ForeignKey("id_repuesto", "repuesto", "id_repuesto"),
    ),
    non_negative=("precio_unit",),
    sort_by=("id_reparacion",),
))

# Parents before children: a valid load order for the ten stored tables.
STORED_TABLES = (
    "marca", "usuario", "repuesto", "cliente", "vehiculo",
    "venta", "detalle_venta", "turno", "reparacion", "reparacion_repuesto",
)

# Largest absolute value a money column may hold: below 10^10 for decimal(12,2) columns and
# below 10^12 for the sale total, which is decimal(14,2).
MONEY_LIMITS = {12: 10 ** 10, 14: 10 ** 12}

# Change feeds and the client records of another branch, read as they arrive.
FEEDS: dict[str, T.StructType] = {
    "solicitud_cliente": T.StructType([
        T.StructField("id_solicitud", LONG), T.StructField("solicitado_en", TS),
        T.StructField("recibido_en", TS), T.StructField("via", STR), T.StructField("operacion", STR),
        T.StructField("id_cliente", LONG), T.StructField("dni", STR), T.StructField("nombre", STR),
        T.StructField("apellido", STR), T.StructField("telefono", STR), T.StructField("email", STR),
        T.StructField("direccion", STR), T.StructField("campos", T.ArrayType(STR)),
    ]),
    "cambio_linea": T.StructType([
        T.StructField("id_cambio", LONG), T.StructField("lote", LONG), T.StructField("recibido_en", TS),
        T.StructField("destino", STR), T.StructField("operacion", STR),
        T.StructField("id_detalle_venta", LONG), T.StructField("id_venta", LONG),
        T.StructField("id_vehiculo", LONG), T.StructField("id_detalle_reparacion", LONG),
        T.StructField("id_reparacion", LONG), T.StructField("id_repuesto", LONG),
        T.StructField("cantidad", INT), T.StructField("precio_unit", MONEY),
    ]),
    "cliente_sucursal": T.StructType([
        T.StructField("id_registro", LONG), T.StructField("dni", STR), T.StructField("nombre", STR),
        T.StructField("apellido", STR), T.StructField("telefono", STR), T.StructField("email", STR),
        T.StructField("direccion", STR),
    ]),
}

# Client columns and their character limits, as the client procedures and view accept them.
CLIENT_LIMITS = {"dni": 15, "nombre": 50, "apellido": 50, "telefono": 30, "email": 100, "direccion": 150}
