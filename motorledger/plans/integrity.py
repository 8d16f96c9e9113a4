"""Data-quality jobs: each rule of the declared schema as a violation report.

The SQL beside each job states the same rule over tables registered as views under their own
names; it is generated from the same table specs, one SELECT per table and column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from motorledger.operators import integrity as I
from motorledger.schema import MONEY_LIMITS, STORED_TABLES, TABLES
from motorledger.sources.tables import Tables, new_output_dir, write_parquet
from pyspark.sql import types as T

AS_OF = dt.datetime(2026, 1, 1)


def _report(spark: SparkSession, tables_dir: str, rules: list[str], as_of=AS_OF) -> DataFrame:
    return I.rule_report(Tables(spark, tables_dir), rules, STORED_TABLES, as_of)


def not_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that leave a required column empty."""
    return _report(spark, tables_dir, [I.NOT_NULL])


def length_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text and binary values over their column limit, and money beyond its precision."""
    return _report(spark, tables_dir, [I.LENGTH])


def primary_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose key is missing or shared with another row."""
    return _report(spark, tables_dir, [I.PRIMARY_KEY])


def unique_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of each group sharing a value that must be unique."""
    return _report(spark, tables_dir, [I.UNIQUE])


def foreign_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References that point to no existing row."""
    return _report(spark, tables_dir, [I.FOREIGN_KEY])


def dni_format_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National id numbers that are not 7 to 9 plain digits."""
    return _report(spark, tables_dir, [I.DNI])


def model_year_violations(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Vehicles whose model year is outside 1900 to the year after the run date."""
    return _report(spark, tables_dir, [I.YEAR], as_of)


def vin_length_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles whose VIN is not 17 characters long."""
    return _report(spark, tables_dir, [I.VIN])


def plate_format_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles whose plate has neither the old nor the new national format."""
    return _report(spark, tables_dir, [I.PLATE])


def status_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles, appointments and repairs with a status outside their allowed values."""
    return _report(spark, tables_dir, [I.STATUS])


def amount_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices, totals and mileages outside their allowed range."""
    return _report(spark, tables_dir, [I.AMOUNT])


def quantity_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale and repair lines with a forbidden quantity."""
    return _report(spark, tables_dir, [I.QUANTITY])


def audit_integrity(spark: SparkSession, tables_dir: str, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """Every violation of the schema's keys, references, formats, ranges and required
    columns over the ten stored tables, written as a violations table and read back."""
    report = I.audit_integrity(Tables(spark, tables_dir), as_of)
    out = out_dir or new_output_dir(spark, "audit_integrity")
    return write_parquet(report, out)


# ---- the same rules in SQL -------------------------------------------------------------

def _sel(table: str, rule: str, column: str, cond: str) -> str:
    key = TABLES[table].key
    return f"SELECT '{table}' AS tabla, '{rule}' AS regla, '{column}' AS columna, {key} AS id_fila FROM {table} WHERE {cond}"


def _norm(c: str) -> str:
    return f"lower(rtrim({c}, ' '))"


def _sql_union(parts: list[str]) -> str:
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


def _not_null_sql() -> list[str]:
    return [_sel(t, "not_null", c.name, f"{c.name} IS NULL") for t in STORED_TABLES for c in TABLES[t].columns if c.required]


def _length_sql() -> list[str]:
    out = []
    for t in STORED_TABLES:
        for c in TABLES[t].columns:
            if c.max_chars:
                out.append(_sel(t, "length", c.name, f"length({c.name}) > {c.max_chars}"))
            if c.max_bytes:
                out.append(_sel(t, "length", c.name, f"octet_length({c.name}) > {c.max_bytes}"))
            if isinstance(c.dtype, T.DecimalType):
                out.append(_sel(t, "length", c.name, f"abs({c.name}) >= {MONEY_LIMITS[c.dtype.precision]}"))
    return out


def _pk_sql() -> list[str]:
    out = []
    for t in STORED_TABLES:
        k = TABLES[t].key
        out.append(
            f"SELECT '{t}', 'primary_key', '{k}', {k} FROM {t} GROUP BY {k} HAVING count(*) > 1 OR {k} IS NULL"
        )
    return out


def _unique_sql() -> list[str]:
    out = []
    for t in STORED_TABLES:
        k = TABLES[t].key
        for c in TABLES[t].unique:
            out.append(
                f"SELECT DISTINCT '{t}', 'unique', '{c}', p.{k} FROM {t} p JOIN ("
                f"SELECT {_norm(c)} AS v FROM {t} GROUP BY 1 HAVING count(DISTINCT {k}) > 1) g "
                f"ON {_norm('p.' + c)} IS NOT DISTINCT FROM g.v"
            )
    return out


def _fk_sql() -> list[str]:
    out = []
    for t in STORED_TABLES:
        spec = TABLES[t]
        for fk in spec.foreign_keys:
            out.append(_sel(t, "foreign_key", fk.column,
                            f"{fk.column} IS NOT NULL AND {fk.column} NOT IN (SELECT {fk.parent_key} FROM {fk.parent} WHERE {fk.parent_key} IS NOT NULL)"))
        for column, allowed in spec.literal_refs:
            out.append(_sel(t, "foreign_key", column, f"{column} NOT IN ({', '.join(map(str, allowed))})"))
    return out


def _dni_sql() -> list[str]:
    return [_sel(t, "dni", "dni", "NOT regexp_full_match(dni, '[0-9]{7,9}')") for t in ("usuario", "cliente")]


def _status_sql() -> list[str]:
    out = []
    for t in STORED_TABLES:
        st = TABLES[t].statuses
        if st:
            allowed = ", ".join(f"'{s}'" for s in st)
            out.append(_sel(t, "estado", "estado", f"{_norm('estado')} NOT IN ({allowed})"))
    return out


def _amount_sql() -> list[str]:
    out = []
    for t in STORED_TABLES:
        spec = TABLES[t]
        out += [_sel(t, "importe", c, f"{c} <= 0") for c in spec.positive]
        out += [_sel(t, "importe", c, f"{c} < 0") for c in spec.non_negative]
    return out


NOT_NULL_VIOLATIONS_SQL = _sql_union(_not_null_sql())
LENGTH_VIOLATIONS_SQL = _sql_union(_length_sql())
PRIMARY_KEY_VIOLATIONS_SQL = _sql_union(_pk_sql())
UNIQUE_VIOLATIONS_SQL = _sql_union(_unique_sql())
FOREIGN_KEY_VIOLATIONS_SQL = _sql_union(_fk_sql())
DNI_FORMAT_VIOLATIONS_SQL = _sql_union(_dni_sql())
MODEL_YEAR_VIOLATIONS_SQL = _sql_union([_sel("vehiculo", "anio", "anio", "anio NOT BETWEEN 1900 AND 2027")])
VIN_LENGTH_VIOLATIONS_SQL = _sql_union([_sel("vehiculo", "vin", "vin", "length(rtrim(vin, ' ')) <> 17")])
PLATE_FORMAT_VIOLATIONS_SQL = _sql_union([_sel(
    "vehiculo", "patente", "patente",
    "NOT (regexp_full_match(rtrim(patente, ' '), '[A-Za-z]{3}[0-9]{3}') OR regexp_full_match(rtrim(patente, ' '), '[A-Za-z]{2}[0-9]{3}[A-Za-z]{2}'))",
)])
STATUS_VIOLATIONS_SQL = _sql_union(_status_sql())
AMOUNT_VIOLATIONS_SQL = _sql_union(_amount_sql())
QUANTITY_VIOLATIONS_SQL = _sql_union([
    _sel("detalle_venta", "cantidad", "cantidad", "cantidad <> 1"),
    _sel("reparacion_repuesto", "cantidad", "cantidad", "cantidad <= 0"),
])
AUDIT_INTEGRITY_SQL = _sql_union([
    "SELECT * FROM (" + q + ")" for q in (
        NOT_NULL_VIOLATIONS_SQL, LENGTH_VIOLATIONS_SQL, PRIMARY_KEY_VIOLATIONS_SQL, UNIQUE_VIOLATIONS_SQL,
        FOREIGN_KEY_VIOLATIONS_SQL, DNI_FORMAT_VIOLATIONS_SQL, MODEL_YEAR_VIOLATIONS_SQL,
        VIN_LENGTH_VIOLATIONS_SQL, PLATE_FORMAT_VIOLATIONS_SQL, STATUS_VIOLATIONS_SQL,
        AMOUNT_VIOLATIONS_SQL, QUANTITY_VIOLATIONS_SQL,
    )
])
