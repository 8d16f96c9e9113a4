"""SQL over the registered catalog agrees with the DataFrame jobs."""

from __future__ import annotations

from motorledger.plans import catalog, reports
from tests.oracle import assert_same_rows


def test_sql_views_and_age_function(spark, sf001):
    catalog.register_catalog(spark, sf001)
    got = spark.sql("SELECT id_usuario, fecha_nacimiento, edad(fecha_nacimiento, DATE'2026-01-01') FROM usuario").collect()
    assert_same_rows(got, reports.user_ages(spark, sf001).collect(), "edad")
    got = spark.sql("SELECT * FROM ventas_con_total_calc").collect()
    assert_same_rows(got, reports.sales_with_calc_total(spark, sf001).collect(), "ventas_con_total_calc")
    got = spark.sql("SELECT * FROM vista_cliente_basica WHERE dni = '20000123'").collect()
    want = reports.client_basic_view(spark, sf001).where("dni = '20000123'").collect()
    assert_same_rows(got, want, "vista_cliente_basica")
    plan = spark.sql("SELECT id_cliente FROM vista_cliente_basica WHERE dni = '20000123'")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(dni,20000123)" in plan
    leap = spark.sql("SELECT edad(DATE'2000-02-29', DATE'2025-02-28'), edad(DATE'2000-02-29', DATE'2025-03-01')").first()
    assert tuple(leap) == (24, 25)
