"""Every report and rule job against its SQL statement, run in DuckDB on the same tables."""

from __future__ import annotations

import pytest

from motorledger.plans import integrity as IP
from motorledger.plans import layout
from motorledger.plans import reports as RP
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (RP.client_basic_view, RP.CLIENT_BASIC_VIEW_SQL),
    (RP.client_by_dni, RP.CLIENT_BY_DNI_SQL),
    (RP.clients_by_dnis, RP.CLIENTS_BY_DNIS_SQL),
    (RP.clients_by_surname, RP.CLIENTS_BY_SURNAME_SQL),
    (RP.delete_blockers, RP.DELETE_BLOCKERS_SQL),
    (RP.deletable_clients, RP.DELETABLE_CLIENTS_SQL),
    (RP.sale_lines_with_subtotal, RP.SALE_LINES_WITH_SUBTOTAL_SQL),
    (RP.repair_lines_with_subtotal, RP.REPAIR_LINES_WITH_SUBTOTAL_SQL),
    (RP.sales_with_calc_total, RP.SALES_WITH_CALC_TOTAL_SQL),
    (RP.repairs_with_calc_total, RP.REPAIRS_WITH_CALC_TOTAL_SQL),
    (RP.vehicles_per_brand, RP.VEHICLES_PER_BRAND_SQL),
    (RP.user_ages, RP.USER_AGES_SQL),
    (RP.double_sold_vehicles, RP.DOUBLE_SOLD_VEHICLES_SQL),
    (RP.stock_status_mismatch, RP.STOCK_STATUS_MISMATCH_SQL),
    (RP.total_drift, RP.TOTAL_DRIFT_SQL),
    (RP.stock_by_brand_and_status, RP.STOCK_BY_BRAND_AND_STATUS_SQL),
    (RP.client_activity_summary, RP.CLIENT_ACTIVITY_SUMMARY_SQL),
    (RP.vehicle_service_history, RP.VEHICLE_SERVICE_HISTORY_SQL),
    (RP.part_usage, RP.PART_USAGE_SQL),
    (RP.supplier_parts_by_month, RP.SUPPLIER_PARTS_BY_MONTH_SQL),
    (RP.repairs_after_sale, RP.REPAIRS_AFTER_SALE_SQL),
    (RP.parts_used_together, RP.PARTS_USED_TOGETHER_SQL),
    (layout.client_view_by_surname, layout.CLIENT_VIEW_BY_SURNAME_SQL),
    (RP.seller_sales_summary, RP.SELLER_SALES_SUMMARY_SQL),
    (RP.mechanic_workload, RP.MECHANIC_WORKLOAD_SQL),
    (RP.monthly_sales, RP.MONTHLY_SALES_SQL),
    (RP.sales_by_payment_method, RP.SALES_BY_PAYMENT_METHOD_SQL),
    (RP.open_repairs_backlog, RP.OPEN_REPAIRS_BACKLOG_SQL),
    (RP.upcoming_appointments, RP.UPCOMING_APPOINTMENTS_SQL),
    (RP.appointments_per_day, RP.APPOINTMENTS_PER_DAY_SQL),
    (RP.unsellable_sale_lines, RP.UNSELLABLE_SALE_LINES_SQL),
    (RP.affected_parents, RP.AFFECTED_PARENTS_SQL),
    (RP.refresh_sale_totals, RP.REFRESH_SALE_TOTALS_SQL),
    (RP.refresh_repair_totals, RP.REFRESH_REPAIR_TOTALS_SQL),
    (IP.not_null_violations, IP.NOT_NULL_VIOLATIONS_SQL),
    (IP.length_violations, IP.LENGTH_VIOLATIONS_SQL),
    (IP.primary_key_violations, IP.PRIMARY_KEY_VIOLATIONS_SQL),
    (IP.unique_violations, IP.UNIQUE_VIOLATIONS_SQL),
    (IP.foreign_key_violations, IP.FOREIGN_KEY_VIOLATIONS_SQL),
    (IP.dni_format_violations, IP.DNI_FORMAT_VIOLATIONS_SQL),
    (IP.model_year_violations, IP.MODEL_YEAR_VIOLATIONS_SQL),
    (IP.vin_length_violations, IP.VIN_LENGTH_VIOLATIONS_SQL),
    (IP.plate_format_violations, IP.PLATE_FORMAT_VIOLATIONS_SQL),
    (IP.status_violations, IP.STATUS_VIOLATIONS_SQL),
    (IP.amount_violations, IP.AMOUNT_VIOLATIONS_SQL),
    (IP.quantity_violations, IP.QUANTITY_VIOLATIONS_SQL),
    (IP.audit_integrity, IP.AUDIT_INTEGRITY_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, dataset):
    import os
    from tests.conftest import data_root

    tables_dir = os.path.join(data_root(), dataset)
    got = job(spark, tables_dir).collect()
    want = duckdb_rows(tables_dir, sql)
    assert_same_rows(got, want, job.__name__)
