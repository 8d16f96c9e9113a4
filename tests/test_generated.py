"""Generators against their SQL, spot values of the seed rows, and scaled sizes."""

from __future__ import annotations

import pytest

from motorledger.sources import generate as G
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (lambda spark: G.number_series(spark, 5000), G.NUMBER_SERIES_SQL),
    (G.generate_clients, G.GENERATE_CLIENTS_SQL),
    (G.generate_client_batch, G.GENERATE_CLIENT_BATCH_SQL),
    (G.generate_vehicles, G.GENERATE_VEHICLES_SQL),
    (G.generate_suppliers, G.GENERATE_SUPPLIERS_SQL),
    (G.generate_parts, G.GENERATE_PARTS_SQL),
    (G.generate_appointments, G.GENERATE_APPOINTMENTS_SQL),
    (G.generate_sales, G.GENERATE_SALES_SQL),
    (G.generate_sale_lines, G.GENERATE_SALE_LINES_SQL),
    (G.generate_repairs, G.GENERATE_REPAIRS_SQL),
    (G.generate_repair_lines, G.GENERATE_REPAIR_LINES_SQL),
]


@pytest.mark.parametrize("generator,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_generator_matches_sql(spark, sf0001, generator, sql):
    assert_same_rows(generator(spark).collect(), duckdb_rows(sf0001, sql), generator.__name__)


def test_literal_catalogs_match_sql(spark, sf0001):
    catalogs = {name: df.select(df.columns[0], "nombre").collect() for name, df in G.seed_dimensions(spark, G.DEFAULT_AS_OF).items()}
    assert_same_rows([(name, *r) for name, found in catalogs.items() for r in found], duckdb_rows(sf0001, G.SEED_DIMENSIONS_SQL), "catalogs")


def test_seed_spot_values(spark):
    v = {r.id_vehiculo: r for r in G.generate_vehicles(spark).collect()}
    assert [v[i].patente for i in (1, 50, 51, 400)] == ["BBB001", "YYY050", "ZC051EG", "KN400PR"]
    assert (v[51].id_marca, v[51].anio, v[51].vin, str(v[51].precio), v[51].kilometraje) == (
        1, 2013, "V0000000000000051", "1576500.00", 9020)
    c = G.generate_clients(spark).where("id_cliente = 1").first()
    assert (c.dni, c.telefono) == ("40000001", "11300000001")
    b = G.generate_client_batch(spark).where("i = 5000").first()
    assert (b.dni, b.telefono) == ("30005000", "1500005000")
    assert G.number_series(spark, 0).count() == 0


def test_scaled_vehicle_plates_stay_valid_and_distinct(spark):
    from motorledger.functions.columns import valid_plate

    v = G.generate_vehicles(spark, f=50)  # 20,000 vehicles
    assert v.count() == 20000
    assert v.select("patente").distinct().count() == 20000
    assert v.where(~valid_plate("patente")).count() == 0


def test_bad_sizes_are_refused(spark):
    with pytest.raises(ValueError):
        G.generate_clients(spark, f=0)
    with pytest.raises(ValueError):
        G.generate_client_batch(spark, n=10_000_001)
