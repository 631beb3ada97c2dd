"""Test the star schema: surrogate keys, idempotency, views, file layout and constraints."""

import shutil
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from staylens.plans.market import Market
from staylens.quality.constraints import Constraint, check_constraints
from staylens.warehouse import dimensions, layout, steps, views
from staylens.warehouse.build import build_warehouse, create_temp_warehouse
from staylens.warehouse.catalog import DIMENSION_COLUMNS, Warehouse
from staylens.warehouse.facts import FACT_COLUMNS
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.markets import listing


@pytest.fixture(scope="module")
def market(spark, awkward_folder):
    return Market(spark, awkward_folder)


@pytest.fixture(scope="module")
def warehouse(market):
    warehouse = create_temp_warehouse(market)
    build_warehouse(warehouse)
    return warehouse


def test_catalog_contains_complete_star_schema(spark, warehouse):
    def get_table_names(schema):
        return {
            table.name
            for table in spark.catalog.listTables(warehouse.prefix + schema)
            if not table.isTemporary
        }

    assert get_table_names("warehouse") == {*DIMENSION_COLUMNS, "fact_listings"}
    assert get_table_names("analytics") == {view.name for view in views.VIEWS}
    assert tuple(warehouse.read("fact_listings").columns) == FACT_COLUMNS
    assert warehouse.read("dim_neighbourhood").filter("created_at IS NULL").isEmpty()


@pytest.mark.parametrize(("dimension", "key"), views.DIMENSION_KEYS.items())
def test_surrogate_keys_are_sequential_from_one(warehouse, dimension, key):
    keys = [value for (value,) in collect_sorted_rows(warehouse.read(dimension), key)]
    assert keys and keys == list(range(1, len(keys) + 1))


@pytest.mark.parametrize("view", views.VIEWS, ids=lambda view: view.name)
def test_published_view_matches_report_on_scored_listings(market, warehouse, view):
    assert_same_rows(
        warehouse.read(view.name).collect(),
        view(views.label_listings(market.scored)).collect(),
    )


@pytest.mark.parametrize(
    "suffix", ["", "fresh_"], ids=["same catalog", "empty catalog"]
)
def test_build_warehouse_is_idempotent(warehouse, suffix):
    tables = [*DIMENSION_COLUMNS, "fact_listings"]
    rows_before = [collect_sorted_rows(warehouse.read(table)) for table in tables]
    rerun_warehouse = replace(warehouse, prefix=warehouse.prefix + suffix)
    build_warehouse(rerun_warehouse)
    for table, rows in zip(tables, rows_before):
        assert_same_rows(collect_sorted_rows(rerun_warehouse.read(table)), rows)


def test_create_rejects_existing_schema_at_different_location(warehouse, tmp_path):
    with pytest.raises(ValueError, match="prefix"):
        replace(warehouse, location=str(tmp_path)).create()


def test_location_supports_spaces_and_quotes(spark, make_market, tmp_path):
    special_path_warehouse = Warehouse(
        spark, str(tmp_path / "Ana's 100% market"), "odd_location_"
    )
    special_path_warehouse.replace(
        "stg_listings", make_market(listings=[listing(1)]).enriched
    )
    assert build_warehouse(special_path_warehouse).first()[:4] == (1, 1, 1, 4)


def test_uncommitted_files_from_interrupted_append_are_not_published(
    spark, make_market
):
    listings_df, interrupted, restarted = make_market(
        listings=[listing(1)]
    ).listings, *map(Warehouse.temporary, [spark] * 2)
    dimensions.load_dim_neighbourhood(interrupted, listings_df)
    source, target = (
        Path(urlparse(temp_warehouse.path("dim_neighbourhood")).path)
        for temp_warehouse in (interrupted, restarted)
    )
    shutil.copytree(
        source, target / "_temporary" / "0" / "task_202501010000_0001_m_000000"
    )
    dimension_df = dimensions.load_dim_neighbourhood(restarted, listings_df)
    assert collect_sorted_rows(
        dimension_df, "neighbourhood_id", "neighbourhood_name"
    ) == [(1, "North")]


@pytest.mark.parametrize(
    ("step", "name", "key"),
    [
        (steps.assign_surrogate_keys, "neighbourhood_name", "neighbourhood_id"),
        (steps.lookup_neighbourhood_key, "neighbourhood_cleansed", "neighbourhood_id"),
        (steps.lookup_property_type_key, "room_type", "property_type_id"),
        (steps.sink_table_append, "room_type", "property_type_id"),
    ],
)
def test_natural_and_surrogate_keys_map_one_to_one(
    spark, awkward_folder, step, name, key
):
    pairs = sorted(
        set(collect_sorted_rows(step(spark, awkward_folder), key, name))
        - {(None, None)}
    )
    assert [surrogate_key for surrogate_key, _ in pairs] == list(
        range(1, len({natural_key for _, natural_key in pairs}) + 1)
    )


def test_clustering_enables_file_skipping_on_each_filter_column(spark, tmp_path):
    measures = (
        f"pmod(hash(id, '{name}'), 100) AS {name}" for name in layout.FILTER_COLUMNS
    )
    fact_df = spark.range(40_000).selectExpr("id AS listing_id", *measures)
    assert collect_sorted_rows(
        layout.write_clustered_fact(fact_df, str(tmp_path), files=128)
    ) == collect_sorted_rows(fact_df)
    row_groups = [
        pq.read_metadata(path).row_group(0) for path in tmp_path.glob("*.parquet")
    ]
    for column_index in range(1, 5):
        files_to_scan = sum(
            row_group.column(column_index).statistics.max >= 90
            for row_group in row_groups
        )
        assert files_to_scan < 0.6 * len(row_groups)


def test_violations_are_counted_for_each_constraint_type(spark):
    child_df = spark.createDataFrame(
        [(1,), (1,), (2,), (2,), (2**31,), (None,)], "key long"
    )
    tables = {
        "child": child_df,
        "parent": spark.createDataFrame([(1,), (1,), (7,), (None,)], "key int"),
    }
    constraints = [
        Constraint("child", "key", rule)
        for rule in ("not_null", "unique", "fits_integer")
    ]
    violations_df = check_constraints(
        tables, [*constraints, Constraint("child", "key", "foreign_key", "parent")]
    )
    assert collect_sorted_rows(violations_df, "rule", "checked_rows", "violations") == [
        ("fits_integer", 6, 1),
        ("foreign_key", 6, 3),
        ("not_null", 6, 1),
        ("unique", 6, 2),
    ]
