"""End-to-end tests for job validation, outputs and idempotency."""

import csv
import gzip
import logging
from dataclasses import replace

import pytest

from staylens import cli
from staylens.jobs import etl, refresh
from staylens.plans.cleaning import MalformedDatesError
from staylens.plans.market import Market
from staylens.schemas import COLUMN_TYPES, MissingColumnsError
from staylens.warehouse.build import build_warehouse, create_temp_warehouse
from staylens.warehouse.catalog import Warehouse
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.markets import to_csv_text, listing, nights, make_update


def test_etl_job_logs_writes_outputs_and_is_idempotent(
    spark, awkward_folder, tmp_path, caplog
):
    warehouse = Warehouse.temporary(spark)
    with caplog.at_level(logging.INFO, "staylens"):
        first_run = collect_sorted_rows(
            etl.run_etl(spark, awkward_folder, str(tmp_path), warehouse)
        )
    assert "Raw calendar: 2500 rows" in caplog.text and "reviews has" in caplog.text
    assert caplog.text.count("Raw listing:") == 5
    assert_same_rows(
        collect_sorted_rows(
            etl.run_etl(spark, awkward_folder, str(tmp_path), warehouse)
        ),
        first_run,
    )
    assert len((tmp_path / "etl_summary.txt").read_text().splitlines()) == 6
    exported_names = []
    for path in (tmp_path / "listings_cleaned.csv").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            exported_names += [row["name"] for row in csv.DictReader(csv_file)]
    assert sorted(exported_names) == [
        name or ""
        for (name,) in collect_sorted_rows(warehouse.read("stg_listings"), "name")
    ]


def test_nothing_is_written_if_validation_fails(spark, awkward_folder, tmp_path):
    extracts = Market(spark, awkward_folder).extracts
    files = etl.OutputFiles(str(tmp_path))
    incomplete_extracts = {
        name: df.drop("price", "available") for name, df in extracts.items()
    }
    with pytest.raises(MissingColumnsError, match="listings.price, calendar.available"):
        etl.write_files(incomplete_extracts, files, etl.EtlOptions())
    with pytest.raises(MalformedDatesError):
        etl.write_files(extracts, files, etl.EtlOptions(strict=True))
    assert not list(tmp_path.iterdir())


def test_strict_load_fails_when_dataset_is_missing(spark, tmp_path):
    (tmp_path / "calendar.csv.gz").write_bytes(gzip.compress(b"listing_id,available\n"))
    (tmp_path / "reviews.csv.gz").write_bytes(gzip.compress(b"listing_id\n1\n"))
    with pytest.raises(FileNotFoundError, match="no usable file of listings, reviews"):
        etl.run_etl_from_csv(
            spark,
            str(tmp_path),
            str(tmp_path / "out"),
            options=etl.EtlOptions(strict=True),
        )
    assert not (tmp_path / "out").exists()


def test_build_warehouse_fails_without_staging_tables(spark):
    with pytest.raises(FileNotFoundError, match="no stg_listings yet"):
        build_warehouse(Warehouse.temporary(spark))


def test_refresh_preserves_surrogate_keys_adds_dimension_members_and_is_idempotent(
    make_market,
):
    market = make_market(
        listings=[listing(1), listing(2, neighbourhood_cleansed="South")],
        calendar=nights(1, "tttt"),
        listing_updates=[
            make_update(4, {"id": 2}, delisted=True),
            make_update(4, listing(3, neighbourhood_cleansed="East")),
        ],
        calendar_updates=[make_update(4, night) for night in nights(1, "f")],
    )
    warehouse = create_temp_warehouse(market)
    build_warehouse(warehouse)
    old_members = collect_sorted_rows(warehouse.read("dim_neighbourhood"))
    for catalog in (
        warehouse,
        warehouse,
        replace(warehouse, prefix=f"{warehouse.prefix}new_"),
    ):
        fact_df = refresh.refresh_warehouse(market, warehouse := catalog)
        fact_rows = collect_sorted_rows(
            fact_df,
            "listing_id",
            "occupancy_rate",
            "new_neighbourhood",
            "new_room_type",
        )
        assert fact_rows == [(1, 25, False, False), (3, 0, True, False)]
        *existing_members, new_member = collect_sorted_rows(
            warehouse.read("dim_neighbourhood")
        )
        assert existing_members == old_members and new_member[:2] == (3, "East")
        assert collect_sorted_rows(
            warehouse.read("vw_neighborhood_performance"), "neighbourhood_name"
        ) == [("East",), ("North",)]


def test_cli_builds_views_from_gzipped_csv(spark, tmp_path, capsys):
    files = {
        "a/listings": [listing(1, "$900")],
        "b/listings": [listing(1, "$1"), listing(2, "$900")],
        "b/calendar": nights(1, "fft"),
        "b/reviews": [{"id": 1, "listing_id": 2, "date": "2024-01-01"}],
    }
    for name, rows in files.items():
        path = tmp_path / "in" / f"{name}.csv.gz"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            gzip.compress(
                to_csv_text([*COLUMN_TYPES[name[2:]], "extra"], rows).encode()
            )
        )
    warehouse_args = ["--warehouse", str(tmp_path / "store")]
    cli.main(
        [
            "etl-csv",
            "--csv",
            str(tmp_path / "in"),
            "--output",
            str(tmp_path / "out"),
            *warehouse_args,
        ]
    )
    cli.main(["build", *warehouse_args])
    assert "fact_rows" in capsys.readouterr().out
    assert collect_sorted_rows(spark.table("analytics.vw_neighborhood_performance"))[0][
        :4
    ] == ("North", 2, 900, 33.3)
    assert all(
        "extra" in spark.table(f"staging.stg_{dataset}").columns
        for dataset in COLUMN_TYPES
    )


def test_cli_lists_and_runs_queries(spark, awkward_folder, tmp_path, capsys):
    cli.main(["list"])
    assert "dashboard_kpis: The dashboard" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "dashboard_kpis",
            "--market",
            awkward_folder,
            "--output",
            str(tmp_path / "kpis"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "kpis")).count() == 1
    with pytest.raises(SystemExit, match="no query named"):
        cli.main(["query", "nothing", "--market", awkward_folder])
