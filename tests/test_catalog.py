from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ridemart.commit_log import CommitLog
from ridemart.errors import TableExistsError
from ridemart.plans import loading
from ridemart.session import temporary_settings
from ridemart.warehouse.catalog import Warehouse
from ridemart.warehouse.publish import bootstrap
from ridemart.warehouse.registry import CatalogRegistry
from ridemart.warehouse.tables import CLEAN_TRIPS, CLEAN_TRIPS_BY_MONTH, CORE_TABLES
from tests.support import (
    assert_same_rows,
    noon_plus,
    make_row,
    make_trips_df,
    collect_tuples,
)


def collect_pickup_zones(warehouse):
    return sorted(
        zone for (zone,) in collect_tuples(warehouse.trips(), "pickup_location_id")
    )


def test_repeated_bootstrap_preserves_loaded_trips(spark, town):
    expected = [
        (
            table.name,
            name,
            ordinal,
            data_type,
            len(town.trips) if table == CLEAN_TRIPS else 0,
        )
        for table in CORE_TABLES
        for ordinal, (name, data_type) in enumerate(
            map(str.split, table.columns), start=1
        )
    ]
    assert len(expected) == 35
    assert_same_rows(loading.warehouse_bootstrap(spark, town.folder), expected)


def test_save_modes(spark, warehouse):
    first_df, second_df = (
        make_trips_df(spark, [make_row(zone=zone)]) for zone in (1, 2)
    )
    assert warehouse.write(CLEAN_TRIPS, first_df, "ignore")
    assert not warehouse.write(CLEAN_TRIPS, second_df, "ignore")
    with pytest.raises(TableExistsError):
        warehouse.write(CLEAN_TRIPS, second_df, "error")
    with pytest.raises(ValueError, match="save mode"):
        warehouse.write(CLEAN_TRIPS, second_df, "upsert")
    assert warehouse.write(CLEAN_TRIPS, first_df, "append")
    assert collect_pickup_zones(warehouse) == [1, 1]
    assert warehouse.write(CLEAN_TRIPS, second_df, "overwrite")
    assert collect_pickup_zones(warehouse) == [2]


def test_failed_initial_write_can_be_retried(spark, warehouse):
    trips_df = make_trips_df(spark, [make_row()])
    failing_df = trips_df.withColumn(
        "tip_amount", F.raise_error("disk full").cast("double")
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.write(CLEAN_TRIPS, failing_df, "error")
    assert warehouse.write(CLEAN_TRIPS, trips_df, "error")
    assert collect_pickup_zones(warehouse) == [1]


@pytest.mark.parametrize(
    "layout", [CLEAN_TRIPS, CLEAN_TRIPS_BY_MONTH], ids=["flat", "by month"]
)
def test_failed_overwrite_preserves_existing_rows(spark, warehouse, layout):
    trips_df = make_trips_df(spark, [make_row(zone=1), make_row(zone=2)])
    warehouse.write(layout, trips_df)
    with pytest.raises(Exception, match="disk full"):
        warehouse.write(
            layout, trips_df.withColumn("tip_amount", F.raise_error("disk full"))
        )
    assert collect_pickup_zones(warehouse) == [1, 2]
    assert spark.table(f"{warehouse.database}.{layout.name}").count() == 2


def test_concurrent_writers_can_publish_different_tables(spark, warehouse, monkeypatch):
    other_warehouse = Warehouse(spark, warehouse.database)
    original_commit = CommitLog.commit

    def commit_after_concurrent_write(log, version, metadata):
        monkeypatch.undo()
        other_warehouse.declare(CORE_TABLES[1])
        original_commit(log, version, metadata)

    monkeypatch.setattr(CommitLog, "commit", commit_after_concurrent_write)
    warehouse.write(CLEAN_TRIPS, make_trips_df(spark, [make_row()]))
    assert other_warehouse.table_names() == [table.name for table in CORE_TABLES[:2]]
    assert collect_pickup_zones(other_warehouse) == [1]


def test_stale_catalog_syncs_to_latest_commit(spark, warehouse, monkeypatch):
    warehouse.write(CLEAN_TRIPS, make_trips_df(spark, [make_row(zone=1)]))
    with monkeypatch.context() as patch:
        patch.setattr(CatalogRegistry, "advance", lambda *_: None)
        warehouse.write(CLEAN_TRIPS_BY_MONTH, make_trips_df(spark, [make_row(zone=2)]))
    assert collect_pickup_zones(Warehouse.open(spark, warehouse.database)) == [2]


@pytest.mark.parametrize(
    "layout", [CLEAN_TRIPS, CLEAN_TRIPS_BY_MONTH], ids=["flat", "by month"]
)
def test_existing_parquet_directory_is_registered_as_table(spark, tmp_path, layout):
    writer = make_trips_df(spark, [make_row()]).write.partitionBy(
        list(layout.partition_by)
    )
    writer.parquet(str(tmp_path / layout.name))
    warehouse = Warehouse.open(spark, tmp_path.name, str(tmp_path))
    warehouse.write(layout, make_trips_df(spark, [make_row(zone=2)]), "append")
    assert warehouse.has_layout(layout)
    assert collect_pickup_zones(warehouse) == [1, 2]


def test_writes_are_independent_of_session_config(spark, warehouse):
    settings = {
        "spark.sql.parquet.compression.codec": "gzip",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    with temporary_settings(spark, settings):
        warehouse.write(CLEAN_TRIPS_BY_MONTH, make_trips_df(spark, [make_row(zone=1)]))
        warehouse.write(
            CLEAN_TRIPS_BY_MONTH,
            make_trips_df(spark, [make_row(zone=2, at=noon_plus(days=40))]),
        )
    [file_uri] = warehouse.trips().inputFiles()
    assert (
        pq.read_metadata(urlparse(file_uri).path).row_group(0).column(0).compression
        == "SNAPPY"
    )
    assert collect_pickup_zones(warehouse) == [2]


@pytest.mark.parametrize(
    "layout", [CLEAN_TRIPS, CLEAN_TRIPS_BY_MONTH], ids=["flat", "by month"]
)
def test_new_catalog_registers_existing_tables(spark, tmp_path, layout):
    location = str(tmp_path / "city's 100% warehouse")
    name = tmp_path.name
    Warehouse.open(spark, f"{name}_old", location).write(
        layout, make_trips_df(spark, [make_row()])
    )
    reopened = Warehouse.open(spark, f"{name}_new", location)
    assert len(bootstrap(reopened)) == 5
    assert reopened.has_layout(layout)
    assert collect_pickup_zones(reopened) == [1]
    assert len(list(Path(location, "versions").iterdir())) == 5


def test_new_catalog_recovers_layout_of_empty_tables(spark, warehouse):
    table_names = bootstrap(warehouse, by_month=True)
    reopened = Warehouse.open(spark, f"{warehouse.database}_again", warehouse.location)
    assert reopened.table_names() == table_names
    assert reopened.has_layout(CLEAN_TRIPS_BY_MONTH)
    reopened.write(CLEAN_TRIPS_BY_MONTH, make_trips_df(spark, [make_row()]), "append")
    assert collect_pickup_zones(
        Warehouse.open(spark, f"{warehouse.database}_last", warehouse.location)
    ) == [1]


def test_sql_resolves_warehouse_tables_and_strips_column_prefixes(spark, warehouse):
    warehouse.write(CLEAN_TRIPS, make_trips_df(spark, [make_row()]))
    result_df = warehouse.sql(
        "SELECT fare_amount AS `trips.fare`, 1.5 FROM taxi_trips_clean"
    )
    assert result_df.columns == ["fare", "1.5"]
    assert result_df.first().fare == 10.0
    assert spark.catalog.currentDatabase() == "default"


def test_sql_logs_missing_table_and_raises_other_errors(warehouse, caplog):
    assert warehouse.sql("SELECT * FROM revenue_summary").collect() == []
    assert "has no result" in caplog.text
    with pytest.raises(AnalysisException):
        warehouse.sql("SELECT no_such_column")


def test_rejects_sql_injection_in_database_name(spark):
    with pytest.raises(ValueError, match="database name"):
        Warehouse.open(spark, "taxi` LOCATION 'elsewhere")
