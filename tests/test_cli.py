import json
import subprocess
import sys
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ridemart import Warehouse, clean_trips
from ridemart.cli import commands, main
from ridemart.plans import discover_queries
from ridemart.rules import NO_LIMITS
from ridemart.warehouse.tables import CLEAN_TRIPS
from tests.support import (
    ARRIVAL_SCHEMA,
    to_arrow_table,
    noon_plus,
    make_records_df,
    make_row,
    write_parquet,
)


@pytest.fixture
def run(spark, capsys, tmp_path):
    """Run a CLI command, assert that it succeeds and return its output. ``{}`` expands to ``tmp_path``."""

    def run_command(command, *extra_args):
        assert (
            main([*(arg.format(tmp_path) for arg in command.split()), *extra_args]) == 0
        )
        stdout = capsys.readouterr().out
        return json.loads(stdout) if stdout.startswith(("{", "[")) else stdout

    return run_command


@pytest.fixture
def on_warehouse(run):
    database_options = f"--database test_{uuid.uuid4().hex} --location {{}}/warehouse"
    return lambda command, *extra_args: run(
        f"{command} {database_options}", *extra_args
    )


def write_monthly_file(path, rows):
    write_parquet(path, to_arrow_table(rows).drop_columns("file_month"))


def test_warehouse_lifecycle(on_warehouse, tmp_path):
    def get_dashboard_totals():
        cards = on_warehouse("dashboard")["cards"]
        return cards["total_trips"], cards["total_revenue"]

    write_monthly_file(
        tmp_path / "in/trips_2025-01.parquet",
        [make_row(), make_row(zone=2), make_row(fare=1.0)],
    )
    write_monthly_file(
        tmp_path / "fixed/trips_2025-01.parquet", [make_row(total=1000.0)]
    )
    write_monthly_file(tmp_path / "late/2025-01-01.parquet", [make_row(zone=3)])

    assert len(on_warehouse("setup --by-month")) == 5
    assert get_dashboard_totals() == ("N/A", "N/A")
    assert on_warehouse("refresh --input {}/in --min-fare 1")["trips_stored"] == 3
    assert on_warehouse("refresh --input {}/in/*.parquet")["removed_fare"] == 1
    assert on_warehouse("quarantine --input {}/in") == {"fare": 1}
    assert on_warehouse("merge --input {}/late")["days_touched"] == 1
    assert get_dashboard_totals() == ("3", "$36.00")
    backfill_command = "backfill --input {0}/in --reissued {0}/fixed"
    assert on_warehouse(backfill_command) == {"months_rebuilt": ["2025-01"]}
    assert get_dashboard_totals() == ("2", "$1,012.00")
    assert on_warehouse("compact") == {"months_compacted": []}
    assert on_warehouse("tables")["taxi_trips_clean"] == 2
    assert on_warehouse("readmit --min-fare nan")["rows_rejected"] == 0
    assert get_dashboard_totals() == ("3", "$1,024.00")
    assert "Credit Card" in on_warehouse("sql", "SELECT * FROM payment_summary")

    on_warehouse("analyse route_matrix --to {}/routes")
    assert pq.read_table(tmp_path / "routes").num_rows == 2
    on_warehouse("export --to {}/export")
    assert list((tmp_path / "export/records").glob("*.json"))

    assert on_warehouse("archive --before 2025-02-01")["taxi_trips_archive"] == 3
    on_warehouse("refresh --input {}/late --no-by-month --zone Europe/Paris")
    assert get_dashboard_totals() == ("1", "$12.00")
    assert on_warehouse("rollback")["taxi_trips_archive"] == 3
    assert get_dashboard_totals() == ("3", "$1,024.00")
    assert on_warehouse("unused")


def test_stream_commands_process_available_data_and_exit(run, on_warehouse, tmp_path):
    rows = [
        make_row(),
        make_row(at=noon_plus(hours=1)),
        make_row(fare=-10.0, total=-12.0),
    ]
    write_parquet(tmp_path / "inbox/first.parquet", rows, ARRIVAL_SCHEMA)
    on_warehouse(
        "stream-trips --inbox {}/inbox --checkpoint {}/a --add zone_busy_spells"
    )
    on_warehouse("stream-quality --inbox {}/inbox --checkpoint {}/b")
    run("stream-lanes --inbox {}/inbox --checkpoint {}/c --to {}/lanes")
    on_warehouse("stream-reversals --inbox {}/inbox --checkpoint {}/d")
    row_counts = on_warehouse("tables")
    assert (
        row_counts["trips_per_hour"]
        == row_counts["zone_busy_spells"]
        == row_counts["feed_quality"]
        == 2
    )
    assert (
        pq.read_table(tmp_path / "lanes").num_rows,
        row_counts["reversal_matches"],
    ) == (3, 1)


@pytest.fixture(scope="module")
def lenient_warehouse(spark):
    """Return a warehouse loaded with ``NO_LIMITS``, with zero or negative distances, durations and fares."""
    rows = [
        make_row(at=noon_plus(days=i), miles=0.0, seconds=0, fare=0.0)
        for i in range(30)
    ]
    rows += [
        make_row(at=noon_plus(days=i), miles=-1.0, seconds=-60, fare=-5.0, zone=3)
        for i in range(3)
    ]
    warehouse = Warehouse.scratch(spark)
    warehouse.write(CLEAN_TRIPS, clean_trips(make_records_df(spark, rows), NO_LIMITS))
    return warehouse


@pytest.mark.parametrize("name", commands.ANALYSES)
def test_analyses_handle_zero_and_negative_trip_values(run, lenient_warehouse, name):
    assert run(f"analyse {name} --database {lenient_warehouse.database}").startswith(
        "+-"
    )


def test_named_queries_can_be_listed_and_run(run, town):
    assert len(run("queries").splitlines()) == len(discover_queries())
    assert "duplicate" in run("query cleaning_funnel --data", town.folder)
    assert set(commands.ANALYSES) <= set(discover_queries())


def test_missing_input_exits_with_error_message_and_status_1(tmp_path):
    command = [
        sys.executable,
        "-m",
        "ridemart",
        "refresh",
        "--input",
        f"{tmp_path}/*.parquet",
    ]
    command += ["--conf", f"spark.sql.warehouse.dir={tmp_path}/catalog"]
    project_root = Path(__file__).parents[1]
    result = subprocess.run(
        command, cwd=project_root, capture_output=True, text=True, timeout=300
    )
    assert result.returncode == 1
    assert "no trip files match" in result.stderr and "Traceback" not in result.stderr
