"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import timedelta

import pytest

from skytally.cli import main, parse_settings
from skytally.jobs import discover_jobs
from skytally.plans.fuel import FuelModel
from skytally.profitability.schedule import Assumptions, winter_schedule_cuts
from skytally.warehouse.publishing import publish_network_economics


def test_list_prints_every_job_with_summary(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_describe_prints_job_parameters_and_sql(capsys):
    main(["describe", "city_cancellations"])
    description = capsys.readouterr().out
    assert "city = 'Anapa'" in description and "SELECT" in description


def test_parse_settings_infers_types_from_defaults():
    settings = [
        "city=1984",
        "months=[6, 7]",
        'fuel={"roubles_per_kg": 60}',
        'assume={"longest_wait": "6h"}',
    ]
    assert parse_settings(winter_schedule_cuts, settings) == {
        "city": "1984",
        "months": [6, 7],
        "fuel": FuelModel(roubles_per_kg=60),
        "assume": Assumptions(longest_wait=timedelta(hours=6)),
    }
    assert parse_settings(
        publish_network_economics, ["target=/a=b", 'months=["2017-01"]']
    ) == {
        "target": "/a=b",
        "months": ["2017-01"],
    }


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["fly_away", "."], "no job 'fly_away'"),
        (["flight_economics", ".", "--set", "town=Omsk"], "no parameter 'town'"),
        (["flight_economics", ".", "--set", "months=6"], "JSON list"),
        (["onward_connections", ".", "--set", "longest_wait=6"], "needs a unit"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(["run", *arguments])
    assert complaint in capsys.readouterr().err


def test_run_writes_result_to_new_output_directory(spark, small, tmp_path):
    output_args = ["--output", str(tmp_path / "cabins"), "--output-format", "csv"]
    main(
        [
            "run",
            "largest_cabin",
            small,
            "--set",
            "aircraft_code=733",
            "--set",
            "k=2",
            *output_args,
        ]
    )
    [csv_path] = (tmp_path / "cabins").glob("*.csv")
    assert csv_path.read_text().split() == [
        "fare_conditions,cnt",
        "Economy,4",
        "Business,2",
    ]


def test_run_accepts_working_copy_source(spark, small, tmp_path, capsys):
    main(["run", "load_snapshot", small, "--set", f"target={tmp_path}"])
    main(
        ["run", "first_departure_date", str(tmp_path), "--source-kind", "working-copy"]
    )
    assert "05.12.2016" in capsys.readouterr().out


def test_sql_command_runs_ad_hoc_query(spark, small, capsys):
    query = "SELECT sum(amount) FROM ticket_flights JOIN flights USING (flight_id)"
    main(["sql", query, small])
    assert "1530.00" in capsys.readouterr().out
