"""The command line runs a named job over a folder of tables."""

from pathlib import Path

import pytest

from airloom import cli
from tests.conftest import data_dir


def test_every_job_with_comparison_sql_is_runnable_by_name():
    named = {path.stem for path in Path(cli.__file__).parent.glob("*/sql/*.sql")}
    assert "air_quality_mart" in named and named <= set(cli.jobs())


def test_scheduled_runs_go_on_from_the_last_one(spark, tmp_path):
    counts = []
    for now in ("2026-11-30T00:00:00", "2026-12-01T00:00:00"):
        mart = cli.main(["scheduled_refresh", data_dir("sf0.01"), "--root", str(tmp_path), "--now", now, "--show", "1"])
        counts.append({r[0] for r in mart.select("loaded_at").distinct().collect()})
    assert counts[0] < counts[1]


def test_options_that_a_job_lacks_are_rejected():
    for args in (["route_by_endpoint", "/nowhere", "--root", "/x"], ["scheduled_refresh", "/nowhere"]):
        with pytest.raises(SystemExit):
            cli.main(args)


def test_main_runs_a_job(spark, capsys):
    result = cli.main(["route_by_endpoint", data_dir("sf0.001"), "--show", "5"])
    assert sorted(r["route"] for r in result.collect()) == ["current", "forecast", "unrouted"]
    assert "forecast" in capsys.readouterr().out


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        cli.main(["no_such_job", "/nowhere"])
