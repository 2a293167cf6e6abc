"""Tests for listing and running individual jobs from the command line."""

from __future__ import annotations

import pytest

from cohortwise import __main__ as command_line
from cohortwise.sources.releases import Release


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    return lambda *args: command_line.main(["run", *map(str, args)])


def test_job_publishes_to_output_dir(spark, run, small_dir, tmp_path, capsys):
    assert run("anova_tests", small_dir, "--output-dir", tmp_path) == 0
    assert "f_statistic" in capsys.readouterr().out
    assert Release.find(spark, f"{tmp_path}/anova").has("groups")


def test_set_option_overrides_feature_and_confidence_level(
    spark, run, small_dir, tmp_path, capsys
):
    overrides = "features=bmi", "grouping=sex", "codes=[0,1]", "level=0.9"
    set_args = [arg for override in overrides for arg in ("--set", override)]
    assert (
        run("run_analysis_profiles", small_dir, "--output-dir", tmp_path, *set_args)
        == 0
    )
    assert "difference" in capsys.readouterr().out
    record = Release.find(spark, f"{tmp_path}/analyses").manifest["analyses"]["custom"]
    assert (record["features"], record["codes"], record["level"]) == (
        ["bmi"],
        [0, 1],
        0.9,
    )
