"""Test the command-line interface."""

import pandas as pd
import pytest

from anchorline import cli
from anchorline.catalog import get_all_jobs


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "cluster_session", lambda: spark)


def test_list_describes_every_job(capsys):
    assert cli.main(["list"]) == 0
    stdout = capsys.readouterr().out
    assert all(f"  {name}: " in stdout for name in get_all_jobs())


def test_run_writes_output(sample, tmp_path):
    assert (
        cli.main(
            [
                "run",
                "cohort_attrition",
                sample,
                "--output",
                str(tmp_path / "out"),
                "--format",
                "csv",
            ]
        )
        == 0
    )
    assert sorted(pd.concat(map(pd.read_csv, tmp_path.glob("out/*.csv"))).step) == [
        1,
        2,
        3,
        4,
    ]


def test_run_rejects_target_for_job_without_stored_tables(sample, tmp_path):
    with pytest.raises(SystemExit):
        cli.main(["run", "cohort_attrition", sample, "--target", str(tmp_path)])


def test_rebuild_reports_missing_sources(tmp_path, capsys):
    assert (
        cli.main(["rebuild", str(tmp_path / "nowhere"), str(tmp_path / "target")]) == 1
    )
    assert "table patients cannot be read" in capsys.readouterr().err
