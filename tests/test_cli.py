"""Tests for the command-line interface. All login records here are synthetic."""

import pytest

from shoptide.cli import get_commands, main
from tests.support import assert_rows


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in get_commands())


def test_query_accepts_options_and_saves_result(spark, odd_shop, tmp_path):
    output_path = str(tmp_path / "impact")
    main(
        [
            "ad_fraud_bound_impact",
            "--data-dir",
            odd_shop,
            "--bounds",
            "1",
            "7",
            "--save",
            output_path,
        ]
    )
    assert_rows(
        spark.read.parquet(output_path).select("click_bound").distinct(), [(1,), (7,)]
    )


@pytest.mark.usefixtures("spark")
def test_streaming_job_reads_csv_files_and_prints_outputs(tmp_path, capsys):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "logins.csv").write_text("ann,::1,fail,100\n" * 2)
    path_args = [
        "--source",
        str(tmp_path / "landing"),
        "--output",
        str(tmp_path / "output"),
    ]
    main(
        [
            "login_failure_alerts_job",
            *path_args,
            "--raw",
            "--failures",
            "2",
            "--show",
            "5",
        ]
    )
    assert "|ann " in capsys.readouterr().out.split("alerts:")[1]
