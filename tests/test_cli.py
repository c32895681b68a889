import shutil

import pytest

from habitlens.cli import main
from habitlens.sources.parquet import table_path
from tests.exporting import export_csv_tables, list_written_tables

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_commands(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "course-report" in capsys.readouterr().out


def test_post_report_writes_tables_and_prints_summary(small_dir, tmp_path, capsys):
    assert (
        main(["post-report", small_dir, str(tmp_path), "--time-zone", "Asia/Tokyo"])
        == 0
    )
    assert "views_by_daypart" in list_written_tables(tmp_path)
    assert "occurrences" in capsys.readouterr().out


def test_recommend_reports_untrained_model_without_traceback(tmp_path, capsys):
    assert main(["recommend", str(tmp_path), "1", "7", "--k", "3"]) == 1
    assert "has not finished training" in capsys.readouterr().err


def test_merge_reconciles_files_against_pre_merge_tables(small_dir, tmp_path, capsys):
    assert main(["merge", str(tmp_path), small_dir]) == 0
    report_rows = [
        line.strip("|").split("|")
        for line in capsys.readouterr().out.splitlines()[3:-2]
    ]
    assert sum(int(row[-1]) for row in report_rows) > 0


def test_trained_churn_model_scores_incoming_customers(
    spark, small_dir, tmp_path, capsys
):
    export_csv_tables(spark, small_dir, tmp_path, "subscribers")
    model_dir = tmp_path / "model"
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    shutil.copy(table_path(small_dir, "subscribers"), input_dir)
    assert main(["churn-train", str(tmp_path / "subscribers.csv"), str(model_dir)]) == 0
    assert (
        main(
            ["follow-customers", str(input_dir), str(tmp_path / "job"), str(model_dir)]
        )
        == 0
    )
    assert "probability" in capsys.readouterr().out
