"""End-to-end CLI tests covering file export, training and scoring."""

import pytest

from lendscope import cli
from lendscope.catalog import get_all_reports
from lendscope.sources.outputs import read_published


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_list_describes_every_report(capsys):
    cli.main(["list"])
    entries = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert dict(entries).keys() == get_all_reports().keys()


def test_export_train_and_score(spark, tiny, tmp_path, capsys):
    data_dir, model_dir, scores_dir = (
        str(tmp_path / name) for name in ("data", "model", "scores")
    )
    cli.main(["report", "export_loan_files", tiny, "--output", data_dir])
    cli.main(["train", data_dir, model_dir, "--penalty", "0.01"])
    cli.main(["score", tiny, model_dir, scores_dir, "--rows", "3"])
    assert "only showing top 3 rows" in capsys.readouterr().out
    assert (
        read_published(spark, scores_dir).select("probability").distinct().count() > 100
    )


def test_refresh_scores_with_promoted_model(spark, tiny, tmp_path):
    cli.main(["refresh", tiny, str(tmp_path)])
    promoted = (
        read_published(spark, f"{tmp_path}/comparison")
        .where("promoted")
        .select("model_name")
    )
    assert (
        read_published(spark, f"{tmp_path}/scores")
        .select("model_name")
        .distinct()
        .collect()
        == promoted.collect()
    )


def test_report_writes_result_to_output_dir(spark, lone, tmp_path):
    cli.main(["report", "missing_values", lone, "--output", str(tmp_path)])
    assert read_published(spark, f"{tmp_path}/result").count() == 37


def test_expected_errors_exit_with_message(lone, tmp_path):
    with pytest.raises(SystemExit, match="No model has been saved"):
        cli.main(["score", lone, str(tmp_path), str(tmp_path / "scores")])
    with pytest.raises(SystemExit, match="needs both labels"):
        cli.main(["report", "model_coefficients", lone])
    with pytest.raises(SystemExit, match="Path does not exist"):
        cli.main(["load", str(tmp_path / "nowhere"), str(tmp_path / "loans")])


def test_invalid_settings_exit_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(["train", "data", "model", "--penalty", "-1"])
    assert "Expected penalty >= 0" in capsys.readouterr().err
