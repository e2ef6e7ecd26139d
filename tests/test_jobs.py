"""Test batch job outputs, idempotency and recovery from interruptions."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lendscope.jobs import refresh
from lendscope.jobs.analysis import analyse_files, explore_files
from lendscope.jobs.intake import (
    export_files,
    load_files,
    load_first_ten_fields,
    load_inferring_types,
)
from lendscope.models.scorecard import Scorecard
from lendscope.models.settings import FitSettings
from lendscope.models.store import load_model
from lendscope.plans import deliveries, features
from lendscope.plans.scoring_sql import MERGED_LOANS
from lendscope.schema import LOAN_FIELDS, LOAN_SCHEMA
from lendscope.sources.loan_files import read_lines
from lendscope.sources.outputs import OutputFolder, publish_table, read_published
from lendscope.sources.tables import read_tables
from tests import made_up
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows

MERGE_INPUTS = ("loan_history", "application_feed", "loan_outcomes")


@pytest.fixture
def data_folder(tmp_path):
    """Write synthetic CSV files with 300 valid loans, one loan with an out-of-range age and two malformed lines."""
    rng = random.Random(7)
    data_dir = tmp_path / "data"
    (data_dir / "late").mkdir(parents=True)
    (data_dir / "a.csv").write_text(
        "\n".join(made_up.to_csv_line(made_up.make_loan(rng)) for _ in range(300))
    )
    invalid_lines = [
        ",".join(LOAN_FIELDS),
        "",
        made_up.to_csv_line(made_up.make_loan(rng, days_birth=-50_000)),
    ]
    (data_dir / "late" / "b.csv").write_text("\n".join(invalid_lines))
    return str(data_dir)


def test_load_files_is_idempotent(spark, data_folder, tmp_path):
    for _ in range(2):
        result = load_files(spark, data_folder, f"{tmp_path}/out")
    assert result.accepted.schema == LOAN_SCHEMA and result.accepted.count() == 301
    assert read_published(spark, f"{tmp_path}/out").count() == 303
    quarantined = result.quarantined.withColumn(
        "file_path", F.substring_index("file_path", "/", -2)
    )
    expected = [
        ("late/b.csv", "", "blank", None),
        ("late/b.csv", ",".join(LOAN_FIELDS), "bad_number", "target"),
    ]
    assert_same_rows(collect_rows(quarantined), expected)


def test_every_line_is_parsed_or_quarantined(spark, data_folder, tmp_path):
    result = load_first_ten_fields(spark, data_folder, f"{tmp_path}/out")
    assert (result.accepted.count(), result.quarantined.count()) == (301, 2)


def test_archived_lines_with_bom_are_rejected_at_any_position(spark, tmp_path):
    bom_line = "\ufeff" + made_up.to_csv_line(made_up.make_loan(random.Random(8)))
    tables = made_up.write_tables(
        tmp_path, {"loan_lines": made_up.make_loan_line_rows([bom_line] * 30)}
    )
    assert deliveries.load_loan_files(spark, tables).count() == 0
    assert deliveries.rejected_lines(spark, tables).count() == 30


def test_explore_files_registers_view_and_publishes_report(
    spark, data_folder, tmp_path
):
    report = explore_files(spark, data_folder, f"{tmp_path}/out")
    assert spark.sql("SELECT count(TARGET) FROM data_view").first()[0] == 301
    assert_same_rows(
        collect_rows(read_published(spark, f"{tmp_path}/out/report")),
        collect_rows(report),
    )


def test_analyse_files_publishes_all_outputs(spark, data_folder, tmp_path):
    confusion_matrix = analyse_files(
        spark,
        data_folder,
        f"{tmp_path}/out",
        FitSettings(penalty=0.02, max_iterations=30),
    )
    scores, coefficients, unusable = (
        read_published(spark, f"{tmp_path}/out/{name}")
        for name in ("scores", "coefficients", "unusable")
    )
    expected_counts = scores.groupBy("label", "prediction").count()
    assert_same_rows(
        collect_rows(confusion_matrix.select("label", "prediction", "n")),
        collect_rows(expected_counts),
    )
    assert coefficients.where("feature = 'age'").first().coefficient < 0
    assert collect_rows(unusable.select("reason", "days_birth")) == [
        ("age_range", -50_000)
    ]


def test_validation_quarantines_invalid_rows(spark, awkward, tmp_path):
    validated = features.validate_training_rows(spark, awkward, str(tmp_path))
    quarantined = read_published(spark, f"{tmp_path}/unusable").select(
        "loan_id", "reason", "bad_field"
    )
    assert_same_rows(
        collect_rows(quarantined),
        collect_rows(validated.where("NOT usable").drop("usable")),
    )


def test_export_replaces_previous_output_and_round_trips_losslessly(spark, tmp_path):
    rng = random.Random(9)
    # Synthetic values that CSV writers and readers tend to corrupt.
    amounts = [5e-324, 1.7976931348623157e308, 1e22, 1e-7, 0.1 + 0.2, 2.0**53 + 2]
    texts = [
        '"',
        '""',
        '"a',
        'a"',
        '\\"',
        "a\\",
        " a ",
        "\x00",
        "#",
        "\u2028",
        "\x85",
        "\ufeff",
        "NULL",
        "\\N",
        "\x1a",
    ]
    texts += ['a"\0b', '\0"\0', "\0,"]
    loans = [
        made_up.make_loan(rng, amt_credit=amount, organization_type=text)
        for amount in amounts
        for text in texts
    ]
    df = spark.createDataFrame(made_up.to_arrow_table("loan_history", loans))
    export_files(df.limit(3), str(tmp_path))
    assert_same_rows(
        collect_rows(export_files(df, str(tmp_path))),
        collect_rows(df.select(*LOAN_FIELDS)),
        0,
    )

    inferred = load_inferring_types(
        spark, str(tmp_path), f"{tmp_path}/guessed"
    ).accepted
    assert inferred.schema == LOAN_SCHEMA
    assert_same_rows(collect_rows(inferred), collect_rows(df.select(*LOAN_FIELDS)), 0)


def test_schema_inference_quarantines_only_non_data_lines(spark, data_folder, tmp_path):
    result = load_inferring_types(spark, data_folder, f"{tmp_path}/out")
    quarantined = result.quarantined.select("raw_line", "reason")
    assert_same_rows(
        collect_rows(quarantined), [("", "blank"), (",".join(LOAN_FIELDS), "header")]
    )


def test_failed_write_preserves_previous_output(spark, tmp_path):
    publish_table(spark.range(3), str(tmp_path))
    with pytest.raises(InterruptedError), OutputFolder(
        spark, str(tmp_path)
    ).publishing() as path:
        spark.range(5).write.parquet(path)
        raise InterruptedError
    assert read_published(spark, str(tmp_path)).count() == 3


def test_read_lines_raises_after_failed_first_export(spark, tmp_path):
    with pytest.raises(InterruptedError), OutputFolder(
        spark, str(tmp_path)
    ).publishing() as path:
        spark.range(5).write.csv(path)
        raise InterruptedError
    with pytest.raises(FileNotFoundError, match="Nothing has been published"):
        read_lines(spark, str(tmp_path))


def test_incremental_merge_matches_full_merge_and_is_idempotent(
    spark, awkward, tmp_path
):
    history, messages, reports = read_tables(spark, awkward, *MERGE_INPUTS)
    early_reports = reports.where(F.col("reported_at") < datetime(2025, 6, 1))
    for batch in (early_reports, reports, reports):
        merged = refresh.update_training_table(history, messages, batch, str(tmp_path))
    assert_matches_sql(
        merged, awkward, f"SELECT * EXCLUDE (merge_action) FROM ({MERGED_LOANS})"
    )
    assert len(OutputFolder(spark, f"{tmp_path}/loans").versions()) == 2

    rejected_sql = """
        SELECT DISTINCT *, if(target IN (0, 1), 'unknown_loan', 'bad_target') AS reason FROM loan_outcomes
        WHERE reason = 'bad_target'
            OR loan_id NOT IN (SELECT loan_id FROM loan_history UNION SELECT loan_id FROM application_feed)
    """
    assert_matches_sql(
        read_published(spark, f"{tmp_path}/rejected_reports"), awkward, rejected_sql
    )


def test_partially_written_model_is_not_promoted(spark, awkward, tmp_path, monkeypatch):
    *inputs, terms = read_tables(spark, awkward, *MERGE_INPUTS, "model_terms")
    output_dir = str(tmp_path)

    def simulate_interrupted_write(model, session, path):
        session.range(1).write.json(path)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Scorecard, "write", simulate_interrupted_write)
        refresh.refresh_model(*inputs, terms.limit(0), output_dir)
    with pytest.raises(FileNotFoundError):
        refresh.load_promoted_terms(spark, output_dir)

    refresh.refresh_model(*inputs, terms.limit(0), output_dir)
    saved_terms = [
        ("new", "retrained", *term)
        for term in load_model(spark, f"{output_dir}/models").terms()
    ]
    assert_same_rows(
        collect_rows(refresh.load_promoted_terms(spark, output_dir)), saved_terms, 0
    )


def test_refresh_promotes_stored_model_on_tie_and_retains_versions(spark, tmp_path):
    # With identical features and balanced labels, every model predicts a probability of 0.5.
    fields = made_up.make_loan(random.Random(11))
    history = [
        fields | {"loan_id": loan_id, "target": loan_id % 2} for loan_id in range(20)
    ]
    terms = [
        {"model_name": name, "feature": "intercept", "weight": 0.0}
        for name in ("z/2", "z/1")
    ]
    tables = made_up.write_tables(
        tmp_path / "tables", {"loan_history": history, "model_terms": terms}
    )
    for _ in range(2):
        comparison = refresh.refresh_model(
            *read_tables(spark, tables, *MERGE_INPUTS, "model_terms"), str(tmp_path)
        )
    assert comparison.select("log_loss").distinct().count() == 1
    assert collect_rows(
        comparison.where("promoted").select("origin", "model_name")
    ) == [("stored", "z/1")]
    assert len(OutputFolder(spark, f"{tmp_path}/models").versions()) == 2
