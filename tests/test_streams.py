"""Streaming job output is independent of arrival order, batch boundaries, batch replays and restarts."""

import json
import os
import random
import time
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lendscope.jobs.scoring import score_applications
from lendscope.operators import joins, skew
from lendscope.plans import streams, streams_sql
from lendscope.sources.filesystem import Location
from lendscope.sources.loan_files import watch_lines
from lendscope.sources.tables import create_local_dataframe, read_table
from lendscope.streaming import sink
from lendscope.streaming.intake import FileLoader
from lendscope.streaming.sink import SEED, StreamTable, add_counts, append
from tests import made_up
from tests.brute_force import load_usable_loans
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows, run_sql

STREAMED_TABLES = ("application_feed", "loan_outcomes", "score_log")


@pytest.fixture(autouse=True)
def small_buckets(monkeypatch):
    """Reduce the bucket size so that even small test tables span multiple buckets."""
    monkeypatch.setattr(sink, "ROWS_PER_BUCKET", 100)


def delete_last_commit(job_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    for path in commits_dir.iterdir():
        if path.name.lstrip(".").split(".")[0] == last_commit.name:
            path.unlink()


def run_with_restarts(spark, report, tmp_path: Path, num_batches: int = 3):
    """Run a report on shuffled batches of the edge-case tables, with a restart after each and one simulated crash.

    Each batch's modification time is a month before the previous one's, as can happen with files copied from an archive.
    """
    rows_by_table = made_up.make_edge_case_tables()
    rng = random.Random(5)
    tables_dir = tmp_path / "tables"
    job_dir = tmp_path / "job"
    for name, rows in rows_by_table.items():
        (tables_dir / f"{name}.parquet").mkdir(parents=True)
        rows_by_table[name] = rng.sample(rows, len(rows))
    for batch_index in range(num_batches):
        for name, rows in rows_by_table.items():
            if name in STREAMED_TABLES or batch_index == 0:
                batch = made_up.to_arrow_table(
                    name,
                    rows[batch_index::num_batches] if name in STREAMED_TABLES else rows,
                )
                file = tables_dir / f"{name}.parquet" / f"{batch_index}.parquet"
                pq.write_table(batch, file)
                mtime = time.time() - batch_index * 30 * 24 * 3600
                os.utime(file, (mtime, mtime))
        result_df = report(spark, str(tables_dir), str(job_dir))
        if batch_index == 1:
            delete_last_commit(job_dir)
    return result_df


@pytest.mark.parametrize(
    "report",
    [
        streams.stream_engineer_features,
        streams.stream_class_share,
        streams.stream_field_profile,
        streams.stream_daily_anomalies,
        streams.stream_rolling_accuracy,
        streams.stream_score_upsert,
        streams.stream_label_applications,
    ],
)
def test_incremental_runs_match_batch_sql(spark, awkward, tmp_path, report):
    result_df = run_with_restarts(spark, report, tmp_path)
    assert_matches_sql(
        result_df, awkward, getattr(streams_sql, report.__name__.upper())
    )


def test_model_updates_count_only_latest_example_per_loan(spark, awkward, tmp_path):
    latest_examples_sql = f"""(
        SELECT messages.*, label AS target
        FROM ({streams_sql.STREAM_LABEL_APPLICATIONS}) JOIN application_feed AS messages USING (message_id, loan_id)
        JOIN loan_outcomes USING (report_id, loan_id)
        QUALIFY row_number() OVER (
            PARTITION BY loan_id ORDER BY reported_at DESC, report_id DESC, submitted_at DESC, message_id DESC
        ) = 1
    )"""
    historical_loans, new_loans = (
        load_usable_loans(awkward, source)
        for source in ("loan_history", latest_examples_sql)
    )
    is_superseded = historical_loans.loan_id.isin(
        run_sql(awkward, f"FROM {latest_examples_sql}")["loan_id"].to_pylist()
    )
    expected_count = len(historical_loans) - is_superseded.sum() + len(new_loans)
    assert is_superseded.any()

    incremental_pdf = run_with_restarts(
        spark, streams.stream_model_update, tmp_path
    ).toPandas()
    single_run_pdf = streams.stream_model_update(spark, awkward).toPandas()
    assert (
        set(incremental_pdf.n_examples)
        == set(single_run_pdf.n_examples)
        == {expected_count}
    )
    coefficient_change = (
        (single_run_pdf.coefficient - single_run_pdf.initial_coefficient).abs().sum()
    )
    assert (
        incremental_pdf.coefficient - single_run_pdf.coefficient
    ).abs().sum() < 0.1 * coefficient_change
    assert list(single_run_pdf.coefficient) != pytest.approx(
        list(single_run_pdf.initial_coefficient), rel=0.01
    )

    scores_df = score_applications(
        read_table(spark, awkward, "application_feed"), str(tmp_path / "job" / "model")
    )
    assert scores_df.where("probability BETWEEN 0 AND 1").count() > 0


def test_watched_files_are_loaded_exactly_once(spark, tmp_path):
    rng = random.Random(6)
    input_dir = tmp_path / "inbox"
    job_dir = tmp_path / "job"
    input_dir.mkdir()
    valid_line = made_up.to_csv_line(
        made_up.make_loan(rng, target=1, days_employed=365243)
    )
    loader = FileLoader(spark, str(job_dir))
    # The malformed lines are synthetic test data.
    for name, lines in {
        "first day+1.csv": [valid_line, "", valid_line],
        "second.csv": ["junk", valid_line],
    }.items():
        (input_dir / name).write_text("\r\n".join(lines) + "\r\n")
        loader.catch_up(watch_lines(spark, str(input_dir)))
        delete_last_commit(job_dir)
    result_df = loader.catch_up(watch_lines(spark, str(input_dir)))

    assert_same_rows(
        collect_rows(result_df),
        [("first day+1.csv", 2, 1, 2, 2), ("second.csv", 1, 1, 1, 1)],
    )
    expected_quarantined = [
        ("first day+1.csv", "", "blank", None),
        ("second.csv", "junk", "field_count", None),
    ]
    assert_same_rows(collect_rows(loader.outputs().quarantined), expected_quarantined)


def test_archive_replay_resumes_after_crash(spark, awkward, tmp_path):
    streams.stream_load_lines(spark, awkward, str(tmp_path))
    delete_last_commit(tmp_path)
    resumed_df = streams.stream_load_lines(spark, awkward, str(tmp_path))
    assert_matches_sql(resumed_df, awkward, streams_sql.STREAM_LOAD_LINES)


def test_compaction_preserves_table_contents_and_history(spark, tmp_path):
    schema = "key INT, n BIGINT"
    table = StreamTable(spark, str(tmp_path), schema, add_counts(["key"]), merge_at=3)
    assert table.read().collect() == []
    for batch_id in (0, 1, 2, 2, 3, 4, 4, 5):
        table.upsert(
            create_local_dataframe(spark, [(batch_id % 2, 10**batch_id)], schema),
            batch_id,
        )

    assert any("/merged/" in file for file in table.read().inputFiles())
    assert_same_rows(collect_rows(table.read()), [(0, 10101), (1, 101010)])
    assert_same_rows(collect_rows(table.read(before=2)), [(0, 1), (1, 10)])


def test_small_upsert_prunes_buckets_and_does_not_list_table_history(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sink, "ROWS_PER_BUCKET", 1000)
    schema = "key BIGINT, n BIGINT"
    table = StreamTable(spark, str(tmp_path), schema, add_counts(["key"]), "key")
    table.upsert(spark.range(60_000).selectExpr("id AS key", "1L AS n"), SEED)

    listed_uris, original_names = [], Location.names
    monkeypatch.setattr(
        Location,
        "names",
        lambda path: listed_uris.append(path.uri()) or original_names(path),
    )
    changes_df = table.upsert_with_changes(
        create_local_dataframe(spark, [(3, 1), (59_000, 2), (-1, 5)], schema), 0
    )

    assert_same_rows(
        collect_rows(changes_df),
        [(3, 1, -1), (3, 2, 1), (59_000, 1, -1), (59_000, 3, 1), (-1, 5, 1)],
    )
    assert spark.read.parquet(*changes_df.inputFiles()).count() < 60_000 / 15
    assert all("/batch=" in uri for uri in listed_uris)


def test_stateful_stream_batch_writes_one_file_per_bucket(spark, awkward, tmp_path):
    streams.stream_label_applications(spark, awkward, str(tmp_path))
    files_per_bucket = Counter(
        file.parent for file in (tmp_path / "arrivals").rglob("part-*.parquet")
    )
    assert len(files_per_bucket) > 1 and set(files_per_bucket.values()) == {1}


def test_arrivals_scan_skips_rows_from_other_join_side(spark, tmp_path, monkeypatch):
    num_loans = 100_000
    timestamp_sql = "TIMESTAMP_NTZ '2025-03-01'"
    monkeypatch.setattr(sink, "ROWS_PER_BUCKET", 2 * num_loans)
    applications_df = spark.range(num_loans).selectExpr(
        "id AS message_id", "id AS loan_id", f"{timestamp_sql} AS submitted_at"
    )
    outcomes_df = spark.range(num_loans).selectExpr(
        "id AS report_id",
        "id AS loan_id",
        "1 AS target",
        f"{timestamp_sql} AS reported_at",
    )
    applications_df.write.parquet(f"{tmp_path}/application_feed.parquet")
    outcomes_df.write.parquet(f"{tmp_path}/loan_outcomes.parquet")
    assert (
        streams.stream_label_applications(
            spark, str(tmp_path), f"{tmp_path}/job"
        ).count()
        == num_loans
    )

    arrivals_df = spark.read.parquet(
        f"{tmp_path}/job/arrivals", recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    for id_column in ("message_id", "report_id"):
        join_side_df = arrivals_df.where(f"{id_column} IS NOT NULL").select("loan_id")
        assert len(join_side_df.collect()) == num_loans
        scan = join_side_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert (
            num_loans <= scan.metrics().apply("numOutputRows").value() < 1.5 * num_loans
        )


@pytest.mark.usefixtures("too_large_to_broadcast")
def test_first_batch_runs_hot_key_detection_once_per_join_side(
    spark, lone, monkeypatch
):
    sketched_dfs = []
    original_grouped = skew.grouped_for_sketches
    monkeypatch.setattr(
        skew,
        "grouped_for_sketches",
        lambda df: sketched_dfs.append(df) or original_grouped(df),
    )
    streams.stream_label_applications(spark, lone)
    assert len(sketched_dfs) == 2


def test_stream_join_deduplicates_and_skips_null_keys_and_timestamps_in_any_order(
    spark, tmp_path
):
    submission_time = datetime(2025, 3, 1)
    outcome_time = datetime(2025, 3, 4)

    def make_application(message_id, loan_id, submitted_at=submission_time):
        return {
            "message_id": message_id,
            "loan_id": loan_id,
            "submitted_at": submitted_at,
        }

    def make_outcome(report_id, loan_id, reported_at=outcome_time, target=1):
        return {
            "report_id": report_id,
            "loan_id": loan_id,
            "reported_at": reported_at,
            "target": target,
        }

    batches = [
        ([make_application(1, None)], [make_outcome(1, None)]),
        (
            [
                make_application(2, 10),
                make_application(2, 10),
                make_application(3, 10, None),
            ],
            [make_outcome(2, 20), make_outcome(3, None)],
        ),
        ([], []),
        (
            [make_application(2, 10), make_application(4, 20)],
            [make_outcome(2, 20), make_outcome(4, 10), make_outcome(5, 10, None)],
        ),
        (
            [make_application(5, None)],
            [make_outcome(4, 10), make_outcome(6, 10, target=None)],
        ),
    ]
    for batch_index, batch in enumerate(batches):
        for name, rows in zip(["application_feed", "loan_outcomes"], batch):
            (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                made_up.to_arrow_table(name, rows),
                tmp_path / f"{name}.parquet" / f"{batch_index}.parquet",
            )
        examples_df = streams.stream_label_applications(
            spark, str(tmp_path), f"{tmp_path}/job"
        )
    assert_same_rows(collect_rows(examples_df), [(2, 4, 10, 1, 3), (4, 2, 20, 1, 3)])


@pytest.mark.parametrize("size", [0, 50])
def test_unbucketed_upsert_writes_and_counts_rows_in_one_spark_job(
    spark, tmp_path, size
):
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    StreamTable(spark, str(tmp_path), "id BIGINT", append).upsert(spark.range(size), 0)
    assert len(set(tracker.getJobIdsForGroup()) - previous_job_ids) == 1

    (manifest,) = tmp_path.rglob("pieces.json")
    assert [row_count for _, row_count, _ in json.loads(manifest.read_text())] == [size]


@pytest.mark.usefixtures("too_large_to_broadcast")
@pytest.mark.parametrize("few_known_keys", [True, False])
def test_large_upsert_inserts_and_updates_rows(
    spark, tmp_path, monkeypatch, capsys, few_known_keys
):
    if not few_known_keys:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    table = StreamTable(
        spark, str(tmp_path), "key BIGINT, n BIGINT", add_counts(["key"]), "key"
    )
    table.upsert(
        spark.range(0, 2100, 7).selectExpr("nullif(id, 0) AS key", "1L AS n"), SEED
    )
    changes_df = table.upsert_with_changes(
        spark.range(0, 2100, 3).selectExpr("nullif(id, 0) AS key", "2L AS n"), 0
    )

    upserted_rows = [(key, 2 if key % 7 else 3, 1) for key in range(3, 2100, 3)]
    assert_same_rows(
        collect_rows(changes_df),
        [(None, 2, 1), *upserted_rows, *((key, 1, -1) for key in range(21, 2100, 21))],
    )
    changes_df.explain()
    assert ("SortMergeJoin" not in capsys.readouterr().out) == few_known_keys


def test_model_updates_cache_only_arrivals_for_row_count(spark, awkward, monkeypatch):
    cached_dfs, original_cached = [], sink.cached
    monkeypatch.setattr(
        sink, "cached", lambda df: cached_dfs.append(df) or original_cached(df)
    )
    streams.stream_model_update(spark, awkward)
    assert len(cached_dfs) == 1


def test_running_query_picks_up_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    loader = FileLoader(spark, str(tmp_path / "job"))
    input_dir.mkdir()
    query = loader.start(watch_lines(spark, str(input_dir)), every="100 milliseconds")
    try:
        for count, name in enumerate(["a.csv", "b.csv"], start=1):
            (tmp_path / name).write_text(
                made_up.to_csv_line(made_up.make_loan(random.Random(count)))
            )
            (input_dir / name).hardlink_to(tmp_path / name)
            # The first call may only wait for a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert loader.outputs().accepted.count() == count
    finally:
        query.stop()


def test_uses_rocksdb_state_store_and_preserves_session_conf(spark, lone, tmp_path):
    original_conf = spark.conf.getAll
    streams.stream_engineer_features(spark, lone, str(tmp_path))
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    )
    assert spark.conf.getAll == original_conf
