"""Test WARC round trips and check that each record is read exactly once for any split size."""

import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from lendscope.llm.warc import read_warc, write_warc
from lendscope.llm.warc_records import Archive, compress_record
from lendscope.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.made_up import generate_text, with_conflicting_columns

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def member(block: bytes, level: int = 6) -> bytes:
    return compress_record({"WARC-Type": "resource"}, block, level)


def read_in_ranges(content: bytes, size: int) -> list[bytes | None]:
    archive = Archive(io.BytesIO(content))
    records = (
        record
        for start in range(0, len(content), size)
        for record in archive.records(start, start + size)
    )
    return [record.block if record.headers else None for record in records]


@pytest.mark.parametrize("size", [1, 7, 100, 10**6])
def test_magic_bytes_and_nested_archives_in_payload_are_not_parsed_as_records(size):
    nested = member(b"inner") + member(b"inner too")
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 9,
        gzip.compress(b"no record"),
        nested,
        b"\r\n\r\nWARC/1.1\r\n",
        nested,
    ]
    assert (
        read_in_ranges(b"".join(member(block, level=0) for block in blocks), size)
        == blocks
    )


@pytest.mark.parametrize("size", [9_973, 16_381, 70_000])
def test_reads_records_spanning_multiple_splits(size):
    rng = random.Random(1)
    nested = b"".join(member(rng.randbytes(900)) for _ in range(200))
    blocks = [
        rng.randbytes(200_000),
        nested,
        *(rng.randbytes(rng.randrange(3000)) for _ in range(99)),
    ]
    assert (
        read_in_ranges(b"".join(member(block, level=0) for block in blocks), size)
        == blocks
    )


@pytest.mark.parametrize("size", [1, 13, 10**6])
def test_reader_reports_each_corrupt_record_once_and_continues(size):
    # These gzip members are deliberately corrupted for the test.
    wrong_checksum = member(b"lost")[:-6] + b"\xff\xff" + member(b"lost")[-4:]
    wrong_length = gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort\r\n\r\n")
    content = [
        b"junk",
        member(b"a"),
        wrong_checksum,
        member(b"b"),
        wrong_length,
        member(b"c"),
        member(b"cut")[:-9],
    ]
    assert read_in_ranges(b"".join(content), size) == [
        None,
        b"a",
        None,
        b"b",
        None,
        b"c",
        None,
    ]


def test_pages_round_trip_for_any_split_size_and_output_is_valid_gzip(spark, tmp_path):
    rng = random.Random(2)
    output_dir = tmp_path / "a b%20"
    pages = [
        (
            page_id,
            f"http://made.up/{page_id}",
            generate_text(rng, rng.choice([3, 300, 9000])),
        )
        for page_id in range(40)
    ]
    assert (
        write_warc(
            create_local_dataframe(spark, pages, PAGE_SCHEMA).coalesce(2),
            str(output_dir),
        )
        == 2
    )
    for split_bytes in (999, 10**9):
        records = read_warc(spark, str(output_dir), split_bytes)
        actual = records.selectExpr(
            "bigint(headers['page-id'])",
            "headers['warc-target-uri']",
            "string(payload)",
        )
        assert_same_rows(collect_rows(actual), pages)
    assert (
        sum(
            gzip.decompress(file.read_bytes()).count(b"WARC/1.1\r\n")
            for file in output_dir.iterdir()
        )
        == 40
    )
    with pytest.raises(FileExistsError):
        write_warc(create_local_dataframe(spark, [], PAGE_SCHEMA), str(output_dir))


def test_revisits_reference_original_response_with_null_or_duplicate_ids(
    spark, tmp_path
):
    same_payload_rows = [
        (1, "u:é\r\nA: b", "shared"),
        (None, "", "shared"),
        (3, "u:3", "shared"),
        (3, "u:3", "shared"),
    ]
    pages = create_local_dataframe(
        spark,
        [*same_payload_rows, (4, None, None), (5, None, ""), (None, None, "alone")],
        PAGE_SCHEMA,
    )
    write_warc(with_conflicting_columns(pages), str(tmp_path), min_revisit_bytes=1)
    records = (
        read_warc(spark, str(tmp_path))
        .withColumn("page_id", F.col("headers")["page-id"])
        .collect()
    )
    responses, revisits = (
        [row for row in records if row.record_type == record_type]
        for record_type in ("response", "revisit")
    )

    expected_responses = [
        ("3", b"shared"),
        ("3", b"shared"),
        ("4", b""),
        ("5", b""),
        (None, b"alone"),
    ]
    assert_same_rows(
        [(row.page_id, bytes(row.payload)) for row in responses], expected_responses
    )
    assert sorted(row.headers["warc-target-uri"] for row in revisits) == [
        "about:blank",
        "u:%C3%A9%0D%0AA:%20b",
    ]
    (original_id,) = {
        row.headers["warc-record-id"] for row in responses if row.page_id == "3"
    }
    assert all(
        row.headers["warc-refers-to"] == original_id and not row.payload
        for row in revisits
    )
