"""Write web pages to WARC archives and read archives in parallel using byte-range splits."""

import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lendscope.functions.numeric import ColumnOrName
from lendscope.llm.files import new_folder, open_input_file, writing
from lendscope.llm.warc_records import (
    Archive,
    Record,
    compress_record,
    format_headers,
    split_headers,
)
from lendscope.llm.words import clean_text
from lendscope.operators.joins import LookupTable

SPLIT_BYTES = 32 << 20
DAMAGED = "damaged"
# Standard WARC profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Base32 alphabets used by Spark's ``conv`` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BUFFER_BYTES, _BATCH_BYTES = 1 << 20, 8 << 20

_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("offset", pa.int64()),
        ("compressed_bytes", pa.int64()),
        ("record_type", pa.string()),
        ("headers", _HEADERS_TYPE),
        ("http_headers", _HEADERS_TYPE),
        ("payload", pa.binary()),
    ]
)


def sha1_base32(payload: ColumnOrName) -> Column:
    """Return the SHA-1 digest in WARC format: 32 uppercase Base32 characters."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = (
            F.lpad(F.conv(F.substring(hex_digest, 1 + 10 * i, 10), 16, 32), 8, "0")
            for i in range(4)
        )
        return F.translate(F.concat(*chunks), _CONV_DIGITS, _BASE32_DIGITS)

    # Wrap the hash in an array so it is computed once rather than for each of the four chunks.
    return F.transform(F.array(F.sha1(payload)), hex_to_base32)[0]


def _target_uri(url: str) -> str:
    return quote(url, safe=punctuation) or "about:blank"


def _record_id(folder: str, page_id: int | None, url: str, digest: str) -> str:
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{folder} {page_id} {url} {digest}').urn}>"
    )


def _page_record(page: dict, folder: str, date: str, level: int) -> bytes:
    is_revisit = page["original_id"] not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(
            folder, page["page_id"], page["url"], page["digest"]
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                folder, page["original_id"], page["original_url"], page["digest"]
            ),
            "WARC-Refers-To-Target-URI": _target_uri(page["original_url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page["original_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else page["payload"]
    )
    return compress_record(headers, block, level)


def _write_part(
    folder: str, date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    if first_page := next(pages, None):
        path = f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz"
        with writing(path) as stream:
            for page in chain([first_page], pages):
                stream.write(_page_record(page, folder, date, level))
        yield pa.record_batch({"path": [path]})


def write_warc(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    level: int = 4,
) -> int:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new ``folder`` and return the file count.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the largest ID is written as a response record and the others as revisit
    records that refer to it. If that ID is repeated or all IDs are null, each tied page is a response.

    IDs are stored in the ``Page-ID`` and ``Refers-To-Page-ID`` headers. URLs are percent-encoded as needed,
    and null or empty URLs become ``about:blank``. An empty DataFrame produces an empty folder.
    """
    folder = new_folder(pages_df.sparkSession, folder)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    typed_df = pages_df.select(
        F.col("page_id").cast("long"),
        clean_text("url").alias("url"),
        payload.alias("payload"),
    )
    hashed_df = typed_df.withColumn("digest", sha1_base32("payload"))
    original = F.max(F.struct("page_id", "url"))
    originals_df = (
        hashed_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            original["page_id"].alias("original_id"),
            original["url"].alias("original_url"),
            F.count("*").alias("n"),
        )
    )
    joined_df = LookupTable(originals_df.where("n > 1").drop("n"), ["digest"]).attach(
        hashed_df, "left"
    )
    timestamp = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    return joined_df.mapInArrow(
        partial(_write_part, folder, timestamp, level), "path STRING"
    ).count()


def _record_to_row(path: str, record: Record) -> dict:
    is_http = (
        record.headers.get("content-type", "").lower().startswith("application/http")
    )
    http_headers, payload = (
        split_headers(record.block) if is_http else ({}, record.block)
    )
    record_type = record.headers.get("warc-type") if record.headers else DAMAGED
    values = (
        path,
        record.offset,
        record.end - record.offset,
        record_type,
        record.headers,
        http_headers,
        payload,
    )
    return dict(zip(_RECORD_SCHEMA.names, values))


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        with io.BufferedReader(open_input_file(split["path"]), _BUFFER_BYTES) as file:
            for record in Archive(file).records(split["start"], split["stop"]):
                rows.append(_record_to_row(split["path"], record))
                buffered_bytes += len(record.block) + record.end - record.offset
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the ``*.warc.gz`` files at a path or glob pattern. Each record must be a separate gzip member.

    Files are divided into splits of ``split_bytes``, with no index required. Each task scans its split for
    the gzip magic bytes, validates candidates by decoding them, and reads the records that start in the split.

    Each row has ``path``, ``offset``, ``compressed_bytes``, ``record_type``, the ``headers`` and
    ``http_headers`` maps with lowercase keys, and the raw ``payload``. A corrupt byte range produces
    one row of type ``damaged``, and reading resumes at the next valid record.
    """
    files = (
        spark.read.load(path, "binaryFile", pathGlobFilter="*.warc.gz")
        .select("path", "length")
        .where("length > 0")
    )
    starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes)))
    splits = files.withColumn("start", starts).withColumn(
        "stop", F.least(F.col("start") + split_bytes, "length")
    )
    n_splits, total_bytes = splits.agg(
        F.count("*"), F.sum(F.col("stop") - F.col("start"))
    ).first()
    n_partitions = min(
        n_splits,
        max(spark.sparkContext.defaultParallelism, (total_bytes or 0) // SPLIT_BYTES),
    )
    return splits.repartition(max(n_partitions, 1)).mapInArrow(
        _read_splits, from_arrow_schema(_RECORD_SCHEMA)
    )
