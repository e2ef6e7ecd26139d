"""Synthetic texts, pages and embeddings for the corpus tests. The languages and hosts are also fictional."""

import math
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ID, _TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": _ID, "text": _TEXT, "lang": _TEXT, "source": _TEXT, "n_chars": _ID}
    ),
    "labels": pa.schema({"doc_id": _ID, "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": _ID, "text": _TEXT}),
    "pages": pa.schema({"page_id": _ID, "url": _TEXT, "html": _TEXT}),
    "embeddings": pa.schema({"vec_id": _ID, "embedding": pa.list_(pa.float32())}),
}
DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"

_SYLLABLES = {
    "north": "ka ri ot ung schl ver ein ach".split(),
    "south": "lo mé ia que ão zi pu ña".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  WORDS",
    "a\0b c\xa0d \x1c É é\x85 \U0001f600 e",
    "12 ... 34",
]
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = "row copy rate size target score label lot fingerprint text_hash host rule digest _salt count a.b".split()


def generate_text(rng: random.Random, n_words: int, lang: str = "north") -> str:
    """Generate text in a synthetic language, with randomly placed full stops."""
    words = (
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words) + "."


def junk(rng: random.Random, n_words: int) -> str:
    """Generate low-quality text: uppercase words separated by exclamation marks."""
    return generate_text(rng, n_words).upper().replace(" ", "!! ")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns named after the operators' internal columns, to test for name collisions."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in _CONFLICTING_COLUMNS)
    )


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build a small corpus of edge cases.

    Covers nulls in every non-ID column, unusual and long texts, duplicates, low-quality text and
    benchmark contamination.
    """
    rng = random.Random(1)
    benchmark_text = generate_text(rng, 30)
    languages = [rng.choice(list(_SYLLABLES)) for _ in range(120)]
    clean_docs = [
        (generate_text(rng, rng.randint(40, 200), lang), lang) for lang in languages
    ]
    special_docs = [
        clean_docs[0],
        clean_docs[0],
        (f"{generate_text(rng, 50)}\n{benchmark_text}", "north"),
        (generate_text(rng, 30_000), "north"),
    ]
    docs = [
        *clean_docs,
        *special_docs,
        *((junk(rng, 60), "north") for _ in range(30)),
        *((text, None) for text in EDGE_CASE_TEXTS),
    ]
    sources = ["web", "web", "web", "Books", "～", "\U0001f600", "", None]
    urls = [
        *(
            "http://Example.ORG/es/1",
            "https://a.example.org/en/12?x",
            "ftp://example.org/en/2#/es/",
            "http://org",
        ),
        *(
            "http://notexample.org/es/",
            "http://x.com/fr/",
            "http://x.com/de/?://y.org/",
            "http://xcom/de/",
            "x.org/",
        ),
        *("http://É.com:80/de/a b\r\nX: y", "://", "", None),
    ]
    bodies = [
        None,
        "",
        "<p>é\0</p>",
        "<p>same</p>",
        "<p>same</p>",
        "\r\n\r\n",
        generate_text(rng, 30_000),
    ]
    vectors = [
        [rng.choice([-0.5, -0.01, 0, 0.26]) for _ in range(6)] for _ in range(90)
    ]
    invalid_vectors = [None, *([value] * 6 for value in (None, math.nan, math.inf))]
    return {
        "documents": [
            (
                i - 5,
                text,
                lang,
                "rare" if i == 7 else rng.choice(sources),
                len(text) if text else None,
            )
            for i, (text, lang) in enumerate(docs)
        ],
        "labels": [(i - 5, int(i < 124) if i % 17 else None) for i in range(154)],
        "benchmark": [(1, benchmark_text), (2, None), (None, "")],
        "pages": [(i - 3, url, bodies[i % len(bodies)]) for i, url in enumerate(urls)],
        "embeddings": [
            (5 * i - 40, vector)
            for i, vector in enumerate(invalid_vectors + vectors + vectors[:30])
        ],
    }


def write_tables(data_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(data_dir: str, sql: str, **views: pa.Table) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``data_dir`` and any additional ``views``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, view in views.items():
            conn.register(name, view)
        return pa.table(conn.sql(sql))
