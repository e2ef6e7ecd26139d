"""Synthetic test data: loans, application messages and malformed CSV lines."""

import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lendscope.schema import DOUBLE, FIELD_TYPES, INT, LOAN_FIELDS, TABLE_SCHEMAS, TEXT

Rows = Sequence[Mapping]

_CATEGORIES = {
    "name_contract_type": ["Term", "Revolving"],
    "code_gender": ["F", "M"],
    "flag_own_car": ["N", "Y"],
    "flag_own_realty": ["Y", "N"],
    "name_income_type": ["Salaried", "Retired", "Own business"],
    "name_education_type": ["School", "College", "None"],
    "name_family_status": ["Single", "Wedded"],
    "name_housing_type": ["Own home", "Rented"],
    "organization_type": [
        "Farm",
        "Farm",
        "Shop, small",
        'The "Mill"',
        "Caf\u00e9",
        "Cafe\u0301",
    ],
}

# U+FF5E sorts before the emoji by code point, but after it in UTF-16.
_EDGE_CASE_VALUES = {
    TEXT: [
        *(
            None,
            "",
            " ",
            " Farm ",
            "farm",
            "\uff5e",
            "\U0001f600",
            "\u00c9",
            "a\\b",
            "it's",
            "${x}",
            '"',
            ",",
        ),
        *("two\nlines\r\n", "null", "#1", "\t", "a\0b", "a\0c", "x" * 3000),
    ],
    INT: [None, 0, -1, 2, 365243, 2**31 - 1, -(2**31)],
    DOUBLE: [
        None,
        0.0,
        -0.0,
        -1.5,
        math.nan,
        math.inf,
        -math.inf,
        9999999.0,
        0.1 + 0.2,
    ],
}
_EDGE_AGES_IN_DAYS = [0, 1, -1, 9124, 9125, 12774, 12775, 20074, 20075, 36500, 36501]

# Raw CSV fields that are deliberately malformed or hard to parse.
_EDGE_CASE_CSV_NUMBERS = [
    " 1",
    "1 ",
    "+1",
    "-0",
    "007",
    "1.",
    ".5",
    ".",
    "1e3",
    "1E-3",
    "+1.5e+2",
    "1e999",
    "1e-999",
    "NaN",
    "Inf",
    "Infinity",
    "1d",
    "0x10",
    "1_000",
    "\u0661",
    "2147483647",
    "2147483648",
    "-2147483648",
    "9223372036854775808",
    "0" * 30 + "1",
    '"1"',
    '""',
    '"1,000"',
    "2024-01-01",
    "-",
    "e1",
]
_EDGE_CASE_CSV_TEXTS = [
    '""',
    '"a,b"',
    '"a""b"',
    '""""',
    'a"b',
    'a""b',
    ' "a"',
    '"a" ',
    '"a"b',
    '"open',
    "a\\",
    '"a\\"',
    "\\N",
]

MODEL_TERMS = [
    dict(zip(("model_name", "feature", "category", "weight"), term))
    for term in [
        ("plain", "intercept", None, 0.4),
        ("plain", "age", None, -0.03),
        ("plain", "credit_term", None, 4.0),
        ("plain", "days_employed", None, 0.0001),
        ("plain", "days_employed_anom", None, -0.4),
        ("plain", "organization_type", "Caf\u00e9", 0.9),
        ("plain", "organization_type", 'The "Mill"', -0.7),
        ("plain", "organization_type", "Nobody works here", 5.0),
        ("plain", "organization_type", None, 7.0),
        ("plain", "name_housing_type", "", 1.5),
        ("it's text", "code_gender", "M", 0.3),
        ("it's text", "code_gender", "${x}", -0.3),
        ("raw", "days_birth", None, 0.0001),
        ("raw", "age_bucket", None, 0.7),
        ("raw", "cnt_children", None, 0.25),
        ("raw", "cnt_children", "twice", 0.125),
        ("raw", "amt_credit", None, 0.0),
        ("leaky", "intercept", None, 1.0),
        ("leaky", "target", None, 1.0),
        ("broken", "intercept", None, 1.0),
        ("broken", "code_gender", "X", math.inf),
        ("even", "intercept", None, 0.0),
    ]
]


def make_loan(rng: random.Random, **overrides: object) -> dict:
    """Generate a typical loan. Lower age, a higher annuity-to-income ratio and farm work raise the default risk."""
    fields = {name: int(rng.random() < 0.3) for name in LOAN_FIELDS}
    fields |= {name: rng.choice(values) for name, values in _CATEGORIES.items()}
    fields |= {
        "cnt_children": rng.randrange(4),
        "cnt_fam_members": float(rng.randrange(1, 6)),
        "amt_income_total": rng.randrange(20, 200) * 500.0,
        "amt_credit": round(rng.uniform(2e4, 4e5), 2),
        "amt_annuity": round(rng.uniform(2e3, 3e4), 2),
        "days_birth": -rng.randrange(7000, 27000),
        "days_employed": 365243 if rng.random() < 0.1 else -rng.randrange(6000),
        "flag_mobil": 1,
    }
    margin = (
        fields["days_birth"] / 9000 + fields["amt_annuity"] / fields["amt_income_total"]
    )
    margin += 0.8 * (fields["organization_type"] == "Farm")
    return (
        fields | {"target": int(rng.random() < 1 / (1 + math.exp(-margin)))} | overrides
    )


def _make_edge_case_loan(rng: random.Random) -> dict:
    fields = make_loan(rng)
    while rng.random() < 0.35:
        name = rng.choice(LOAN_FIELDS[:15] if rng.random() < 0.6 else LOAN_FIELDS)
        fields[name] = rng.choice(_EDGE_CASE_VALUES[FIELD_TYPES[name]])
    if rng.random() < 0.05:
        fields["days_birth"] = -rng.choice(_EDGE_AGES_IN_DAYS)
    return fields


def to_csv_line(fields: Mapping, **raw_overrides: str) -> str:
    """Format a loan as a CSV line, writing any fields in ``raw_overrides`` verbatim."""

    def format_field(value: object) -> str:
        text = "" if value is None else " ".join(str(value).splitlines())
        return (
            '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text
        )

    return ",".join(
        raw_overrides.get(name, format_field(fields[name])) for name in LOAN_FIELDS
    )


def make_loan_line_rows(
    lines: Sequence[str], file_names: Sequence[str] = ("loans.csv",)
) -> Rows:
    """Build ``loan_lines`` rows, assigning the lines to files round-robin."""
    num_files = len(file_names)
    return [
        {
            "line_id": i,
            "file_name": file_names[i % num_files],
            "line_no": i // num_files + 1,
            "raw_line": line,
        }
        for i, line in enumerate(lines)
    ]


def _make_edge_case_lines(rng: random.Random) -> list[str]:
    valid = to_csv_line(make_loan(rng))
    header = ",".join(LOAN_FIELDS)
    lines = [to_csv_line(_make_edge_case_loan(rng)) for _ in range(500)]
    for name in ("target", "cnt_children", "amt_credit", "flag_document_12"):
        lines += [
            to_csv_line(make_loan(rng), **{name: text})
            for text in _EDGE_CASE_CSV_NUMBERS
        ]
    for name in ("code_gender", "name_income_type", "organization_type"):
        lines += [
            to_csv_line(make_loan(rng), **{name: text}) for text in _EDGE_CASE_CSV_TEXTS
        ]
    lines += [
        "",
        "",
        " \t",
        "\u00a0",
        header,
        header.upper(),
        valid + ",",
        valid[:-2],
        valid.replace(",", ";"),
    ]
    lines += [
        "," * 36,
        "," * 37,
        '"',
        "#" + valid,
        "0,a,b,c,d,1,2,3,4,,,",
        "0,,,,,1,0,3,4,,x",
        '"x",' * 20_000,
    ]
    lines += [valid] * 300
    rng.shuffle(lines)
    return lines


def _skewed_choice(rng: random.Random, values: Sequence) -> object:
    """Return the first value with probability 1/3; otherwise sample uniformly from all values."""
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _history(rng: random.Random) -> list[dict]:
    rows = []
    for loan_id in [*range(-20, 1800), 2**62, -(2**63)]:
        applied_at = datetime(2021, 11, 1) + timedelta(hours=rng.randrange(24 * 700))
        rows.append(
            {
                "loan_id": loan_id,
                "branch_id": _skewed_choice(
                    rng, [7, None, -1, 2**40, *range(100, 100 + rng.choice([5, 200]))]
                ),
                "applied_at": None if rng.random() < 0.03 else applied_at,
                **_make_edge_case_loan(rng),
            }
        )
    return rows


def _make_application_feed(rng: random.Random) -> list[dict]:
    rows = []
    for message_id in rng.sample(range(-100, 5000), 600):
        submitted_at = datetime(2025, 3, 1) + timedelta(hours=12 * rng.randrange(30))
        delay = rng.choice(
            [
                timedelta(0),
                timedelta(days=1),
                timedelta(days=1, microseconds=1),
                timedelta(days=19),
            ]
        )
        fields = _make_edge_case_loan(rng) | (
            {"organization_type": "Newcomer"} if rng.random() < 0.05 else {}
        )
        rows.append(
            {
                "message_id": message_id,
                "loan_id": _skewed_choice(rng, [3000, *range(1750, 2100)]),
                "branch_id": _skewed_choice(rng, [7, None, *range(100, 110)]),
                "submitted_at": None if rng.random() < 0.1 else submitted_at,
                "received_at": submitted_at + delay,
                **fields,
            }
        )
    return rows + [_skewed_choice(rng, rows) for _ in range(200)]


def _make_loan_outcomes(rng: random.Random) -> list[dict]:
    rows = []
    for report_id in rng.sample(range(-100, 5000), 500):
        day = rng.choice([0, 170, 180]) + rng.randrange(30) / 2
        rows.append(
            {
                "report_id": report_id,
                "loan_id": 3000 if rng.random() < 0.03 else rng.randrange(1700, 2150),
                "target": rng.choice([0, 0, 0, 0, 0, 1, 1, 1, None, -1, 2]),
                "reported_at": datetime(2025, 3, 1)
                + timedelta(days=day, microseconds=rng.choice([0, 0, 1, -1])),
            }
        )
    return rows + [_skewed_choice(rng, rows) for _ in range(150)]


def _make_score_log(rng: random.Random, history: Rows) -> list[dict]:
    edge_case_scores = [
        None,
        math.nan,
        math.inf,
        -1.0,
        55.0,
        0.0,
        -0.0,
        0.5,
        1.0,
        1e-300,
        *(k / 10 for k in range(10)),
    ]
    rows = []
    for _ in range(3000):
        loan = _skewed_choice(rng, history)
        scorer = _skewed_choice(
            rng, ["fine", "Fine", "coarse", "narrow", "\uff5e", "\U0001f600"]
        )
        probability = rng.betavariate(2 + (loan["target"] == 1), 3)
        probability = {
            "coarse": round(probability, 1),
            "narrow": 0.3 + probability * 1e-9,
        }.get(scorer, probability)
        rows.append(
            (
                loan["loan_id"],
                scorer,
                rng.choice(edge_case_scores) if rng.random() < 0.1 else probability,
            )
        )
    for target, scorer in enumerate(["only repaid", "only defaulted"]):
        rows += [
            (loan["loan_id"], scorer, rng.random())
            for loan in history[:60]
            if loan["target"] == target
        ]
    rows += [
        (99_999, "unknown loans", 0.4),
        (history[0]["loan_id"], "no probabilities", None),
    ]
    start = datetime(2024, 3, 1)
    return [
        dict(
            zip(
                TABLE_SCHEMAS["score_log"].names,
                (*row, start + timedelta(hours=8 * rng.randrange(60))),
            )
        )
        for row in rows
    ]


def make_edge_case_tables(seed: int = 0) -> dict[str, Rows]:
    """Generate tables with nulls, boundary values, ties, duplicates and a hot key covering a third of the rows."""
    rng = random.Random(seed)
    history = _history(rng)
    files = [
        "a.csv",
        "a.csv",
        "A.csv",
        "_hidden",
        ".dot",
        "in/a b+c%20=*.csv",
        "007",
        "\u00e9",
        "",
        "\u0436" * 200,
    ]
    return {
        "loan_history": history,
        "loan_lines": [
            *make_loan_line_rows(_make_edge_case_lines(rng), files),
            {"line_id": -1, "file_name": "blank.csv", "line_no": 1, "raw_line": ""},
        ],
        "application_feed": _make_application_feed(rng),
        "loan_outcomes": _make_loan_outcomes(rng),
        "score_log": _make_score_log(rng, history),
        "model_terms": MODEL_TERMS,
    }


def _make_tables_from_loan(fields: Mapping, **extra_fields: object) -> dict[str, Rows]:
    timestamp = datetime(2025, 1, 1)
    ids = {"loan_id": 1, "message_id": 1, "report_id": 1, "scorer": "sole"}
    row = {
        **ids,
        "received_at": timestamp,
        "reported_at": timestamp,
        "scored_at": timestamp,
        **fields,
        **extra_fields,
    }
    tables = dict.fromkeys(TABLE_SCHEMAS, [row])
    return tables | {
        "loan_lines": make_loan_line_rows([to_csv_line(fields)]),
        "model_terms": MODEL_TERMS,
    }


def make_single_row_tables() -> dict[str, Rows]:
    """Build the tables for a single typical loan."""
    timestamp = datetime(2025, 1, 1)
    return _make_tables_from_loan(
        make_loan(random.Random(0)),
        branch_id=1,
        applied_at=timestamp,
        submitted_at=timestamp,
        probability=0.25,
    )


def make_all_null_tables() -> dict[str, Rows]:
    """Build the tables for a single loan whose fields are all null except for IDs and timestamps."""
    return _make_tables_from_loan(
        dict.fromkeys(LOAN_FIELDS), applied_at=datetime(2025, 1, 1)
    )


def to_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    """Convert rows to an Arrow table with the schema of ``table_name``. Missing columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def write_tables(output_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write every source table as Parquet and return the directory. Tables not provided are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
