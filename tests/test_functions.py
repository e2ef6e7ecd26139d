"""Edge case tests for column expressions."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendscope.functions import numeric, scores
from lendscope.functions.loans import derived_features, training_defect
from lendscope.functions.sql_text import constant
from lendscope.operators.parsing import parse_lines
from lendscope.sources.tables import create_local_dataframe, read_table
from tests.comparing import collect_rows

INF, NAN = math.inf, math.nan


def evaluate(spark, expression, schema, *rows):
    return [
        row[0]
        for row in create_local_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def test_safe_ratio_returns_null_for_invalid_input_or_overflow(spark):
    cases = [
        (1.0, 4.0),
        (1.0, 0.0),
        (0.0, 0.0),
        (None, 1.0),
        (NAN, 1.0),
        (1.0, INF),
        (INF, 1.0),
        (1e300, 1e-300),
    ]
    assert (
        evaluate(spark, numeric.safe_ratio("a", "b"), "a DOUBLE, b DOUBLE", *cases)
        == [0.25] + [None] * 7
    )


def test_buckets_include_lower_bounds_and_final_upper_bound(spark):
    expected = {
        -0.01: None,
        0.0: 0,
        24.99: 0,
        25.0: 1,
        35.0: 2,
        55.0: 3,
        100.0: 3,
        100.01: None,
        None: None,
        NAN: None,
    }
    actual = evaluate(
        spark, numeric.bucket("x", [0, 25, 35, 55, 100]), "x DOUBLE", *zip(expected)
    )
    assert actual == list(expected.values())


def test_percentages_round_half_up(spark):
    cases = [(1, 20_000), (201, 20_000), (1, 3), (4 * 10**12, 6 * 10**12), (0, 0)]
    actual = evaluate(
        spark, numeric.rounded_percent("a", "b"), "a BIGINT, b BIGINT", *cases
    )
    assert actual == [0.01, 1.01, 33.33, 66.67, None]


@pytest.mark.parametrize(
    ("size", "expected"), [(2, [[1, 0], [0, 1], [0, 0], None]), (0, [[], None])]
)
def test_one_hot_drops_the_last_index(spark, size, expected):
    assert (
        evaluate(
            spark, numeric.one_hot("i", size), "i INT", *zip([*range(size + 1), None])
        )
        == expected
    )


def test_extreme_margins_produce_finite_probabilities_and_losses(spark):
    probability_and_loss = F.array(
        scores.sigmoid("m"), scores.margin_log_loss("m", "y")
    )
    actual = evaluate(
        spark,
        probability_and_loss,
        "m DOUBLE, y INT",
        (1000.0, 0),
        (-1000.0, 0),
        (0.0, 1),
    )
    assert actual == [[1, 1000], [0, 0], [0.5, pytest.approx(math.log(2))]]


def test_no_feature_is_negative_zero(spark, awkward):
    features = read_table(spark, awkward, "loan_history").select(
        *derived_features().values()
    )
    zeros = [value for row in collect_rows(features) for value in row if value == 0]
    assert zeros and all(math.copysign(1, zero) == 1 for zero in zeros)


@pytest.mark.parametrize(
    ("changes", "defect"),
    [
        (
            {
                "name_housing_type": None,
                "code_gender": "",
                "amt_credit": -5.0,
                "days_birth": -36_500,
            },
            None,
        ),
        ({"target": 2, "code_gender": None}, ("bad_label", "target")),
        (
            {"flag_phone": None, "amt_annuity": NAN, "amt_credit": 0.0},
            ("missing_field", "amt_annuity"),
        ),
        (
            {"amt_income_total": 1e-320, "amt_credit": 0.0},
            ("zero_divisor", "amt_income_total"),
        ),
        ({"days_birth": 0}, ("zero_divisor", "days_birth")),
        ({"days_birth": -36_501}, ("age_range", "days_birth")),
    ],
)
def test_training_defect_reports_first_failed_rule(spark, lone, changes, defect):
    loan = read_table(spark, lone, "loan_history")
    modified_loan = loan.withColumns(
        {name: F.lit(v).cast(loan.schema[name].dataType) for name, v in changes.items()}
    )
    assert modified_loan.select(training_defect()).first()[0] == defect


def test_string_constants_are_preserved_verbatim(spark):
    # Synthetic strings that could be misinterpreted as SQL syntax.
    texts = [
        "it's",
        "a\\n",
        "${spark.app.name}",
        "') OR true --",
        "\n",
        "\u00e9\U0001f600",
        "",
    ]
    assert spark.range(1).select(constant(texts)).first()[0] == texts


def reference_split_csv_line(line: str) -> list[str | None] | None:
    """Split a CSV line into fields one character at a time. Return None if the quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif character != '"' and state == "closed":
            return None
        else:
            fields[-1] += character
            state = "quoted" if state in ("quoted", "closed") else "plain"
    return None if state == "quoted" else [field or None for field in fields]


_FIELD_TEXT_STRATEGY = st.text('a ,"\\', max_size=4)
_CSV_LINE_STRATEGY = st.lists(
    _FIELD_TEXT_STRATEGY | _FIELD_TEXT_STRATEGY.map('"{}"'.format),
    min_size=3,
    max_size=3,
).map(",".join)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(_CSV_LINE_STRATEGY, min_size=60, max_size=100))
def test_parse_lines_matches_reference_parser(spark, lines):
    schema = StructType.fromDDL("a STRING, b STRING, c STRING")
    for row in parse_lines(
        create_local_dataframe(spark, zip(lines), "raw_line STRING"), schema
    ).collect():
        fields = reference_split_csv_line(row.raw_line)
        if fields is None:
            assert row.reason == "bad_quoting"
        elif len(fields) != 3:
            assert row.reason == "field_count"
        else:
            assert (row.reason, [row.a, row.b, row.c]) == (None, fields)
