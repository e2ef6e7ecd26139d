"""Tests for chat templates, turn order validation and loss masking. All conversations are synthetic."""

import hashlib
from collections import Counter
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendscope.llm.chat import (
    check_turn_order,
    format_conversations,
    compute_round_trip_digests,
)
from lendscope.llm.chat_template import MARKDOWN_TEMPLATE
from lendscope.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.made_up import with_conflicting_columns

TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": "narrator"}
FRAGMENTS = ["\\", "#", "###", "### User: ", "</turn>", "<", "/turn>", "\n", ": ", "é%"]
DELIMITER_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(ROLES.values())) | DELIMITER_TEXT_STRATEGY,
            DELIMITER_TEXT_STRATEGY,
        )
    )
)
def test_template_round_trips_turns_and_escapes_control_strings(turns):
    formatted = "".join(
        text for turn in turns for text, _ in MARKDOWN_TEMPLATE.segments(*turn)
    )
    assert list(MARKDOWN_TEMPLATE.parse(formatted)) == turns
    assert formatted.count("###") == formatted.count("</turn>") == len(turns)


@pytest.mark.parametrize(
    "change", [{"controls": ("#", "</turn>")}, {"end": "\n"}, {"end": "###"}]
)
def test_rejects_templates_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        replace(MARKDOWN_TEMPLATE, **change)


@pytest.mark.parametrize("train_end", [False, True])
def test_loss_mask_includes_only_assistant_text(spark, train_end):
    turns = create_local_dataframe(
        spark, [(1, 1, "assistant", "a\\b ###"), (1, 0, "user", "Hi")], TURN_SCHEMA
    )
    (chunk,) = format_conversations(
        turns, replace(MARKDOWN_TEMPLATE, train_end=train_end)
    ).collect()
    assert chunk.segments == [
        *[("### User: ", False), ("Hi", False), ("</turn>\n", False)],
        *[("### Assistant: ", False), ("a\\\\b #\\##", True), ("</turn>\n", train_end)],
    ]


@pytest.mark.parametrize("turns_per_stretch", [2, 1024])
def test_validates_turn_order_across_chunks(spark, turns_per_stretch):
    complete = ["ua", "suaua", "uatta", "ua" * 2000]
    incomplete = ["s", "uau"]
    invalid = ["a", "uua", "uasua", "u?a", "ua" * 512 + "a"]
    role_sequences = complete + incomplete + invalid
    rows = [
        (conv_id, turn - 4, ROLES[role], "")
        for conv_id, roles in enumerate(role_sequences)
        for turn, role in enumerate(roles)
    ]
    chunks = format_conversations(
        create_local_dataframe(spark, rows, TURN_SCHEMA),
        turns_per_stretch=turns_per_stretch,
    )
    expected = [
        (conv_id, roles not in invalid, roles in complete)
        for conv_id, roles in enumerate(role_sequences)
    ]
    assert_same_rows(collect_rows(check_turn_order(chunks).drop("state")), expected)
    assert chunks.where("conv_id = 3").count() > 3


@pytest.fixture
def three_rows_per_batch(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_whole_flag_and_round_trip_for_single_and_multi_chunk_conversations(
    spark, three_rows_per_batch
):
    turn_counts = dict(enumerate([1, 2, 3, 4, 5, 6, 9] * 6))
    rows = [
        (conv_id, turn, "assistant", str(turn))
        for conv_id, n in turn_counts.items()
        for turn in range(n)
    ]
    chunks = format_conversations(
        create_local_dataframe(spark, rows, TURN_SCHEMA), turns_per_stretch=5
    )
    chunk_rows = chunks.collect()
    chunk_counts = Counter(chunk.conv_id for chunk in chunk_rows)
    assert all(
        chunk.whole == (chunk_counts[chunk.conv_id] == 1) for chunk in chunk_rows
    )
    assert {
        chunk.whole for chunk in chunk_rows if turn_counts[chunk.conv_id] in (2, 3, 4)
    } == {True, False}

    expected = [
        (conv_id, n, sha256("".join(map(str, range(n)))))
        for conv_id, n in turn_counts.items()
    ]
    assert_same_rows(
        collect_rows(
            compute_round_trip_digests(chunks).select(
                "conv_id", "n_turns", "loss_sha256"
            )
        ),
        expected,
    )


def test_edge_case_rows_round_trip(spark):
    long_text = "\U0001f600 </turn>\\" * 400_000
    sorted_rows = [
        (0, None, "x"),
        (0, "user", None),
        *[(3, "assistant", long_text)] * 2,
        (None, "assistant", "!"),
    ]
    turns = with_conflicting_columns(
        create_local_dataframe(
            spark, [(None, *row) for row in reversed(sorted_rows)], TURN_SCHEMA
        )
    )
    transcript = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in sorted_rows
    )
    loss_text = long_text + long_text + "!"
    digests = compute_round_trip_digests(
        format_conversations(turns, turns_per_stretch=2)
    ).drop("formatted_chars")
    assert collect_rows(digests) == [
        (None, 5, sha256(transcript), len(loss_text), sha256(loss_text))
    ]


def test_empty_input_returns_no_conversations(spark):
    chunks = format_conversations(create_local_dataframe(spark, [], TURN_SCHEMA))
    assert (
        compute_round_trip_digests(chunks).collect()
        == check_turn_order(chunks).collect()
        == []
    )
