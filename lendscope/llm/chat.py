"""Format conversations for training as text segments with a loss mask, and validate their turn order.

Conversations are formatted in pieces of consecutive turns, so a very long one is spread across tasks.
A piece's initial state is unknown when it is formatted, so it records the template state machine's transition
from every state. Composing these transitions validates the conversation. Nearly all conversations fit in one piece.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lendscope.functions.numeric import integer_divide
from lendscope.functions.sql_text import constant
from lendscope.llm.chat_template import MARKDOWN_TEMPLATE, REJECTED, ChatTemplate
from lendscope.llm.words import chunk_slices, clean_text
from lendscope.operators.joins import LookupTable

TURNS_PER_CHUNK = 1_024
_DIGESTS_PER_BATCH = 10_000

_PIECE_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("stretch", pa.int64()),
        ("piece", pa.int64()),
        ("whole", pa.bool_()),
        (
            "segments",
            pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())])),
        ),
        ("moves", pa.list_(pa.int32())),
    ]
)
_DIGEST_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)


def _format_sorted_batches(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    previous_key, pieces = None, []
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["text"])
    ):
        for (*key, is_split), rows in groupby(
            chunk.to_pylist(), itemgetter("conv_id", "stretch", "divided")
        ):
            piece_idx = 0
            if key == previous_key:
                piece_idx, pieces[-1]["whole"] = pieces[-1]["piece"] + 1, False
            roles, texts = zip(*map(itemgetter("role", "text"), rows))
            segments = [
                segment
                for turn in map(template.segments, roles, texts)
                for segment in turn
            ]
            transitions = [
                template.states.index(template.run(state, roles))
                for state in template.states
            ]
            pieces.append(
                dict(
                    zip(
                        _PIECE_SCHEMA.names,
                        (
                            *key,
                            piece_idx,
                            not (is_split or piece_idx),
                            segments,
                            transitions,
                        ),
                    )
                )
            )
            previous_key = key
        # Buffer the last piece, since its conversation may continue in the next chunk.
        yield pa.RecordBatch.from_pylist(pieces[:-1], _PIECE_SCHEMA)
        pieces = pieces[-1:]
    yield pa.RecordBatch.from_pylist(pieces, _PIECE_SCHEMA)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = MARKDOWN_TEMPLATE,
    turns_per_stretch: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Format (``conv_id``, ``turn``, ``role``, ``text``) rows into pieces, to be read in (``stretch``, ``piece``) order.

    Each piece has ``segments`` (a ``text`` and a ``loss`` flag each) and its state transitions in ``moves``.
    ``whole`` is true if it is the conversation's only piece.
    Every row becomes a turn, including duplicate and out-of-order rows. Null turn numbers sort last, and
    ties are broken by role, then text. A null role or text is treated as empty, and rows with a null
    ``conv_id`` form one conversation. Other columns are ignored.
    """
    turn = F.col("turn").cast("long")
    turn_bucket = F.coalesce(
        integer_divide(turn, F.lit(turns_per_stretch)), F.lit((1 << 63) - 1)
    )
    text_columns = (clean_text(name).alias(name) for name in ("role", "text"))
    typed = turns.select(
        F.col("conv_id").cast("long"), turn_bucket.alias("stretch"), turn, *text_columns
    )
    sort_keys = ["conv_id", "stretch", F.asc_nulls_last("turn"), "role", "text"]
    split_convs = (
        typed.groupBy("conv_id")
        .agg((F.min("stretch") < F.max("stretch")).alias("divided"))
        .where("divided")
    )
    flagged = LookupTable(split_convs, ["conv_id"]).attach(typed, "left")
    sorted_turns = flagged.repartition("conv_id", "stretch").sortWithinPartitions(
        *sort_keys
    )
    return sorted_turns.mapInArrow(
        partial(_format_sorted_batches, template), from_arrow_schema(_PIECE_SCHEMA)
    )


def check_turn_order(
    pieces: DataFrame, template: ChatTemplate = MARKDOWN_TEMPLATE
) -> DataFrame:
    """Validate turn order, returning the last ``state`` and the ``in_order`` and ``complete`` flags per ``conv_id``."""
    transitions = F.sort_array(F.collect_list(F.struct("stretch", "piece", "moves")))[
        "moves"
    ]
    last_state = F.get(
        constant(template.states),
        F.aggregate(transitions, F.lit(0), lambda acc, x: F.get(x, acc)),
    )
    states = pieces.groupBy("conv_id").agg(last_state.alias("state"))
    return states.withColumns(
        {
            "in_order": F.col("state") != REJECTED,
            "complete": F.col("state").isin(*template.final),
        }
    )


def _digest_conversation(
    template: ChatTemplate, conv_id: int | None, pieces: Iterator[dict]
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for segments in map(itemgetter("segments"), pieces):
        formatted = "".join(segment["text"] for segment in segments)
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        loss_text = template.unescape(
            "".join(segment["text"] for segment in segments if segment["loss"])
        )
        loss_hash.update(loss_text.encode())
        loss_chars = loss_chars + len(loss_text)
        formatted_chars = formatted_chars + len(formatted)
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_DIGEST_SCHEMA.names, values))


def _digest_sorted_batches(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    conversations = groupby(
        (piece for batch in batches for piece in batch.to_pylist()),
        itemgetter("conv_id"),
    )
    for digests in batched(
        (
            _digest_conversation(template, *conversation)
            for conversation in conversations
        ),
        _DIGESTS_PER_BATCH,
    ):
        yield pa.RecordBatch.from_pylist(list(digests), _DIGEST_SCHEMA)


def compute_round_trip_digests(
    pieces: DataFrame, template: ChatTemplate = MARKDOWN_TEMPLATE
) -> DataFrame:
    """Re-parse and hash formatted conversations, to verify that no text was lost, added or wrongly included in the loss.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256`` over all roles and texts, each followed by a newline;
    ``loss_chars`` and ``loss_sha256`` over the unescaped text included in the loss; and ``formatted_chars``.

    Only multi-piece conversations are shuffled. SHA-256 is sequential, so a single task streams through
    all pieces of such a conversation, holding only a few in memory at a time.
    """
    single_piece, multi_piece = (
        pieces.where(condition).drop("moves") for condition in ("whole", "NOT whole")
    )
    sorted_pieces = multi_piece.repartition("conv_id").sortWithinPartitions(
        "conv_id", "stretch", "piece"
    )
    digest_batches = partial(_digest_sorted_batches, template)
    schema = from_arrow_schema(_DIGEST_SCHEMA)
    return single_piece.mapInArrow(digest_batches, schema).union(
        sorted_pieces.mapInArrow(digest_batches, schema)
    )
