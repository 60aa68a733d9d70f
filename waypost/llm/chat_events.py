"""Reconstruct conversations from an event log and render them for training."""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.llm.chat_template import (
    ASSISTANT,
    Message,
    parse_turns,
    render_turn,
    unescape,
)
from waypost.llm.tasks import WIDE_ROW_OPTIONS, map_batches, rows_to_batch
from waypost.operators.keyed import lookup
from waypost.workspace import ScratchSpace, materialize

OPEN = "open"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"
_ROWS_PER_BATCH = 128
_RENDERED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "piece": pa.int64(),
        "formatted": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
# Each row holds either the digests of a complete conversation or one piece of a split conversation.
_DIGEST_OR_PIECE_SCHEMA = pa.unify_schemas([_DIGEST_SCHEMA, _RENDERED_SCHEMA])


class _Event(NamedTuple):
    conv_id: int | None
    part: int | None
    turn: int | None
    message_id: int | None
    seq: int | None
    kind: str | None
    role: str | None
    text: str | None


def format_conversations(
    events: DataFrame, part_turns: int = 256, piece_chars: int = 1 << 18
) -> DataFrame:
    """Replay ``conv_id, turn, message_id, seq, kind, role, text`` into messages and render them.

    Events are grouped by conversation, turn and message id, and applied in ``seq`` order.
    ``open``, ``edit`` and ``regenerate`` overwrite the message text, ``delta`` appends to it, and
    ``delete`` removes the message until its text is set again. The last non-empty role is used.

    Returns ``conv_id, part, piece, formatted, loss_spans, whole``. Loss spans are the half-open
    code point ranges of the assistant texts. Most conversations fit in one row, flagged ``whole``.
    Long ones are split into a ``part`` per ``part_turns`` turn numbers, each processed
    independently, with a new ``piece`` after every ``piece_chars``. Concatenating the rows by part
    and piece gives the full text. A message is never split across rows.

    Null keys sort last, and null texts and roles are treated as empty. Events of a message with the
    same ``seq`` are duplicate deliveries; the first by kind, role and text is kept. Events with an
    unknown or null kind and extra columns are ignored. Empty input gives an empty result.
    """
    keys = (
        F.col(name).cast("bigint") for name in ("conv_id", "turn", "message_id", "seq")
    )
    events = (
        events.select(*keys, "kind", "role", "text")
        .filter(F.col("kind").isin(OPEN, DELTA, EDIT, REGENERATE, DELETE))
        .withColumn("part", F.floor(F.col("turn") / part_turns))
    )
    sort_columns = _Event._fields
    sorted_events = (
        events.repartition("conv_id", "part")
        .sortWithinPartitions(*map(F.asc_nulls_last, sort_columns))
        .select(*sort_columns)
    )
    rendered = map_batches(
        sorted_events, partial(_format_batches, piece_chars), _RENDERED_SCHEMA
    )
    # Wrap the keys in structs so that comparisons are null-safe.
    conv_key = F.struct("conv_id").alias("conversation")
    part_key = F.struct("part")
    split_flags = events.groupBy(conv_key).agg(
        (F.min(part_key) < F.max(part_key)).alias("divided")
    )
    split_convs = materialize(split_flags.filter("divided"))
    flagged = lookup(rendered.select("*", conv_key), split_convs, ["conversation"])
    is_only_piece = (F.col("piece") == 0) & (F.length("formatted") < piece_chars)
    return flagged.select(
        *_RENDERED_SCHEMA.names, (F.isnull("divided") & is_only_piece).alias("whole")
    )


def digest_conversations(rendered: DataFrame) -> DataFrame:
    """Parse the output of `format_conversations` and compute digests for round-trip validation.

    Returns, per conversation: ``n_turns``; ``turns_sha256`` over a role line and a text line per
    turn; ``loss_chars`` and ``loss_sha256`` of the unescaped text within the loss spans; and
    ``formatted_chars``. ``whole`` rows are hashed map-side, so only the text of long conversations
    is shuffled. Hashing is sequential, so each long conversation streams through a single task.
    """
    partial_digests = map_batches(
        rendered.select("whole", *_RENDERED_SCHEMA.names),
        _digest_complete_conversations,
        _DIGEST_OR_PIECE_SCHEMA,
    )
    stored = ScratchSpace(WIDE_ROW_OPTIONS).store(partial_digests)
    is_piece = F.col("piece").isNotNull()
    sort_order = map(F.asc_nulls_last, ("conv_id", "part", "piece"))
    sorted_pieces = (
        stored.filter(is_piece).repartition("conv_id").sortWithinPartitions(*sort_order)
    )
    split_digests = map_batches(
        sorted_pieces.select("conv_id", "formatted", "loss_spans"),
        _digest_batches,
        _DIGEST_SCHEMA,
    )
    return stored.filter(~is_piece).select(*_DIGEST_SCHEMA.names).union(split_digests)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            columns = batch.slice(start, _ROWS_PER_BATCH).columns
            yield from zip(*(column.to_pylist() for column in columns))


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield rows_to_batch(chunk, schema)


def _format_batches(
    piece_chars: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts = groupby(map(_Event._make, _rows(batches)), attrgetter("conv_id", "part"))
    rows = (
        (*key, piece_index, *piece)
        for key, events in parts
        for piece_index, piece in enumerate(
            _render_messages(_assemble_messages(events), piece_chars)
        )
    )
    return _to_record_batches(rows, _RENDERED_SCHEMA)


def _assemble_messages(events: Iterable[_Event]) -> Iterator[Message]:
    for _, message_events in groupby(events, attrgetter("turn", "message_id")):
        role, fragments, is_deleted = "", [], False
        for _, deliveries in groupby(message_events, attrgetter("seq")):
            event = next(deliveries)
            role = event.role or role
            if event.kind != DELTA:
                fragments, is_deleted = [], event.kind == DELETE
            fragments.append(event.text or "")
        if not is_deleted:
            yield Message(role, "".join(fragments))


def _render_messages(
    messages: Iterable[Message], piece_chars: int
) -> Iterator[tuple[str, list]]:
    turns, spans, length = [], [], 0
    for message in messages:
        opening, text, closing = render_turn(message)
        if message.role == ASSISTANT:
            spans.append((length + len(opening), length + len(opening) + len(text)))
        turns.append(opening + text + closing)
        length += len(turns[-1])
        if length >= piece_chars:
            yield "".join(turns), spans
            turns, spans, length = [], [], 0
    if turns:
        yield "".join(turns), spans


def _digest_complete_conversations(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    null_digests, null_piece = (
        (None,) * (len(schema) - 1) for schema in (_DIGEST_SCHEMA, _RENDERED_SCHEMA)
    )
    rows = (
        (
            (conv_id, *_digest_pieces([(conv_id, text, spans)]), *null_piece)
            if is_complete
            else (conv_id, *null_digests, part, piece, text, spans)
        )
        for is_complete, conv_id, part, piece, text, spans in _rows(batches)
    )
    return _to_record_batches(rows, _DIGEST_OR_PIECE_SCHEMA)


def _digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversations = groupby(_rows(batches), itemgetter(0))
    return _to_record_batches(
        ((conv_id, *_digest_pieces(rows)) for conv_id, rows in conversations),
        _DIGEST_SCHEMA,
    )


def _digest_pieces(pieces: Iterable[tuple]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, formatted, spans in pieces:
        formatted_chars += len(formatted)
        for role, text in parse_turns(formatted):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in spans:
            loss_text = unescape(formatted[span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
