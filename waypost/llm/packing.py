"""Harmonic bin packing of tokenized documents into training sequences.

A piece in size class k is longer than 1/(k + 1) of a sequence and at most 1/k, and a sequence holds
exactly k pieces of one class. Placement is independent of other classes and other workers, so each
partition is packed in one streaming pass, with one open sequence per class and no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, groupby, islice
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.llm.corpus import deduplicate_by_id
from waypost.llm.tasks import map_batches, rows_to_batch, split_batches
from waypost.llm.token_ids import Encoder, default_tokenizer_path, shared_encoder

ID_BYTES = 4
_TEXT_BYTES_PER_BATCH = 4 << 20
_PIECES_PER_BATCH = 1024
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)


class Piece(NamedTuple):
    doc_id: int
    start: int
    length: int
    ids: bytes
    doc_tokens: int


@dataclass(frozen=True)
class PackingConfig:
    """Packing options: each sequence holds ``capacity`` tokens, and ``end_id`` ends each document.

    A piece that would leave more than ``max_slack`` of its slot (1/k of a sequence) unused is split
    to fit the next size class exactly, which bounds the padding. At 0.5, only documents longer than
    a sequence are split.
    """

    capacity: int = 1024
    end_id: int = 0
    max_slack: float = 0.03

    def __post_init__(self) -> None:
        if self.capacity < 1 or not 0 <= self.max_slack <= 1:
            raise ValueError("capacity must be positive and max_slack from 0 to 1")

    def piece_lengths(self, num_tokens: int) -> Iterator[int]:
        num_full_pieces, remaining = divmod(num_tokens, self.capacity)
        yield from [self.capacity] * num_full_pieces
        while remaining:
            size_class = self.capacity // remaining
            within_slack = remaining >= self.capacity // size_class * (
                1 - self.max_slack
            )
            length = remaining if within_slack else self.capacity // (size_class + 1)
            yield length
            remaining -= length

    def fill(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack pieces into sequences, repacking incomplete ones with first-fit decreasing."""
        open_sequences: dict[int, list[Piece]] = defaultdict(list)
        for piece in pieces:
            size_class = self.capacity // piece.length
            open_sequences[size_class].append(piece)
            if len(open_sequences[size_class]) == size_class:
                yield open_sequences.pop(size_class)
        pending = [piece for sequence in open_sequences.values() for piece in sequence]
        pending.sort(key=lambda piece: -piece.length)
        while pending:
            remaining_capacity = self.capacity
            packed = []
            skipped = []
            for piece in pending:
                fits = piece.length <= remaining_capacity
                (packed if fits else skipped).append(piece)
                remaining_capacity -= piece.length * fits
            yield packed
            pending = skipped


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str | None = None,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize ``doc_id, text`` documents and assign each token to exactly one piece.

    Each output row is a piece: ``length`` of a document's ``doc_tokens`` tokens, beginning at
    ``start``, encoded in ``ids`` as little-endian uint32 and placed at ``offset`` in sequence
    ``sequence_id``. Sequences are numbered per partition, so the layout depends on the partitioning
    of ``docs_df`` but not on row order within a partition: a retried task produces the same pieces.

    Null or empty text produces only the end token, and long text spans multiple sequences. Pieces
    of equal length are placed in ``doc_id`` order. Document IDs are handled by `deduplicate_by_id`,
    other columns are ignored, and empty input returns an empty result.
    """
    tokenizer_file = Path(tokenizer_path or default_tokenizer_path())
    tokenizer_bc = docs_df.sparkSession.sparkContext.broadcast(
        tokenizer_file.read_text(encoding="utf-8")
    )

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_id, partition_batches in groupby(
            filter(len, batches), lambda batch: batch["partition"][0]
        ):
            sequences = packing.fill(
                _pieces(partition_batches, shared_encoder(tokenizer_bc.value), packing)
            )
            rows = _emit_piece_rows(sequences, partition_id.as_py() << 32)
            while chunk := list(islice(rows, _PIECES_PER_BATCH)):
                yield rows_to_batch(chunk, _PIECE_SCHEMA)

    sorted_df = deduplicate_by_id(
        docs_df.select("doc_id", "text")
    ).sortWithinPartitions("doc_id")
    return map_batches(
        sorted_df.withColumn("partition", F.spark_partition_id()),
        pack_batches,
        _PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces_df: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into training sequences: ``sequence_id, n_tokens, piece_offsets, ids``.

    Each sequence is padded to ``capacity`` unless its length is already a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    sequence_bytes = F.aggregate(
        F.col("pieces.ids"), F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
        F.rpad(sequence_bytes, (padded_length * ID_BYTES).cast("int"), padding).alias(
            "ids"
        ),
    )


def _pieces(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, packing: PackingConfig
) -> Iterator[Piece]:
    end_token_bytes = packing.end_id.to_bytes(ID_BYTES, "little")
    for batch in split_batches(batches, _TEXT_BYTES_PER_BATCH):
        for doc_id, tokens in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            doc_bytes = tokens.astype("<u4", copy=False).tobytes() + end_token_bytes
            start = 0
            for length in packing.piece_lengths(len(tokens) + 1):
                piece_bytes = doc_bytes[start * ID_BYTES : (start + length) * ID_BYTES]
                yield Piece(doc_id, start, length, piece_bytes, len(tokens) + 1)
                start += length


def _emit_piece_rows(
    sequences: Iterable[list[Piece]], first_sequence_id: int
) -> Iterator[tuple]:
    for sequence_id, sequence in zip(count(first_sequence_id), sequences):
        offset = 0
        for piece in sequence:
            yield *piece, sequence_id, offset
            offset += piece.length
