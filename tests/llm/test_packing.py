import random
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import get_query_plan, rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    random_text,
    make_texts_df,
    add_conflicting_columns,
)
from waypost.llm import token_ids
from waypost.llm.packing import PackingConfig, Piece, assemble_sequences, pack_documents
from waypost.llm.token_ids import DEFAULT_TOKENIZER, Encoder, default_tokenizer_path

TEXT_FRAGMENTS = [
    *"ab1.,'é🦖 \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]


@cache
def both(name=DEFAULT_TOKENIZER):
    tokenizer_json = (
        Path(default_tokenizer_path()).with_name(name).read_text(encoding="utf-8")
    )
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


def reference_token_ids(text, name=DEFAULT_TOKENIZER):
    return both(name)[0].encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
    )
)
@example(["\n\n", "0", "\n\n<|endoftext|>"])
def test_cached_encoder_matches_reference_tokenizer(name, texts):
    actual = both(name)[1].encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in actual] == [
        reference_token_ids(text, name) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(token_ids, "_REMEMBERED_BYTES", 1)
    for text in ("one two, three", "three two one."):
        assert both()[1].encode(pa.array([text]))[0].tolist() == reference_token_ids(
            text
        )


def test_packs_each_token_exactly_once_with_little_padding(spark):
    rng = random.Random(0)
    texts = [
        *(random_text(rng, rng.randint(0, 500)) for _ in range(400)),
        random_text(rng, 50_000),
    ]
    texts += EDGE_CASE_TEXTS * 2
    pieces = (
        pack_documents(make_texts_df(spark, texts).repartition(3)).coalesce(1).collect()
    )
    tokens_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.length * 4) == (
            len(tokens_by_doc[piece.doc_id]),
            len(piece.ids),
        )
        tokens_by_doc[piece.doc_id] += unpack_token_ids(piece.ids)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        assert piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
        sequence_lengths[piece.sequence_id] += piece.length
    assert tokens_by_doc == {
        doc_id: [*reference_token_ids(text), 0] for doc_id, text in enumerate(texts)
    }
    assert max(sequence_lengths.values()) == 1024
    assert sum(sequence_lengths.values()) > 0.98 * 1024 * len(sequence_lengths)


def test_packs_fixed_number_of_pieces_per_size_class():
    lengths = [30, 45, 26, 100, 50, 33, 20, 40]
    pieces = [
        Piece(doc_id, 0, length, b"", length) for doc_id, length in enumerate(lengths)
    ]
    sequences = [
        [piece.length for piece in sequence]
        for sequence in PackingConfig(100).fill(pieces)
    ]
    assert sequences == [[100], [45, 50], [30, 26, 33], [40, 20]]
    assert list(PackingConfig(100).piece_lengths(270)) == [100, 100, 50, 20]
    assert list(PackingConfig(100, max_slack=0.5).piece_lengths(270)) == [100, 100, 70]


def test_pads_sequences_unless_length_is_power_of_two(spark):
    def pack_and_assemble(text):
        pieces_df = pack_documents(
            make_texts_df(spark, [text, None]).coalesce(1), packing=PackingConfig(16)
        )
        ((offsets, ids),) = rows(
            assemble_sequences(pieces_df, 16, pad_id=7), "piece_offsets", "ids"
        )
        return offsets, unpack_token_ids(ids)

    assert pack_and_assemble("a b") == ([0, 3], [*reference_token_ids("a b"), 0, 0])
    assert pack_and_assemble("a b c") == (
        [0, 4],
        [*reference_token_ids("a b c"), 0, 0, *[7] * 11],
    )


def test_packing_ignores_row_order_null_ids_duplicates_and_extra_columns(spark):
    def pack_texts(texts):
        return pack_documents(
            add_conflicting_columns(
                make_texts_df(spark, texts), "ids", "start"
            ).coalesce(1)
        )

    texts = [(1, "same"), (2, "same"), (3, "same")]
    assert rows(pack_texts([*texts[::-1], (None, "no id")])) == rows(pack_texts(texts))
    assert rows(pack_texts(texts * 2), "doc_id") == [(1,), (2,), (3,)]
    assert "Exchange" not in get_query_plan(pack_texts(texts))
    assert rows(pack_texts([])) == []
