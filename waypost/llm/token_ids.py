"""Encode text to token IDs with a ``tokenizers`` file, caching the result for each word."""

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from waypost.llm.arrays import lengths_to_offsets
from waypost.llm.words import as_bytes, as_strings

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_REMEMBERED_BYTES = 64 << 20
_FRAGMENTS_PER_CALL = 256


def _byte_mask(values: bytes | range) -> np.ndarray:
    return np.isin(np.arange(256), list(values))


_WHITESPACE_MASK = _byte_mask(b" \t\n\r")
# Bytes that cannot start a special token or whitespace. Non-ASCII whitespace has four possible
# UTF-8 lead bytes.
_NON_WHITESPACE_MASK = _byte_mask(range(0x21, 0x100)) & ~_byte_mask(
    b"<\xc2\xe1\xe2\xe3"
)
_LETTER_MASK = _byte_mask(range(ord("a"), ord("z") + 1))


def default_tokenizer_path() -> str:
    """Return the path to `DEFAULT_TOKENIZER` under the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def _add_safe_split_points(data: np.ndarray, split_mask: np.ndarray) -> None:
    """Add the splits a byte-level pre-tokenizer always makes to ``split_mask``, in place.

    ``split_mask`` must already mark the boundaries between texts.
    """
    candidates = np.flatnonzero((data[:-1] <= ord(" ")) & ~split_mask[1:-1])
    before_word = candidates[
        _WHITESPACE_MASK[data[candidates]] & _NON_WHITESPACE_MASK[data[candidates + 1]]
    ]
    split_mask[before_word] = True
    split_mask[before_word[data[before_word] != ord(" ")] + 1] = True
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    split_mask[before_punctuation[_LETTER_MASK[data[before_punctuation]]] + 1] = True


class Encoder:
    """Caching encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    Texts are split into fragments that a byte-level BPE encodes independently, and their token IDs
    are kept in a bounded cache, which makes encoding several times faster. Other tokenizer types
    receive the texts unsplit.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _is_word_splitting_tokenizer(json.loads(definition))
        self._forget()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token IDs of each text, with an empty array for nulls."""
        if self._known.nbytes + self._known_ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        text_bytes = as_bytes(texts)
        data = np.frombuffer(b"".join(text_bytes), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in text_bytes])
        split_mask = np.zeros(len(data) + 1, bool)
        split_mask[text_offsets] = True
        if self._may_cut:
            _add_safe_split_points(data, split_mask)
        fragment_offsets = np.flatnonzero(split_mask)
        buffers = [None, pa.py_buffer(fragment_offsets), pa.py_buffer(data)]
        fragments = pa.Array.from_buffers(
            pa.large_binary(), len(fragment_offsets) - 1, buffers
        )
        dict_encoded = fragments.dictionary_encode()
        token_ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        ends = token_ids.offsets.to_numpy()[
            np.searchsorted(fragment_offsets, text_offsets[1:])
        ]
        return np.split(token_ids.values.to_numpy(), ends)[:-1]

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def _recall(self, fragments: pa.Array) -> pa.ListArray:
        """Look up the token IDs of distinct fragments, tokenizing and caching any cache misses."""
        fragment_indices = pc.index_in(self._known, fragments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(fragments), -1)
        cache_indices[fragment_indices[fragment_indices >= 0]] = np.flatnonzero(
            fragment_indices >= 0
        )
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._known) + np.arange(len(miss_indices))
        new_fragments = fragments.take(miss_indices)
        starts = range(0, len(new_fragments), _FRAGMENTS_PER_CALL)
        new_ids = [
            self._tokenize(new_fragments.slice(start, _FRAGMENTS_PER_CALL))
            for start in starts
        ]
        self._known = pa.concat_arrays([self._known, new_fragments])
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        # Release the previous cache buffers, which are too small for the pool to reuse.
        pa.default_memory_pool().release_unused()
        return self._known_ids.take(cache_indices)

    def _tokenize(self, fragments: pa.Array) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            as_strings(fragments), is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(fragments)
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(token_counts), pa.array(encoding.ids, pa.uint32())
        )


def _is_word_splitting_tokenizer(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}

    def is_split_safe(token: dict) -> bool:
        has_safe_content = token["content"].startswith("<") and set(
            token["content"]
        ).isdisjoint(" \t\n\r.,")
        return has_safe_content and not (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )

    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(map(is_split_safe, definition.get("added_tokens", [])))
    )


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return one encoder per Python worker, so that its cache is reused across tasks."""
    return Encoder(definition)
