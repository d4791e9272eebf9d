"""Encode batches of texts as token ids using a ``tokenizers`` vocabulary file.

A few frequent words make up most of a corpus. Texts are therefore split into chunks at boundaries
the tokenizer also splits on, and only chunks missing from the worker's cache are tokenised.
"""

import os
import string
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer

from plantlake.llm.batches import (
    lengths_to_offsets,
    build_byte_mask,
    strings_to_buffers,
    concat_ranges,
    buffers_to_strings,
)
from plantlake.llm.words import chained

ID_TYPE = np.dtype("<u4")

# Chunked encoding is enabled for a vocabulary only if it matches whole-text encoding on these texts.
_PROBE_TEXTS = [
    "One two  three\nfour \n five.\n\nSix, it's 's e.g. a,b... ",
    " e \u0301 ΟΔΟΣ x\u00a0 y\u3000\n1 22,\t 3.33 - -\r\n ",
]

# Delimits chunks that are encoded in one call. No chunk can contain it, since it includes a split point.
_SEPARATOR = "{{ }}"
_CHUNKS_PER_CALL = 256

_IS_LETTER = build_byte_mask(string.ascii_letters.encode())


def get_vocabulary_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def read_vocabulary_size(path: str) -> int:
    """Return the highest token id in a vocabulary file plus one."""
    return max(Tokenizer.from_file(path).get_vocab().values()) + 1


@lru_cache
def _build_whitespace_suffix_mask() -> np.ndarray:
    """Build a lookup table of whether UTF-8 text ending in two given bytes could end in Unicode whitespace."""
    table = np.zeros((256, 256), bool)
    table[:, : ord(" ") + 1] = True
    for character in filter(str.isspace, map(chr, range(0x80, 0x3001))):
        table[tuple(character.encode()[-2:])] = True
    return table


def _find_chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find split offsets: text boundaries, a space or newline after a word, and a comma or full stop after a letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    space_idx = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    is_boundary[space_idx] = ~_build_whitespace_suffix_mask()[
        data[space_idx - 2], data[space_idx - 1]
    ]
    punctuation_idx = (
        np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    )
    is_boundary[punctuation_idx] = _IS_LETTER[data[punctuation_idx - 1]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class _ChunkCache:
    """A fixed-size, direct-mapped cache from short chunks to their token ids. Keys are compared in full."""

    SLOTS = 1 << 21
    KEY_BYTES = 24
    MAX_IDS = 7

    def __init__(self, max_token_id: int):
        self._keys = np.zeros((self.SLOTS, self.KEY_BYTES // 8), np.uint64)
        self._values = np.zeros(
            (self.SLOTS, 1 + self.MAX_IDS), np.min_scalar_type(max_token_id)
        )
        self._key_masks = np.tri(
            self.KEY_BYTES + 1, self.KEY_BYTES, -1, np.uint8
        ) * np.uint8(255)

    def _locate(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each chunk's slot, its key (zero-padded bytes plus length), and whether it fits in the key."""
        data, offsets = strings_to_buffers(chunks)
        lengths = np.minimum(np.diff(offsets), self.KEY_BYTES)
        keys = sliding_window_view(np.pad(data, (0, self.KEY_BYTES)), self.KEY_BYTES)[
            offsets[:-1]
        ]
        keys &= self._key_masks.take(lengths, axis=0)
        keys[:, -1] = lengths
        keys = keys.view(np.uint64)
        slots = reduce(chained, [*keys.T, lengths, lengths]) % np.uint64(self.SLOTS)
        return slots.astype(np.intp), keys, lengths < self.KEY_BYTES

    def recall(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a cache hit mask, token counts and padded token id rows. Counts and rows are valid only for hits."""
        slots, keys, _ = self._locate(chunks)
        values = self._values.take(slots, axis=0)
        return (
            (self._keys.take(slots, axis=0) == keys).all(axis=1),
            values[:, 0].astype(np.int64),
            values[:, 1:],
        )

    def remember(self, chunks: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        slots, keys, fits_key = self._locate(chunks)
        cacheable_idx = np.flatnonzero(fits_key & (np.diff(offsets) <= self.MAX_IDS))
        insert_idx = cacheable_idx[
            np.unique(slots[cacheable_idx], return_index=True)[1]
        ]
        rows = sliding_window_view(np.pad(ids, (0, self.MAX_IDS)), self.MAX_IDS)[
            offsets[insert_idx]
        ]
        self._keys[slots[insert_idx]] = keys[insert_idx]
        self._values[slots[insert_idx]] = np.column_stack(
            [np.diff(offsets)[insert_idx], rows]
        )


class Encoder:
    """A caching encoder whose output matches tokenising whole texts with ``add_special_tokens=False``."""

    def __init__(self, path: str):
        self._tokenizer = self._load(path)
        expected = self._encode_whole(_PROBE_TEXTS)
        self._tokenizer.add_special_tokens([_SEPARATOR])
        self._separator_id = self._tokenizer.token_to_id(_SEPARATOR)
        self._memory = _ChunkCache(max(self._tokenizer.get_vocab().values()))
        self.cuts_texts = all(
            map(np.array_equal, self._encode_by_chunk(pa.array(_PROBE_TEXTS)), expected)
        )
        if not self.cuts_texts:
            self._tokenizer = self._load(path)

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``eos_id`` appended to each text, and the per-text offsets."""
        ids, offsets = (
            self._encode_by_chunk(texts)
            if self.cuts_texts
            else self._encode_whole(texts.to_pylist())
        )
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    @staticmethod
    def _load(path: str) -> Tokenizer:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )

    def _encode_new(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode uncached chunks in batches, since per-call overhead costs as much as encoding a short chunk."""
        texts = chunks.to_numpy(zero_copy_only=False).tolist()
        batch_starts = range(0, len(texts), _CHUNKS_PER_CALL)
        ids, _ = self._encode_whole(
            [
                _SEPARATOR.join([*texts[i : i + _CHUNKS_PER_CALL], ""])
                for i in batch_starts
            ]
        )
        ends = np.flatnonzero(ids == self._separator_id)
        return np.delete(ids, ends), np.concatenate([[0], ends - np.arange(len(ends))])

    def _encode_by_chunk(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = strings_to_buffers(texts)
        splits = _find_chunk_offsets(data, offsets)
        chunks = buffers_to_strings(data, splits).dictionary_encode()

        is_cached, lengths, rows = self._memory.recall(chunks.dictionary)
        new_chunks = chunks.dictionary.filter(~is_cached)
        new_ids, new_offsets = self._encode_new(new_chunks)
        self._memory.remember(new_chunks, new_ids, new_offsets)

        id_buffer = np.concatenate([rows.ravel(), new_ids], dtype=ID_TYPE)
        starts = np.arange(len(rows)) * rows.shape[1]
        starts[~is_cached], lengths[~is_cached] = rows.size + new_offsets[:-1], np.diff(
            new_offsets
        )
        chunk_idx = chunks.indices.to_numpy().astype(np.intp)
        starts = starts[chunk_idx]
        lengths = lengths[chunk_idx]
        return (
            id_buffer[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(splits, offsets)],
        )


@lru_cache(maxsize=1)
def encoder_for(path: str) -> Encoder:
    """Return the worker's cached encoder for a vocabulary file. ``path`` must be readable on every executor."""
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)
