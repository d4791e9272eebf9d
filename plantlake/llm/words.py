"""Tokenise batches of texts and compute 64-bit hashes of their words and word n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from plantlake.llm.batches import (
    lengths_to_offsets,
    build_byte_mask,
    strings_to_buffers,
    count_flags_per_item,
    concat_ranges,
    buffers_to_strings,
)

SPACE = ord(" ")
WHITESPACE = b" \t\n\v\f\r"

# 2**64 divided by the golden ratio, the standard odd multiplier for bit mixing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_IS_ASCII_SEPARATOR = build_byte_mask(
    byte for byte in range(128) if not chr(byte).isalnum()
)
_OTHER_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"


class RaggedHashes(NamedTuple):
    """A ragged array of each text's word or n-gram hashes, in order."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def of(self, text_index: int) -> np.ndarray:
        return self.values[self.bounds[text_index] : self.bounds[text_index + 1]]


def chained(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with its next element from ``following``."""
    mixed = hashes * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed += following.astype(np.uint64, copy=False)
    return mixed


def hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return the vocabulary, token ids and per-text offsets."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    token_ids = encoded.indices.to_numpy()
    token_counts = pc.list_value_length(tokens).to_numpy()
    # Leading or trailing whitespace produces an empty token.
    is_empty = (pc.binary_length(encoded.dictionary).to_numpy() == 0)[token_ids]
    word_counts = token_counts - count_flags_per_item(
        is_empty, lengths_to_offsets(token_counts)
    )
    return encoded.dictionary, token_ids[~is_empty], lengths_to_offsets(word_counts)


def hash_words(texts: pa.Array) -> RaggedHashes:
    """Hash each word produced by :func:`split_words`."""
    vocabulary, token_ids, offsets = split_words(texts)
    return RaggedHashes(hash_strings(vocabulary)[token_ids], offsets)


def hash_ngrams(words: RaggedHashes, n: int, pad_short: bool = False) -> RaggedHashes:
    """Hash each text's word n-grams. With ``pad_short``, a text of 1 to ``n - 1`` words is padded to one n-gram."""
    values, offsets = words
    if pad_short:
        padding = np.where(words.counts > 0, np.maximum(n - words.counts, 0), 0)
        values = np.insert(values, np.repeat(offsets[1:], padding), 0)
        offsets = offsets + lengths_to_offsets(padding)
    num_windows = max(len(values) - n + 1, 0)
    hashes = values[:num_windows]
    for shift in range(1, n):
        hashes = chained(hashes, values[shift : shift + num_windows])
    ngram_counts = np.maximum(np.diff(offsets) - n + 1, 0)
    return RaggedHashes(
        hashes[concat_ranges(offsets[:-1], ngram_counts)],
        lengths_to_offsets(ngram_counts),
    )


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and keep only runs of letters, marks and digits, with one space between runs and at both ends."""
    data, offsets = strings_to_buffers(
        pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_SEPARATOR, " ")
    )
    data = np.insert(data, np.concatenate([offsets[:-1], offsets[1:]]), SPACE)
    offsets = offsets + 2 * np.arange(len(offsets))
    is_separator = _IS_ASCII_SEPARATOR[data]
    data[is_separator] = SPACE
    is_extra_space = is_separator & np.roll(is_separator, 1)
    is_extra_space[offsets[:-1]] = False
    return buffers_to_strings(
        data[~is_extra_space],
        offsets - lengths_to_offsets(count_flags_per_item(is_extra_space, offsets)),
    )
