"""MinHash signatures of word n-grams, split into bands for locality-sensitive hashing (LSH)."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from plantlake.llm.words import RaggedHashes, chained, hash_ngrams, hash_words

SIGNATURE_TYPE = pa.struct(
    [
        ("fingerprint", pa.binary()),
        ("n_ngrams", pa.int64()),
        ("buckets", pa.list_(pa.int64())),
    ]
)


@dataclass(frozen=True)
class LshSettings:
    """LSH settings that find a pair with n-gram Jaccard similarity ``threshold`` with probability at least ``recall``.

    Two sets with similarity ``s`` collide in a band of ``rows`` MinHash values with probability ``s ** rows``.
    Longer bands produce fewer false positive candidates, so bands are as long as ``max_hashes`` allows.
    """

    ngram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 256
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.ngram_words > 0
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], the recall in (0, 1), and an n-gram needs a word"
            )
        if self._bands_needed(1) > self.max_hashes:
            raise ValueError(
                f"{self.max_hashes} hashes can't reach a recall of {self.recall} at {self.threshold}"
            )

    def _bands_needed(self, rows: int) -> int:
        collision_prob = self.threshold**rows
        return (
            math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )

    @cached_property
    def rows(self) -> int:
        rows = 1
        while (rows + 1) * self._bands_needed(rows + 1) <= self.max_hashes:
            rows += 1
        return rows

    @property
    def bands(self) -> int:
        return self._bands_needed(self.rows)

    def ngrams(self, texts: pa.Array) -> RaggedHashes:
        """Hash the n-grams of lowercased, whitespace-separated words. Short texts are padded to one n-gram."""
        return hash_ngrams(
            hash_words(pc.utf8_lower(texts)), self.ngram_words, pad_short=True
        )

    def ngram_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct :meth:`ngrams` of each text."""
        ngrams = self.ngrams(texts)
        sorted_ngrams = (np.sort(ngrams.of(i)) for i in range(len(texts)))
        return [
            np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))
            for hashes in sorted_ngrams
        ]

    def signatures(self, texts: pa.Array) -> pa.StructArray:
        """Compute a 128-bit ``fingerprint`` of each text's words, its ``n_ngrams``, and its LSH bucket per band."""
        ngrams = self.ngrams(texts)
        non_empty = np.flatnonzero(ngrams.counts)
        hashes = ngrams.values.astype(np.uint32)
        starts = ngrams.bounds[non_empty]
        coefficients = np.random.RandomState(self.seed).randint(
            2**32, size=(self.bands, self.rows, 2), dtype=np.uint32
        )
        buckets = np.zeros((len(texts), self.bands), np.uint64)
        permuted = np.empty_like(hashes)
        for band, permutations in enumerate(coefficients):
            band_hashes = np.full(len(non_empty), band + 1, np.uint64)
            for multiplier, increment in permutations:
                np.multiply(hashes, multiplier | np.uint32(1), out=permuted)
                permuted += increment
                band_hashes = chained(
                    band_hashes, np.minimum.reduceat(permuted, starts)
                )
            buckets[non_empty, band] = band_hashes
        fingerprints = pa.array(
            [xxhash.xxh3_128_digest(ngrams.of(i)) for i in range(len(texts))],
            pa.binary(),
        )
        bucket_lists = pa.FixedSizeListArray.from_arrays(
            buckets.view(np.int64).ravel(), self.bands
        )
        columns = [fingerprints, ngrams.counts, bucket_lists.cast(pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(columns, fields=list(SIGNATURE_TYPE))
