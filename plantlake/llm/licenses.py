"""Licence detection using the Dice coefficient of word bigrams.

A licence is usually a small part of a document, so templates are compared with passages, not whole texts.
Two sets can have a coefficient of at least ``t`` only if neither is more than ``(2 - t) / t`` times the size
of the other. This size filter prunes most templates for a text and limits the passages compared with the rest.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from plantlake.llm.batches import (
    lengths_to_offsets,
    count_flags_per_item,
    with_arrow_column,
)
from plantlake.llm.license_templates import TEMPLATES, LicenseTemplate
from plantlake.llm.words import RaggedHashes, hash_ngrams, normalise_texts, hash_words

MIN_DICE = 0.8

_EPSILON = 1e-9


class LicenseMatch(NamedTuple):
    """A match for ``license`` spanning the words ``[first_word, end_word)`` of the normalised text."""

    license: str
    dice: float
    shared_bigrams: int
    first_word: int
    end_word: int


_MATCHES_TYPE = pa.list_(
    pa.struct(zip(LicenseMatch._fields, [pa.string(), pa.float64(), *[pa.int64()] * 3]))
)


class _CompiledTemplate(NamedTuple):
    license: str
    bigrams: frozenset[int]
    required: frozenset[int]


def _hash_bigrams(texts: pa.Array) -> RaggedHashes:
    return hash_ngrams(hash_words(normalise_texts(texts)), 2)


def _build_bigram_set(text: str) -> frozenset[int]:
    return frozenset(_hash_bigrams(pa.array([text])).values.tolist())


class LicenseMatcher:
    """Match text passages against licence templates, which are sorted by size for pruning."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        min_dice: float = MIN_DICE,
    ):
        if not 0 < min_dice <= 1:
            raise ValueError("the least Dice coefficient must lie in (0, 1]")
        compiled = (
            _CompiledTemplate(
                name, _build_bigram_set(text), _build_bigram_set(required)
            )
            for name, text, required in templates
        )
        self._wordings = sorted(compiled, key=lambda template: len(template.bigrams))
        self._sizes = [len(template.bigrams) for template in self._wordings]
        self._vocabulary = pa.array(
            set().union(*(template.bigrams for template in self._wordings)), pa.uint64()
        )
        self._min_dice = min_dice - _EPSILON
        self._size_ratio = (2 - self._min_dice) / self._min_dice

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the best non-overlapping matches for each text, best first."""
        bigrams = _hash_bigrams(texts)
        is_known = pc.is_in(bigrams.values, self._vocabulary).to_numpy(
            zero_copy_only=False
        )
        known_bigrams = RaggedHashes(
            bigrams.values[is_known],
            lengths_to_offsets(count_flags_per_item(is_known, bigrams.bounds)),
        )
        matches = [[] for _ in range(len(texts))]
        for i in np.flatnonzero(known_bigrams.counts):
            candidates = self._candidates(set(known_bigrams.of(i).tolist()))
            matches[i] = _select_non_overlapping_matches(
                match
                for template in candidates
                for match in self._passages(bigrams.of(i), template)
            )
        return pa.array(matches, _MATCHES_TYPE)

    def _candidates(self, known_bigrams: set[int]) -> Iterator[_CompiledTemplate]:
        """Yield the templates that pass the size, required-bigram and overlap filters for a text's known bigrams."""
        for template in self._wordings[
            : bisect_right(self._sizes, len(known_bigrams) * self._size_ratio)
        ]:
            _, bigrams, required = template
            if (
                required <= known_bigrams
                and 0 < len(bigrams) <= len(bigrams & known_bigrams) * self._size_ratio
            ):
                yield template

    def _passages(
        self, bigrams: np.ndarray, template: _CompiledTemplate
    ) -> Iterator[LicenseMatch]:
        """Yield matching passages, each from the start of a run of shared bigrams to the end of that or a later run."""
        is_shared = np.isin(bigrams, np.fromiter(template.bigrams, np.uint64))
        runs = (
            np.flatnonzero(np.diff(is_shared, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        max_size = len(template.bigrams) * self._size_ratio
        for run_idx, (passage_start, _) in enumerate(runs):
            passage, passage_end = set(), passage_start
            for run_start, run_end in runs[run_idx : run_idx + len(template.bigrams)]:
                if run_start - passage_start > 2 * max_size or len(passage) > max_size:
                    break
                passage.update(bigrams[passage_end:run_end].tolist())
                passage_end = run_end
                n_shared = len(passage & template.bigrams)
                dice = 2 * n_shared / (len(passage) + len(template.bigrams))
                if dice >= self._min_dice and template.required <= passage:
                    yield LicenseMatch(
                        template.license, dice, n_shared, passage_start, run_end + 1
                    )


def _select_non_overlapping_matches(
    matches: Iterable[LicenseMatch],
) -> list[LicenseMatch]:
    """Greedily select non-overlapping matches, ranked by Dice coefficient times shared bigram count.

    This ranks a long licence text above a notice it contains. Ties go to the shorter, then the earlier match.
    """

    def sort_key(match: LicenseMatch) -> tuple:
        return (
            -match.dice * match.shared_bigrams,
            match.end_word - match.first_word,
            match.first_word,
            match.license,
        )

    selected, covered_positions = [], set()
    for match in sorted(matches, key=sort_key):
        if covered_positions.isdisjoint(
            span := range(match.first_word, match.end_word)
        ):
            selected.append(match)
            covered_positions.update(span)
    return selected


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Add or replace the ``licenses`` column with every :class:`LicenseMatch` in each full text, best first.

    Case, punctuation and line breaks are ignored, and no shuffle is needed. Null or empty texts have no
    matches. All rows and their other columns are preserved, regardless of ids or duplicates. Empty input
    returns an empty result.
    """
    return with_arrow_column(
        documents, "licenses", _MATCHES_TYPE, LicenseMatcher(templates, min_dice).scan
    )
