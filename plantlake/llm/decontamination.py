"""Benchmark decontamination using fuzzy matching of benchmark items against documents.

If an item occurs with at most ``k`` edits and is split into ``k + 1`` segments, at least one segment
matches exactly. An Aho-Corasick automaton finds all exact segment matches in one pass over a text, and
Myers's bit-parallel algorithm computes the edit distance around each. Every match within the edit budget
is found, and documents are never shuffled. Edits are word-level insertions, deletions or substitutions;
case and punctuation are ignored.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from plantlake.functions.sql import make_unique_column_name
from plantlake.llm.batches import with_arrow_column
from plantlake.llm.corpus import sanitized_text
from plantlake.llm.words import normalise_texts

_MATCHES_TYPE = pa.list_(
    pa.struct(
        [
            (name, pa.int64())
            for name in ("item_id", "item_words", "distance", "end_word")
        ]
    )
)


@dataclass(frozen=True)
class MatchSettings:
    """Fuzzy matching settings. An item's edit budget is ``error_rate`` times its word count, rounded down.

    Items shorter than ``min_words`` words are skipped, since common phrases don't indicate contamination.
    Items are sent to the executors in blocks of about ``block_bytes``, and each block is matched against
    every document.
    """

    error_rate: float = 0.2
    min_words: int = 6
    block_bytes: int = 4 << 20

    def __post_init__(self):
        if not 0 <= self.error_rate < 1 or self.min_words < 1:
            raise ValueError(
                "the error rate must lie in [0, 1), and an item needs at least one word"
            )


def find_best_fuzzy_match(
    pattern: Sequence[Hashable], text: Iterable[Hashable]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of a non-empty pattern in a text.

    Each column of the edit distance matrix is encoded as two bit vectors of positive and negative deltas
    (G. Myers, Journal of the ACM 46, 1999). Python's arbitrary-precision integers allow any pattern length.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    vertical_pos = all_rows_mask
    vertical_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (
            ((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & last_row_mask) - bool(
            horizontal_neg & last_row_mask
        )
        if distance < best[0]:
            best = distance, end
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & all_rows_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & all_rows_mask
    return best


class BenchmarkIndex:
    """Search index over a block of benchmark items. An item with edit budget ``k`` has ``k + 1`` segments."""

    def __init__(
        self, item_ids: Sequence[int | None], texts: pa.Array, settings: MatchSettings
    ):
        items = zip(item_ids, map(str.split, normalise_texts(texts).to_pylist()))
        self._items = [
            (item_id, words)
            for item_id, words in items
            if len(words) >= settings.min_words
        ]
        self._budgets = [
            int(settings.error_rate * len(words) + 1e-9) for _, words in self._items
        ]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        postings_by_segment = defaultdict(list)
        for item_idx, ((_, words), max_edits) in enumerate(
            zip(self._items, self._budgets)
        ):
            offsets = [
                len(words) * segment_idx // (max_edits + 1)
                for segment_idx in range(max_edits + 2)
            ]
            for start, end in zip(offsets, offsets[1:]):
                postings_by_segment[f" {' '.join(words[start:end])} "].append(
                    (item_idx, end)
                )
        automaton = ahocorasick.Automaton()
        for segment, postings in postings_by_segment.items():
            automaton.add_word(segment, postings)
        automaton.make_automaton()
        return automaton

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the best match of every benchmark item found in each text."""
        return pa.array(
            [list(self._matches(text)) for text in normalise_texts(texts).to_pylist()],
            _MATCHES_TYPE,
        )

    def _matches(self, text: str) -> Iterator[tuple]:
        hits = list(self._automaton.iter(text)) if self._items else []
        if not hits:
            return
        words = text.split()
        word_ends = list(accumulate(len(word) + 1 for word in words))
        starts_by_item = defaultdict(set)
        for last_char_idx, postings in hits:
            for item_idx, segment_end in postings:
                starts_by_item[item_idx].add(
                    bisect_left(word_ends, last_char_idx) + 1 - segment_end
                )
        for item_idx, candidate_starts in starts_by_item.items():
            (item_id, item_words), max_edits = (
                self._items[item_idx],
                self._budgets[item_idx],
            )
            matches = []
            for start, end in _get_candidate_regions(
                sorted(candidate_starts), len(item_words), max_edits
            ):
                distance, end_offset = find_best_fuzzy_match(
                    item_words, words[start:end]
                )
                matches.append((distance, start + end_offset))
            if min(matches)[0] <= max_edits:
                yield item_id, len(item_words), *min(matches)


def _get_candidate_regions(
    starts: Sequence[int], item_length: int, max_edits: int
) -> list[list[int]]:
    """Return the merged word ranges covering an item at each of the sorted ``starts``, padded by ``max_edits``."""
    regions = []
    for start in starts:
        region_start = max(start - max_edits, 0)
        region_end = start + item_length + max_edits
        if regions and region_start <= regions[-1][1]:
            regions[-1][1] = region_end
        else:
            regions.append([region_start, region_end])
    return regions


def _iter_benchmark_indexes(
    benchmark: DataFrame, settings: MatchSettings
) -> Iterator[BenchmarkIndex]:
    items = benchmark.select(
        col("item_id").cast("bigint"), sanitized_text().alias("text")
    ).distinct()
    total_bytes = items.selectExpr("nvl(sum(octet_length(text) + 8), 1)").first()[0]
    n_blocks = math.ceil(total_bytes / settings.block_bytes)
    for block_idx in range(n_blocks):
        rows = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_idx
        ).collect()
        yield BenchmarkIndex(
            [row.item_id for row in rows],
            pa.array([row.text for row in rows], pa.string()),
            settings,
        )


def with_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    output_col: str = "leaks",
) -> DataFrame:
    """Add or replace ``output_col`` with the benchmark items found in each full text within their edit budget.

    Each item is listed once, sorted by ``item_id``, with its word count (``item_words``), its minimum edit
    ``distance``, and the exclusive end offset (``end_word``) of its first match at that distance.

    Null or empty texts and items never match. Duplicate items count once, and items with a null id are
    matched normally. All document rows and their other columns are preserved, including duplicates and
    rows with a null id. Either input may be empty.
    """
    temp_col = make_unique_column_name([*documents.columns, output_col], "found")

    def add_block_matches(df: DataFrame, index: BenchmarkIndex) -> DataFrame:
        with_matches = with_arrow_column(df, temp_col, _MATCHES_TYPE, index.search)
        return with_matches.withColumn(
            output_col, sort_array(concat(output_col, temp_col))
        ).drop(temp_col)

    with_empty_matches = documents.withColumn(
        output_col, array().cast(from_arrow_type(_MATCHES_TYPE))
    )
    return reduce(
        add_block_matches,
        _iter_benchmark_indexes(benchmark, settings),
        with_empty_matches,
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Drop rows in which :func:`with_benchmark_matches` finds a benchmark item, preserving all columns."""
    matches_col = make_unique_column_name(documents.columns, "leaks")
    return (
        with_benchmark_matches(documents, benchmark, settings, matches_col)
        .where(size(matches_col) == 0)
        .drop(matches_col)
    )
