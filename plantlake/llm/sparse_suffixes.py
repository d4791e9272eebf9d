"""Select the suffixes that must be sorted to find all long repeats in a corpus, and extract the repeats from them.

A *window* is a substring of the minimum repeat length. Its *anchor* is its minimizer: the position near
its start where the next eight bytes have the lowest hash. Equal windows have their anchors at the same
offset, and consecutive windows usually share one, so only the suffixes at anchors are sorted: about
one in seventy. Each suffix is truncated at the end of its last window, and carries its left context
back to the start of its first window.

The suffixes of equal windows share at least their *head* (a fixed-length prefix), so they sort together.
"""

from bisect import bisect, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from plantlake.llm.batches import concat_ranges
from plantlake.llm.string_merge import RunEntry, common_prefix
from plantlake.llm.words import HASH_MULTIPLIER

_HASHED_BYTES = 8

# Anchors are computed for this many windows at a time, so that a position fits in the low bits of its hash.
_WINDOWS_PER_BATCH = 1 << 16
_POSITION_MASK = np.uint64((1 << 18) - 1)


@dataclass(frozen=True)
class RepeatSettings:
    """Repeat detection settings. Only ``window``, the minimum repeat length in bytes, affects the result.

    A shorter ``head`` gives fewer suffixes in larger groups. In each shuffle, a task sends its
    suffixes to at most ``fan_out`` other tasks.
    """

    window: int = 200
    head: int = 64
    fan_out: int = 2048

    def __post_init__(self):
        if not _HASHED_BYTES <= self.head <= self.window < 2**16 or self.fan_out < 2:
            raise ValueError(
                f"expected {_HASHED_BYTES} <= head <= window < 65536, and a fan-out of 2 or more"
            )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def iter_anchored_suffixes(
    data: np.ndarray, offsets: np.ndarray, settings: RepeatSettings
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield arrays of start, anchor and end positions for segments of consecutive windows that share an anchor.

    Every window contained in a single text belongs to exactly one segment.
    """
    window = settings.window
    n_candidates = settings.window - settings.head + 1
    for base in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
        n_windows = min(_WINDOWS_PER_BATCH, len(data) - window + 1 - base)
        hashes = (
            np.ndarray(n_windows + n_candidates - 1, "<u8", data, base, (1,))
            * HASH_MULTIPLIER
        )
        packed_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        anchors = (_sliding_minimum(packed_keys, n_candidates) & _POSITION_MASK).astype(
            np.int64
        )

        text_ends = (
            offsets[(offsets > base) & (offsets < base + n_windows + window)] - base
        )
        boundary_windows = concat_ranges(
            text_ends - window + 1, np.full(len(text_ends), window - 1)
        )
        anchors[
            boundary_windows[(boundary_windows >= 0) & (boundary_windows < n_windows)]
        ] = -1

        change_points = np.flatnonzero(np.diff(anchors, prepend=-2, append=-2))
        starts = change_points[:-1]
        ends = change_points[1:]
        is_valid = anchors[starts] >= 0
        yield base + starts[is_valid], base + anchors[starts[is_valid]], base + ends[
            is_valid
        ] - 1 + window


def _compute_repeat_extents(
    lcps: list[int], left_contexts: list[bytes], window: int
) -> dict[int, tuple[int, int]]:
    """Map the index of each sorted suffix with repeats to how far they extend left and right of its anchor.

    Two suffixes contain a repeat if their left and right match lengths add up to at least a window.
    Adjacent sets are merged in descending LCP order, so all pairs across a merge have the same right
    match length. Each set is kept sorted by reversed left context, which places a suffix next to its
    longest left matches. The smaller set is always merged into the larger one.
    """
    extents = {}

    def merge_sets(first: list, second: list, right: int) -> list:
        small, large = sorted((first, second), key=len)
        for member in small:
            pos = bisect(large, member)
            for neighbour in large[max(pos - 1, 0) : pos + 1]:
                if (left := common_prefix(member[0], neighbour[0])) + right >= window:
                    for _, idx in (member, neighbour):
                        max_left, max_right = extents.get(idx, (0, 0))
                        extents[idx] = max(left, max_left), max(right, max_right)
        for member in small:
            insort(large, member)
        return large

    stack = []
    for idx, (left_context, next_lcp) in enumerate(zip(left_contexts, [*lcps[1:], -1])):
        members = [(left_context[::-1], idx)]
        while stack and stack[-1][0] >= next_lcp:
            right, prev_members = stack.pop()
            members = merge_sets(prev_members, members, right)
        stack.append((next_lcp, members))
    return extents


def find_repeated_spans(
    suffixes: Iterable[RunEntry], settings: RepeatSettings
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the spans covered by repeated windows as ``(owner, checksum, start, end)``.

    The entries must be sorted and have the payload ``(left context, owner, checksum, anchor)``, where
    ``owner`` and ``checksum`` form the document key.
    """

    def iter_group_spans(group: list[RunEntry]) -> Iterator[tuple[int, int, int, int]]:
        extents = _compute_repeat_extents(
            [entry[0] for entry in group],
            [entry[2][0] for entry in group],
            settings.window,
        )
        for idx, (left, right) in extents.items():
            _, owner, checksum, anchor = group[idx][2]
            yield owner, checksum, anchor - left, anchor + right

    group, head_length = [], settings.head
    for entry in suffixes:
        if entry[0] < head_length:
            if len(group) > 1:
                yield from iter_group_spans(group)
            group = []
        group.append(entry)
    yield from iter_group_spans(group)
