"""Remove every long substring that occurs more than once in a corpus, using a distributed merge sort of its suffixes.

1. Sampled splitters partition the sort order into one range per task.
2. Each task sorts the suffixes of its documents in runs of bounded size, splits each run at the
   splitters, and shuffles the front-coded parts.
3. Each range is merged by a loser tree that yields the sorted suffixes with their common prefix
   lengths, from which the repeats are extracted.

With thousands of ranges the parts would be tiny, so the shuffle then has multiple stages: runs are
partitioned coarsely, merged, and partitioned again.

Only suffixes at anchors are sorted (see ``sparse_suffixes``), and those with the same head must go to the
same task. If a head is too frequent for one task (a hot prefix), each of its windows is sorted as a separate
suffix, so that a splitter can fall between any two distinct windows. All comparisons use the actual bytes,
so the result is exact and the sample only affects load balancing.
"""

import math
from array import array
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, chain, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    crc32,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from plantlake.functions.sql import make_unique_column_name
from plantlake.llm.batches import strings_to_buffers, map_partitions, slice_batches
from plantlake.llm.sparse_suffixes import (
    RepeatSettings,
    iter_anchored_suffixes,
    find_repeated_spans,
)
from plantlake.llm.string_merge import RunEntry, decode_run, encode_run, merge_runs
from plantlake.sources.scratch import materialize_with_shuffle_cleanup

# A task sorts this many suffixes at a time.
SUFFIXES_PER_RUN = 150_000

# Use one range per shuffle partition or per this many bytes of text, whichever gives more ranges.
RANGE_BYTES = 64 << 20

# Number of windows sampled per range to choose the splitters, capped at MAX_SAMPLES in total.
SAMPLES_PER_RANGE = 100
MAX_SAMPLES = 4_000_000
MIN_HOT_PREFIX_SAMPLES = 50

# A shuffle record holds either part of a run or spans that the sending task has already found.
_SHUFFLE_SCHEMA = pa.schema(
    [("range", pa.int32()), ("run", pa.binary()), ("spans", pa.binary())]
)
_PAYLOAD_SCHEMA = pa.schema(
    {
        "before": pa.binary(),
        "owner": pa.int64(),
        "checksum": pa.uint32(),
        "anchor": pa.uint32(),
    }
)
_SPAN_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("owner", "checksum", "start", "end")]
)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_REMOVAL_RESULT_TYPE = pa.struct([("kept", pa.binary()), ("removed", _SPANS_TYPE)])


class SortPlan(NamedTuple):
    """Range partitioning plan. Each splitter starts a range, and only those with a hot prefix are longer than a head."""

    splitters: list[bytes]
    crowded_heads: frozenset[bytes]

    def strides(self, fan_out: int) -> list[int]:
        """Return the number of ranges grouped together at each shuffle stage."""
        n_ranges = len(self.splitters) + 1
        n_stages = max(math.ceil(math.log(n_ranges, fan_out)), 1)
        return [
            math.ceil(n_ranges ** (1 / n_stages)) ** remaining
            for remaining in reversed(range(n_stages))
        ]

    def route(
        self, suffixes: Sequence[bytes], stride: int, sender: int
    ) -> Iterator[tuple[int, slice]]:
        """Split sorted suffixes at every ``stride``-th splitter and assign each slice to one range in its group."""
        start = 0
        while start < len(suffixes):
            min_range = bisect_right(self.splitters, suffixes[start]) // stride * stride
            max_range = min(min_range + stride - 1, len(self.splitters))
            end = (
                bisect_left(suffixes, self.splitters[max_range])
                if max_range < len(self.splitters)
                else len(suffixes)
            )
            yield min_range + sender % (max_range - min_range + 1), slice(start, end)
            start = end


def _find_hot_prefixes(
    samples: Iterable[tuple[bytes, float]], head_length: int, n_ranges: int
) -> set[bytes]:
    """Return the prefixes with enough weight in the sample to fill a range by themselves."""
    totals = Counter()
    for suffix, weight in samples:
        totals[suffix[:head_length]] += weight
    threshold = max(totals.total() / n_ranges, MIN_HOT_PREFIX_SAMPLES)
    return {prefix for prefix, total in totals.items() if total > threshold}


def plan_sort(
    windows: list[bytes], n_ranges: int, settings: RepeatSettings
) -> SortPlan:
    """Choose splitters from a sample of distinct windows, keyed by suffix or, for hot prefixes, by the whole window."""
    if not windows:
        return SortPlan([], frozenset())
    head_length = settings.head
    windows_per_suffix = (settings.window - settings.head + 2) / 2
    segments = iter_anchored_suffixes(
        *strings_to_buffers(pa.array(windows, pa.binary())), settings
    )
    offsets = chain.from_iterable(
        (anchors - starts).tolist() for starts, anchors, _ in segments
    )
    suffixes = [window[offset:] for window, offset in zip(windows, offsets)]
    hot_prefixes = _find_hot_prefixes(
        ((suffix, 1) for suffix in suffixes), head_length, n_ranges
    )
    samples = sorted(
        (
            (window, windows_per_suffix)
            if suffix[:head_length] in hot_prefixes
            else (suffix, 1)
        )
        for window, suffix in zip(windows, suffixes)
    )
    hot_prefixes |= _find_hot_prefixes(samples, head_length, n_ranges)
    cum_weights = list(accumulate(weight for _, weight in samples))
    quantiles = (
        samples[bisect_left(cum_weights, cum_weights[-1] * idx / n_ranges)][0]
        for idx in range(1, n_ranges)
    )
    return SortPlan(
        sorted(
            {
                key if key[:head_length] in hot_prefixes else key[:head_length]
                for key in quantiles
            }
        ),
        frozenset(hot_prefixes),
    )


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each document. Rows follow ``_SPAN_SCHEMA``."""
    spans = spans[np.lexsort(spans.T[2::-1])]
    # Shift each document into a disjoint offset range so that a single running maximum works for all of them.
    shift = (
        np.cumsum((spans[:, :2] != np.roll(spans[:, :2], 1, axis=0)).any(axis=1)) << 32
    )
    max_ends = np.maximum.accumulate(spans[:, 3] + shift)
    is_new_span = spans[:, 2] + shift > np.concatenate([[-1], max_ends])[:-1]
    return np.column_stack(
        [spans[is_new_span, :3], (max_ends - shift)[np.roll(is_new_span, -1)]]
    )


def _decode_spans(buffer: bytes | array) -> np.ndarray:
    return np.frombuffer(buffer, np.int64).reshape(-1, len(_SPAN_SCHEMA))


def _build_span_batch(spans: array, plan: SortPlan) -> pa.RecordBatch:
    arbitrary_range = TaskContext.get().partitionId() % (len(plan.splitters) + 1)
    return pa.record_batch(
        [[arbitrary_range], [None], [_merge_spans(_decode_spans(spans)).tobytes()]],
        _SHUFFLE_SCHEMA,
    )


def _build_run_batch(
    suffixes: Sequence[bytes], payloads: Sequence[tuple], plan: SortPlan, stride: int
) -> pa.RecordBatch:
    table = pa.table(
        [list(map(itemgetter(idx), payloads)) for idx in range(len(_PAYLOAD_SCHEMA))],
        schema=_PAYLOAD_SCHEMA,
    )
    parts = dict(plan.route(suffixes, stride, TaskContext.get().partitionId()))
    runs = [encode_run(suffixes[part], table[part]) for part in parts.values()]
    return pa.record_batch([list(parts), runs, [None] * len(runs)], _SHUFFLE_SCHEMA)


class _RunBuffer:
    """Buffer of a task's suffixes awaiting the shuffle, each with its left context and source location."""

    def __init__(self, plan: SortPlan, settings: RepeatSettings):
        self._plan, self._settings = plan, settings
        self._places: dict[tuple[bytes, bytes], tuple[int, int, int]] = {}
        self._spans = array("q")

    def __len__(self) -> int:
        return len(self._places) + len(self._spans) // 32

    def add(
        self, suffix: bytes, left_context: bytes, location: tuple[int, int, int]
    ) -> None:
        """Buffer a suffix. For a duplicate with the same left context, mark both as repeats and keep only the first."""
        first_location = self._places.setdefault((suffix, left_context), location)
        if first_location is not location:
            for owner, checksum, anchor in (first_location, location):
                self._spans.extend(
                    (owner, checksum, anchor - len(left_context), anchor + len(suffix))
                )

    def add_windows(self, segment: bytes, location: tuple[int, int, int]) -> None:
        owner, checksum, start = location
        for offset in range(len(segment) - self._settings.window + 1):
            self.add(
                segment[offset : offset + self._settings.window],
                b"",
                (owner, checksum, start + offset),
            )

    def send(self, stride: int) -> Iterator[pa.RecordBatch]:
        """Sort the suffixes, emit them and any spans as shuffle records, and reset the buffer."""
        keys = sorted(self._places, key=itemgetter(0))
        payloads = [(key[1], *self._places.pop(key)) for key in keys]
        yield _build_run_batch(
            [suffix for suffix, _ in keys], payloads, self._plan, stride
        )
        yield _build_span_batch(self._spans, self._plan)
        self._places, self._spans = {}, array("q")


def _sort_runs(
    plan: Broadcast,
    stride: int,
    settings: RepeatSettings,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer = _RunBuffer(plan.value, settings)
    hot_prefixes = plan.value.crowded_heads
    for batch in slice_batches(batches):
        data, offsets = strings_to_buffers(batch["text"])
        text = data.tobytes()
        owners = batch["owner"].to_pylist()
        checksums = batch["checksum"].to_pylist()
        text_starts = offsets.tolist()
        for segments in iter_anchored_suffixes(data, offsets, settings):
            text_indices = np.searchsorted(offsets, segments[0], "right") - 1
            for idx, start, anchor, end in zip(
                text_indices.tolist(), *(column.tolist() for column in segments)
            ):
                if (
                    hot_prefixes
                    and text[anchor : anchor + settings.head] in hot_prefixes
                ):
                    buffer.add_windows(
                        text[start:end],
                        (owners[idx], checksums[idx], start - text_starts[idx]),
                    )
                else:
                    buffer.add(
                        text[anchor:end],
                        text[start:anchor],
                        (owners[idx], checksums[idx], anchor - text_starts[idx]),
                    )
            if len(buffer) >= SUFFIXES_PER_RUN:
                yield from buffer.send(stride)
    if len(buffer):
        yield from buffer.send(stride)


def _read_shuffle_batches(
    batches: Iterator[pa.RecordBatch],
) -> tuple[Iterator[RunEntry], array]:
    """Return the merged runs and the spans from a task's shuffle records."""
    runs, spans = [], array("q")
    for batch in batches:
        runs += [decode_run(run.as_buffer()) for run in batch["run"].drop_null()]
        spans.frombytes(b"".join(batch["spans"].drop_null().to_pylist()))
    return merge_runs(runs), spans


def _merge_and_split_runs(
    plan: Broadcast, stride: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge short runs that span many ranges into long ones, then partition those more finely."""
    merged, spans = _read_shuffle_batches(batches)
    while run := list(islice(merged, SUFFIXES_PER_RUN)):
        _, suffixes, payloads = zip(*run)
        yield _build_run_batch(suffixes, payloads, plan.value, stride)
    yield _build_span_batch(spans, plan.value)


def _extract_spans(
    settings: RepeatSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    merged, spans = _read_shuffle_batches(batches)
    spans.extend(chain.from_iterable(find_repeated_spans(merged, settings)))
    yield pa.record_batch(list(_merge_spans(_decode_spans(spans)).T), _SPAN_SCHEMA)


def _sample_windows(texts: DataFrame, stride: int, window: int) -> list[bytes]:
    """Sample every ``stride``-th window. Duplicate texts yield the same windows, which are deduplicated as in a run."""
    offset = f"pmod(xxhash64(checksum), {stride})"
    last_start = f"octet_length(text) - {window}"
    starts = texts.where(f"{offset} <= {last_start}").selectExpr(
        "text", f"sequence({offset}, {last_start}, {stride}) AS starts"
    )
    windows = starts.selectExpr(
        f"explode(transform(starts, start -> substring(text, start + 1, {window})))"
    )
    return [
        bytes(sample)
        for (sample,) in windows.distinct().limit(2 * MAX_SAMPLES).collect()
    ]


def _find_repeats(texts: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return the spans covered by repeated windows. Spans may overlap.

    The result is materialized so that executor loss never reruns the sort and its shuffle files can be deleted.
    """
    spark = texts.sparkSession
    total_bytes = texts.selectExpr("nvl(sum(octet_length(text)), 0)").first()[0]
    n_ranges = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), total_bytes // RANGE_BYTES
    )
    sample_stride = total_bytes // min(SAMPLES_PER_RANGE * n_ranges, MAX_SAMPLES) + 1
    plan = spark.sparkContext.broadcast(
        plan_sort(
            _sample_windows(texts, sample_stride, settings.window), n_ranges, settings
        )
    )
    first_stride, *remaining_strides = plan.value.strides(settings.fan_out)

    # Use a deterministic input order so that a retried task produces the same runs.
    sorted_texts = texts.sortWithinPartitions("owner", "checksum")
    records = map_partitions(
        sorted_texts, partial(_sort_runs, plan, first_stride, settings), _SHUFFLE_SCHEMA
    )
    for stride in remaining_strides:
        repartitioned = records.repartitionById(n_ranges, "range")
        records = map_partitions(
            repartitioned, partial(_merge_and_split_runs, plan, stride), _SHUFFLE_SCHEMA
        )
    spans = map_partitions(
        records.repartitionById(n_ranges, "range"),
        partial(_extract_spans, settings),
        _SPAN_SCHEMA,
    )
    return materialize_with_shuffle_cleanup(spans)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for text, text_spans in zip(texts.to_pylist(), spans.to_pylist()):
        removed = []
        for span in text_spans or []:
            if removed and span["start"] <= removed[-1]["end"]:
                removed[-1]["end"] = max(removed[-1]["end"], span["end"])
            else:
                removed.append(span)
        bounds = [0, *chain.from_iterable(span.values() for span in removed), len(text)]
        results.append(
            (
                b"".join(
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                ),
                removed,
            )
        )
    return pa.array(results, _REMOVAL_RESULT_TYPE)


def remove_repeats(
    documents: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Add or replace ``removed`` (maximal repeated spans of each text's UTF-8 bytes) and ``kept`` (the remaining bytes).

    A byte is removed if it lies in a window that also occurs at any other position, in the same or
    another document, even if the two overlap. All occurrences are removed, including the first. A
    span may end inside a multi-byte character, so ``kept`` is binary.

    Null texts are treated as empty, and texts shorter than a window are kept whole. Long texts are
    searched in full. All rows and other columns are preserved, including rows without an id, and
    duplicate rows count as repeats. Empty input produces empty output.
    """
    text = coalesce(col("text"), lit("")).cast("binary")
    # This composite key identifies a row's text, and therefore its spans, even if ids are null or duplicated.
    owner = coalesce(col("doc_id").cast("bigint"), xxhash64(text))
    key_fields = [owner.alias("owner"), crc32(text).alias("checksum")]
    key_col, spans_col = (
        make_unique_column_name(documents.columns, name) for name in ("key", "found")
    )
    spans = (
        _find_repeats(documents.select(*key_fields, text.alias("text")), settings)
        .groupBy(struct("owner", "checksum").alias(key_col))
        .agg(sort_array(collect_set(struct("start", "end"))).alias(spans_col))
    )
    return (
        documents.withColumn(key_col, struct(*key_fields))
        .join(spans.hint("shuffle_hash"), key_col, "left")
        .withColumn(
            spans_col,
            arrow_udf(_remove_spans, from_arrow_type(_REMOVAL_RESULT_TYPE))(
                text, spans_col
            ),
        )
        .withColumns(
            {name: col(spans_col)[name] for name in _REMOVAL_RESULT_TYPE.names}
        )
        .drop(key_col, spans_col)
    )
