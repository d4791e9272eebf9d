"""Online, bounded-space bin packing of tokenised documents into training sequences.

Each document is split into full-length sequences and a remainder. Each partition keeps a bounded number
of open bins and places the remainder in the fullest bin it fits in (best fit). If it fits in none and the
limit is reached, the fullest bin is emitted and a new one is opened. Bins still open at the end are merged
across partitions, and are the only data that is shuffled.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from plantlake.llm.batches import map_partitions, slice_batches
from plantlake.llm.corpus import sanitized_text
from plantlake.llm.tokenizer import ID_TYPE, encoder_for
from plantlake.sources.parquet import read_parquet

SEGMENT_SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in (
                "sequence_id",
                "offset",
                "doc_id",
                "doc_tokens",
                "start",
                "length",
            )
        ),
        ("ids", pa.binary()),
    ]
)

# Number of low bits in a sequence id used for the per-partition counter. The high bits hold the partition id.
_SEQUENCE_BITS = 32

# Approximate number of open bins merged per task. Each task leaves at most one bin partially filled.
BINS_PER_MERGE = 256


@dataclass(frozen=True)
class PackingSettings:
    """Sequence packing settings.

    If the unused fraction of an evicted bin exceeds ``max_padding``, the incoming segment is split to fill it.
    """

    sequence_length: int = 1024
    end_id: int = 0
    open_windows: int = 128
    max_padding: float = 0.02

    def __post_init__(self):
        if self.sequence_length < 1 or self.open_windows < 1:
            raise ValueError(
                "packing needs at least one open window of at least one token"
            )


class Piece(NamedTuple):
    """A segment of a document's token ids beginning at ``start``, stored as little-endian unsigned 32-bit integers."""

    doc_id: int | None
    doc_tokens: int
    start: int
    length: int
    ids: bytes

    def part(self, start: int, end: int) -> "Piece":
        ids = self.ids[start * ID_TYPE.itemsize : end * ID_TYPE.itemsize]
        return Piece(
            self.doc_id,
            self.doc_tokens,
            self.start + start,
            len(ids) // ID_TYPE.itemsize,
            ids,
        )


@dataclass(order=True)
class SequenceBin:
    """A training sequence being packed. Bins sort by remaining capacity, fullest first."""

    room: int
    sequence_id: int
    pieces: list[Piece] = field(default_factory=list, compare=False)

    def add(self, segment: Piece) -> None:
        self.pieces.append(segment)
        self.room -= segment.length


class OnlinePacker:
    """Best-fit bin packer with a bounded number of open bins."""

    def __init__(self, settings: PackingSettings, first_sequence_id: int = 0):
        self._settings = settings
        self._sequence_ids = count(first_sequence_id)
        self.open: list[SequenceBin] = []

    def place(self, document: Piece) -> Iterator[SequenceBin]:
        """Pack a document and yield any bins closed as a result."""
        capacity = self._settings.sequence_length
        for start in range(0, document.length, capacity):
            segment = document.part(start, start + capacity)
            if (
                len(self.open) == self._settings.open_windows
                and self.open[-1].room < segment.length < capacity
            ):
                fullest_bin = self.open.pop(0)
                if (
                    padding := fullest_bin.room
                ) > self._settings.max_padding * capacity:
                    fullest_bin.add(segment.part(0, padding))
                    segment = segment.part(padding, segment.length)
                yield fullest_bin
            best_idx = bisect_left(
                self.open, segment.length, key=lambda seq_bin: seq_bin.room
            )
            seq_bin = (
                self.open.pop(best_idx)
                if best_idx < len(self.open)
                else SequenceBin(capacity, next(self._sequence_ids))
            )
            seq_bin.add(segment)
            if seq_bin.room:
                insort(self.open, seq_bin)
            else:
                yield seq_bin


def merge_bins(bins: Iterable[SequenceBin]) -> list[SequenceBin]:
    """Move segments from the emptiest bins to the fullest, splitting as needed, until at most one bin isn't full."""
    bins, target_idx = sorted(bins), 0
    while target_idx < len(bins) - 1:
        target, source = bins[target_idx], bins[-1]
        segment = source.pieces.pop()
        overflow = max(segment.length - target.room, 0)
        if overflow:
            source.pieces.append(segment.part(0, overflow))
        target.add(segment.part(overflow, segment.length))
        source.room += segment.length - overflow
        if not source.pieces:
            bins.pop()
        if not target.room:
            target_idx += 1
    return bins


def _bins_to_batch(bins: Iterable[SequenceBin]) -> pa.RecordBatch:
    rows = []
    for seq_bin in bins:
        offset = 0
        for segment in seq_bin.pieces:
            rows.append((seq_bin.sequence_id, offset, *segment))
            offset += segment.length
    return pa.record_batch(
        [[row[col_idx] for row in rows] for col_idx in range(len(SEGMENT_SCHEMA))],
        SEGMENT_SCHEMA,
    )


def _batches_to_bins(
    batches: Iterable[pa.RecordBatch], sequence_length: int
) -> Iterator[SequenceBin]:
    sorted_rows = sorted(
        (row for batch in batches for row in batch.to_pylist()),
        key=itemgetter("sequence_id", "offset"),
    )
    for sequence_id, sequence_rows in groupby(sorted_rows, itemgetter("sequence_id")):
        segments = [
            Piece(*(row[name] for name in Piece._fields)) for row in sequence_rows
        ]
        yield SequenceBin(
            sequence_length - sum(segment.length for segment in segments),
            sequence_id,
            segments,
        )


def pack_documents(
    documents: DataFrame,
    vocabulary: str,
    output_dir: str,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Tokenise and pack documents into a new Parquet dataset at ``output_dir``, and return the packed segments.

    Each document is encoded as its token ids followed by ``end_id``, and every token belongs to exactly one
    segment. A segment records its position in the document (``start``) and in the sequence (``offset``,
    contiguous from 0). Sequence ids are unique but not consecutive. Padding isn't stored.

    Null or empty texts are encoded as just ``end_id``, and long texts span multiple sequences. Every row is
    packed, including duplicates and rows with a null id. Best-fit ties go to the oldest bin. Other columns
    are ignored, and empty input produces no segments.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def to_batch_with_state(
            bins: Iterable[SequenceBin], state: str
        ) -> pa.RecordBatch:
            segments = _bins_to_batch(bins)
            return segments.append_column("state", pa.repeat(state, len(segments)))

        packer = OnlinePacker(
            settings, TaskContext.get().partitionId() << _SEQUENCE_BITS
        )
        for batch in slice_batches(batches):
            token_ids, offsets = encoder_for(vocabulary).encode(
                batch["text"], settings.end_id
            )
            closed_bins = []
            for doc_id, start, end in zip(
                batch["doc_id"].to_pylist(), offsets.tolist(), offsets[1:].tolist()
            ):
                closed_bins += packer.place(
                    Piece(
                        doc_id,
                        end - start,
                        0,
                        end - start,
                        token_ids[start:end].tobytes(),
                    )
                )
            yield to_batch_with_state(closed_bins, "closed")
        yield to_batch_with_state(packer.open, "open")

    def merge_open_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _bins_to_batch(
            merge_bins(_batches_to_bins(batches, settings.sequence_length))
        )

    texts = documents.select(
        col("doc_id").cast("bigint"), sanitized_text().alias("text")
    )
    packed = map_partitions(
        texts, pack_partition, SEGMENT_SCHEMA.append(pa.field("state", pa.string()))
    )
    packed.write.parquet(output_dir, partitionBy="state", compression="zstd")

    def read_segments(condition: str) -> DataFrame:
        return (
            read_parquet(documents.sparkSession, [output_dir], packed.schema)
            .filter(condition)
            .drop("state")
        )

    open_segments = read_segments("state = 'open'")
    n_partitions = open_segments.filter("offset = 0").count() // BINS_PER_MERGE + 1
    repartitioned = open_segments.repartitionById(
        n_partitions, pmod(F.hash("sequence_id"), lit(n_partitions))
    )
    map_partitions(repartitioned, merge_open_bins, SEGMENT_SCHEMA).write.parquet(
        f"{output_dir}/state=merged", compression="zstd"
    )
    return read_segments("state != 'open'")
