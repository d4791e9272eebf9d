"""Read and write tokenised corpora as bit-packed binary files with random access.

Token ids use the minimum bit width that fits the vocabulary's highest id. A corpus is a folder of shard
files in ``doc_id`` order, plus a Parquet ``manifest`` that lists them. Shard layout (all little-endian):

    blocks          ``block_tokens`` ids each (the last may have fewer), least significant bit first
    block offsets   uint64, the byte offset of each block, followed by the end offset of the last
    token offsets   uint64, the token offset of each document, followed by the total token count
    document ids    int64; null ids come first and are stored as 0
    trailer         bits per id, ``block_tokens``, block count, document count, null id count, magic bytes

Tasks open shards through ``pyarrow.fs``, so the folder must be on a file system that it supports.
"""

import struct
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from plantlake.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    map_partitions,
    slice_batches,
)
from plantlake.llm.corpus import sanitized_text
from plantlake.llm.tokenizer import ID_TYPE, encoder_for, read_vocabulary_size
from plantlake.sources.files import HadoopFileSystem

MAGIC = b"BITPACK1"
BLOCK_TOKENS = 1 << 16

_TRAILER = struct.Struct("<IIQQQ8s")

_SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "file": pa.string(),
        "n_documents": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
)


def bits_per_id(vocabulary_size: int) -> int:
    return max(vocabulary_size - 1, 1).bit_length()


def _iter_lanes(
    groups: np.ndarray, bits: int
) -> Iterator[tuple[np.ndarray, np.uint64]]:
    """Yield each lane's 64-bit word view and bit shift. A group packs eight ids, one per lane, into ``bits`` bytes."""
    for lane in range(8):
        byte, shift = divmod(lane * bits, 8)
        yield groups[:, byte : byte + 8].view("<u8")[:, 0], np.uint64(shift)


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack each id into ``bits`` bits (1 to 32). Only the last byte can contain padding."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"the id {ids.max()} doesn't fit into {bits} bits")
    id_groups = np.pad(ids, (0, -len(ids) % 8)).astype(np.uint64).reshape(-1, 8)
    packed = np.zeros((len(id_groups), bits + 8), np.uint8)
    for values, (words, shift) in zip(id_groups.T, _iter_lanes(packed, bits)):
        words |= values << shift
    return packed[:, :bits].tobytes()[: (len(ids) * bits + 7) // 8]


def unpack_bits(data: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` ids from the output of :func:`pack_bits`."""
    packed = np.pad(np.frombuffer(data, np.uint8), (0, -len(data) % bits)).reshape(
        -1, bits
    )
    id_groups = np.empty((len(packed), 8), ID_TYPE)
    for values, (words, shift) in zip(
        id_groups.T, _iter_lanes(np.pad(packed, ((0, 0), (0, 8))), bits)
    ):
        values[:] = words >> shift & np.uint64((1 << bits) - 1)
    return id_groups.ravel()[:count]


class ShardWriter:
    """Writes one shard to a stream, buffering only its index and one partial block."""

    def __init__(self, stream: BinaryIO, bits: int, block_tokens: int = BLOCK_TOKENS):
        self._stream = stream
        self._bits = bits
        self._block_tokens = block_tokens
        self._block_offsets = [0]
        self._pending = np.empty(0, ID_TYPE)
        self._doc_ids: list[int | None] = []
        self._lengths: list[int] = []

    def add(
        self, doc_ids: list[int | None], token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents, which must be sorted by ascending document id, nulls first."""
        self._doc_ids += doc_ids
        self._lengths += np.diff(offsets).tolist()
        self._pending = np.concatenate([self._pending, token_ids])
        while len(self._pending) >= self._block_tokens:
            self._write_block()

    def finish(self) -> tuple[int, int]:
        """Write the last block, the index and the trailer, and return the document and token counts."""
        if len(self._pending):
            self._write_block()
        for column in (
            self._block_offsets,
            lengths_to_offsets(self._lengths),
            [doc_id or 0 for doc_id in self._doc_ids],
        ):
            self._stream.write(np.asarray(column, "<i8").tobytes())
        counts = (
            len(self._block_offsets) - 1,
            len(self._doc_ids),
            self._doc_ids.count(None),
        )
        self._stream.write(
            _TRAILER.pack(self._bits, self._block_tokens, *counts, MAGIC)
        )
        return len(self._doc_ids), sum(self._lengths)

    def _write_block(self) -> None:
        block, self._pending = np.split(self._pending, [self._block_tokens])
        self._block_offsets.append(
            self._block_offsets[-1] + self._stream.write(pack_bits(block, self._bits))
        )


class ShardReader:
    """Random-access reader for one shard. Loads the index up front and reads blocks on demand."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        index_end = file.size() - _TRAILER.size
        trailer = file.read_at(_TRAILER.size, index_end) if index_end >= 0 else b""
        if not trailer.endswith(MAGIC):
            raise ValueError("not a complete token shard")
        self.bits, self._block_tokens, n_blocks, n_documents, self.n_missing_ids, _ = (
            _TRAILER.unpack(trailer)
        )
        index_bytes = 8 * (n_blocks + 2 * n_documents + 2)
        index = np.frombuffer(file.read_at(index_bytes, index_end - index_bytes), "<i8")
        self._block_offsets, self.bounds, self.doc_ids = np.split(
            index, [n_blocks + 1, n_blocks + n_documents + 2]
        )

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at shard positions ``[start, end)``."""
        if not 0 <= start <= end <= self.bounds[-1]:
            raise IndexError(f"the shard has no positions {start} to {end}")
        start_block = start // self._block_tokens
        end_block = -(-end // self._block_tokens)
        file_offsets = self._block_offsets[start_block : end_block + 1]
        data = memoryview(
            self._file.read_at(file_offsets[-1] - file_offsets[0], file_offsets[0])
        )
        offsets = (file_offsets - file_offsets[0]).tolist()
        blocks = (
            unpack_bits(data[lo:hi], self.bits, self._block_tokens)
            for lo, hi in zip(offsets, offsets[1:])
        )
        base_offset = start_block * self._block_tokens
        return np.concatenate([np.empty(0, ID_TYPE), *blocks])[
            start - base_offset : end - base_offset
        ]

    def document(self, doc_id: int) -> np.ndarray:
        """Return a document's token ids. If ``doc_id`` is duplicated, use the first match."""
        idx = self.n_missing_ids + np.searchsorted(
            self.doc_ids[self.n_missing_ids :], doc_id
        )
        if idx == len(self.doc_ids) or self.doc_ids[idx] != doc_id:
            raise KeyError(doc_id)
        return self.tokens(self.bounds[idx], self.bounds[idx + 1])


def _locate(folder: str, file: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style folder URI and a file name to an Arrow file system and path."""
    return FileSystem.from_uri(
        quote(f"{folder}/{file}", safe=":/@").replace("s3a://", "s3://", 1)
    )


@contextmanager
def open_shard(folder: str, file: str) -> Iterator[ShardReader]:
    """Open a shard listed in the corpus manifest. Doesn't require Spark, so training jobs can use it too."""
    fs, path = _locate(folder, file)
    with fs.open_input_file(path) as input_file:
        yield ShardReader(input_file)


def write_token_files(
    documents: DataFrame,
    vocab_path: str,
    folder: str,
    eos_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenise documents and write them, each followed by ``eos_id``, to a new folder in ascending ``doc_id`` order.

    Each range partition becomes one shard. Every task attempt writes to a unique file name, and the
    manifest lists only attempts that Spark accepted, so a lost executor can't corrupt the corpus.

    A null or empty text is written as ``eos_id`` alone, and a long text can span many blocks. Rows with a
    null ``doc_id`` come first; rows with a duplicate ``doc_id`` are all written, ordered by text. Other
    columns are ignored, and empty input produces an empty manifest.
    """
    hadoop_fs = HadoopFileSystem(documents.sparkSession)
    if hadoop_fs.exists(folder):
        raise FileExistsError(folder)
    hadoop_fs.make_folder(folder)
    folder, bits = hadoop_fs.qualified(folder), bits_per_id(
        max(read_vocabulary_size(vocab_path), eos_id + 1)
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches)
        shard_id = TaskContext.get().partitionId()
        if (first_slice := next(slices, None)) is None:
            return
        file = f"shard-{shard_id:06}-{uuid.uuid4().hex}.tokens"
        fs, path = _locate(folder, file)
        with fs.open_output_stream(path) as stream:
            writer = ShardWriter(stream, bits, block_tokens)
            for batch in chain([first_slice], slices):
                writer.add(
                    batch["doc_id"].to_pylist(),
                    *encoder_for(vocab_path).encode(batch["text"], eos_id),
                )
            n_documents, n_tokens = writer.finish()
        yield pa.record_batch(
            [[shard_id], [file], [n_documents], [n_tokens]], _SHARD_SCHEMA
        )

    texts = documents.select(
        col("doc_id").cast("bigint"), sanitized_text().alias("text")
    )
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    first_token = coalesce(F.sum("n_tokens").over(preceding_shards), lit(0))
    manifest = map_partitions(sorted_texts, write_shard, _SHARD_SCHEMA).withColumn(
        "first_token", first_token
    )
    manifest.write.parquet(f"{folder}/manifest")


def _read_shard_documents(
    reader: ShardReader, first_token: int
) -> Iterator[pa.RecordBatch]:
    starts = reader.bounds[:-1]
    doc_ids = pa.array(
        reader.doc_ids, mask=np.arange(len(starts)) < reader.n_missing_ids
    )
    batch_offsets = [
        0,
        *(
            np.flatnonzero(np.diff(starts * ID_TYPE.itemsize // SLICE_BYTES)) + 1
        ).tolist(),
        len(starts),
    ]
    for start, end in zip(batch_offsets, batch_offsets[1:]):
        token_ids = reader.tokens(reader.bounds[start], reader.bounds[end])
        token_bytes = [
            tokens.tobytes()
            for tokens in np.split(token_ids, starts[start + 1 : end] - starts[start])
        ]
        yield pa.record_batch(
            [doc_ids[start:end], first_token + starts[start:end], token_bytes],
            _DOCUMENT_SCHEMA,
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents of a tokenised corpus, using one task per shard.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds its token ids as
    little-endian unsigned 32-bit integers.
    """
    folder = HadoopFileSystem(spark).qualified(folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_shard(folder, shard["file"]) as reader:
                yield from _read_shard_documents(reader, shard["first_token"])

    manifest = spark.read.parquet(f"{folder}/manifest")
    n_tasks = manifest.selectExpr("nvl(max(shard), 0) + 1").first()[0]
    return map_partitions(
        manifest.repartitionById(n_tasks, col("shard").cast("int")),
        read_shards,
        _DOCUMENT_SCHEMA,
    )


def read_tokens(spark: SparkSession, folder: str, start: int, end: int) -> np.ndarray:
    """Return the token ids at positions ``[start, end)``, clipped to the corpus, reading only the required blocks."""
    overlaps = (col("first_token") < end) & (
        col("first_token") + col("n_tokens") > start
    )
    parts = [np.empty(0, ID_TYPE)]
    for shard in sorted(
        spark.read.parquet(f"{folder}/manifest").filter(overlaps).collect()
    ):
        with open_shard(
            HadoopFileSystem(spark).qualified(folder), shard.file
        ) as reader:
            parts.append(
                reader.tokens(
                    max(start - shard.first_token, 0),
                    min(end - shard.first_token, shard.n_tokens),
                )
            )
    return np.concatenate(parts)
