"""Tests for tokenization, sequence packing and bit-packed token files."""

import io
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from plantlake.llm import queries
from plantlake.llm.packing import (
    OnlinePacker,
    PackingSettings,
    Piece,
    merge_bins,
    pack_documents,
)
from plantlake.llm.token_files import (
    ShardReader,
    ShardWriter,
    bits_per_id,
    pack_bits,
    read_token_files,
    read_tokens,
    unpack_bits,
    write_token_files,
)
from plantlake.llm.tokenizer import Encoder, get_vocabulary_path
from plantlake.session import temporary_settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_clashing_columns,
    make_documents_df,
    read_input_rows,
    prose,
)
from tests.support import assert_same_rows, get_input_dir

BYTES = queries.BYTE_VOCABULARY
WORDS = queries.WORD_VOCABULARY
FRAGMENTS = [
    *" \n\t\r.,'aZs1é\u0301  \u3000\x85\x1c\x00😀Σ",
    "'ll",
    " the",
    "<|endoftext|>",
    "{{",
    " }}",
    "q" * 23,
]


@cache
def tokenizer_and_encoder(vocabulary):
    return Tokenizer.from_file(get_vocabulary_path(vocabulary)), Encoder(
        get_vocabulary_path(vocabulary)
    )


def encode_token_ids(text, vocabulary, end_id):
    ids = (
        tokenizer_and_encoder(vocabulary)[0]
        .encode(text or "", add_special_tokens=False)
        .ids
    )
    return np.array([*ids, end_id], "<u4").tobytes()


def make_piece(doc_id, length):
    return Piece(doc_id, length, 0, length, np.arange(length, dtype="<u4").tobytes())


def get_window_pieces(windows):
    return [
        [(piece.doc_id, piece.start, piece.length) for piece in window.pieces]
        for window in windows
    ]


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous from offset 0."""
    lengths = defaultdict(int)
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        assert piece["offset"] == lengths[piece["sequence_id"]] and piece["length"] > 0
        lengths[piece["sequence_id"]] += piece["length"]
    return list(lengths.values())


@pytest.mark.parametrize("vocabulary", [BYTES, WORDS])
@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5)
)
def test_chunked_encoding_matches_full_text_encoding(vocabulary, texts):
    encoder = tokenizer_and_encoder(vocabulary)[1]
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 7)
    assert encoder.cuts_texts
    assert [ids[a:b].tobytes() for a, b in zip(offsets, offsets[1:])] == [
        encode_token_ids(text, vocabulary, 7) for text in texts
    ]


def test_chunking_is_disabled_when_tokenizer_adds_prefix_space(tmp_path):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(BYTES))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "spaced.json"))
    encoder = Encoder(str(tmp_path / "spaced.json"))
    text = "One, two.\nThree {{ }}"
    assert not encoder.cuts_texts
    assert encoder.encode(pa.array([text]), 0)[0].tolist() == [
        *tokenizer.encode(text).ids,
        0,
    ]


def test_packer_uses_best_fit_and_emits_fullest_bin():
    packer = OnlinePacker(
        PackingSettings(sequence_length=10, open_windows=2, max_padding=0.1)
    )
    emitted = [
        get_window_pieces(packer.place(make_piece(i, length)))
        for i, length in enumerate([5, 7, 2, 6, 24])
    ]
    assert emitted == [
        [],
        [],
        [],
        [[(1, 0, 7), (2, 0, 2)]],
        [[(4, 0, 10)], [(4, 10, 10)], [(3, 0, 6), (4, 20, 4)]],
    ]
    assert get_window_pieces(packer.open) == [[(0, 0, 5)]]


def test_padding_is_bounded_when_no_two_documents_fit_in_one_bin():
    packer = OnlinePacker(PackingSettings())
    emitted = [
        window for i in range(1000) for window in packer.place(make_piece(i, 520))
    ]
    assert (
        len(packer.open) <= 128
        and max(window.room for window in emitted) <= 0.02 * 1024
    )
    assert (
        sum(piece.length for window in emitted + packer.open for piece in window.pieces)
        == 520_000
    )


def test_merges_partially_filled_bins():
    packer = OnlinePacker(PackingSettings(sequence_length=10))
    assert not [
        window
        for i, length in enumerate([9, 7, 6])
        for window in packer.place(make_piece(i, length))
    ]
    assert get_window_pieces(merge_bins(packer.open)) == [
        [(0, 0, 9), (2, 5, 1)],
        [(1, 0, 7), (2, 2, 3)],
        [(2, 0, 2)],
    ]


def test_edge_case_tokens_are_packed_exactly_once(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, *((i, prose(i % 30, i)) for i in range(300))]
    config = PackingSettings(sequence_length=64, end_id=5, open_windows=4)
    documents_df = add_clashing_columns(make_documents_df(spark, rows))
    pieces = pack_documents(
        documents_df, get_vocabulary_path(BYTES), f"{tmp_path}/packed", config
    ).collect()

    def explode_tokens(doc_id, doc_tokens, start, ids):
        return [
            (doc_id, doc_tokens, start + i, token_id)
            for i, token_id in enumerate(np.frombuffer(ids, "<u4").tolist())
        ]

    encoded_docs = [(doc_id, encode_token_ids(text, BYTES, 5)) for doc_id, text in rows]
    assert_same_rows(
        [
            token
            for piece in pieces
            for token in explode_tokens(
                piece.doc_id, piece.doc_tokens, piece.start, piece.ids
            )
        ],
        [
            token
            for doc_id, ids in encoded_docs
            for token in explode_tokens(doc_id, len(ids) // 4, 0, ids)
        ],
    )
    assert max(sequence_lengths(pieces)) == 64


def test_packs_sample_corpus_with_low_padding(spark):
    pieces = (
        queries.packed_sequences(spark, get_input_dir("sf0.01"))
        .orderBy("doc_id", "start")
        .collect()
    )
    encoded_docs = {
        doc_id: encode_token_ids(text, BYTES, 0)
        for doc_id, text in read_input_rows("documents", "doc_id", "text")
    }
    doc_offsets = defaultdict(int)
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(encoded_docs[piece.doc_id]) // 4,
        )
        doc_offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            encoded_docs[piece.doc_id][4 * piece.start : 4 * doc_offsets[piece.doc_id]]
        )
    assert doc_offsets == {
        doc_id: len(ids) // 4 for doc_id, ids in encoded_docs.items()
    }
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 1024 and sum(lengths) > 0.99 * 1024 * len(lengths)


def test_empty_input_returns_no_pieces_or_tokens(spark, tmp_path):
    assert (
        pack_documents(
            make_documents_df(spark, []),
            get_vocabulary_path(BYTES),
            f"{tmp_path}/packed",
        ).collect()
        == []
    )
    write_token_files(
        make_documents_df(spark, []),
        get_vocabulary_path(WORDS),
        f"{tmp_path}/tokens",
        2,
    )
    assert read_token_files(spark, f"{tmp_path}/tokens").collect() == []


def test_bits_are_packed_lsb_first():
    assert pack_bits(np.array([1, 2, 7]), 3) == bytes([0b11_010_001, 0b1])
    assert [
        bits_per_id(size) for size in (1, 2, 3, 32_000, 49_408, 65_536, 65_537)
    ] == [1, 1, 2, 15, 16, 16, 17]
    with pytest.raises(ValueError, match="doesn't fit"):
        pack_bits(np.array([8]), 3)


@pytest.mark.parametrize("bits", range(1, 33))
def test_ids_round_trip_at_every_bit_width(bits):
    for count in (0, 1, 8, 61):
        ids = np.random.default_rng(count).integers(
            2**bits, size=count, dtype=np.uint32
        )
        packed = pack_bits(ids, bits)
        expected_int = sum(int(token_id) << i * bits for i, token_id in enumerate(ids))
        assert packed == expected_int.to_bytes(-(-count * bits // 8), "little")
        assert unpack_bits(packed, bits, count).tolist() == ids.tolist()


def test_shard_supports_random_access_by_token_range_and_doc_id():
    ids = np.arange(50, dtype="<u4") * 41
    stream = io.BytesIO()
    writer = ShardWriter(stream, bits=11, block_tokens=7)
    writer.add([None, -3], ids[:20], np.array([0, 4, 20]))
    writer.add([0, 8], ids[20:], np.array([0, 1, 30]))
    assert writer.finish() == (4, 50)

    reader = ShardReader(pa.BufferReader(stream.getvalue()))
    assert all(
        reader.tokens(a, b).tolist() == ids[a:b].tolist()
        for a in range(51)
        for b in range(a, 51)
    )
    assert [reader.document(doc_id).tolist() for doc_id in (-3, 0, 8)] == [
        ids[4:20].tolist(),
        [820],
        ids[21:].tolist(),
    ]
    with pytest.raises(KeyError):
        reader.document(9)
    with pytest.raises(IndexError):
        reader.tokens(0, 51)
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(stream.getvalue()[:-1]))


def test_edge_case_rows_round_trip_in_id_order_across_shards(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, *((i * 37 % 101, prose(i, i)) for i in range(101))]
    output_dir = f"{tmp_path}/with space"
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            add_clashing_columns(make_documents_df(spark, rows)),
            get_vocabulary_path(WORDS),
            output_dir,
            2,
            block_tokens=1000,
        )
    assert len(list(Path(output_dir).glob("*.tokens"))) > 1
    Path(output_dir, "shard-000000-lost.tokens").write_bytes(
        b"what a lost executor left behind"
    )

    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, (row[1] or "").encode())
    )
    ids = [encode_token_ids(text, WORDS, 2) for _, text in sorted_rows]
    offsets = accumulate((len(encoded) // 4 for encoded in ids), initial=0)
    assert_same_rows(
        read_token_files(spark, output_dir),
        zip((doc_id for doc_id, _ in sorted_rows), offsets, ids),
    )
    for start, end in [(0, 10**9), (700, 9000), (5, 5)]:
        assert (
            read_tokens(spark, output_dir, start, end).tobytes()
            == b"".join(ids)[4 * start : 4 * end]
        )
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, rows), get_vocabulary_path(WORDS), output_dir, 2
        )


def test_sample_corpus_round_trips_through_token_files(spark):
    doc_ids, texts = zip(*sorted(read_input_rows("documents", "doc_id", "text")))
    ids = [encode_token_ids(text, WORDS, 2) for text in texts]
    counts = [len(encoded) // 4 for encoded in ids]
    expected = zip(doc_ids, accumulate(counts, initial=0), counts, map(zlib.crc32, ids))
    assert_same_rows(
        queries.bit_packed_tokens(spark, get_input_dir("sf0.01")), expected
    )
