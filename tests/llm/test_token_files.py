"""Tests that token files round-trip each document and that corruption is detected."""

import io
import struct
import zlib

import pytest
import zstandard

from procedure_costs.llm.queries import (
    WORD_TOKENIZER_FILE,
    stored_tokens,
    get_tokenizer_path,
)
from procedure_costs.llm.seekable import (
    CorruptFileError,
    SeekableReader,
    SeekableWriter,
)
from procedure_costs.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    reference_token_ids,
    pack_token_ids,
    read_sample_rows,
)
from tests.support import assert_same_rows

FRAMES = [b"first", b"", bytes(range(256)) * 9]


@pytest.fixture
def seekable() -> bytes:
    stream = io.BytesIO()
    writer = SeekableWriter(stream)
    for frame in FRAMES:
        writer.add(frame)
    writer.finish(b"notes")
    return stream.getvalue()


def test_standard_zstd_decompressor_reads_entire_file(seekable):
    assert zstandard.ZstdDecompressor().stream_reader(
        seekable, read_across_frames=True
    ).read() == b"".join(FRAMES)
    assert seekable[-9:] == struct.pack("<IBI", len(FRAMES) + 1, 0x80, 0x8F92EAB1)


def test_detects_corruption_and_reads_intact_frames(seekable):
    # Deliberately corrupt the first frame.
    reader = SeekableReader(io.BytesIO(seekable.replace(b"first", b"fir5t")))
    assert [reader.frame(2), reader.frame(1), reader.notes()] == [
        FRAMES[2],
        b"",
        b"notes",
    ]
    with pytest.raises(CorruptFileError, match="checksum"):
        reader.frame(0)
    for truncated in (b"", seekable[:-1], seekable[1:]):
        with pytest.raises(CorruptFileError):
            SeekableReader(io.BytesIO(truncated))


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_edge_case_docs_round_trip_in_order(spark, tmp_path, many_partitions, end_id):
    output_dir = str(tmp_path / "a corpus")
    write_token_files(
        documents(spark, EDGE_CASE_DOCS),
        get_tokenizer_path(WORD_TOKENIZER_FILE),
        output_dir,
        end_id,
        tokens_per_file=300,
    )
    rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, pack_token_ids([*reference_token_ids(text), end_id]))
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in rows], expected)
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in EDGE_CASE_DOCS if doc_id is not None),
    ]
    assert [row.start for row in rows] == [
        sum(len(row.ids) for row in rows[:i]) // 4 for i in range(len(rows))
    ]


def test_opens_only_files_containing_requested_documents(spark, tmp_path):
    docs = documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(6)])
    write_token_files(
        docs,
        get_tokenizer_path(WORD_TOKENIZER_FILE),
        str(tmp_path),
        1,
        tokens_per_file=6,
    )
    first_file, _, last_file = sorted(tmp_path.glob("*.zst"))
    first_file.write_bytes(b"")
    last_file.write_bytes(b"")
    assert_same_rows(
        read_token_files(spark, str(tmp_path), [3, 99]),
        [(3, 9, pack_token_ids([*reference_token_ids("text 3"), 1]))],
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            docs, get_tokenizer_path(WORD_TOKENIZER_FILE), str(tmp_path), 1
        )


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    write_token_files(
        documents(spark, []), get_tokenizer_path(WORD_TOKENIZER_FILE), str(tmp_path), 1
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_stored_sample_tokens_match_reference(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    expected = []
    start = 0
    for doc_id, text in sorted(read_sample_rows(data_dir)):
        ids = [*reference_token_ids(text), 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids))))
        start += len(ids)
    assert_same_rows(stored_tokens(spark, data_dir), expected)
