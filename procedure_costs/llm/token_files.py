"""Read and write a tokenized corpus as seekable Zstandard files, one frame per document.

Each frame stores a document's token ids as little-endian unsigned integers. File metadata records
the integer width and each frame's doc_id. The Parquet table `manifest` lists the files and their
doc_id ranges. It is written last and includes only files from successful tasks, so an executor
failure or cancelled job never exposes a partially written corpus.
"""

import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procedure_costs import filesystem
from procedure_costs.distributed.ordering import with_running_total
from procedure_costs.distributed.scratch import materialize, releasing_shuffles
from procedure_costs.llm.corpus import select_texts
from procedure_costs.llm.seekable import SeekableReader, SeekableWriter
from procedure_costs.llm.token_ids import ID_BYTES, ID_TYPE
from procedure_costs.llm.tokenization import TextEncoder, broadcast_encoder
from procedure_costs.llm.workers import iter_rows, slice_text_batches

TOKENS_PER_FILE = 1 << 24

# Limits the seek table and metadata size for files of very short documents.
_DOCUMENTS_PER_FILE = 1 << 18
_DOCUMENTS_PER_BATCH = 256

_MANIFEST_SCHEMA = "file string, task bigint, number bigint, first_id bigint, last_id bigint, documents bigint, tokens bigint"


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    folder: str,
    eos_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Write each document's token ids, followed by `eos_id`, to a new `folder` in ascending doc_id order.

    A null or empty text is stored as `eos_id` alone. A file is closed once it reaches
    `tokens_per_file` tokens, but documents are never split. Null doc_ids sort first, and rows with
    duplicate doc_ids are all stored, ordered by text hash. Other columns are ignored, and empty
    input produces an empty manifest. Executors write through `pyarrow.fs`.
    """
    spark = docs.sparkSession
    folder = filesystem.qualify_path(spark, folder)
    if filesystem.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a corpus")
    encoder = broadcast_encoder(spark, tokenizer_file)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_type = "<u2" if max(encoder.get().largest_id, eos_id) < 1 << 16 else ID_TYPE
        return _write_files(
            _iter_encoded_documents(batches, encoder.get(), eos_id),
            folder,
            id_type,
            tokens_per_file,
        )

    with releasing_shuffles(spark):
        partitioned = select_texts(docs).repartitionByRange(
            "doc_id", F.xxhash64("text")
        )
        files = materialize(
            partitioned.sortWithinPartitions("doc_id", F.xxhash64("text")).mapInArrow(
                write_partition, _MANIFEST_SCHEMA
            )
        )
    manifest = with_running_total(
        files, ["task", "number"], "tokens", "position", "end"
    ).select(
        "file",
        "first_id",
        "last_id",
        "documents",
        "tokens",
        (F.col("end") - F.col("tokens")).alias("start"),
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Return doc_id, `start` (token offset in the corpus) and packed 32-bit `ids` for each stored document.

    If `doc_ids` is given, only the files and frames for those documents are read, and unknown
    doc_ids are ignored. A frame checksum mismatch fails the job.
    """
    folder = filesystem.qualify_path(spark, folder)
    requested_ids = None if doc_ids is None else sorted(set(doc_ids))
    files = spark.read.parquet(f"{folder}/manifest").select(
        "file", "first_id", "last_id", "start"
    )
    return files.repartition(max(files.count(), 1)).mapInArrow(
        lambda batches: _read_files(batches, folder, requested_ids),
        "doc_id bigint, start bigint, ids binary",
    )


def _iter_encoded_documents(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, eos_id: int
) -> Iterator[tuple]:
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")
    for batch in slice_text_batches(batches):
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"]).to_pylist()
        ):
            yield doc_id, np.frombuffer(ids + eos_bytes, ID_TYPE)


def _write_files(
    documents: Iterator[tuple], folder: str, id_type: str, tokens_per_file: int
) -> Iterator[pa.RecordBatch]:
    """Write one task's documents and yield a manifest row per file. File names are unique across task attempts."""
    fs, path = filesystem.resolve_arrow_path(folder)
    fs.create_dir(path)
    partition_id = TaskContext.get().partitionId()
    for file_index, first_doc in enumerate(documents):
        file_name, doc_ids, num_tokens = (
            f"tokens-{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.zst",
            [],
            0,
        )
        with fs.open_output_stream(
            f"{path}/{file_name}", compression=None, buffer_size=1 << 20
        ) as stream:
            writer = SeekableWriter(stream)
            for doc_id, ids in chain([first_doc], documents):
                writer.add(ids.astype(id_type).tobytes())
                doc_ids.append(doc_id)
                num_tokens += len(ids)
                if num_tokens >= tokens_per_file or len(doc_ids) == _DOCUMENTS_PER_FILE:
                    break
            writer.finish(json.dumps({"id_type": id_type, "doc_ids": doc_ids}).encode())
        file_stats = {
            "task": partition_id,
            "number": file_index,
            "first_id": next(
                (doc_id for doc_id in doc_ids if doc_id is not None), None
            ),
            "last_id": doc_ids[-1],
            "documents": len(doc_ids),
            "tokens": num_tokens,
        }
        yield pa.record_batch(
            {"file": [file_name]}
            | {key: pa.array([value], pa.int64()) for key, value in file_stats.items()}
        )


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str, requested_ids: list[int] | None
) -> Iterator[pa.RecordBatch]:
    fs, path = filesystem.resolve_arrow_path(folder)
    for file_name, first_id, last_id, start in iter_rows(batches):
        if requested_ids is None:
            with fs.open_input_file(f"{path}/{file_name}") as stream:
                yield from _read_documents(
                    SeekableReader(pa.BufferReader(stream.read_buffer())), start, None
                )
        elif last_id is not None and (
            ids_in_range := requested_ids[
                bisect_left(requested_ids, first_id) : bisect_right(
                    requested_ids, last_id
                )
            ]
        ):
            with fs.open_input_file(f"{path}/{file_name}") as stream:
                yield from _read_documents(
                    SeekableReader(stream), start, set(ids_in_range)
                )


def _read_documents(
    reader: SeekableReader, start: int, requested_ids: set[int] | None
) -> Iterator[pa.RecordBatch]:
    metadata = json.loads(reader.notes())
    doc_ids = metadata["doc_ids"]
    id_type = np.dtype(metadata["id_type"])
    token_offsets = start + (np.cumsum(reader.sizes) - reader.sizes) // id_type.itemsize
    frames = (
        frame
        for frame, doc_id in enumerate(doc_ids)
        if requested_ids is None or doc_id in requested_ids
    )
    for frame_batch in batched(frames, _DOCUMENTS_PER_BATCH):
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    [doc_ids[frame] for frame in frame_batch], pa.int64()
                ),
                "start": token_offsets[list(frame_batch)],
                "ids": [
                    np.frombuffer(reader.frame(frame), id_type)
                    .astype(ID_TYPE)
                    .tobytes()
                    for frame in frame_batch
                ],
            }
        )
