"""Sequence packing by power-of-two decomposition.

See Pouransari et al., "Dataset Decomposition", NeurIPS 2024. Each document is chunked by the binary
decomposition of its token count, and chunks of equal length form a bucket. A batch drawn from one
bucket needs no padding, and no sequence crosses a document boundary.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procedure_costs.distributed.joins import balanced_join
from procedure_costs.distributed.ordering import with_running_total
from procedure_costs.distributed.scratch import materialize
from procedure_costs.llm.corpus import select_texts
from procedure_costs.llm.token_ids import ID_BYTES
from procedure_costs.llm.tokenization import TextEncoder, broadcast_encoder
from procedure_costs.llm.workers import slice_text_batches

_CHUNK_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, task bigint, place bigint, ids binary"


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int = 2048
) -> DataFrame:
    """Return one row per sequence: doc_id, start, length, doc_tokens, sequence_id and its packed `ids`.

    Each document is tokenized and terminated with `end_id`, so a null or empty text yields one sequence
    of length 1, and a very long one yields many of `max_length`. Rows are packed independently, even
    if doc_id is null or duplicated. Other columns are ignored. Empty input returns no sequences.

    Sequence ids are contiguous from 0, ordered by descending bucket length. Within a bucket they
    follow the input read order, which avoids shuffling the token ids.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    chunks = materialize(
        select_texts(docs).mapInArrow(
            lambda batches: _chunk_documents(
                batches, encoder.get(), end_id, max_length
            ),
            _CHUNK_SCHEMA,
        )
    )
    chunk_counts = materialize(chunks.groupBy("length", "task").count())
    sequence_offsets = with_running_total(
        chunk_counts, [F.desc("length"), "task"], "count", "position", "end"
    ).select("length", "task", (F.col("end") - F.col("count")).alias("first"))
    return balanced_join(
        chunks, materialize(sequence_offsets), ["length", "task"]
    ).select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        (F.col("first") + F.col("place")).alias("sequence_id"),
        "ids",
    )


def write_length_buckets(sequences: DataFrame, output_dir: str) -> None:
    """Write sequences to a new Parquet directory, partitioned by length so a loader can batch from one bucket."""
    sequences.write.partitionBy("length").parquet(output_dir)


def compute_chunk_lengths(num_tokens: int, max_length: int) -> list[int]:
    """Return the fewest powers of two up to `max_length` that sum to `num_tokens`, in descending order."""
    num_full_chunks, remainder = divmod(num_tokens, max_length)
    return [max_length] * num_full_chunks + [
        1 << bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    ]


def _chunk_documents(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    max_length: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize and chunk one partition. `place` is a chunk's index among the partition's chunks of that length."""
    partition_id = TaskContext.get().partitionId()
    counts_by_length = Counter()
    eos_bytes = end_id.to_bytes(ID_BYTES, "little")
    for batch in slice_text_batches(batches):
        metadata, chunks = [], []
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"]).to_pylist()
        ):
            ids += eos_bytes
            start, num_tokens = 0, len(ids) // ID_BYTES
            for length in compute_chunk_lengths(num_tokens, max_length):
                metadata.append(
                    (
                        doc_id,
                        start,
                        length,
                        num_tokens,
                        partition_id,
                        counts_by_length[length],
                    )
                )
                chunks.append(ids[start * ID_BYTES : (start + length) * ID_BYTES])
                counts_by_length[length] += 1
                start += length
        columns = [
            *(pa.array(column, pa.int64()) for column in zip(*metadata)),
            pa.array(chunks, pa.binary()),
        ]
        yield pa.record_batch(
            columns, ["doc_id", "start", "length", "doc_tokens", "task", "place", "ids"]
        )
