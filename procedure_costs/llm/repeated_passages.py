"""Exact substring deduplication: remove every long passage that occurs more than once in a corpus.

The corpus is too large for one task to index, so Spark first co-locates identical windows. A window
is `min_bytes` long, and its anchor (minimizer) is the minimum hash among its substrings of a fixed
shorter length. Identical windows have the same anchor, so a window whose anchor occurs once is unique
and is pruned. The rest are merged into passages and shuffled to a block chosen by their anchor, and a
run-length index of each block finds the windows that actually repeat.

A hot anchor would skew its block. Its passages are instead deduplicated and searched recursively
as a separate corpus, with progressively longer anchor substrings, until the anchor covers the
whole window.
"""

from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procedure_costs.distributed.joins import balanced_join
from procedure_costs.distributed.scratch import (
    materialize,
    materialized,
    releasing_shuffles,
)
from procedure_costs.functions.evaluation import with_pushdown_barrier, let
from procedure_costs.llm.corpus import (
    row_key,
    split_by_key_bloom_filter,
    select_texts,
    select_texts_with_rows,
)
from procedure_costs.llm.hashing import chain, sliding_uint64, reduce_sliding_windows
from procedure_costs.llm.run_length_index import RunLengthIndex
from procedure_costs.llm.workers import iter_rows, slice_text_batches

MIN_BYTES = 400

# An anchor with more occurrences than this is hot. Like the sizes below, this only affects performance.
HOT_ANCHOR_THRESHOLD = 128

_NARROWING_FACTOR = 7
_WINDOWS_PER_SEGMENT = 512
_WINDOWS_PER_PASSAGE = 4096
_WINDOWS_PER_SCAN = 1 << 16
_INDEX_BYTES = 1 << 17
_PASSAGES_PER_BATCH = 2048

_SEGMENT_SCHEMA = "key binary, anchor bigint, start int, windows int, occurrences int"
_PASSAGE_SCHEMA = (
    "key binary, start int, copies int, block bigint, passage binary, text binary"
)
_SPAN_SCHEMA = "key binary, start int, end int"


def find_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, crowd: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Return doc_id, n_bytes, the removed `spans` (start, end) in order, and the `kept` bytes for every row.

    A UTF-8 byte is removed if it lies in a window of `min_bytes` bytes that also occurs elsewhere,
    in the same or another document. All occurrences are removed, including overlapping ones, and no
    match crosses documents. Null, empty and shorter texts are unaffected; long ones are searched in full.
    A duplicate row counts as another occurrence, and a null or duplicate doc_id has no effect. Other
    columns are ignored. Empty input returns no rows. `crowd` is the hot anchor threshold.
    """
    marked = _with_repeated_spans(select_texts(docs), min_bytes, crowd)
    data = F.col("text").cast("binary")
    retained_bytes = let(
        data, lambda text_bytes: _remove_spans(text_bytes, F.col("spans"))
    )
    return marked.select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        "spans",
        retained_bytes.alias("kept"),
    )


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, crowd: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Return `docs` with the spans found by `find_repeated_passages` removed from `text`.

    Partially covered characters are removed entirely, and documents with no text left are dropped.
    Documents without repeats, including null and empty ones, are returned unchanged.
    """
    marked = _with_repeated_spans(select_texts_with_rows(docs), min_bytes, crowd)
    has_no_repeats = F.size("spans") == 0
    retained_bytes = let(
        F.col("row.text").cast("binary"),
        lambda data: _remove_spans(
            data, _align_to_utf8_boundaries(data, F.col("spans"))
        ),
    )
    text = F.when(has_no_repeats, F.col("row.text")).otherwise(
        retained_bytes.cast("string")
    )
    return (
        marked.select("row", "spans", with_pushdown_barrier(kept=text))
        .filter(has_no_repeats | (F.col("kept") != ""))
        .select(F.col("row").withField("text", F.col("kept")).alias("row"))
        .select("row.*")
    )


def _with_repeated_spans(texts: DataFrame, min_bytes: int, crowd: int) -> DataFrame:
    if min_bytes < 32:
        raise ValueError("min_bytes must be at least 32")
    keyed = texts.withColumn("key", row_key())
    corpus = keyed.select(
        "key", F.col("text").cast("binary").alias("text"), F.lit(1).alias("copies")
    )
    with releasing_shuffles(texts.sparkSession):
        spans = materialize(
            _find_repeated_spans(
                corpus, min_bytes, min_bytes - max(min_bytes // 4, 16) + 1, crowd
            )
        )
    bloom_matches, unmatched = split_by_key_bloom_filter(keyed, spans)
    marked = bloom_matches.join(spans, "key", "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    return marked.withColumn("spans", F.coalesce("spans", F.array()))


def _find_repeated_spans(
    corpus: DataFrame, window_size: int, num_substrings: int, crowd: int
) -> DataFrame:
    """Return the maximal `spans` of repeated windows for each `key` that has any, given (key, text, copies) rows.

    A window's anchor is selected from `num_substrings` substrings. A hot passage's spans are merged before
    being joined back to its copies, so each copy gets one row per removed span rather than per window.
    """
    passages = _find_candidate_passages(corpus, window_size, num_substrings, crowd)
    capped_copies = F.least(F.sum("copies"), F.lit(2)).cast("int").alias("copies")
    distinct_passages = passages.groupBy(
        "block", F.col("passage").alias("key"), "text"
    ).agg(capped_copies)
    blocks = (
        distinct_passages.filter(F.col("block").isNotNull())
        .repartition("block")
        .sortWithinPartitions("block")
    )
    passage_spans = blocks.mapInArrow(
        lambda batches: _index_blocks(batches, window_size), _SPAN_SCHEMA
    )
    if not passages.filter(F.col("block").isNull()).isEmpty():
        with materialized(
            distinct_passages.filter(F.col("block").isNull()).drop("block")
        ) as hot_passages:
            hot_spans = _find_repeated_spans(
                hot_passages,
                window_size,
                max(num_substrings // _NARROWING_FACTOR, 1),
                crowd,
            )
            passage_spans = passage_spans.union(
                hot_spans.select("key", F.inline("spans"))
            )
    passage_offsets = passages.select("passage", "key", F.col("start").alias("offset"))
    spans_with_offsets = balanced_join(
        passage_offsets, passage_spans.withColumnRenamed("key", "passage"), "passage"
    )
    span = _span(F.col("offset") + F.col("start"), F.col("offset") + F.col("end"))
    spans_by_key = spans_with_offsets.groupBy("key").agg(
        F.sort_array(F.collect_set(span)).alias("spans")
    )
    return spans_by_key.select("key", _merge_spans(F.col("spans")).alias("spans"))


def _find_candidate_passages(
    corpus: DataFrame, window_size: int, num_substrings: int, crowd: int
) -> DataFrame:
    """Return passages covering each window with a repeated anchor exactly once. Hot passages have a null `block`.

    An anchor's block id is the hash of one of the text regions that contain it. Adjacent anchors
    usually select the same region, so a duplicated passage is shuffled as a single row.
    """
    with materialized(
        corpus.mapInArrow(
            lambda batches: _extract_segments(batches, window_size, num_substrings),
            _SEGMENT_SCHEMA,
        )
    ) as segments:
        region_hash = F.xxhash64("key", F.floor(F.col("start") / _WINDOWS_PER_PASSAGE))
        anchor_counts = segments.groupBy("anchor").agg(
            F.sum("occurrences").alias("count"), F.min(region_hash).alias("stretch")
        )
        # With one substring per window, a hot anchor's windows are identical and deduplicate to a few passages.
        hot_anchor_block = F.col("anchor") if num_substrings == 1 else F.lit(None)
        block = F.when(F.col("count") <= crowd, F.col("stretch")).otherwise(
            hot_anchor_block
        )
        with materialized(
            anchor_counts.filter(F.col("count") > 1).select(
                "anchor", block.alias("block")
            )
        ) as anchor_blocks:
            candidate_segments = (
                balanced_join(segments, anchor_blocks, "anchor")
                .groupBy("key")
                .agg(
                    F.sort_array(
                        F.collect_set(F.struct("start", "windows", "block"))
                    ).alias("wanted")
                )
            )
            candidate_texts = corpus.join(candidate_segments, "key").select(
                "key",
                "text",
                "copies",
                "wanted.start",
                "wanted.windows",
                "wanted.block",
            )
            return materialize(
                candidate_texts.mapInArrow(
                    lambda batches: _extract_passages(batches, window_size),
                    _PASSAGE_SCHEMA,
                )
            )


def _extract_segments(
    batches: Iterator[pa.RecordBatch], window_size: int, num_substrings: int
) -> Iterator[pa.RecordBatch]:
    """Split each text into segments: runs of consecutive windows with the same anchor."""
    for batch in slice_text_batches(batches):
        segments = []
        for row_index, (_, text, copies) in enumerate(iter_rows([batch])):
            for offset in range(0, len(text) - window_size + 1, _WINDOWS_PER_SCAN):
                chunk = text[offset : offset + _WINDOWS_PER_SCAN + window_size - 1]
                anchors, starts, window_counts, occurrences = _find_anchor_runs(
                    chunk, window_size, num_substrings
                )
                segments.append(
                    (
                        np.full(len(anchors), row_index),
                        anchors,
                        starts + offset,
                        window_counts,
                        occurrences * copies,
                    )
                )
        if segments:
            row_indices, anchors, *int_columns = map(np.concatenate, zip(*segments))
            columns = [
                batch["key"].take(row_indices),
                anchors.view(np.int64),
                *(column.astype(np.int32) for column in int_columns),
            ]
            yield pa.record_batch(
                columns, ["key", "anchor", "start", "windows", "occurrences"]
            )


def _find_anchor_runs(
    text: bytes, window_size: int, num_substrings: int
) -> tuple[np.ndarray, ...]:
    """Return each run's anchor, first window, window count and number of anchor positions (capped at 2)."""
    hashes = reduce_sliding_windows(
        sliding_uint64(text)[:-8].copy(),
        window_size - num_substrings + 1,
        chain,
        covered=8,
    )
    minimizers = reduce_sliding_windows(
        hashes << 32 | np.arange(len(hashes), dtype=np.uint64),
        num_substrings,
        np.minimum,
    )
    starts = np.flatnonzero(np.append(True, minimizers[1:] != minimizers[:-1]))
    anchors = hashes[minimizers[starts] & 0xFFFFFFFF]
    segment_ids = starts // _WINDOWS_PER_SEGMENT
    is_new_run = (anchors[1:] != anchors[:-1]) | (segment_ids[1:] != segment_ids[:-1])
    runs = np.flatnonzero(np.concatenate([[True], is_new_run, [True]]))
    boundaries = np.append(starts, len(minimizers))[runs]
    return (
        anchors[runs[:-1]],
        boundaries[:-1],
        boundaries[1:] - boundaries[:-1],
        np.minimum(runs[1:] - runs[:-1], 2),
    )


def _extract_passages(
    batches: Iterator[pa.RecordBatch], window_size: int
) -> Iterator[pa.RecordBatch]:
    def iter_passages() -> Iterator[tuple]:
        for key, text, copies, *segments in iter_rows(batches):
            for start, end, block in _merge_adjacent_segments(zip(*segments)):
                passage = text[start : end + window_size - 1]
                yield key, start, copies, block, xxhash.xxh3_128_digest(
                    b"%r " % block + passage
                ), passage

    types = pa.binary(), pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()
    for rows in batched(iter_passages(), _PASSAGES_PER_BATCH):
        columns = [pa.array(column, dtype) for column, dtype in zip(zip(*rows), types)]
        yield pa.record_batch(
            columns, ["key", "start", "copies", "block", "passage", "text"]
        )


def _merge_adjacent_segments(segments: Iterator[tuple]) -> list[list]:
    """Return (start, end, block) window ranges, merging adjacent segments assigned to the same block."""
    ranges = []
    for start, num_windows, block in segments:
        extends_previous = (
            ranges and block is not None and ranges[-1][1:] == [start, block]
        )
        if extends_previous and start - ranges[-1][0] < _WINDOWS_PER_PASSAGE:
            ranges[-1][1] = start + num_windows
        else:
            ranges.append([start, start + num_windows, block])
    return ranges


def _index_blocks(
    batches: Iterator[pa.RecordBatch], window_size: int
) -> Iterator[pa.RecordBatch]:
    """Index whole blocks, batching small ones together. A duplicated passage is added twice so it matches itself."""
    buffer, buffered_bytes = [], 0
    for _, block_rows in groupby(iter_rows(batches), itemgetter(0)):
        for _, key, text, copies in block_rows:
            buffer += [(key, text), (None, text)][:copies]
            buffered_bytes += len(text) * copies
        if buffered_bytes >= _INDEX_BYTES:
            yield _find_long_matches(buffer, window_size)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _find_long_matches(buffer, window_size)


def _find_long_matches(passages: list[tuple], window_size: int) -> pa.RecordBatch:
    """Return a span for each run of positions whose longest match is at least `window_size` bytes."""
    index = RunLengthIndex([text for _, text in passages])
    keys, runs = [], []
    for (key, _), match_lengths in zip(passages, index.matching_statistics()):
        if key is not None:
            runs.append(
                np.flatnonzero(
                    np.diff(match_lengths >= window_size, prepend=False, append=False)
                ).reshape(-1, 2)
            )
            keys += [key] * len(runs[-1])
    starts, stops = np.concatenate(runs).astype(np.int32).T
    return pa.record_batch(
        {
            "key": pa.array(keys, pa.binary()),
            "start": starts,
            "end": stops + (window_size - 1),
        }
    )


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping sorted spans. Their ends are also sorted because they cover distinct windows."""
    first_spans = F.filter(
        spans,
        lambda span, i: F.coalesce(
            F.get(spans, i - 1)["end"] < span["start"], F.lit(True)
        ),
    )
    last_spans = F.filter(
        spans,
        lambda span, i: F.coalesce(
            F.get(spans, i + 1)["start"] > span["end"], F.lit(True)
        ),
    )
    return F.zip_with(
        first_spans, last_spans, lambda first, last: _span(first["start"], last["end"])
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes of `data` outside the sorted spans."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.concat_ws("", parts).cast("binary")


def _align_to_utf8_boundaries(data: Column, spans: Column) -> Column:
    """Expand spans to UTF-8 character boundaries, which are at most three bytes away."""

    def find_boundary(offset: Column, step: int) -> Column:
        candidates = [offset + step * distance for distance in range(4)]
        boundaries = (
            F.when(~F.substring(data, pos + 1, 1).between(b"\x80", b"\xbf"), pos)
            for pos in candidates
        )
        return F.coalesce(*boundaries, offset)

    return F.transform(
        spans,
        lambda span: _span(
            find_boundary(span["start"], -1), find_boundary(span["end"], 1)
        ),
    )
