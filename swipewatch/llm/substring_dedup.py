"""Exact substring deduplication with suffix arrays: remove every ``window``-byte substring that occurs more than once.

Repeats are detected within and across documents and may overlap, but never cross a document boundary. They are matched
against the original input, so every copy is removed. Texts are UTF-8 bytes. The result is exact regardless of sharding:

1. A window's *anchor* is its minimizer, the smallest hash of its n-grams, so equal windows have equal anchors.
   Consecutive windows with the same anchor form a *segment*. A segment whose anchor occurs nowhere else cannot contain
   a repeat.
2. Identical segments are deduplicated by a 128-bit digest, which limits skew from heavily copied text. All their
   windows are repeats, so they only need to be sorted if a unique segment shares their anchor.
3. Segments are sharded by anchor. Each task suffix-sorts its shard by external induced sorting, and marks adjacent
   suffixes whose common prefix covers a full window.
4. Segments with a hot anchor, such as those around a widely quoted passage, are reprocessed with longer n-grams to
   separate them. In the final pass the n-gram is the whole window, and no anchor is treated as hot.

Nothing is removed from null, empty or short texts. The subpackage's conventions also apply.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    isnull,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from swipewatch.llm.arrays import (
    sliding_uint64,
    split_batches,
    ragged_indices,
    mark_run_starts,
    mix_hash64,
    get_text_buffers,
    find_true_runs,
)
from swipewatch.llm.corpus import let, deduplicate_by_key, select_texts
from swipewatch.llm.findings import SparseLookup
from swipewatch.llm.induced_sort import (
    MAX_CAP,
    allocate_text,
    iter_sorted_suffixes,
    with_previous_positions,
)
from swipewatch.llm.spill import BucketQueue, ScratchSpace
from swipewatch.operators.bounded import prepare_join_side
from swipewatch.session import (
    materialize,
    get_shared_dir,
    spread,
    materialize_to_parquet,
    temporary_work_dir,
)

_WINDOW_BATCH_SIZE = 1 << 16
_MAX_SEGMENT_WINDOWS = 1024
_MIN_SHARD_BYTES = 1 << 16
_SEPARATOR, _FIRST_BYTE = 1, 2


@dataclass(frozen=True)
class SubstringDedupConfig:
    """``window`` is the minimum repeat length in bytes. The other settings tune performance and never change the result.

    ``shard_bytes`` is the average shard size, and an anchor is hot if it has more than ``max_anchor_segments`` segments.
    Each array and queue used for sorting holds up to ``memory_bytes`` and spills the rest to ``spill_dir``, which must
    be mounted on the executors. It defaults to the shared directory; if that is not a mount, shards are sorted in memory.
    """

    window: int = 400
    shard_bytes: int = 1 << 22
    max_anchor_segments: int = 512
    memory_bytes: int = 1 << 24
    spill_dir: str | None = None

    def __post_init__(self) -> None:
        if not 1 <= self.window <= MAX_CAP:
            raise ValueError(f"The window must be between 1 and {MAX_CAP} bytes.")


def find_repeated_spans(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` (zero-based byte offsets, end exclusive) of each maximal repeated span."""
    return _find_maximal_spans(select_texts(deduplicate_by_key(docs)), config)


def remove_repeated_spans(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return each document's ``n_bytes``, sorted removed ``spans``, ``kept`` bytes, and those bytes decoded as ``text``.

    If a span splits a multi-byte character, ``text`` contains the Unicode replacement character.
    """
    texts = select_texts(deduplicate_by_key(docs))
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    spans_by_doc = (
        _find_maximal_spans(texts, config)
        .groupBy("doc_id")
        .agg(sorted_spans.alias("spans"))
    )

    def remove_spans(content: Column) -> Column:
        starts = array_prepend("spans.end", 0)
        ends = array_append("spans.start", F.length(content))
        gaps = zip_with(
            starts,
            ends,
            lambda start, end: substring(content, start + 1, end - start).cast(
                "string"
            ),
        )
        return array_join(gaps, "")

    remaining_text = when(isnull("spans"), col("text")).otherwise(
        let(col("text").cast("binary"), remove_spans)
    )
    return (
        SparseLookup(spans_by_doc)
        .join(texts, "left")
        .withColumns(
            {"n_bytes": octet_length("text").cast("long"), "kept": remaining_text}
        )
        .select(
            "doc_id",
            "n_bytes",
            coalesce("spans", array()).alias("spans"),
            col("kept").cast("binary"),
            make_valid_utf8("kept").alias("text"),
        )
    )


def _find_maximal_spans(texts: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    window = config.window
    ngram_sizes = sorted({math.ceil(window / 4), window - window // 25, window})
    scratch = ScratchSpace(
        config.spill_dir or _get_mounted_shared_dir(texts.sparkSession),
        config.memory_bytes,
    )
    binary_texts = texts.selectExpr("doc_id AS id", "BINARY(text) AS text")
    return _merged(
        _find_repeated_windows(binary_texts, ngram_sizes, config, scratch)
    ).withColumnRenamed("id", "doc_id")


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans for each ``id``."""
    window_spec = Window.partitionBy("id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(window_spec))
        .groupBy("id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _get_mounted_shared_dir(spark: SparkSession) -> str | None:
    get_shared_dir(spark)
    location = urlsplit(spark.sparkContext.getCheckpointDir())
    return location.path if location.scheme in ("", "file") else None


def _find_repeated_windows(
    texts: DataFrame,
    ngram_sizes: Sequence[int],
    config: SubstringDedupConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return ``id``, ``start`` and ``end`` of spans that cover the repeated windows of ``texts`` (id, text)."""
    window, (ngram_size, *remaining_sizes) = config.window, ngram_sizes
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, start int, length int, anchor bigint, recurs boolean, digest binary"
    segmented = spread(texts).mapInArrow(
        lambda batches: _split_into_segments(batches, window, ngram_size), schema
    )
    with temporary_work_dir(texts.sparkSession) as work_dir:
        segments = materialize_to_parquet(segmented, f"{work_dir}/segments")
        anchor_counts = segments.groupBy("anchor").agg(
            F.sum(1 + col("recurs").cast("int")).alias("uses")
        )
        candidates = materialize(
            SparseLookup(
                anchor_counts.filter("uses > 1").select("anchor"), "anchor"
            ).join(segments, "left_semi")
        )

    agg_exprs = count("*").alias("copies"), F.min(struct("id", "start")).alias("first")
    distinct_segments = materialize(
        candidates.groupBy("anchor", "digest", "length").agg(*agg_exprs)
    )
    unresolved_anchors = prepare_join_side(
        distinct_segments.filter("copies = 1").select("anchor").distinct()
    )
    segments_to_sort = distinct_segments.join(
        unresolved_anchors, "anchor", "left_semi"
    ).select("anchor", "digest", "length", "first.*")
    text_col = substring("text", col("start") + 1, col("length")).alias("text")
    segment_texts = materialize(
        SparseLookup(segments_to_sort, "id")
        .join(texts)
        .select("anchor", col("digest").alias("id"), text_col)
    )

    spans = distinct_segments.filter("copies > 1").selectExpr(
        "digest AS id", "0 AS start", "length AS end"
    )
    if remaining_sizes:
        hot_anchors = (
            segment_texts.groupBy("anchor")
            .count()
            .filter(col("count") > config.max_anchor_segments)
        )
        hot_anchors = prepare_join_side(hot_anchors.select("anchor"))
        if not hot_anchors.isEmpty():
            hot_segments = segment_texts.join(hot_anchors, "anchor", "left_semi").drop(
                "anchor"
            )
            spans = spans.unionByName(
                _find_repeated_windows(hot_segments, remaining_sizes, config, scratch)
            )
            segment_texts = segment_texts.join(hot_anchors, "anchor", "left_anti")
    spans = _merged(
        spans.unionByName(_suffix_sort_shards(segment_texts, config, scratch))
    )
    return candidates.join(
        prepare_join_side(spans.toDF("digest", "begins", "ends")), "digest"
    ).select(
        "id",
        (col("start") + col("begins")).alias("start"),
        (col("start") + col("ends")).alias("end"),
    )


def _suffix_sort_shards(
    segment_texts: DataFrame, config: SubstringDedupConfig, scratch: ScratchSpace
) -> DataFrame:
    window = config.window
    total_bytes = segment_texts.agg(F.sum(F.length("text"))).first()[0] or 0
    min_partitions = min(
        segment_texts.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _MIN_SHARD_BYTES,
    )
    shards = segment_texts.repartition(
        max(1, min_partitions, math.ceil(total_bytes / config.shard_bytes)), "anchor"
    )
    return shards.mapInArrow(
        lambda batches: _find_shard_repeats(batches, window, scratch),
        "id binary, start int, end int",
    )


def _split_into_segments(
    batches: Iterable[pa.RecordBatch], window: int, ngram_size: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into segments.

    ``recurs`` is true whenever the anchor's n-gram occurs more than once in its segment; false positives are possible.
    """
    for batch in split_batches(batches):
        data, offsets = get_text_buffers(batch["text"])
        block_starts = range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE)
        if not block_starts:
            continue
        column_chunks = zip(
            *(
                _find_anchor_runs(data, offsets, block_start, window, ngram_size)
                for block_start in block_starts
            )
        )
        row_idx, starts, lengths, anchors, recurs = map(np.concatenate, column_chunks)
        view, bounds = memoryview(data), zip(
            starts.tolist(), (starts + lengths).tolist()
        )
        digests = [
            hashlib.blake2b(view[start:end], digest_size=16).digest()
            for start, end in bounds
        ]
        yield pa.record_batch(
            {
                "id": batch["id"].take(row_idx),
                "start": (starts - offsets[row_idx]).astype(np.int32),
                "length": lengths.astype(np.int32),
                "anchor": anchors.view(np.int64),
                "recurs": recurs,
                "digest": pa.array(digests, pa.binary()),
            }
        )


def _find_anchor_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    block_start: int,
    window: int,
    ngram_size: int,
) -> tuple[np.ndarray, ...]:
    """Return the row index, start, length, anchor and ``recurs`` flag of each segment in one block of windows."""
    block = data[block_start : block_start + _WINDOW_BATCH_SIZE + window - 1]
    seeds, seed_width = (
        (sliding_uint64(block)[:-7].copy(), 8)
        if ngram_size >= 8
        else (block.astype(np.uint64), 1)
    )
    hashes = mix_hash64(
        _widen_rolling_aggregate(
            seeds, seed_width, ngram_size, lambda left, right: mix_hash64(left) + right
        )
    )
    anchors = _widen_rolling_aggregate(hashes, 1, window - ngram_size + 1, np.minimum)

    is_run_start = mark_run_starts(anchors)
    text_boundaries = np.concatenate([offsets, offsets - window + 1]) - block_start
    is_run_start[
        text_boundaries[(text_boundaries >= 0) & (text_boundaries < len(anchors))]
    ] = True
    starts = np.flatnonzero(is_run_start)
    stops = np.append(starts[1:], len(anchors))
    row_idx = np.searchsorted(offsets, block_start + starts, "right") - 1
    within_text = block_start + starts + window <= offsets[row_idx + 1]
    run_idx, chunk_idx = ragged_indices(
        within_text * ((stops - starts - 1) // _MAX_SEGMENT_WINDOWS + 1)
    )
    starts = starts[run_idx] + chunk_idx * _MAX_SEGMENT_WINDOWS
    lengths = np.minimum(stops[run_idx] - starts, _MAX_SEGMENT_WINDOWS) + window - 1

    anchors = anchors[starts]
    candidate_hashes = np.sort(hashes[hashes <= anchors.max(initial=0)])
    recurs = (
        np.searchsorted(candidate_hashes, anchors, "right")
        - np.searchsorted(candidate_hashes, anchors)
        > 1
    )
    return row_idx[run_idx], block_start + starts, lengths, anchors, recurs


def _widen_rolling_aggregate(
    values: np.ndarray,
    width: int,
    target_width: int,
    combine: Callable[..., np.ndarray],
) -> np.ndarray:
    """Widen a rolling aggregate from ``width`` to ``target_width`` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _find_shard_repeats(
    batches: Iterable[pa.RecordBatch], window: int, scratch: ScratchSpace
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in a shard's segments."""
    text, segments = _build_shard_text(batches, scratch)
    if not segments:
        return
    ids, sizes = pa.concat_batches(segments).columns
    stops = np.cumsum(sizes)
    starts = stops - sizes

    is_repeated = scratch.zeros(stops[-1], bool)
    for prev_positions, positions, lcp in with_previous_positions(
        iter_sorted_suffixes(text, window, scratch)
    ):
        matches = np.flatnonzero(lcp == window)
        is_repeated[prev_positions[matches]] = is_repeated[positions[matches]] = True
    for stop in stops.tolist():
        # Exclude windows that overlap the separator.
        is_repeated[stop - window : stop] = False

    for block in scratch.blocks(len(is_repeated)):
        run_starts, run_stops = (
            block.start + bounds for bounds in find_true_runs(is_repeated[block])
        )
        row_idx = np.searchsorted(stops, run_starts, "right")
        span = {
            "start": run_starts - starts[row_idx],
            "end": run_stops - 1 + window - starts[row_idx],
        }
        yield pa.record_batch(
            {
                "id": ids.take(row_idx),
                **{name: bound.astype(np.int32) for name, bound in span.items()},
            }
        )


def _build_shard_text(
    batches: Iterable[pa.RecordBatch], scratch: ScratchSpace
) -> tuple[np.ndarray, list[pa.RecordBatch]]:
    """Concatenate the segments, each followed by a separator, and return the text with their ids and sizes in it."""
    segments, length = [], 0
    with BucketQueue(scratch, dtype=np.uint16) as spool:
        for batch in split_batches(batches):
            data, offsets = get_text_buffers(batch["text"])
            spool.push(
                0, np.insert(data + np.uint16(_FIRST_BYTE), offsets[1:], _SEPARATOR)
            )
            # Copy the ids so the batch holding the texts can be freed.
            segments.append(
                pa.record_batch(
                    {"id": batch["id"].to_pylist(), "size": np.diff(offsets) + 1}
                )
            )
            length += len(data) + len(batch)
        text, write_offset = allocate_text(length, _FIRST_BYTE + 255, scratch), 0
        for symbols in spool.drain(0):
            text[write_offset : write_offset + len(symbols)] = symbols
            write_offset += len(symbols)
    return text, segments
