"""Distributed edit-distance self-join over distinct lines.

Index entries and probes are hashes (see ``edit_distance``), and a line's text is fetched only if one of them matches
another line. A *hot key* is a join key shared by very many lines, such as those generated from one template. Its lines
are resegmented at boundaries that balance entropy across segments, then rejoined on the new segments. Any segmentation
finds all true pairs, so recall is unaffected. Rows that still share a key are partitioned over a grid of bounded tiles,
so task size does not grow with key frequency. Tasks return link counts and a spanning forest, never the pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from swipewatch.llm.arrays import (
    iter_chunk_slices,
    split_batches,
    ragged_indices,
    mark_run_starts,
    merge_components,
    rebatch_by_group,
)
from swipewatch.llm.corpus import let, limit_arrow_batch_size
from swipewatch.llm.edit_distance import MAX_EDITS, EncodedLines, generate_probes
from swipewatch.llm.findings import SparseLookup
from swipewatch.operators.bounded import prepare_join_side
from swipewatch.session import materialize, spread, materialize_to_parquet

_PADDING = b" \t\r"
_USUAL_LINE_CHARS = 512
_HOT_KEY_TILE_THRESHOLD = 4
_LINE_SAMPLE_SIZE = 200
_PAIR_BATCH_SIZE = 1 << 17
_LINE_ID_TYPE = "struct<doc_id: bigint, line_no: int>"


@dataclass(frozen=True)
class LineMatchConfig:
    """Thresholds for linking near-duplicate lines.

    ``tile_lines`` is the side length of a tile, scaled down for long lines. It never affects the result.
    """

    max_edits: int = 2
    min_chars: int = 24
    tile_lines: int = 512

    def __post_init__(self) -> None:
        if (
            not 0 <= self.max_edits <= MAX_EDITS
            or self.min_chars <= 2 * self.max_edits
            or self.tile_lines < 1
        ):
            raise ValueError(
                f"Allow 0 to {MAX_EDITS} edits, on lines of more than twice as many characters."
            )


def compute_line_signatures(
    texts: DataFrame, match: LineMatchConfig, folder: str
) -> DataFrame:
    """Compute the ``digest`` of each non-blank line and, if the line is long enough, its probe ``keys``.

    The result is materialized under ``folder``, as is the hot-key table built by ``find_near_duplicate_links``.
    """
    schema = "doc_id bigint, line_no int, length int, digest binary, keys array<bigint>"
    with limit_arrow_batch_size(texts.sparkSession):
        return materialize_to_parquet(
            spread(texts).mapInArrow(
                lambda batches: _compute_signature_batches(batches, match), schema
            ),
            f"{folder}/lines",
        )


def find_near_duplicate_links(
    texts: DataFrame, distinct_lines: DataFrame, match: LineMatchConfig, folder: str
) -> DataFrame:
    """Return near-duplicate links as a ``node``, a line it is ``linked`` to, and a partial ``n_links`` count.

    ``distinct_lines`` is the output of ``compute_line_signatures``, deduplicated by line text.
    """
    keyed = distinct_lines.select(
        "doc_id", "line_no", "length", posexplode("keys").alias("probe", "key")
    )
    keyed = keyed.withColumn(
        "length", col("length") - _get_probe_field("probe", "shorter", match)
    )
    candidates, max_entries = _filter_joinable_rows(
        keyed.withColumn("is_entry", _get_probe_field("probe", "is_own_segment", match))
    )
    candidates = candidates.withColumns(
        {"inner_probe": col("probe"), "edges": array().cast("array<bigint>")}
    )
    if max_entries > _HOT_KEY_TILE_THRESHOLD * match.tile_lines:
        candidates = _resegment_hot_keys(texts, materialize(candidates), match, folder)
    tile_cols = ["key", "tile"]
    return (
        _tiled(_with_line_text(texts, candidates), match)
        .repartition(*tile_cols)
        .sortWithinPartitions(*tile_cols)
        .mapInArrow(
            lambda batches: (
                _compute_tile_links(rows, match.max_edits)
                for rows in rebatch_by_group(split_batches(batches), tile_cols)
            ),
            f"node {_LINE_ID_TYPE}, linked {_LINE_ID_TYPE}, n_links bigint",
        )
    )


def _get_probe_field(column: str, field: str, match: LineMatchConfig) -> Column:
    return lit([getattr(probe, field) for probe in generate_probes(match.max_edits)])[
        col(column)
    ]


def _filter_joinable_rows(keyed: DataFrame) -> tuple[DataFrame, int]:
    """Return rows whose key joins two lines, with ``entries`` and ``probes`` counts, and the maximum entry count."""
    counts = keyed.groupBy("key").agg(
        count_if("is_entry").alias("entries"), count("*").alias("probes")
    )
    shared_keys = SparseLookup(counts.filter("entries > 0 AND probes > 1"), "key")
    return (
        shared_keys.join(keyed),
        shared_keys.table.agg(F.max("entries")).first()[0] or 0,
    )


def _with_line_text(texts: DataFrame, rows: DataFrame) -> DataFrame:
    rows_by_doc = rows.groupBy("doc_id").agg(
        collect_list(struct(*rows.drop("doc_id").columns)).alias("wanted")
    )

    def attach_text(lines: Column) -> Column:
        return transform(
            "wanted",
            lambda row: row.withField("text", lines[row["line_no"]].cast("binary")),
        )

    return (
        SparseLookup(rows_by_doc)
        .join(texts)
        .select("doc_id", inline(let(split("text", "\n"), attach_text)))
    )


def _resegment_hot_keys(
    texts: DataFrame, meeting: DataFrame, match: LineMatchConfig, folder: str
) -> DataFrame:
    """Rekey hot-key rows on new segments, where a sample shows that this separates their lines."""
    bucket_cols = ["key", "length"]
    max_edits = match.max_edits
    hot_rows = materialize(
        _with_line_text(
            texts,
            meeting.filter(col("entries") > _HOT_KEY_TILE_THRESHOLD * match.tile_lines),
        )
    )
    sample_hash = pmod(xxhash64("doc_id", "line_no"), col("entries"))
    sample = hot_rows.filter(col("is_entry") & (sample_hash < _LINE_SAMPLE_SIZE))
    boundaries = prepare_join_side(
        sample.groupBy(*bucket_cols).applyInArrow(
            lambda rows: _choose_segment_boundaries(rows, max_edits),
            "key bigint, length int, edges array<bigint>",
        )
    )
    rows = hot_rows.drop("edges", "entries", "probes", "inner_probe").join(
        boundaries, bucket_cols
    )
    schema = rows.drop("text").withColumn("keys", col("edges")).schema
    keyed = (
        materialize_to_parquet(
            rows.mapInArrow(
                lambda batches: _recompute_signature_batches(batches, max_edits), schema
            ),
            f"{folder}/recut",
        )
        .select("*", posexplode("keys").alias("inner_probe", "inner_key"))
        .filter(
            _get_probe_field("inner_probe", "shorter", match)
            == _get_probe_field("probe", "shorter", match)
        )
        .withColumn(
            "is_entry",
            col("is_entry") & _get_probe_field("inner_probe", "is_own_segment", match),
        )
        .withColumn("key", xxhash64("key", "inner_key"))
        .drop("keys", "inner_key")
    )
    return meeting.join(boundaries, bucket_cols, "left_anti").unionByName(
        _filter_joinable_rows(keyed)[0]
    )


def _tiled(meeting: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Replicate each row to its tiles. Each key's grid hashes index entries to grid rows and probes to grid columns."""
    tile_size = ceil(
        match.tile_lines
        * _USUAL_LINE_CHARS
        / greatest("length", lit(_USUAL_LINE_CHARS))
    )
    rows, columns, tile, is_entry = map(col, ("rows", "columns", "tile", "is_entry"))
    row, column = (
        pmod(xxhash64("doc_id", "line_no", lit(axis)), col(axis))
        for axis in ("rows", "columns")
    )
    row_tiles = when(
        is_entry, sequence(row * columns, (row + 1) * columns - 1)
    ).otherwise(array())
    return (
        meeting.withColumns(
            {
                "rows": ceil(col("entries") / tile_size),
                "columns": ceil(col("probes") / tile_size),
            }
        )
        .withColumn(
            "tile",
            explode(
                array_union(row_tiles, sequence(column, rows * columns - 1, columns))
            ),
        )
        .withColumns(
            {
                "indexed": is_entry & (floor(tile / columns) == row),
                "probing": tile % columns == column,
            }
        )
        .select(
            "key",
            "tile",
            "indexed",
            "probing",
            "doc_id",
            "line_no",
            "probe",
            "inner_probe",
            "edges",
            "text",
        )
    )


def _compute_signature_batches(
    batches: Iterable[pa.RecordBatch], match: LineMatchConfig
) -> Iterator[pa.RecordBatch]:
    for rows in split_batches(batches):
        doc_lines = pc.split_pattern(rows["text"].cast(pa.large_binary()), b"\n")
        row_idx, line_no = ragged_indices(pc.list_value_length(doc_lines).to_numpy())
        stripped = [line.strip(_PADDING) for line in doc_lines.flatten().to_pylist()]
        non_blank = np.fromiter(map(bool, stripped), bool, len(stripped))
        stripped = list(filter(None, stripped))
        lines = [line.decode(errors="replace") for line in stripped]
        lengths = np.fromiter(map(len, lines), np.int32, len(lines))
        keys = EncodedLines(list(compress(lines, lengths >= match.min_chars))).keys(
            match.max_edits
        )
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"].take(row_idx[non_blank]),
                "line_no": line_no[non_blank].astype(np.int32),
                "length": lengths,
                "digest": pa.array(
                    [
                        hashlib.blake2b(line, digest_size=16).digest()
                        for line in stripped
                    ],
                    pa.binary(),
                ),
                "keys": _to_list_array(keys, lengths >= match.min_chars),
            }
        )


def _choose_segment_boundaries(sample: pa.Table, max_edits: int) -> pa.Table:
    boundaries = _encode_lines(sample.sort_by("text")).telling_edges(max_edits)
    boundary_array = pa.array([boundaries] if boundaries else [], pa.list_(pa.int64()))
    return sample.select(["key", "length"])[: len(boundary_array)].append_column(
        "edges", boundary_array
    )


def _recompute_signature_batches(
    batches: Iterable[pa.RecordBatch], max_edits: int
) -> Iterator[pa.RecordBatch]:
    for rows in split_batches(batches):
        keys = _compute_resegmented_keys(rows, _encode_lines(rows), max_edits)
        yield rows.drop_columns("text").append_column(
            "keys", _to_list_array(keys, np.ones(len(rows), bool))
        )


def _encode_lines(rows: pa.RecordBatch | pa.Table) -> EncodedLines:
    return EncodedLines(
        [
            line.strip(_PADDING).decode(errors="replace")
            for line in rows["text"].to_pylist()
        ]
    )


def _compute_resegmented_keys(
    rows: pa.RecordBatch, lines: EncodedLines, max_edits: int
) -> np.ndarray:
    resegmented = np.flatnonzero(pc.list_value_length(rows["edges"]).to_numpy())
    return lines.keys(
        max_edits,
        resegmented,
        rows["edges"].flatten().to_numpy().reshape(-1, max_edits + 2),
    )


def _to_list_array(matrix: np.ndarray, has_row: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(has_row)]) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets.astype(np.int32), matrix.ravel())


def _compute_tile_links(rows: pa.RecordBatch, max_edits: int) -> pa.RecordBatch:
    """Return each linked line's link count and the first line of its connected component, within a batch of tiles."""
    doc_id = rows["doc_id"].to_numpy()
    line_no = rows["line_no"].to_numpy()
    sort_order = np.lexsort((line_no, doc_id))
    is_new = mark_run_starts(doc_id[sort_order], line_no[sort_order])
    node = np.empty(len(rows), np.int64)
    node[sort_order] = np.cumsum(is_new) - 1

    labels = np.arange(is_new.sum())
    n_links = np.zeros(is_new.sum(), np.int64)
    for pairs in _iter_verified_pairs(rows, node, max_edits):
        n_links += np.bincount(node[pairs].ravel(), minlength=len(n_links))
        labels = merge_components(labels, *node[pairs])
    line_ids = (
        rows.select(["doc_id", "line_no"]).take(sort_order[is_new]).to_struct_array()
    )
    linked_nodes = np.flatnonzero(n_links)
    columns = {
        "node": line_ids.take(linked_nodes),
        "linked": line_ids.take(labels[linked_nodes]),
        "n_links": n_links[linked_nodes],
    }
    return pa.record_batch(columns)


def _iter_verified_pairs(
    rows: pa.RecordBatch, node: np.ndarray, max_edits: int
) -> Iterator[np.ndarray]:
    """Yield pairs within ``max_edits``. A pair sharing several keys is emitted only for its first matching probe."""
    lines = _encode_lines(rows)
    probes = generate_probes(max_edits)
    rank = lines.lengths * len(rows) + node
    parities = {width: lines.parities(width) for width in (2, 1)}
    keys = {
        "probe": lines.keys(max_edits),
        "inner_probe": _compute_resegmented_keys(rows, lines, max_edits),
    }
    probe_to_entry = [probes.index((0, probe.segment, 0)) for probe in probes]
    for pairs in _iter_candidate_pairs(rows):
        pairs = pairs[:, rank[pairs[0]] < rank[pairs[1]]]
        for width, parity in parities.items():
            pairs = pairs[
                :,
                np.bitwise_count(parity[pairs[0]] ^ parity[pairs[1]])
                <= 2 * width * max_edits,
            ]
        for column, line_keys in keys.items():
            first_match = (
                line_keys[pairs[0]][:, probe_to_entry] == line_keys[pairs[1]]
            ).argmax(axis=1)
            pairs = pairs[:, first_match == rows[column].to_numpy()[pairs[1]]]
        pairs = pairs[:, lines.lengths[pairs[1]] - lines.lengths[pairs[0]] <= max_edits]
        yield pairs[:, lines.distances(*pairs, max_edits) <= max_edits]


def _iter_candidate_pairs(rows: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield the row indices of all (index entry, probe) pairs sharing a tile, in bounded ``(2, n)`` batches."""
    tile = np.cumsum(mark_run_starts(rows["key"].to_numpy(), rows["tile"].to_numpy()))
    entry_rows, probe_rows = (
        np.flatnonzero(rows[role].to_numpy(zero_copy_only=False))
        for role in ("indexed", "probing")
    )
    starts, stops = (
        np.searchsorted(tile[entry_rows], tile[probe_rows], side)
        for side in ("left", "right")
    )
    for chunk in iter_chunk_slices(stops - starts, _PAIR_BATCH_SIZE):
        probe_idx, offset = ragged_indices((stops - starts)[chunk])
        yield np.stack(
            [
                entry_rows[starts[chunk][probe_idx] + offset],
                probe_rows[chunk][probe_idx],
            ]
        )
