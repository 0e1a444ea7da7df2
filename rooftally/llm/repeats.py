"""Exact substring deduplication using matching statistics over run-length indexes.

An index of the whole corpus would not fit in a single task, so sliding windows of the minimum match length are
sharded by content, such that identical windows always land in the same shard:

1. A window's anchor (minimizer) is the minimum hash of its long substrings. Consecutive windows with the same
   anchor form a chunk. A chunk with a unique anchor cannot contain a duplicate and is filtered out.
2. All chunks with the same anchor are assigned to the shard of one document region containing that anchor. Copies
   of that region thus reach one shard as contiguous segments, forming the repetitive input the index handles well.
3. An anchor with too many chunks is a hot key. Its identical chunks are marked as duplicates directly. One chunk
   per distinct content is then split using longer anchors and resharded, until no hot anchors remain or the
   anchors cover whole windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    expr,
    floor,
    inline,
    isnull,
    length,
    sha2,
    shiftleft,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from rooftally.llm.batches import Row, batch_udf, map_groups
from rooftally.llm.corpus import (
    DOC_KEY,
    apply_annotations,
    collect_annotations,
    excerpts,
    keyed,
    text_bytes,
    with_struct_fields,
)
from rooftally.llm.hashing import run_starts, window_hashes, window_minima
from rooftally.llm.run_index import RunIndex, concatenate
from rooftally.llm.spans import SPAN_SCHEMA, find_gaps, merged
from rooftally.llm.steps import store, store_with_metrics

_SEGMENT_SCHEMA = "struct<start: int, anchor: bigint, shard: bigint, content: binary>"
_REGION_BYTES = 4096
_WINDOW_BATCH_SIZE = 2**18
# Small shards are batched into one index until it reaches this size.
_INDEX_BYTES = 2**15
# Each split of a hot anchor's chunks divides the candidate anchor positions per window by this factor.
_NARROWING_FACTOR = 8


@dataclass(frozen=True)
class SubstringDedupSettings:
    """Settings for substring deduplication. A duplicate is a `min_bytes`-byte string found at two or more positions.

    An anchor with more than `max_pieces` chunks is treated as a hot key. This limits shards to a few MB and does
    not affect the results.
    """

    min_bytes: int = 400
    max_pieces: int = 64


def drop_repeated_bytes(
    docs: DataFrame, settings: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Remove every UTF-8 byte covered by a duplicate substring, including its first occurrence.

    Adds `n_bytes`, `n_removed`, `removed` (the `start` and `end` of each maximal run) and `kept` (the remaining
    bytes). `kept` is binary because a run may end mid-character. Occurrences may overlap or fall within the same
    document, but never cross documents. Rows are treated independently of their ids, so duplicate rows also match.
    """
    remove_udf = batch_udf(
        _remove_spans,
        f"struct<n_bytes: bigint, n_removed: bigint, removed: array<{SPAN_SCHEMA}>, kept: binary>",
    )
    annotations = collect_annotations(
        find_repeated_spans(docs, settings), "start", "end"
    )
    return apply_annotations(
        docs, annotations, lambda annotation: remove_udf(text_bytes(), annotation)
    )


def find_repeated_spans(
    docs: DataFrame, settings: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Return possibly overlapping byte ranges (`DOC_KEY`, `start`, `end`) covering exactly the duplicate substrings."""
    places = max(2 * settings.min_bytes // 3, 1)
    doc_chunks = store(
        _with_chunks(keyed(docs), text_bytes(), settings, places).drop("text")
    )
    assigned_chunks = _assign_shards(
        doc_chunks.select(*DOC_KEY, inline(arrays_zip("anchor", "start", "end"))),
        settings,
    )
    annotations = collect_annotations(
        assigned_chunks, "start", "end", "anchor", "shard"
    )
    segments_udf = batch_udf(
        partial(_build_segments, min_bytes=settings.min_bytes),
        f"array<{_SEGMENT_SCHEMA}>",
    )
    segments = excerpts(
        docs, annotations, lambda annotation: segments_udf(text_bytes(), annotation)
    )

    sharded_dfs, span_dfs = [], []
    while True:
        segments, metrics = store_with_metrics(
            segments, crowded=count_if(isnull("shard"))
        )
        sharded_dfs.append(segments.where("shard IS NOT NULL").drop("anchor"))
        if not metrics["crowded"]:
            break
        duplicate_spans, distinct_chunks = _deduplicate_chunks(
            segments.where("shard IS NULL")
        )
        span_dfs.append(duplicate_spans)
        if places == 1:
            break
        places = max(places // _NARROWING_FACTOR, 1)
        segments = _assign_shards(
            _split_chunks(distinct_chunks, settings, places), settings
        )

    find_matches = partial(_find_long_matches, min_bytes=settings.min_bytes)
    schema = "doc_id bigint, variant bigint, start int, end int"
    matched_spans = map_groups(
        reduce(DataFrame.unionByName, sharded_dfs), "shard", find_matches, schema
    )
    return reduce(DataFrame.unionByName, span_dfs, matched_spans)


def _with_chunks(
    df: DataFrame, content: Column, settings: SubstringDedupSettings, places: int
) -> DataFrame:
    """Add `anchor`, `start` and `end` array columns describing the chunks of `content`."""
    split_content = partial(_pieces, min_bytes=settings.min_bytes, places=places)
    chunks_udf = batch_udf(
        split_content,
        "struct<anchor: array<bigint>, start: array<int>, end: array<int>>",
    )
    return with_struct_fields(df, chunks_udf(content))


def _assign_shards(pieces: DataFrame, settings: SubstringDedupSettings) -> DataFrame:
    """Keep the chunks whose anchor occurs more than once and add their `shard`, which is null for hot anchors."""
    region = shiftleft(xxhash64(*DOC_KEY), 20) + floor(col("start") / _REGION_BYTES)
    shared_anchors = (
        pieces.groupBy("anchor")
        .agg(count("*").alias("n"), F.min(region).alias("region"))
        .where("n > 1")
    )
    shard = when(col("n") <= settings.max_pieces, col("region"))
    return pieces.join(
        store(shared_anchors.select("anchor", shard.alias("shard"))), "anchor"
    )


def _deduplicate_chunks(hot_chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the spans of all chunks that have an exact duplicate, and one chunk per distinct content."""
    content_counts = hot_chunks.groupBy("content").agg(
        count("*").alias("n"), F.min(struct(*DOC_KEY, "start")).alias("first")
    )
    distinct_chunks = store(content_counts)
    digest = unhex(sha2("content", 256)).alias("digest")
    end = col("start") + length("content")
    chunk_spans = hot_chunks.select(*DOC_KEY, "start", end.alias("end"), digest)
    duplicate_spans = chunk_spans.join(
        distinct_chunks.where("n > 1").select(digest), "digest", "left_semi"
    ).drop("digest")
    return duplicate_spans, distinct_chunks.select("first.*", "content")


def _split_chunks(
    pieces: DataFrame, settings: SubstringDedupSettings, places: int
) -> DataFrame:
    """Split chunks into smaller ones using longer anchors."""
    chunked = _with_chunks(
        pieces.withColumnRenamed("start", "offset"), col("content"), settings, places
    )
    subchunks = chunked.select(
        *DOC_KEY, "offset", "content", inline(arrays_zip("anchor", "start", "end"))
    )
    content = substring("content", col("start") + 1, col("end") - col("start"))
    return store(
        subchunks.select(
            *DOC_KEY,
            "anchor",
            expr("offset + start AS start"),
            content.alias("content"),
        )
    )


def _pieces(content: bytes, min_bytes: int, places: int) -> Row:
    """Split a text into chunks of at most `places` windows, where `places` is the number of anchor candidates per window.

    Two identical windows within one chunk would go undetected. However, their anchor must recur, and in periodic
    text the first window is split off so that such an anchor always has multiple chunks.
    """
    anchors = [np.empty(0, np.uint64)]
    starts = [np.empty(0, np.int64)]
    n_windows = len(content) - min_bytes + 1
    for offset in range(0, n_windows, _WINDOW_BATCH_SIZE):
        hashes = window_hashes(
            content[offset : offset + _WINDOW_BATCH_SIZE + min_bytes - 1],
            min_bytes - places + 1,
        )
        minima = window_minima(hashes, places)
        chunk_starts = run_starts(minima)
        recurrences = np.flatnonzero(
            (hashes[: len(minima) - 1] == minima[:-1]) & (minima[:-1] == minima[1:])
        )
        if len(recurrences):
            boundaries = np.append(chunk_starts, len(minima))
            periodic_runs = np.unique(
                np.searchsorted(chunk_starts, recurrences, side="right") - 1
            )
            extra_starts = [
                np.arange(boundaries[run] + 1, boundaries[run + 1], places)
                for run in periodic_runs
            ]
            chunk_starts = np.sort(np.concatenate([chunk_starts, *extra_starts]))
        anchors.append(minima[chunk_starts])
        starts.append(offset + chunk_starts)
    boundaries = np.concatenate([*starts, [n_windows]]).astype(np.int32)
    return {
        "anchor": np.concatenate(anchors).view(np.int64),
        "start": boundaries[:-1],
        "end": boundaries[1:] + min_bytes - 1,
    }


def _build_segments(content: bytes, pieces: list[Row], min_bytes: int) -> list[Row]:
    """Extract the bytes of the sorted chunks, merging consecutive chunks in the same shard into one segment."""
    segments: list[Row] = []
    for chunk in pieces:
        is_consecutive = (
            segments and segments[-1]["end"] == chunk["start"] + min_bytes - 1
        )
        if (
            is_consecutive
            and chunk["shard"] is not None
            and chunk["shard"] == segments[-1]["shard"]
        ):
            segments[-1]["end"] = chunk["end"]
        else:
            segments.append(chunk)
    return [
        {**segment, "content": content[segment["start"] : segment["end"]]}
        for segment in segments
    ]


def _find_long_matches(shards: Iterator[list[Row]], min_bytes: int) -> Iterator[Row]:
    """Index the shards and yield the byte ranges of their segments covered by matches of at least `min_bytes`."""
    for segments in _batch_shards(shards):
        symbols, offsets = concatenate([segment["content"] for segment in segments])
        is_long_match = (
            RunIndex.build(symbols).matching_statistics(symbols) >= min_bytes
        )
        match_starts, match_ends = (
            np.flatnonzero(np.diff(is_long_match, prepend=False)).reshape(-1, 2).T
        )
        segment_indices = np.searchsorted(offsets, match_starts, side="right") - 1
        starts = match_starts - offsets[segment_indices]
        ends = match_ends - offsets[segment_indices] + min_bytes - 1
        for segment_index, start, end in zip(
            segment_indices.tolist(), starts.tolist(), ends.tolist(), strict=True
        ):
            segment = segments[segment_index]
            yield segment | {
                "start": segment["start"] + start,
                "end": segment["start"] + end,
            }


def _batch_shards(shards: Iterator[list[Row]]) -> Iterator[list[Row]]:
    batch, batch_bytes = [], 0
    for shard in shards:
        batch += shard
        batch_bytes += sum(len(segment["content"]) for segment in shard)
        if batch_bytes >= _INDEX_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _remove_spans(content: bytes, spans: list[Row] | None) -> Row:
    removed_spans = merged(spans or ())
    cleaned = b"".join(
        content[start:end] for start, end in find_gaps(removed_spans, len(content))
    )
    return {
        "n_bytes": len(content),
        "n_removed": len(content) - len(cleaned),
        "removed": removed_spans,
        "kept": cleaned,
    }
