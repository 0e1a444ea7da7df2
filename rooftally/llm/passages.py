"""Cross-document passage deduplication using MinHash LSH over paragraphs.

Paragraphs that collide in an LSH band are verified by exact Jaccard similarity and clustered into connected
components. In each cluster, paragraphs are kept in the document with the lowest doc_id and removed from the rest.

Paragraph similarity misses a passage embedded in the middle of another paragraph. To catch these, a short excerpt
is also taken at the minimum-hash shingle of every sliding window, and identical excerpts are clustered too.

Identical paragraphs and excerpts are matched by a 64-bit hash of their words. With a trillion of them, the
collision probability for any given one is below one in ten million.
"""

import re
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, coalesce, col, inline, lit, struct
from xxhash import xxh3_64_intdigest

from rooftally.llm.banding import Banding
from rooftally.llm.batches import Row, batch_udf
from rooftally.llm.corpus import (
    DOC_KEY,
    apply_annotations,
    collect_annotations,
    excerpts,
    keyed,
    text_bytes,
    with_struct_fields,
)
from rooftally.llm.hashing import (
    mix,
    run_starts,
    shingle_hashes,
    window_minima,
    word_hashes,
)
from rooftally.llm.linking import BLOCK_SHINGLES, JaccardLinker
from rooftally.llm.spans import find_gaps, merged
from rooftally.llm.steps import store

_WORD_PATTERN = re.compile(rb"\S+")
_SHINGLE_BATCH_SIZE = 4096
_UNIT_FIELDS = "node: array<bigint>, start: array<int>, end: array<int>"
_BUCKETS_FIELD = "buckets: array<array<bigint>>"


@dataclass(frozen=True)
class PassageDedupSettings:
    """Settings for passage deduplication. Words are split on ASCII whitespace, and A-Z is lowercased.

    A paragraph is a line of at least `min_words` words. Two paragraphs are linked if their sets of
    `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`. LSH uses up to `max_hashes`
    hashes, banded so that a pair exactly at the threshold is found with probability `recall`. Any run of
    `passage_words` words shared by two documents contains a shared excerpt of `min_words` words, regardless of
    line breaks. `block_shingles` limits how many shingles a task compares at once.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    min_words: int = 32
    passage_words: int = 50
    recall: float = 0.995
    max_hashes: int = 64
    block_shingles: int = BLOCK_SHINGLES

    def __post_init__(self) -> None:
        if (
            not self.shingle_words
            <= self.min_words
            <= self.passage_words
            < 2 * self.min_words
        ):
            raise ValueError(
                "Choose shingle_words <= min_words <= passage_words < 2 * min_words."
            )

    @cached_property
    def banding(self) -> Banding:
        return Banding.tune(self.threshold, self.recall, self.max_hashes)

    @cached_property
    def _permutations(self) -> np.ndarray:
        return (
            mix(np.arange(1, self.banding.n_values + 1, dtype=np.uint64))[:, None] | 1
        )

    def units(self, content: bytes) -> Row:
        """Extract the `paragraphs` and `excerpts` of a text, each with its hash (`node`) and word range."""
        words = word_hashes(content)
        shingles = shingle_hashes(words, self.shingle_words)
        return {
            "paragraphs": self._paragraphs(content, words, shingles),
            "excerpts": self._excerpts(words, shingles),
        }

    def shingle_sets(self, content: bytes, paragraphs: list[Row]) -> list[Row]:
        """Return the distinct shingle hashes for each of the given paragraphs of a text."""
        shingles = shingle_hashes(word_hashes(content), self.shingle_words).view(
            np.int64
        )
        return [
            {
                "node": paragraph["node"],
                "shingles": np.unique(
                    self._within(shingles, paragraph["start"], paragraph["end"])
                ),
            }
            for paragraph in paragraphs
        ]

    def _within(self, shingles: np.ndarray, start: int, end: int) -> np.ndarray:
        return shingles[start : end - self.shingle_words + 1]

    def _paragraphs(
        self, content: bytes, words: np.ndarray, shingles: np.ndarray
    ) -> Row:
        line_ranges = pairwise(
            accumulate((len(line.split()) for line in content.split(b"\n")), initial=0)
        )
        paragraph_ranges = [
            (start, end) for start, end in line_ranges if end - start >= self.min_words
        ]
        starts, ends = np.array(paragraph_ranges, np.int32).reshape(-1, 2).T
        signatures = np.full(
            (len(starts), self.banding.n_values), np.iinfo(np.uint64).max, np.uint64
        )
        for signature, start, end in zip(
            signatures, starts.tolist(), ends.tolist(), strict=True
        ):
            paragraph_shingles = self._within(shingles, start, end)
            for offset in range(0, len(paragraph_shingles), _SHINGLE_BATCH_SIZE):
                permuted = (
                    self._permutations
                    * paragraph_shingles[offset : offset + _SHINGLE_BATCH_SIZE]
                )
                np.minimum(signature, permuted.min(axis=1), out=signature)
        buckets = list(self.banding.buckets(signatures))
        return {
            "node": _range_hashes(words, starts, ends),
            "start": starts,
            "end": ends,
            "buckets": buckets,
        }

    def _excerpts(self, words: np.ndarray, shingles: np.ndarray) -> Row:
        """Take an excerpt at each window's minimum-hash shingle, merging consecutive duplicates into one range."""
        start_shingles = shingles[: max(len(words) - self.min_words + 1, 0)]
        minima = window_minima(start_shingles, self.passage_words - self.min_words + 1)
        starts = np.flatnonzero(
            np.isin(start_shingles, minima[run_starts(minima)])
        ).astype(np.int32)
        ends = starts + self.min_words
        hashes = _range_hashes(words, starts, ends)
        run_offsets = run_starts(hashes)
        return {
            "node": hashes[run_offsets],
            "start": starts[run_offsets],
            "end": ends[np.roll(run_offsets, -1) - 1],
        }


def drop_shared_passages(
    docs: DataFrame, settings: PassageDedupSettings = PassageDedupSettings()
) -> DataFrame:
    """Remove from each `text` the passages that also appear in a document with a lower doc_id.

    Adds `n_words`, `n_removed` (in words), `n_spans` (maximal removed runs) and `removals`: the `start` and `end`
    word offsets of each removed paragraph or excerpt, its `cluster`, and the doc_id that retains it (`kept_in`).

    A removed span is replaced by a line break if it contained one, otherwise by a space. Null text stays null.
    Rows with the same doc_id count as one document and are not deduplicated against each other. Null ids rank last.
    """
    units_udf = batch_udf(
        settings.units,
        f"struct<paragraphs: struct<{_UNIT_FIELDS}, {_BUCKETS_FIELD}>, excerpts: struct<{_UNIT_FIELDS}>>",
    )
    doc_units = store(
        with_struct_fields(keyed(docs), units_udf(text_bytes())).drop("text")
    )
    paragraphs = _explode_units(doc_units, "paragraphs", "node", "start", "end")

    def load_shingles(candidate_nodes: DataFrame) -> DataFrame:
        shingles_udf = batch_udf(
            settings.shingle_sets,
            "array<struct<node: bigint, shingles: array<bigint>>>",
        )
        annotations = collect_annotations(
            paragraphs.dropDuplicates(["node"]).join(candidate_nodes, "node"),
            "node",
            "start",
            "end",
        )
        return (
            excerpts(docs, annotations, lambda note: shingles_udf(text_bytes(), note))
            .drop(*DOC_KEY)
            .dropDuplicates(["node"])
        )

    banded = _explode_units(
        doc_units, "paragraphs", "node", "start", "end", "buckets"
    ).selectExpr("*", "end - start AS size")
    roots = JaccardLinker(settings.threshold, settings.block_shingles).roots(
        banded, load_shingles
    )
    clustered = store(
        paragraphs.join(roots, "node", "left").withColumn(
            "node", coalesce("root", "node")
        )
    )
    units = clustered.drop("root").unionByName(
        _explode_units(doc_units, "excerpts", "node", "start", "end")
    )
    return apply_annotations(
        docs,
        _find_removals(units.withColumnRenamed("node", "cluster")),
        _apply_removals,
    )


def _explode_units(doc_units: DataFrame, unit_column: str, *fields: str) -> DataFrame:
    return doc_units.select(
        *DOC_KEY,
        inline(arrays_zip(*(col(unit_column)[field].alias(field) for field in fields))),
    )


def _find_removals(units: DataFrame) -> DataFrame:
    """Return per-document annotations listing the units whose cluster also occurs under a lower doc_id."""
    rank = coalesce("doc_id", lit(np.iinfo(np.int64).max))
    cluster_bounds = units.groupBy("cluster").agg(
        F.min(rank).alias("kept_in"), F.max(rank).alias("last")
    )
    shared_clusters = store(cluster_bounds.where("kept_in < last").drop("last"))
    duplicates = units.join(shared_clusters, "cluster").where(rank > col("kept_in"))
    return collect_annotations(duplicates, "start", "end", "cluster", "kept_in")


def _apply_removals(note: Column) -> Column:
    remove_udf = batch_udf(
        _remove_passages,
        "struct<kept: binary, n_words: bigint, n_removed: bigint, n_spans: bigint>",
    )
    result = remove_udf(text_bytes(), note)
    return struct(
        coalesce(result["kept"].cast("string"), col("text")).alias("text"),
        *(result[field].alias(field) for field in ("n_words", "n_removed", "n_spans")),
        coalesce(note, array()).alias("removals"),
    )


def _remove_passages(content: bytes, removals: list[Row] | None) -> Row:
    if not removals:
        return {
            "kept": None,
            "n_words": len(content.split()),
            "n_removed": 0,
            "n_spans": 0,
        }
    word_spans = [match.span() for match in _WORD_PATTERN.finditer(content)]
    removed_spans = merged(removals)
    cleaned, previous_end = bytearray(), 0
    for start_word, end_word in find_gaps(removed_spans, len(word_spans)):
        start_byte = word_spans[start_word][0] if start_word else 0
        if cleaned:
            cleaned += b"\n" if b"\n" in content[previous_end:start_byte] else b" "
        previous_end = (
            word_spans[end_word - 1][1] if end_word < len(word_spans) else len(content)
        )
        cleaned += content[start_byte:previous_end]
    n_removed = sum(end - start for start, end in removed_spans)
    return {
        "kept": bytes(cleaned),
        "n_words": len(word_spans),
        "n_removed": n_removed,
        "n_spans": len(removed_spans),
    }


def _range_hashes(
    words: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    hashes = (
        xxh3_64_intdigest(words[start:end])
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    )
    return np.fromiter(hashes, np.uint64, len(starts)).view(np.int64)
