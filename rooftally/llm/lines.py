"""Cross-document line deduplication. Bloom filters select candidate lines, and only those are compared exactly."""

from dataclasses import dataclass
from itertools import compress
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    inline,
    lit,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    unhex,
)
from xxhash import xxh3_64_intdigest

from rooftally.functions.arrays import bind
from rooftally.llm import bloom
from rooftally.llm.batches import Row, batch_udf
from rooftally.llm.corpus import DOC_KEY, apply_annotations, keyed, text_bytes
from rooftally.llm.steps import store, store_with_metrics


@dataclass(frozen=True)
class LineDedupSettings:
    """Settings for line deduplication.

    A line's key is the line with ASCII whitespace trimmed and ASCII letters lowercased. If a key has at least
    `min_chars` code points and appears in at least `min_documents` documents, its lines are kept only in the document
    with the lowest doc_id, or the highest if `keep` is "last". `max_filter_bytes` caps the size of the broadcast Bloom
    filter; an undersized filter produces more candidates but does not affect the results.
    """

    min_chars: int = 20
    min_documents: int = 2
    keep: Literal["first", "last"] = "first"
    max_filter_bytes: int = 64 * 2**20

    def __post_init__(self) -> None:
        if self.min_documents < 2 or self.keep not in ("first", "last"):
            raise ValueError(
                'min_documents must be at least 2, and keep either "first" or "last".'
            )

    def keys(self, content: bytes) -> dict[bytes, list[int]]:
        """Map each line key of at least `min_chars` code points to its line numbers."""
        line_numbers_by_key: dict[bytes, list[int]] = {}
        for line_number, line in enumerate(content.lower().split(b"\n")):
            key = line.strip()
            if len(key.decode(errors="replace")) >= self.min_chars:
                line_numbers_by_key.setdefault(key, []).append(line_number)
        return line_numbers_by_key


def drop_common_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Remove cross-document duplicate lines from `text`, and add `n_lines` (the original count) and `n_dropped`.

    Text is split and rejoined on line feeds. Empty or null text counts as one empty line and is left unchanged. Rows
    sharing a doc_id count as one document. All rows with a null ID also count as one document, and never retain a
    common line.
    """
    candidates = _find_candidates(docs, settings)
    digest = unhex(sha2("key", 256)).alias("digest")
    retained_id = F.min("doc_id") if settings.keep == "first" else F.max("doc_id")
    key_doc_pairs = candidates.select("key", "doc_id").distinct()
    key_stats = key_doc_pairs.groupBy("key").agg(
        count("*").alias("n"), retained_id.alias("keeper")
    )
    common_lines = store(
        key_stats.where(col("n") >= settings.min_documents).select(digest, "keeper")
    )
    duplicates = (
        candidates.select(*DOC_KEY, digest, "numbers")
        .join(common_lines, "digest")
        .where("doc_id IS DISTINCT FROM keeper")
    )
    return apply_annotations(
        docs,
        duplicates.groupBy(*DOC_KEY).agg(flatten(collect_set("numbers")).alias("note")),
        _remove_lines,
    )


def _find_candidates(docs: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Return, per document, each line `key` that may also appear in another document, with its line `numbers`."""
    hash_keys_udf = batch_udf(
        lambda content: _hash_keys(settings.keys(content)), "array<bigint>"
    )
    hashes, metrics = store_with_metrics(
        docs.select(explode(hash_keys_udf(text_bytes())).alias("hash")), n=count("*")
    )
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        bloom.build_duplicate_filter(hashes, metrics["n"], settings.max_filter_bytes)
    )

    def find_candidate_lines(content: bytes) -> list[Row]:
        keys = settings.keys(content)
        return [
            {"key": key, "numbers": line_numbers}
            for key, line_numbers in compress(
                keys.items(),
                bloom.may_contain(broadcast_filter.value, _hash_keys(keys)),
            )
        ]

    candidates_udf = batch_udf(
        find_candidate_lines, "array<struct<key: binary, numbers: array<int>>>"
    )
    return store(keyed(docs).select(*DOC_KEY, inline(candidates_udf(text_bytes()))))


def _hash_keys(keys: dict[bytes, list[int]]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys)).view(
        np.int64
    )


def _remove_lines(dropped: Column) -> Column:
    def build_result(lines: Column) -> Column:
        retained_lines = transform(
            array_except(sequence(lit(0), size(lines) - 1), dropped),
            lambda i: get(lines, i),
        )
        return struct(
            coalesce(array_join(retained_lines, "\n"), col("text")).alias("text"),
            size(lines).cast("bigint").alias("n_lines"),
            coalesce(array_size(dropped), lit(0)).cast("bigint").alias("n_dropped"),
        )

    return bind(split(coalesce("text", lit("")), "\n"), build_result)
