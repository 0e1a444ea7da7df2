"""Near-duplicate detection using SetSketch LSH banding, likelihood-based estimates and exact Jaccard verification."""

from dataclasses import dataclass
from functools import cached_property
from math import sqrt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)
from xxhash import xxh3_128_digest

from rooftally.llm import setsketch
from rooftally.llm.banding import Banding
from rooftally.llm.batches import Row, batch_udf
from rooftally.llm.corpus import (
    DOC_KEY,
    apply_annotations,
    deduplicate_excluding,
    keyed,
    text_bytes,
    with_struct_fields,
)
from rooftally.llm.hashing import run_starts, shingle_hashes, word_hashes
from rooftally.llm.linking import BLOCK_SHINGLES, JaccardLinker
from rooftally.llm.steps import store

# Skip verification if a pair's estimated similarity is more than this many standard errors below the threshold.
_SKETCH_TOLERANCE = 7


@dataclass(frozen=True)
class NearDedupSettings:
    """Settings for linking documents whose word shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace, with ASCII letters lowercased. A text shorter than `shingle_words` yields one
    shingle. LSH banding uses up to `max_registers` registers to find a pair at the threshold with probability `recall`,
    and more similar pairs with higher probability. `block_shingles` limits how much data a task compares at once.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999999
    max_registers: int = 256
    block_shingles: int = BLOCK_SHINGLES

    @cached_property
    def banding(self) -> Banding:
        return Banding.tune(self.threshold, self.recall, self.max_registers)

    def describe(self, content: bytes) -> Row:
        """Compute a text's distinct `shingles` and their `sketch`."""
        shingles = np.sort(shingle_hashes(word_hashes(content), self.shingle_words))
        shingles = shingles[run_starts(shingles)]
        return {
            "shingles": shingles.view(np.int64),
            "sketch": setsketch.compute_registers(shingles, self.banding.n_values),
        }

    def summarise(self, content: bytes) -> Row:
        """Compute the `size`, 128-bit `digest` and LSH `buckets` of a text's shingle set."""
        shingles, sketch = self.describe(content).values()
        return {
            "size": len(shingles),
            "digest": xxh3_128_digest(shingles),
            "buckets": self.banding.buckets(sketch),
        }

    def is_plausible(
        self,
        sketch: np.ndarray,
        size: int,
        other_sketches: np.ndarray,
        other_sizes: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the other sets that may meet the similarity threshold, based on their sketches."""
        std_error = sqrt(self.threshold * (1 - self.threshold) / len(sketch))
        return setsketch.estimate_jaccard(
            sketch, size, other_sketches, other_sizes
        ) >= self.threshold - _SKETCH_TOLERANCE * std_error - 1 / len(sketch)


def group_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Add `n_shingles`, `component_id` (lowest doc_id in the connected component) and `kept` (doc_id equals it).

    Null texts and texts with no words have no shingles and are never linked. Rows are linked by text only, not by a
    shared ID. A null doc_id is used as the component ID only if the component has no other ID.
    """

    def build_result(group: Column) -> Column:
        component_id = coalesce(group["first"]["doc_id"], col("doc_id"))
        return struct(
            coalesce(group["size"], lit(0)).alias("n_shingles"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
        )

    return apply_annotations(docs, _find_duplicate_groups(docs, settings), build_result)


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the lowest doc_id, preserving the columns of `docs`.

    Rows with the same ID and text are also deduplicated, even if they have no words and so belong to no group.
    """
    is_canonical = struct(*DOC_KEY) == struct("note.first.doc_id", "note.first.variant")
    return deduplicate_excluding(
        docs, _find_duplicate_groups(docs, settings).where(~is_canonical)
    )


def _find_duplicate_groups(docs: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Return an annotation per document with words: its set `size` and its group's canonical document, `first`."""
    summarise_udf = batch_udf(
        settings.summarise,
        "struct<size: bigint, digest: binary, buckets: array<bigint>>",
    )
    summaries = with_struct_fields(keyed(docs), summarise_udf(text_bytes())).drop(
        "text"
    )
    nonempty_docs = store(
        summaries.withColumn("node", monotonically_increasing_id())
    ).where("size > 0")

    # Collapse all documents with identical shingle sets into a single node.
    canonical_doc = F.min(struct(isnull("doc_id").alias("unnamed"), *DOC_KEY)).alias(
        "first"
    )
    node_aggs = (
        F.min("node").alias("node"),
        first("size").alias("size"),
        first("buckets").alias("buckets"),
    )
    nodes = store(nonempty_docs.groupBy("digest").agg(canonical_doc, *node_aggs))

    def load_sets(colliding_nodes: DataFrame) -> DataFrame:
        describe_udf = batch_udf(
            settings.describe,
            "struct<shingles: array<bigint>, sketch: array<smallint>>",
        )
        annotations = nodes.join(colliding_nodes, "node").select(
            "first.doc_id", "first.variant", col("node").alias("note")
        )
        texts = apply_annotations(
            keyed(docs), annotations, lambda node: struct(node.alias("node")), "inner"
        )
        return with_struct_fields(
            texts.select("node", "text").distinct(), describe_udf(text_bytes())
        ).drop("text")

    roots = JaccardLinker(
        settings.threshold, settings.block_shingles, settings.is_plausible
    ).roots(nodes, load_sets)
    components = nodes.join(roots, "node", "left").select(
        "digest", "first", coalesce("root", "node").alias("root")
    )
    components = store(components)
    canonical_docs = store(
        components.groupBy("root").agg(F.min("first").alias("first"))
    )
    members = (
        nonempty_docs.select(*DOC_KEY, "digest", "size")
        .distinct()
        .join(components.drop("first"), "digest")
        .join(canonical_docs, "root")
    )
    return members.select(*DOC_KEY, struct("size", "first").alias("note"))
