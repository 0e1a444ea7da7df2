"""FracMinHash document sketches (Irber et al., 2022), implemented as column expressions.

A sketch retains every shingle hash below a fixed fraction of the hash range, so it grows with the text and all
sketches sample the same shingles. Sketches can therefore be merged by union, and the fraction of one sketch found in
another estimates containment, even when the two texts differ greatly in size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_min,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from rooftally.functions.arrays import bind
from rooftally.llm.corpus import apply_annotations, keyed
from rooftally.llm.steps import store


@dataclass(frozen=True)
class ScaledSketch:
    """Builds sketches that sample 1 / `scale` of the shingles of `shingle_words` lowercased, whitespace-split words.

    Shorter texts yield a single shingle, and null texts or texts with no words yield an empty sketch. If no hash falls
    below the threshold, the minimum hash is retained so that short texts still get distinct fingerprints.
    """

    shingle_words: int = 5
    scale: int = 8

    def of(self, text: Column) -> Column:
        """Compute a text's sketch as an ascending array of its distinct retained 63-bit hashes."""

        def hash_shingles(words: Column) -> Column:
            starts = sequence(
                lit(1), greatest(size(words) - self.shingle_words + 1, lit(1))
            )
            hashes = transform(
                starts, lambda start: _hash63(F.slice(words, start, self.shingle_words))
            )
            return when(size(words) > 0, hashes).otherwise(array())

        tokens = regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\S+"), 0)
        return self._retained(
            bind(transform(tokens, lambda word: xxhash64(word)), hash_shingles)
        )

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches into the sketch of the union of their shingle sets."""
        return self._retained(concat(left, right))

    def merge_all(
        self, sketched_docs: DataFrame, group_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Merge the `sketch` column per group, or globally. Returns one row per `hash`, as the size is unbounded."""
        return sketched_docs.select(
            *group_cols, explode(self._sampled(col("sketch"))).alias("hash")
        ).distinct()

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of `query` shingles found in `reference`. Returns null if `query` is too short."""
        sampled = self._sampled(query)
        return try_divide(size(array_intersect(sampled, reference)), size(sampled))

    @staticmethod
    def likeness(left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity. Returns 1 if and only if the sketches are equal, even if both are empty."""
        n_shared = size(array_intersect(left, right))
        return coalesce(
            try_divide(n_shared, size(left) + size(right) - n_shared), lit(1.0)
        )

    @staticmethod
    def as_text(sketch: Column) -> Column:
        """Encode a sketch as a fingerprint string with 16 hexadecimal digits per hash."""
        return lower(
            array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
        )

    def _sampled(self, hashes: Column) -> Column:
        return F.filter(hashes, lambda value: value <= (2**63 - 1) // self.scale)

    def _retained(self, hashes: Column) -> Column:
        def build_sketch(values: Column) -> Column:
            return sort_array(
                array_union(
                    self._sampled(values), array_compact(array(array_min(values)))
                )
            )

        return bind(hashes, build_sketch)


def fingerprint(docs: DataFrame, sketcher: ScaledSketch = ScaledSketch()) -> DataFrame:
    """Add each text's `sketch` and its string encoding, `fingerprint`. Identical texts get identical values."""
    sketched_docs = docs.withColumn("sketch", sketcher.of(col("text")))
    return sketched_docs.withColumn("fingerprint", sketcher.as_text(col("sketch")))


def compare_versions(
    docs: DataFrame,
    version_cols: Sequence[str],
    sketcher: ScaledSketch = ScaledSketch(),
) -> DataFrame:
    """Fingerprint `text` and compare it with other text columns in the same row, without a shuffle.

    For each column V in `version_cols`, adds `V_sketch`, `V_fingerprint`, `near_V` (Jaccard similarity) and `within_V`
    (containment of `text` in V).
    """
    result = fingerprint(docs, sketcher)
    text_sketch = col("sketch")
    for version in version_cols:
        version_sketch = col(f"{version}_sketch")
        result = result.withColumn(
            f"{version}_sketch", sketcher.of(col(version))
        ).withColumns(
            {
                f"{version}_fingerprint": sketcher.as_text(version_sketch),
                f"near_{version}": sketcher.likeness(text_sketch, version_sketch),
                f"within_{version}": sketcher.containment(text_sketch, version_sketch),
            }
        )
    return result


def containment_in_corpus(
    docs: DataFrame, corpus: DataFrame, sketcher: ScaledSketch = ScaledSketch()
) -> DataFrame:
    """Add `containment`, the estimated fraction of each text's shingles found anywhere in a reference `corpus`.

    The value is null if the text is too short for an estimate.
    """
    corpus_hashes = store(
        sketcher.merge_all(fingerprint(corpus.select("text"), sketcher)).withColumn(
            "known", lit(1)
        )
    )
    doc_hashes = sketcher.merge_all(fingerprint(keyed(docs), sketcher), ["variant"])
    annotations = (
        doc_hashes.join(corpus_hashes, "hash", "left")
        .groupBy("variant")
        .agg((count("known") / count("*")).alias("note"))
    )
    return apply_annotations(
        docs, annotations, lambda containment: struct(containment.alias("containment"))
    )


def _hash63(value: Column) -> Column:
    return shiftrightunsigned(xxhash64(value), 1)
