"""Size-limited sampling of training data for classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)


def balanced_sample(labels: DataFrame, values: DataFrame, limit: int) -> DataFrame:
    """Sample at most `limit` rows of `label` and `value`, roughly balanced across labels that have enough rows.

    `labels` and `values` are joined on `key`. Keys are sampled by hash, so the result is independent of row
    order and partitioning. Only the sampled keys are broadcast, and each appears once: a key with several
    labels or values takes the maximum.
    """
    counts = dict(labels.groupBy("label").count().collect())
    class_size = (
        create_map(*(lit(x) for entry in counts.items() for x in entry))[col("label")]
        if counts
        else 0
    )
    approx_rank = (xxhash64("key") / 2.0**64 + 0.5) * class_size
    candidates = (
        labels.where(approx_rank < limit / max(len(counts), 1))
        .groupBy("key")
        .agg(F.max("label").alias("label"))
    )
    sampled_keys = broadcast(candidates.orderBy(approx_rank, "key").limit(limit))
    return (
        values.join(sampled_keys, "key")
        .groupBy("key", "label")
        .agg(F.max("value").alias("value"))
        .drop("key")
    )


def sample_excerpt(text: Column, max_chars: int) -> Column:
    """Return a substring of at most `max_chars` characters, with its offset chosen by hash to avoid position bias."""
    start = pmod(xxhash64(text), greatest(length(text) - max_chars, lit(0)) + 1)
    return substring(text, start.cast("int") + 1, max_chars)
