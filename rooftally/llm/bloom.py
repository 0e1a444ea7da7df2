"""Distributed duplicate detection with a pair of Bloom filters, for hashes seen once and hashes seen twice.

Each hash sets four bits in one 64-bit word. Filter pairs merge word by word: a bit is seen twice if either side saw
it twice or both saw it once. Tasks shuffle only their non-zero words to the owning shards, so the pair scales with
the corpus and is never materialized in one place. Only the seen-twice filter is folded and collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rooftally.llm.hashing import run_starts

_MIN_SHARDS = 1024
_MAX_SHARD_WORDS = 2**22
# The filter pair has one word per hash. Duplicates are rare, so their filter needs only a fraction of that.
_FOLD_FACTOR = 16


def build_duplicate_filter(
    hashes: DataFrame, n_hashes: int, max_bytes: int
) -> np.ndarray:
    """Build a Bloom filter of at most `max_bytes` containing every duplicated value in the `hash` column.

    There are no false negatives. The false positive rate grows with the number of duplicates relative to filter size.
    """
    n_words = max(1 << n_hashes.bit_length(), _FOLD_FACTOR)
    n_folded = min(n_words // _FOLD_FACTOR, 1 << max(max_bytes.bit_length() - 4, 0))
    n_shards = min(max(n_words // _MAX_SHARD_WORDS, _MIN_SHARDS), n_folded)

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["hash"].to_numpy()
            columns = _merge_words(
                values & (n_words - 1), _bit_masks(values), np.zeros_like(values)
            )
            yield pa.record_batch(list(columns), names=["word", "once", "twice"])

    def merge_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        seen_once, seen_twice = np.zeros((2, n_words // n_shards), np.int64)
        for batch in batches:
            indices, batch_once, batch_twice = _merge_words(
                *(batch[name].to_numpy() for name in ("word", "once", "twice"))
            )
            offsets = indices // n_shards
            seen_twice[offsets] |= batch_twice | (seen_once[offsets] & batch_once)
            seen_once[offsets] |= batch_once
        folded = np.bitwise_or.reduce(seen_twice.reshape(-1, n_folded // n_shards))
        yield pa.record_batch({"shard": [key[0].as_py()], "words": [folded.tobytes()]})

    partial_filters = hashes.mapInArrow(
        build_partial_filters, "word bigint, once bigint, twice bigint"
    )
    shards = partial_filters.withColumn("shard", col("word") % n_shards).groupBy(
        "shard"
    )
    bloom_filter = np.zeros(n_folded, np.int64)
    for shard, shard_bytes in shards.applyInArrow(
        merge_shard, "shard bigint, words binary"
    ).collect():
        bloom_filter[shard::n_shards] = np.frombuffer(shard_bytes, np.int64)
    return bloom_filter


def may_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return whether each hash has all of its bits set in the filter."""
    masks = _bit_masks(hashes)
    return bloom_filter[hashes & (len(bloom_filter) - 1)] & masks == masks


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    """Return a mask per hash with one bit set in each 16-bit lane, selected by the hash's top 16 bits."""
    lanes = np.arange(4)
    return np.bitwise_or.reduce(
        1 << (16 * lanes + ((hashes[:, None] >> (48 + 4 * lanes)) & 15)), axis=1
    )


def _merge_words(
    indices: np.ndarray, seen_once: np.ndarray, seen_twice: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge entries with the same word index, using a segmented scan that doubles its stride at each step."""
    order = np.argsort(indices)
    indices = indices[order]
    seen_once = seen_once[order]
    seen_twice = seen_twice[order]
    stride = 1
    while len(left := np.flatnonzero(indices[:-stride] == indices[stride:])):
        seen_twice[left] |= seen_twice[left + stride] | (
            seen_once[left] & seen_once[left + stride]
        )
        seen_once[left] |= seen_once[left + stride]
        stride *= 2
    starts = run_starts(indices)
    return indices[starts], seen_once[starts], seen_twice[starts]
