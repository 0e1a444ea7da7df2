"""Joins between a large DataFrame and a lookup table, for join keys that may be heavily skewed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from rooftally.runtime import materialize, materialize_with_metrics

BROADCAST_BYTES_SETTING = "spark.rooftally.broadcastBytes"
SHARD_ROWS_SETTING = "spark.rooftally.shardRows"
_DEFAULT_BROADCAST_BYTES = 64 * 2**20
_DEFAULT_SHARD_ROWS = 50_000
# Using more shards than shuffle tasks would only add replication.
_MAX_SHARDS = 200_000
# Limits the hot-key broadcast to a few MB. Any key beyond the limit has less than 1/100,000 of the rows.
_MAX_HOT_KEYS = 100_000


@dataclass(frozen=True)
class SizedTable:
    """A materialised table and its size in memory."""

    frame: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        threshold = self.frame.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
        )
        return self.n_bytes <= int(threshold)

    @property
    def for_join(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is small enough. Intended for joins without key skew."""
        return broadcast(self.frame) if self.fits_broadcast else self.frame


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return a conservative estimate of each row's size in a join hash table, in bytes."""
    terms = [f"{32 + 16 * len(df.columns)}L"]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            terms.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            terms.append(f"8L * coalesce(octet_length(to_json(`{field.name}`)), 0)")
    return expr(" + ".join(terms))


def materialize_with_size(df: DataFrame) -> SizedTable:
    """Materialise `df` and measure its size in the same pass."""
    materialized_df, metrics = materialize_with_metrics(
        df, rows=count("*"), bytes=F.sum(estimate_row_bytes(df))
    )
    return SizedTable(materialized_df, metrics["rows"], metrics["bytes"] or 0)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | SizedTable,
    on: Sequence[str],
    how: str = "inner",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Join distinct rows in `df` to a `lookup` with few rows per key (`inner`, `left`, `left_semi` or `left_anti`).

    A small lookup table is broadcast to avoid shuffling `df`. Otherwise this runs a salted shuffle join: each
    hot key's rows are spread over as many shards as needed, and only that key's lookup rows are replicated to
    each shard. If `df` has few keys, as in a streaming micro-batch, the lookup table is first filtered to them.
    Counting the keys takes one pass over `df`, or over `keys` if supplied as a cheaper source of the same keys.
    """
    if isinstance(lookup, DataFrame):
        lookup = materialize_with_size(lookup)
    if lookup.fits_broadcast:
        return df.join(broadcast(lookup.frame), list(on), how)

    shard_counts = _count_shards(df if keys is None else keys, on)
    hot_keys = broadcast(
        materialize(
            shard_counts.frame.where("_shards > 1")
            .orderBy(desc("_shards"))
            .limit(_MAX_HOT_KEYS)
        )
    )
    n_shards = coalesce("_shards", lit(1))

    def add_salt(hashed_df: DataFrame, salt: Column) -> DataFrame:
        return (
            hashed_df.join(hot_keys, "_key", "left")
            .withColumn("_shard", salt)
            .drop("_key", "_shards")
        )

    # Equal keys only produce the same hash if their types match.
    cast_lookup = lookup.frame.withColumns(
        {key: col(key).cast(df.schema[key].dataType) for key in on}
    )
    filtered_lookup = prefilter(
        cast_lookup.withColumn("_key", xxhash64(*on)), shard_counts, ["_key"]
    )
    salted_df = add_salt(
        df.withColumn("_key", xxhash64(*on)), pmod(xxhash64(*df.columns), n_shards)
    )
    replicated_lookup = add_salt(
        filtered_lookup, explode(sequence(lit(0), n_shards - 1))
    )
    return salted_df.join(replicated_lookup, [*on, "_shard"], how).drop("_shard")


def prefilter(df: DataFrame, key_table: SizedTable, on: Sequence[str]) -> DataFrame:
    """Semi-join `df` to `key_table` if it can be broadcast, otherwise keep all rows. An exact join must follow."""
    if not key_table.fits_broadcast:
        return df
    return df.join(broadcast(key_table.frame.select(*on)), list(on), "left_semi")


def _count_shards(df: DataFrame, on: Sequence[str]) -> SizedTable:
    """Return each distinct join key hash (`_key`) and the number of shards its rows need (`_shards`)."""
    rows_per_shard = int(
        df.sparkSession.conf.get(SHARD_ROWS_SETTING, str(_DEFAULT_SHARD_ROWS))
    )
    n_shards = least(ceil(count("*") / rows_per_shard), lit(_MAX_SHARDS))
    return materialize_with_size(
        df.groupBy(xxhash64(*on).alias("_key")).agg(n_shards.alias("_shards"))
    )
