"""Anti-join batches against a large table's keys, at a cost that scales with batch size rather than table size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from rooftally.operators.joins import materialize_with_size, prefilter
from rooftally.runtime import create_scratch_folder

ROWS_PER_BUCKET = 1_000_000


class KeyIndex:
    """A static snapshot of the distinct keys in `table`, in hash buckets of up to roughly `rows_per_bucket` rows."""

    def __init__(
        self, table: DataFrame, key: str, rows_per_bucket: int = ROWS_PER_BUCKET
    ):
        spark = table.sparkSession
        n_buckets = max(math.ceil(table.count() / rows_per_bucket), 1)
        self._key = key
        self._bucket = pmod(xxhash64(key), lit(n_buckets)).alias("_bucket")
        keys_df = table.select(key, self._bucket).dropna().distinct()
        path = f"{create_scratch_folder(spark, 'index')}/keys"
        keys_df.repartition("_bucket").write.partitionBy("_bucket").parquet(path)
        self._keys = spark.read.schema(keys_df.schema).parquet(path)

    def absent(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is null or not indexed. Small batches prefilter the buckets to avoid shuffling them."""
        batch = materialize_with_size(df)
        return batch.frame.join(
            prefilter(self.near(batch.frame), batch, [self._key]),
            self._key,
            "left_anti",
        )

    def near(self, df: DataFrame) -> DataFrame:
        """Return the indexed keys that share a bucket with a row of `df`. All other partitions are pruned."""
        bucket_ids = [
            bucket for (bucket,) in df.select(self._bucket).distinct().collect()
        ]
        return self._keys.where(col("_bucket").isin(bucket_ids)).select(self._key)
