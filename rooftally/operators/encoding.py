"""Label encoding for string columns of any cardinality.

MLlib's StringIndexer keeps its labels in one process, but distinct titles and sellers grow with the table. Here
the dictionary is a DataFrame, and a column's entries are broadcast only if their measured size is small enough.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from rooftally.operators.joins import SizedTable, lookup_join, estimate_row_bytes
from rooftally.operators.ordering import with_row_number
from rooftally.runtime import materialize_with_metrics

NULL_LABEL = "nan"
UNSEEN_CODE = -1
_SCHEMA = "column_name string, label string, code bigint, n_rows bigint"


def code_column(name: str) -> str:
    """Return the name of the encoded output column for `name`."""
    return f"{name}_enc"


class LabelDictionary:
    """A lookup `table` of `column_name`, `label`, `code` and `n_rows`, with codes from 0 in code point order."""

    def __init__(self, table: DataFrame, columns: Sequence[str]):
        self.columns = tuple(columns)
        row_bytes = estimate_row_bytes(table)
        metrics = {"rows": count("*")}
        for name in columns:
            in_column = col("column_name") == name
            metrics |= {
                f"{name}_rows": count_if(in_column),
                f"{name}_bytes": F.sum(when(in_column, row_bytes)),
            }
        self.table, self._sizes = materialize_with_metrics(table, **metrics)

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], min_rows: int = 1
    ) -> "LabelDictionary":
        """Fit labels for all `columns` in one pass. Labels with fewer than `min_rows` rows are treated as unseen."""
        labels = array(
            *(struct(lit(name), _label(name).alias("label")) for name in columns)
        )
        counts = (
            df.select(
                inline(labels.cast("array<struct<column_name: string, label: string>>"))
            )
            .groupBy("column_name", "label")
            .agg(count("*").alias("n_rows"))
            .where(col("n_rows") >= min_rows)
        )
        indexed_df = with_row_number(counts, "code", ["label"], by=["column_name"])
        return cls(indexed_df.select("column_name", "label", "code", "n_rows"), columns)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, columns: Sequence[str]
    ) -> "LabelDictionary":
        return cls(spark.read.schema(_SCHEMA).parquet(path), columns)

    def save(self, path: str) -> None:
        self.table.write.parquet(path)

    def label_counts(self) -> dict[str, int]:
        return {name: self._sizes[f"{name}_rows"] for name in self.columns}

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the encoded columns, using `UNSEEN_CODE` for labels not in the dictionary. Expects distinct rows."""
        # Small columns share one broadcast, so the dictionary is read only once for all of them.
        broadcast_columns = sorted(self.columns, key=self._bytes)
        while broadcast_columns and not self._codes(broadcast_columns).fits_broadcast:
            broadcast_columns.pop()
        broadcast_codes = self._codes(broadcast_columns)
        result = df
        for name in self.columns:
            join_key = _entry_key(lit(name), _label(name))
            codes = (
                broadcast_codes if name in broadcast_columns else self._codes([name])
            )
            joined_df = lookup_join(
                result.select("*", join_key),
                codes,
                ["_entry"],
                "left",
                keys=df.select(join_key),
            )
            result = joined_df.select(
                *result.columns,
                coalesce("_code", lit(UNSEEN_CODE)).alias(code_column(name)),
            )
        return result

    def _bytes(self, name: str) -> int:
        return self._sizes[f"{name}_bytes"] or 0

    def _codes(self, names: Sequence[str]) -> SizedTable:
        entries = self.table.where(col("column_name").isin(list(names)))
        lookup_df = entries.select(
            _entry_key(col("column_name"), col("label")), col("code").alias("_code")
        )
        return SizedTable(
            lookup_df,
            sum(self.label_counts()[name] for name in names),
            sum(map(self._bytes, names)),
        )


def _entry_key(column_name: Column, label: Column) -> Column:
    return concat_ws(":", column_name, label).alias("_entry")


def _label(name: str) -> Column:
    return coalesce(col(name).cast("string"), lit(NULL_LABEL))
