"""Helpers for reading corpus tables and joining annotations back to their documents."""

import uuid
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    crc32,
    inline_outer,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    xxhash64,
)

from rooftally.llm.steps import store
from rooftally.sources.folders import Folder

# Composite document key. `variant` is a hash of the text that distinguishes rows with duplicate or null ids.
DOC_KEY = ("doc_id", "variant")

# The minimum split size Spark uses for file scans.
_MIN_SPLIT_BYTES = 4 * 2**20


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read all columns of `<corpus_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small to give each core an input split."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    is_small = (
        Folder(spark, f"{corpus_dir}/documents.parquet").n_bytes()
        < n_cores * _MIN_SPLIT_BYTES
    )
    return docs.repartition(n_cores) if is_small else docs


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def text_string() -> Column:
    """Return `text` as valid Unicode, treating null as empty."""
    return coalesce(make_valid_utf8("text"), lit(""))


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")


def keyed(docs: DataFrame) -> DataFrame:
    """Return the `DOC_KEY` columns and `text` of each row."""
    return docs.select(
        *(expr.alias(name) for name, expr in _key_expressions().items()), "text"
    )


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of `struct_col` as top-level columns, overwriting any with the same names."""
    temp_name = _temp_column_name()
    df = docs.withColumn(temp_name, struct_col)
    return df.withColumns(
        {field: col(temp_name)[field] for field in df.schema[temp_name].dataType.names}
    ).drop(temp_name)


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` and return only the columns of `docs`, protecting pass-through columns from name collisions."""
    temp_names = {
        name: _temp_column_name()
        for name in docs.columns
        if name not in ("doc_id", "text")
    }
    result = transform(docs.withColumnsRenamed(temp_names))
    return result.select(*(temp_names.get(name, name) for name in docs.columns)).toDF(
        *docs.columns
    )


def collect_annotations(annotations: DataFrame, *fields: str) -> DataFrame:
    """Aggregate the distinct annotations for each `DOC_KEY` into a sorted `note` array.

    The number of annotations per document must be bounded by the document's length.
    """
    return annotations.groupBy(*DOC_KEY).agg(
        sort_array(collect_set(struct(*fields))).alias("note")
    )


def apply_annotations(
    docs: DataFrame,
    annotations: DataFrame,
    result_fn: Callable[[Column], Column],
    how: str = "left",
) -> DataFrame:
    """Join `annotations` to `docs` and add the fields of `result_fn(note)`. `note` is null for unmatched documents.

    `annotations` has one `note` per `DOC_KEY`, or per `variant` alone. It is materialized first so that both
    sides of the join are plain shuffles, which lets adaptive query execution split partitions skewed by a hot key.
    """
    left, right, join_condition = _prepare_join(docs, annotations)
    annotation = col(right.columns[annotations.columns.index("note")])
    temp_columns = (*left.columns[len(docs.columns) :], *right.columns)
    return with_struct_fields(
        left.join(right, join_condition, how), result_fn(annotation)
    ).drop(*temp_columns)


def deduplicate_excluding(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate `docs` by `DOC_KEY` and drop keys in `excluded`. Duplicates are reduced before the single shuffle."""
    left, right, join_condition = _prepare_join(docs, excluded.select(*DOC_KEY))
    join_keys = left.columns[len(docs.columns) :]
    return (
        left.dropDuplicates(join_keys)
        .join(right, join_condition, "left_anti")
        .drop(*join_keys)
    )


def excerpts(
    docs: DataFrame, annotations: DataFrame, extract_fn: Callable[[Column], Column]
) -> DataFrame:
    """Explode the non-empty struct array `extract_fn(note)` for each annotated document, keeping its `DOC_KEY`."""
    extracted = apply_annotations(
        keyed(docs),
        annotations,
        lambda note: struct(extract_fn(note).alias("found")),
        "inner",
    )
    # With a plain `inline`, Spark would evaluate `extract_fn` a second time to filter out empty arrays.
    return extracted.select(*DOC_KEY, inline_outer("found"))


def _prepare_join(
    docs: DataFrame, annotations: DataFrame
) -> tuple[DataFrame, DataFrame, Column]:
    """Return `docs` and the materialized `annotations`, each with join keys appended, and the join condition.

    Temporary column names prevent collisions between the two sides.
    """
    key_names = [name for name in DOC_KEY if name in annotations.columns]

    def with_join_keys(
        df: DataFrame, columns: dict[str, Column]
    ) -> tuple[DataFrame, list[str]]:
        key_exprs = [columns["variant"]]
        if "doc_id" in key_names:
            key_exprs += [
                coalesce(columns["doc_id"], lit(0)),
                columns["doc_id"].isNull(),
            ]
        join_keys = {_temp_column_name(): expr for expr in key_exprs}
        return df.withColumns(join_keys), list(join_keys)

    left, left_keys = with_join_keys(docs, _key_expressions())
    right, right_keys = with_join_keys(
        store(annotations), {name: col(name) for name in key_names}
    )
    join_condition = reduce(
        and_,
        (col(lhs) == col(rhs) for lhs, rhs in zip(left_keys, right_keys, strict=True)),
    )
    return (
        left,
        right.withColumnsRenamed(
            {name: _temp_column_name() for name in annotations.columns}
        ),
        join_condition,
    )


def _key_expressions() -> dict[str, Column]:
    return {"doc_id": col("doc_id").cast("bigint"), "variant": xxhash64("text")}


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
