"""Training corpus pipeline: remove toxic, duplicate and benchmark-contaminated content, then tokenize the documents.

Each stage takes the session, the previous stage's output and the table directory. All stages except the last
preserve their input columns. Null and empty texts pass every filter unchanged and produce no tokens. Rows with
the same id and text are deduplicated in the near-duplicate stage. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rooftally.llm import bpe, recipe
from rooftally.llm.corpus import (
    read_corpus_table,
    read_documents,
    apply_preserving_columns,
)
from rooftally.llm.decontamination import drop_contaminated
from rooftally.llm.lines import drop_common_lines
from rooftally.llm.near_duplicates import drop_near_duplicates
from rooftally.llm.toxicity import drop_toxic
from rooftally.runtime import create_scratch_folder
from rooftally.sources.tables import publish_table


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled documents in `sf_dir`."""
    return drop_toxic(docs, recipe.build_toxicity_model(spark, sf_dir))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep lines shared by three documents only in the last one and recompute `n_chars`. No documents are dropped."""
    cleaned_df = apply_preserving_columns(
        docs, lambda df: drop_common_lines(df, recipe.LINE_DEDUP_SETTINGS)
    )
    return (
        cleaned_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, using an 80% overlap threshold on five-word shingles."""
    return drop_near_duplicates(docs)


def remove_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap the benchmark, using a 5% coverage threshold on word 13-grams."""
    return drop_contaminated(
        docs,
        recipe.build_temp_index(docs),
        read_corpus_table(spark, sf_dir, "benchmark"),
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's `token_ids`, token count and digests for integrity checks."""
    return bpe.encode_with_digests(docs, recipe.load_word_vocabulary())


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated_documents),
    ("bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, committing each result as Parquet and reading it back.

    Results are written under `output`, which defaults to a shared scratch folder kept for the application's lifetime.
    """
    docs = read_documents(spark, sf_dir)
    output_path = output or create_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = publish_table(stage(spark, docs, sf_dir), f"{output_path}/{name}")
    return docs
