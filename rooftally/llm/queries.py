"""Queries that run each corpus operator on a folder of tables, summarizing large outputs as counts and digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from rooftally.llm import bpe, recipe
from rooftally.llm.corpus import in_fold, read_corpus_table, read_documents, text_bytes
from rooftally.llm.decontamination import find_overlap
from rooftally.llm.language import fit_language_model, identify_languages
from rooftally.llm.lines import drop_common_lines
from rooftally.llm.near_duplicates import NearDedupSettings, group_near_duplicates
from rooftally.llm.passages import drop_shared_passages
from rooftally.llm.pii import find_personal_data, fit_pii_model, build_training_examples
from rooftally.llm.pii_candidates import STRICT_KINDS
from rooftally.llm.repeats import drop_repeated_bytes
from rooftally.llm.toxicity import score_toxicity


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, folder)
    held_out = in_fold(2, 4)
    model = fit_language_model(docs.where(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the PII spans in each document. The counts and digest cover strict format matches only."""
    docs = read_documents(spark, folder)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    return find_personal_data(
        docs, fit_pii_model(build_training_examples(docs))
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in STRICT_KINDS
        ),
        sha2(serialize_spans(filter_spans(*STRICT_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = bpe.encode_with_digests(
        read_documents(spark, folder), recipe.load_word_vocabulary()
    )
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, holding out the labels of a third of the documents from training."""
    scored = score_toxicity(
        read_documents(spark, folder), recipe.build_toxicity_model(spark, folder)
    )
    return scored.select(
        "doc_id", recipe.is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that also appear in a document with a lower doc_id, and count the removed words."""
    cleaned = drop_shared_passages(read_documents(spark, folder))
    return cleaned.select("doc_id", "n_words", "n_removed", "n_spans", "text")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with the benchmark and summarize the matching items."""
    docs = read_documents(spark, folder)
    return find_overlap(
        docs,
        recipe.build_temp_index(docs),
        read_corpus_table(spark, folder, "benchmark"),
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with Jaccard similarity >= 0.85 on three-word shingles."""
    grouped = group_near_duplicates(
        read_documents(spark, folder),
        NearDedupSettings(shingle_words=3, threshold=0.85),
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Keep lines shared by three or more documents only in the last one, and summarize each document's result."""
    cleaned = drop_common_lines(
        read_documents(spark, folder), recipe.LINE_DEDUP_SETTINGS
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2(text_bytes(), 256).alias("kept_sha256")
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every 400-byte substring that occurs more than once, and summarize each document's result."""
    return drop_repeated_bytes(read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
