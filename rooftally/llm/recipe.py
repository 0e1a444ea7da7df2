"""Production configuration for the corpus operators, shared by the named queries and the corpus pipeline."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from rooftally.llm.corpus import in_fold, read_corpus_table, read_documents
from rooftally.llm.decontamination import build_index
from rooftally.llm.lines import LineDedupSettings
from rooftally.llm.toxicity import ToxicityModel, fit_toxicity_model
from rooftally.llm.vocabulary import Vocabulary
from rooftally.runtime import create_scratch_folder

LINE_DEDUP_SETTINGS = LineDedupSettings(min_chars=20, min_documents=3, keep="last")


def is_toxicity_holdout() -> Column:
    """Return a predicate for the third of the documents held out from toxicity model training."""
    return in_fold(1, 3)


def build_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Fit the toxicity model on the documents and labels in `folder`, excluding the holdout labels."""
    labels = read_corpus_table(spark, folder, "labels").where(~is_toxicity_holdout())
    return fit_toxicity_model(read_documents(spark, folder), labels)


def load_word_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the 49,408-token BPE vocabulary with end-of-word markers from `folder` (default: $TOKENIZER_DIR)."""
    return Vocabulary.load(
        Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def build_temp_index(docs: DataFrame) -> DataFrame:
    """Build a temporary index of the documents that lasts for the lifetime of the Spark application."""
    return build_index(docs, create_scratch_folder(docs.sparkSession, "postings"))
