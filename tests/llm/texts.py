"""Synthetic text generators and DataFrame helpers for the corpus tests."""

from collections import Counter
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rooftally.runtime import create_small_df

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéü"]

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "variant note node root key start size hash term found score kept n_words".split()
)


def words(rng: Random, n_words: int, syllables: Sequence[str] = SYLLABLES) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    ]


def generate_text(
    rng: Random, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(words(rng, n_words, syllables))


def replace_random_words(rng: Random, text: str, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = words(rng, 1)[0]
    return " ".join(tokens)


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    return create_small_df(spark, rows, schema).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMN_NAMES}
        | {"source": lit(None).cast("string")}
    )


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect `columns` as a multiset of rows, asserting that any other conflicting columns present are unchanged."""
    passthrough_columns = [
        name
        for name in CONFLICTING_COLUMN_NAMES
        if name in df.columns and name not in columns
    ]
    rows = df.select(*columns, *passthrough_columns).collect()
    assert all(
        row[len(columns) :] == ("mine",) * len(passthrough_columns) for row in rows
    )
    projected_rows = (row[: len(columns)] for row in rows)
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in projected_rows
    )
