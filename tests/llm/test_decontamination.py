from collections import Counter
from random import Random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import xxhash64

from rooftally.llm.decontamination import (
    OverlapSettings,
    build_index,
    drop_contaminated,
    find_overlap,
)
from tests.llm import slow
from tests.llm.texts import (
    row_multiset,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
ITEM_SCHEMA = "item_id bigint, text string"

QUESTION_WORDS = words(Random(1), 30)
BENCHMARK_ITEMS = [
    (9, " ".join(QUESTION_WORDS)),
    (10, " ".join(QUESTION_WORDS[5:20])),
    (10, "Two Words"),
    (11, "la " * 20),
    (12, "Été 42"),
    (13, "a word that no document has"),
    (None, "without any id"),
    (14, None),
    (15, "?!"),
    (9, " ".join(QUESTION_WORDS)),
]


def corpus():
    rng = Random(2)
    benchmark_ngram = " ".join(QUESTION_WORDS[:13])
    texts = [
        *(
            f"{generate_text(rng, n_filler_words)} {benchmark_ngram}"
            for n_filler_words in (247, 248)
        ),
        " ".join(QUESTION_WORDS[:12]),
        ",\n_".join(QUESTION_WORDS).replace("a", "A"),
        " ".join([*QUESTION_WORDS[:7], "inserted", *QUESTION_WORDS[7:14]]),
        " ".join([*QUESTION_WORDS[:6], "other", *QUESTION_WORDS[7:13]]),
        " ".join([QUESTION_WORDS[1], QUESTION_WORDS[0], *QUESTION_WORDS[2:13]]),
        f"{generate_text(rng, 30_000)} two-words {'la ' * 3000}",
        *(
            "words two",
            "été 42",
            "Été 42!",
            "la " * 12,
            "without any id",
            None,
            "",
            "...",
        ),
    ]
    return [*enumerate(texts), (3, texts[3]), (3, "two words"), (None, benchmark_ngram)]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    return build_index(table(spark, corpus()), str(tmp_path_factory.mktemp("index")))


@pytest.mark.parametrize(
    "rule",
    [
        OverlapSettings(),
        OverlapSettings(probe_terms=13),
        OverlapSettings(slop=1),
        OverlapSettings(4, probe_terms=1),
    ],
)
def test_phrase_and_proximity_matches_equal_brute_force(spark, index, rule):
    result_df = find_overlap(
        with_conflicting_columns(table(spark, corpus())),
        index,
        table(spark, BENCHMARK_ITEMS, ITEM_SCHEMA),
        rule,
    )
    assert row_multiset(result_df, *RESULT_COLUMNS) == Counter(
        slow.benchmark_overlap(corpus(), BENCHMARK_ITEMS, rule.window_words, rule.slop)
    )


def test_drops_contaminated_rows_with_and_without_broadcast(spark, index, any_size):
    docs_df = with_conflicting_columns(table(spark, corpus()))
    clean_df = drop_contaminated(
        docs_df, index, table(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)
    )
    expected = (
        row
        for row, (*_, is_contaminated) in zip(
            corpus(), slow.benchmark_overlap(corpus(), BENCHMARK_ITEMS, 13, 0)
        )
        if not is_contaminated
    )
    assert clean_df.columns == docs_df.columns and row_multiset(
        clean_df, "doc_id", "text"
    ) == Counter(expected)


def test_index_has_one_posting_per_word(index):
    assert index.count() == sum(
        n_words for _, n_words, *_ in slow.benchmark_overlap(corpus(), [], 13, 0)
    )


def test_postings_are_written_without_sort_aggregate_or_shuffle(
    spark, tmp_path, monkeypatch
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **options)

    docs_df = spark.range(10).selectExpr(
        "id AS doc_id", "repeat('some words ', id) AS text"
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    build_index(docs_df, str(tmp_path))
    (plan,) = plans
    assert not [
        operator for operator in ("Sort", "Aggregate", "Exchange") if operator in plan
    ]


def test_index_handles_null_empty_and_duplicate_rows(spark, tmp_path):
    docs = [
        (1, "b A b"),
        (1, "b A b"),
        (1, "a"),
        (None, "c"),
        (2, None),
        (3, ""),
        (4, "?!"),
    ]
    postings = [("b", "b A b", 0), ("a", "b A b", 1), ("b", "b A b", 2)] * 2 + [
        ("a", "a", 0),
        ("c", "c", 0),
    ]
    expected_df = table(
        spark, postings, "word string, text string, position int"
    ).select(
        xxhash64("word").alias("term"), xxhash64("text").alias("variant"), "position"
    )
    assert row_multiset(
        build_index(table(spark, docs), str(tmp_path)), *expected_df.columns
    ) == row_multiset(expected_df, *expected_df.columns)


def test_find_overlap_handles_empty_tables(spark, index, tmp_path):
    result_df = find_overlap(
        table(spark, corpus()), index, table(spark, [], ITEM_SCHEMA)
    )
    assert row_multiset(result_df, *RESULT_COLUMNS) == Counter(
        slow.benchmark_overlap(corpus(), [], 13, 0)
    )
    empty_df = table(spark, [])
    empty_index = build_index(empty_df, str(tmp_path))
    assert not row_multiset(
        find_overlap(empty_df, empty_index, table(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)),
        *RESULT_COLUMNS,
    )
