from random import Random

import pytest
from pyspark.sql.functions import col, length, lit

from rooftally.llm.fingerprints import (
    ScaledSketch,
    compare_versions,
    containment_in_corpus,
    fingerprint,
)
from tests.llm import slow
from tests.llm.texts import (
    row_multiset,
    replace_random_words,
    generate_text,
    table,
    with_conflicting_columns,
)

TEXT_PAIR_SCHEMA = "doc_id bigint, text string, other string"


def test_sketch_equals_shingle_hashes_below_threshold(spark):
    docs_df = table(spark, [(0, generate_text(Random(1), 100_000))])
    all_hashes, sketch = (
        fingerprint(docs_df, ScaledSketch(scale=scale)).first().sketch
        for scale in (1, 8)
    )
    assert len(all_hashes) == 99_996 and sketch == [
        value for value in all_hashes if value < 2**60
    ]
    assert len(sketch) == pytest.approx(12_500, rel=0.03)


def test_containment_and_jaccard_estimates_are_accurate_across_length_ratios(spark):
    rng = Random(2)
    excerpt = generate_text(rng, 2000)
    text = generate_text(rng, 4000)
    long_texts = [
        f"{generate_text(rng, 60_000)} {excerpt}",
        f"{excerpt[: len(excerpt) // 2]} {generate_text(rng, 60_000)}",
    ]
    pairs = [(excerpt, long_text) for long_text in long_texts] + [
        (text, replace_random_words(rng, text, n)) for n in (0, 100, 500, 4000)
    ]
    for row in compare_versions(
        table(spark, [(0, *pair) for pair in pairs], TEXT_PAIR_SCHEMA), ["other"]
    ).collect():
        left, right = (
            slow.shingles(version.split(), 5) for version in (row.text, row.other)
        )
        assert row.within_other == pytest.approx(
            len(left & right) / len(left), abs=0 if left <= right else 0.08
        )
        assert row.near_other == pytest.approx(
            len(left & right) / len(left | right), abs=0.06
        )


def test_merged_sketches_equal_full_text_sketch(spark):
    rng, sketcher = Random(3), ScaledSketch()
    word_lists = [
        generate_text(rng, n_words).split() for n_words in (*[8] * 20, 30, 3000)
    ]
    text_splits = [
        (" ".join(words), " ".join(words[:6]), " ".join(words[2:]))
        for words in word_lists
    ]
    full_sketch, first_sketch, second_sketch = (
        sketcher.of(col(name)) for name in ("whole", "first", "second")
    )
    texts_df = table(spark, text_splits, "whole string, first string, second string")
    rows = texts_df.select(
        full_sketch, sketcher.merge(first_sketch, second_sketch)
    ).collect()
    assert all(expected and expected == merged for expected, merged in rows)


def test_containment_in_merged_corpus(spark):
    rng = Random(4)
    first_text = generate_text(rng, 1500)
    second_text = generate_text(rng, 1500)
    rows = [
        (1, first_text),
        (1, first_text),
        (None, f"{second_text} {generate_text(rng, 1500)}"),
        (3, generate_text(rng, 500)),
        (4, None),
    ]
    docs_df = with_conflicting_columns(table(spark, rows))
    corpus_df = table(spark, [(7, first_text), (8, second_text), (9, None)])
    actual = row_multiset(
        containment_in_corpus(docs_df, corpus_df), "doc_id", "containment"
    )
    assert actual.total() == 5 and dict(actual.keys()) == {
        1: 1.0,
        None: pytest.approx(0.5, abs=0.08),
        3: 0.0,
        4: None,
    }


def test_compare_versions_handles_edge_case_rows(spark):
    rows = [
        (1, None, ""),
        *[(2, "One word", "one\nWORD")] * 2,
        (None, "one", "two"),
        (4, " ", "one"),
    ]
    compared_df = compare_versions(
        with_conflicting_columns(table(spark, rows, TEXT_PAIR_SCHEMA)).withColumn(
            "sketch", lit(0)
        ),
        ["other"],
    )
    result_df = compared_df.withColumn("digits", length("fingerprint"))
    expected = {(1, 0, 1.0): 1, (2, 16, 1.0): 2, (None, 16, 0.0): 1, (4, 0, 0.0): 1}
    assert row_multiset(result_df, "doc_id", "digits", "near_other") == expected
    assert not row_multiset(
        compare_versions(table(spark, [], TEXT_PAIR_SCHEMA), ["other"]), "fingerprint"
    )
