from collections import Counter
from random import Random

import pytest

from rooftally.llm.passages import PassageDedupSettings, drop_shared_passages
from tests.llm import slow
from tests.llm.texts import (
    row_multiset,
    replace_random_words,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)

RESULT_COLUMNS = ("doc_id", "text", "n_words", "n_removed", "n_spans")


@pytest.mark.parametrize("block_shingles", [16_384, 1000])
def test_paragraph_clusters_match_brute_force(spark, block_shingles):
    rng = Random(1)
    base_texts = [generate_text(rng, 150) for _ in range(4)]
    paragraphs = [
        replace_random_words(rng, rng.choice(base_texts), rng.randint(0, 5))
        for _ in range(100)
    ]
    rows = list(
        enumerate(
            f"{generate_text(rng, 40)}\n{paragraph}\n{generate_text(rng, 9)}"
            for paragraph in paragraphs
        )
    )
    result = drop_shared_passages(
        table(spark, rows), PassageDedupSettings(block_shingles=block_shingles)
    ).collect()

    clusters = slow.classes(
        [slow.shingles(paragraph.split(), 5) for paragraph in paragraphs], 80
    )
    canonical_ids = {
        row.doc_id: removal.kept_in
        for row in result
        for removal in row.removals
        if (removal.start, removal.end) == (40, 190)
    }
    assert canonical_ids == {
        doc_id: min(cluster)
        for doc_id, cluster in enumerate(clusters)
        if doc_id != min(cluster)
    }
    assert 20 < len(canonical_ids) < 96


def test_detects_duplicate_fifty_word_passage_at_any_offset(spark):
    rng = Random(2)
    rows = []
    for passage in (words(rng, 50) for _ in range(25)):
        for _ in range(3):
            wrapped = "".join(word + rng.choice("      \n") for word in passage)
            prefix, suffix = (generate_text(rng, rng.randint(1, 90)) for _ in range(2))
            rows.append((len(rows), f"{prefix} {wrapped}{suffix}"))
    for row in drop_shared_passages(table(spark, rows)).collect():
        if row.doc_id % 3:
            assert (
                32 <= row.n_removed <= 50
                and len(row.text.split()) == row.n_words - row.n_removed
            )
        else:
            assert row.text == rows[row.doc_id][1] and row.removals == []


def test_handles_edge_case_rows(spark):
    rng = Random(3)
    shared_text = generate_text(rng, 60)
    unique_text = generate_text(rng, 60)
    short_text = generate_text(rng, 31)
    long_text = generate_text(rng, 80_000)
    cases = [
        (
            (1, f"first\n{shared_text}\n{short_text}"),
            (f"first\n{shared_text}\n{short_text}", 92, 0, 0),
        ),
        (
            (2, f" head \n\n{shared_text.replace('a', 'A')}\ntail "),
            (" head\ntail ", 62, 60, 1),
        ),
        ((3, shared_text), ("", 60, 60, 1)),
        ((3, shared_text), ("", 60, 60, 1)),
        ((None, f"{shared_text}\nend"), ("end", 61, 60, 1)),
        ((4, short_text), (short_text, 31, 0, 0)),
        (
            (5, f"{unique_text}\n{unique_text}"),
            (f"{unique_text}\n{unique_text}", 120, 0, 0),
        ),
        ((5, unique_text), (unique_text, 60, 0, 0)),
        ((6, None), (None, 0, 0, 0)),
        ((7, ""), ("", 0, 0, 0)),
        ((8, long_text), (long_text, 80_000, 0, 0)),
        ((9, replace_random_words(rng, long_text, 200)), ("", 80_000, 80_000, 1)),
        ((10, "la " * 900), ("la " * 900, 900, 0, 0)),
        ((11, "la\n" * 700), ("", 700, 700, 1)),
    ]
    result_df = drop_shared_passages(
        with_conflicting_columns(table(spark, [row for row, _ in cases]))
    )
    assert row_multiset(result_df, *RESULT_COLUMNS) == Counter(
        (doc_id, *expected) for (doc_id, _), expected in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert not row_multiset(drop_shared_passages(table(spark, [])), *RESULT_COLUMNS)
