from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import array, lit

from rooftally.llm import setsketch
from rooftally.llm.banding import Banding
from rooftally.llm.components import find_connected_components
from rooftally.llm.linking import JaccardLinker
from rooftally.llm.near_duplicates import (
    NearDedupSettings,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm import slow
from tests.llm.texts import (
    row_multiset,
    replace_random_words,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def corpus():
    rng = Random(1)
    base_text = generate_text(rng, 120)
    long_text = generate_text(rng, 60_000)
    boundary_words = words(rng, 22)
    texts = [base_text] * 30 + [
        replace_random_words(rng, base_text, rng.randint(1, 6)) for _ in range(90)
    ]
    chained_text = generate_text(rng, 100)
    texts += [
        chained_text := replace_random_words(rng, chained_text, 2) for _ in range(15)
    ]
    # Threshold boundary cases: of the first text's 20 shingles, the second shares exactly 85% and the third 80%.
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:19]),
        " ".join(boundary_words[4:]),
    ]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 50),
        None,
        None,
        "",
        " \n",
        "One",
        "one\t",
        "a b",
        "A\nB",
        "É",
        "é",
    ]
    texts += [generate_text(rng, 50) for _ in range(20)]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    return [
        *rows,
        rows[3],
        (7, "another text under a used id"),
        (None, base_text),
        (None, "no id, no copy"),
        (None, None),
    ]


@pytest.mark.parametrize("block_shingles", [16_384, 1000])
def test_groups_match_brute_force_across_block_sizes(spark, block_shingles):
    settings = NearDedupSettings(
        shingle_words=3, threshold=0.85, block_shingles=block_shingles
    )
    grouped_df = group_near_duplicates(
        with_conflicting_columns(table(spark, corpus())), settings
    )
    assert row_multiset(grouped_df, *RESULT_COLUMNS) == Counter(
        slow.find_near_duplicates(corpus(), 3, 85)
    )


def test_keeps_exactly_one_row_per_group(spark):
    docs_df = with_conflicting_columns(table(spark, corpus()))
    deduplicated_df = drop_near_duplicates(docs_df)
    expected = {
        row
        for row, (*_, is_kept) in zip(
            corpus(), slow.find_near_duplicates(corpus(), 5, 80)
        )
        if is_kept
    }
    assert deduplicated_df.columns == docs_df.columns and row_multiset(
        deduplicated_df, "doc_id", "text"
    ) == Counter(expected)


def test_empty_input_returns_no_groups(spark):
    assert not row_multiset(group_near_duplicates(table(spark, [])), *RESULT_COLUMNS)


def test_finds_all_matches_in_large_bucket_of_dissimilar_sets(spark):
    disjoint_sets = [list(range(start, start + 10)) for start in range(0, 300, 10)]
    shingles_df = table(
        spark, enumerate(disjoint_sets * 2), "node bigint, shingles array<bigint>"
    )
    nodes_df = shingles_df.select(
        "node", lit(10).alias("size"), array(lit(1)).alias("buckets")
    )
    roots_df = JaccardLinker(0.8, block_shingles=700).roots(
        nodes_df, lambda candidates_df: shingles_df
    )
    assert dict(roots_df.collect()) == {node: node - 30 for node in range(30, 60)}


def test_connected_components_of_path_and_star_graphs(spark):
    path = Random(2).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(300, 400)),
        (500, 500),
    ]
    roots_df = find_connected_components(table(spark, edges, "a bigint, b bigint"))
    assert dict(roots_df.collect()) == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(301, 400), 999], 300
    )


@pytest.mark.parametrize("sizes", [(1, 1), (3, 4000), (0, 50), (700, 900)])
def test_merged_registers_match_registers_of_union(sizes):
    left, right = np.split(
        np.random.default_rng(0).integers(2**64, size=sum(sizes), dtype=np.uint64),
        sizes[:1],
    )
    merged = setsketch.merge(
        setsketch.compute_registers(left, 256), setsketch.compute_registers(right, 256)
    )
    assert (
        merged == setsketch.compute_registers(np.concatenate([right, left]), 256)
    ).all()


@pytest.mark.parametrize(
    "only_first, both, only_second",
    [(0, 17, 3), (50, 850, 100), (300, 400, 300), (0, 100, 900)],
)
def test_joint_estimator_is_unbiased_and_no_noisier_than_register_matching(
    only_first, both, only_second
):
    true_jaccard = both / (only_first + both + only_second)
    joint_estimates = []
    naive_estimates = []
    for seed in range(300):
        elements = np.random.default_rng(seed).integers(
            2**64, size=only_first + both + only_second, dtype=np.uint64
        )
        left_registers = setsketch.compute_registers(elements[: only_first + both], 256)
        right_registers = setsketch.compute_registers(elements[only_first:], 256)
        joint_estimates.append(
            setsketch.estimate_jaccard(
                left_registers,
                only_first + both,
                right_registers[None],
                np.array([both + only_second]),
            )[0]
        )
        naive_estimates.append((left_registers == right_registers).mean())
    assert np.mean(joint_estimates) == pytest.approx(true_jaccard, abs=0.005)
    assert (
        np.std(joint_estimates)
        < 1.02 * np.std(naive_estimates)
        < 1.2 * (true_jaccard * (1 - true_jaccard) / 256) ** 0.5
    )


def test_tune_picks_most_selective_banding_that_meets_target_recall():
    banding = Banding.tune(0.85, 0.999999, 256)
    assert banding == Banding(bands=36, rows=7) and banding.recall(
        0.85
    ) >= 0.999999 > Banding(32, 8).recall(0.85)
    with pytest.raises(ValueError):
        Banding.tune(0.1, 0.999, 8)
