"""Tests for toxicity classification. All insults and group names are synthetic nonsense words."""

from random import Random

import numpy as np
import pytest

from rooftally.llm.factorization import FactorizationMachine, TrainingSettings
from rooftally.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.texts import (
    row_multiset,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_text_with_terms(rng, terms, n_words):
    tokens = words(rng, n_words) + terms
    rng.shuffle(tokens)
    return " ".join(tokens)


def fit_model(spark, examples, extra_labels=(), settings=ToxicitySettings()):
    docs_df = with_conflicting_columns(
        table(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)])
    )
    labels_df = table(
        spark,
        [
            *((doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples)),
            *extra_labels,
        ],
        LABEL_SCHEMA,
    )
    return fit_toxicity_model(docs_df, with_conflicting_columns(labels_df), settings)


def compute_accuracy(spark, model, examples):
    scored_rows = score_toxicity(
        table(spark, examples, "text string, toxic int"), model
    ).collect()
    return np.mean([row.predicted == row.toxic for row in scored_rows])


def generate_toxicity_examples(seed, n_examples):
    rng = Random(seed)
    for index in range(n_examples):
        toxic, n_words = int(index % 8 == 0), rng.randint(20, 400)
        insults = [
            rng.choice(("Xylo", "qwhy")) + suffix
            for suffix in words(rng, toxic * (2 + n_words // 60))
        ]
        yield generate_text_with_terms(rng, insults, n_words), toxic


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(
        spark,
        [*generate_toxicity_examples(1, 300), (None, 0), ("", None)],
        [(0, 0), (1, 0), (None, 1), (9999, 1), (2, 7)],
    )


def test_detects_unseen_insult_variants_without_false_positives(spark, model):
    assert compute_accuracy(spark, model, list(generate_toxicity_examples(2, 300))) == 1


def test_learns_pairwise_interactions_that_linear_model_misses(spark):
    def generate_examples(seed):
        """Generate examples in which each slur is toxic when paired with one group and non-toxic with the other."""
        rng = Random(seed)
        index_pairs = ((rng.randrange(2), rng.randrange(2)) for _ in range(1000))
        slurs, groups = ("xylo", "qwhy"), ("joch", "wyck")
        return [
            (
                generate_text_with_terms(rng, [slurs[slur_idx], groups[group_idx]], 20),
                int(slur_idx == group_idx),
            )
            for slur_idx, group_idx in index_pairs
        ]

    linear_settings = ToxicitySettings(training=TrainingSettings(rank=0))
    assert (
        compute_accuracy(
            spark, fit_model(spark, generate_examples(1)), generate_examples(2)
        )
        > 0.98
    )
    assert (
        compute_accuracy(
            spark,
            fit_model(spark, generate_examples(1), settings=linear_settings),
            generate_examples(2),
        )
        < 0.6
    )


def test_handles_edge_case_rows_and_scores_full_text(spark, model):
    clean_text = generate_text(Random(3), 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "xylo qwhy"),
        (3, "xylo qwhy"),
        (None, clean_text),
        (5, clean_text + " xylo qwhy" * 600),
    ]
    docs_df = with_conflicting_columns(table(spark, rows))
    scored_rows = row_multiset(
        score_toxicity(docs_df, model), "doc_id", "score", "predicted"
    )
    assert scored_rows.total() == len(rows)
    assert all(
        0 <= score <= 1 and predicted == (doc_id in (3, 5))
        for doc_id, score, predicted in scored_rows
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and row_multiset(
        filtered_df, "doc_id"
    ) == {(1,): 1, (2,): 1, (None,): 1}


@pytest.mark.parametrize("examples", [[], [("all is calm", 0), ("all is well", 0)]])
def test_flags_nothing_when_trained_without_toxic_examples(spark, examples):
    model = fit_model(spark, examples)
    assert compute_accuracy(spark, model, [("all is xylo", 0), (None, 0)]) == 1
    assert not row_multiset(score_toxicity(table(spark, []), model), "score")


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradient():
    rng = np.random.default_rng(0)
    fm = FactorizationMachine(
        rng.normal(size=1), rng.normal(size=5), rng.normal(size=(5, 3))
    )
    features = rng.random((8, 5))
    labels = rng.integers(2, size=8)
    interactions = np.einsum(
        "ri,ij,rj->r", features, np.triu(fm.factors @ fm.factors.T, 1), features
    )
    assert fm.chances(features) == pytest.approx(
        1 / (1 + np.exp(-fm.intercept - features @ fm.weights - interactions))
    )

    def compute_log_loss():
        return -np.log(np.abs(1 - labels - fm.chances(features))).mean()

    parameters = (fm.intercept, fm.weights, fm.factors)
    for parameter, gradient in zip(parameters, fm.gradients(features, labels)):
        perturbation = rng.normal(0, 1e-7, parameter.shape)
        loss_before = compute_log_loss()
        parameter += perturbation
        assert compute_log_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
