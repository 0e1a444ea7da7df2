from random import Random

import numpy as np
import pytest

from rooftally.llm.convnet import ByteConvNet
from rooftally.llm.language import (
    LanguageSettings,
    fit_language_model,
    identify_languages,
)
from rooftally.llm.sampling import balanced_sample
from tests.llm.texts import row_multiset, generate_text, table, with_conflicting_columns

DOC_SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic languages. The first two share an alphabet, so only letter order distinguishes them.
SYLLABLES_BY_LANGUAGE = {
    "cv": ["ka", "to", "mi", "ru"],
    "vc": ["ak", "ot", "im", "ur"],
    "el": ["λα", "με", "νο"],
}
FAST_SETTINGS = LanguageSettings(steps=150)


def generate_labelled_docs(seed, docs_per_lang):
    rng = Random(seed)
    doc_specs = (
        (doc_id, lang, rng.randint(3, 60))
        for doc_id in range(docs_per_lang)
        for lang in SYLLABLES_BY_LANGUAGE
    )
    return [
        (doc_id, generate_text(rng, n_words, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for doc_id, lang, n_words in doc_specs
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, None, "cv"),
        (1, "123", "xx"),
        (2, "kato", None),
        *[(3, "kato miru", "cv")] * 200,
    ]
    return fit_language_model(
        with_conflicting_columns(
            table(spark, generate_labelled_docs(1, 40) + edge_case_rows, DOC_SCHEMA)
        ),
        FAST_SETTINGS,
    )


def test_identifies_language_of_held_out_texts(spark, model):
    rows = identify_languages(
        table(spark, generate_labelled_docs(2, 50), DOC_SCHEMA), model
    ).collect()
    assert model.languages == ("cv", "el", "vc")
    assert all(row.lang_pred == row.lang and 0.8 < row.score <= 1 for row in rows)


def test_handles_edge_case_rows_and_scores_full_text(spark, model):
    rng = Random(3)
    mixed_text = f"{generate_text(rng, 10_000, SYLLABLES_BY_LANGUAGE['cv'])} {generate_text(rng, 30_000, SYLLABLES_BY_LANGUAGE['vc'])}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (4, "ΛΑΜΕ"),
        (4, "ΛΑΜΕ"),
        (None, mixed_text),
    ]
    actual = row_multiset(
        identify_languages(with_conflicting_columns(table(spark, rows)), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    expected = {
        4: ("el", pytest.approx(1, abs=0.1)),
        None: ("vc", pytest.approx(0.75, abs=0.02)),
    }
    expected |= dict.fromkeys((1, 2, 3), ("und", 0))
    assert (
        actual.total() == len(rows)
        and {doc_id: (lang, score) for doc_id, lang, score in actual} == expected
    )


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0)), ([(1, "kato", "cv")], ("cv", 1.0))]
)
def test_handles_empty_and_single_language_training_sets(spark, rows, expected):
    model = fit_language_model(table(spark, rows, DOC_SCHEMA), FAST_SETTINGS)
    assert row_multiset(
        identify_languages(table(spark, [(1, "word")]), model), "lang_pred", "score"
    ) == {expected: 1}
    assert not row_multiset(
        identify_languages(table(spark, []), model), "lang_pred", "score"
    )


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(0)
    untrained = ByteConvNet.untrained((2, 3), 4, 3, rng)
    *filter_banks, biases, weights, intercepts = (
        parameter.astype(float) for parameter in untrained.parameters
    )
    network = ByteConvNet(tuple(filter_banks), biases, weights, intercepts)
    windows = rng.integers(256, size=(6, 12), dtype=np.uint8)
    labels = rng.integers(3, size=6)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, labels)
    ):
        perturbation = rng.normal(0, 1e-7, parameter.shape)
        loss_before = compute_loss()
        parameter += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    labels = ["rare"] * 300 + ["usual"] * 8700
    labelled_df = table(
        spark, enumerate(labels), "key bigint, label string"
    ).selectExpr("*", "key AS value")
    baseline, repartitioned = (
        row_multiset(
            balanced_sample(df.drop("value"), df.drop("label"), 200), "label", "value"
        )
        for df in (labelled_df, labelled_df.repartition(7))
    )
    assert (
        baseline == repartitioned
        and 160 < len(baseline) <= 200
        and 70 < sum(label == "rare" for label, _ in baseline) < 130
    )
