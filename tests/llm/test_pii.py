"""Tests for PII detection. All addresses, numbers and credentials are synthetic."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftally.llm.boosting import BoostedTrees, Calibration, threshold_for_precision
from rooftally.llm.pii import find_personal_data, fit_pii_model, build_training_examples
from rooftally.llm.pii_examples import generate_synthetic_examples
from tests.llm import slow
from tests.llm.texts import row_multiset, generate_text, table, with_conflicting_columns

FRAGMENTS = [
    *"a Z . - _ + @ ( ) é 😀 0 1 25 256 0001 4111 1111 a@b.c 1.2.3 +1 4111111111111111".split(),
    " ",
    "\n",
]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    docs_df = table(
        spark,
        [(None, None), *((doc_id, generate_text(rng, 90)) for doc_id in range(50))],
    )
    return fit_pii_model(build_training_examples(docs_df))


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_high_confidence_spans_match_reference_and_other_spans_do_not_overlap(
    model, text
):
    spans = [(span["kind"], span["start"], span["end"]) for span in model.spans(text)]
    high_confidence_spans = slow.find_high_confidence_pii(text)
    assert [
        span for span in spans if span[0] in ("email", "ip", "card", "phone")
    ] == high_confidence_spans
    for extra_span in set(spans) - set(high_confidence_spans):
        assert all(
            end <= extra_span[1] or extra_span[2] <= start
            for _, start, end in set(spans) - {extra_span}
        )


@pytest.mark.parametrize(
    "before, value, after, kind",
    [
        ("she paid with ", "4111111111111112", " on Monday", "account"),
        ("send it to ", "GB82 WEST 1234 5698 7654 32", ", please", "account"),
        ("reach me on ", "(415) 555-0134", " tonight", "contact"),
        ("phone: ", "4155550134", "", "contact"),
        ("write to ", "kim.lee [at] example [dot] org", " soon", "contact"),
        ("seen from ", "2001:db8:85a3:0:0:8a2e:370:7334", ".", "host"),
        ("it reads ", "078-05-1120", " there", "identity"),
        ('token = "', "0123456789abcdef0123456789abcdef01234567", '"', "secret"),
        ("commit ", "0123456789abcdef0123456789abcdef01234567", "", None),
        ("order no. ", "4111111111111112", "", None),
        ("about ", "4155550134", " people", None),
        ("on ", "2021-03-14", " at 12:25:31", None),
        ("licensed under CC BY ", "4.0", ".", None),
    ],
)
def test_classifies_spans_by_format_and_context(model, before, value, after, kind):
    text = before + value + after
    detected = [
        (span["kind"], text[span["start"] : span["end"]]) for span in model.spans(text)
    ]
    assert detected == ([(kind, value)] if kind else [])


def test_precision_and_recall_on_held_out_examples(model):
    true_positives = n_predicted = n_expected = 0
    for text, expected_spans in generate_synthetic_examples(
        [generate_text(Random(2), 300)], 1500, seed=99
    ):
        if not slow.find_high_confidence_pii(text):
            predicted_spans = {
                (span["kind"], span["start"], span["end"]) for span in model.spans(text)
            }
            true_positives = true_positives + len(predicted_spans & set(expected_spans))
            n_predicted = n_predicted + len(predicted_spans)
            n_expected = n_expected + len(expected_spans)
    assert true_positives / n_predicted > 0.97 and true_positives / n_expected > 0.97


def test_handles_edge_case_rows(spark, model):
    long_text = f"{'a' * 300_000} {'1' * 300_000} {'1 ' * 3000}@"
    cases = {
        None: "",
        "": "",
        "😀 a@b.cd, 10.0.0.1": "😀 [EMAIL], [IP]",
        "1.2.3.4@b.cd!": "[EMAIL]!",
    }
    cases[f"{long_text} a@b.cd"] = f"{long_text} [EMAIL]"
    docs_df = with_conflicting_columns(
        table(spark, [(doc_id, text) for doc_id in (1, 1, None) for text in cases])
    )
    assert row_multiset(
        find_personal_data(docs_df, model), "text", "redacted"
    ) == dict.fromkeys(cases.items(), 3)


def test_fits_model_on_empty_input(spark):
    empty_df = table(spark, [])
    assert not row_multiset(
        find_personal_data(empty_df, fit_pii_model(build_training_examples(empty_df))),
        "spans",
    )


def test_calibrated_trees_recover_true_probabilities():
    rng = np.random.default_rng(0)
    features = rng.integers(10, size=(9000, 4)).astype(float)
    true_probabilities = np.where(
        (features[:, 0] > 3) != (features[:, 1] > 5), 0.9, 0.2
    )
    labels = rng.random(len(features)) < true_probabilities
    trees = BoostedTrees.fit(
        features[:6000], labels[:6000], n_trees=10, depth=2, rate=0.1
    )
    margins = trees.margins(features[6000:])
    assert (
        np.abs(
            Calibration.fit(margins, labels[6000:]).chances(margins)
            - true_probabilities[6000:]
        ).mean()
        < 0.03
    )


def test_threshold_increases_to_meet_target_precision():
    probabilities = np.array([0.2, 0.6, 0.7, 0.8, 0.9])
    labels = np.array([True, False, True, True, True])
    assert [
        threshold_for_precision(probabilities, labels, precision)
        for precision in (0.75, 0.95)
    ] == [0.5, 0.7]
