"""Detection and redaction of personally identifiable information (PII).

Emails, IPv4 addresses, Luhn-valid card numbers and international phone numbers are detected by strict format rules.
For other PII, high-recall patterns generate overlapping candidate spans, boosted trees score each candidate on its
format and context, and a calibrated per-kind threshold decides which to accept.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from rooftally.llm.batches import Row, batch_udf
from rooftally.llm.boosting import BoostedTrees, Calibration, threshold_for_precision
from rooftally.llm.corpus import text_string
from rooftally.llm.pii_candidates import (
    STRICT_KINDS,
    CANDIDATE_KINDS,
    Span,
    find_strict_spans,
    find_candidate_lines,
    features,
    find_candidate_spans,
)
from rooftally.llm.pii_examples import generate_synthetic_examples
from rooftally.llm.sampling import balanced_sample, sample_excerpt
from rooftally.runtime import create_small_df

PII_KINDS = (*STRICT_KINDS, *CANDIDATE_KINDS)

_PROSE_CHARS = 400
_CANDIDATE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class PiiSettings:
    """Training settings: the sample size limit, boosting hyperparameters and target `precision` for each PII kind."""

    max_texts: int = 4000
    n_trees: int = 80
    depth: int = 5
    rate: float = 0.4
    precision: float = 0.95
    seed: int = 0


@dataclass(frozen=True)
class PiiModel:
    """Boosted-tree classifier for candidate spans, with a calibrated probability threshold for each PII kind."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]

    def spans(self, text: str) -> list[Row]:
        """Return all strict matches, plus the top-scoring accepted candidates that overlap no other selected span."""
        lines = list(find_candidate_lines(text))
        selected = {
            span: 1.0 for line in lines for span in find_strict_spans(text, *line)
        }
        covered = np.zeros(len(text), bool)
        for span in selected:
            covered[span.start : span.end] = True
        accepted = dict(self._accepted(text, lines))
        for span in sorted(
            accepted,
            key=lambda span: (-accepted[span], span.start - span.end, span.start),
        ):
            if not covered[span.start : span.end].any():
                covered[span.start : span.end] = True
                selected[span] = accepted[span]
        sorted_spans = sorted(
            selected, key=lambda span: (span.start, PII_KINDS.index(span.kind))
        )
        return [span._asdict() | {"chance": selected[span]} for span in sorted_spans]

    def _accepted(
        self, text: str, lines: list[tuple[int, int]]
    ) -> Iterator[tuple[Span, float]]:
        for candidates in batched(
            (span for line in lines for span in find_candidate_spans(text, *line)),
            _CANDIDATE_BATCH_SIZE,
        ):
            margins = self.trees.margins(
                np.array([features(text, span) for span in candidates], float)
            )
            scored = zip(
                candidates, self.calibration.chances(margins).tolist(), strict=True
            )
            yield from (
                (span, probability)
                for span, probability in scored
                if probability >= self.thresholds[span.kind]
            )


def build_training_examples(
    docs: DataFrame, settings: PiiSettings = PiiSettings()
) -> DataFrame:
    """Build annotated texts for `fit_pii_model` by inserting synthetic PII and hard negatives into a corpus sample."""
    key = xxhash64("text").alias("key")
    labels = docs.select(key, lit(0).alias("label"))
    values = docs.select(
        key, sample_excerpt(text_string(), _PROSE_CHARS).alias("value")
    )
    sample_texts = sorted(
        row.value
        for row in balanced_sample(labels, values, settings.max_texts).collect()
    )
    examples = generate_synthetic_examples(
        sample_texts, settings.max_texts, settings.seed
    )
    schema = "text string, personal array<struct<kind: string, start: int, end: int>>"
    return create_small_df(docs.sparkSession, examples, schema)


def fit_pii_model(
    annotated: DataFrame, settings: PiiSettings = PiiSettings()
) -> PiiModel:
    """Train on at most `max_texts` short annotated texts, whose `personal` column lists the PII spans.

    A candidate is labeled positive if it exactly matches an annotated span. Three quarters of the texts are used to
    fit the trees, and the rest are held out for calibration.
    """
    examples_df = annotated.select(text_string().alias("text"), "personal")
    examples = (
        examples_df.orderBy(xxhash64("text"), "personal")
        .limit(settings.max_texts)
        .collect()
    )
    candidates = [
        (features(text, span), span in (pii_spans or ()), span.kind, index % 4 == 3)
        for index, (text, pii_spans) in enumerate(examples)
        for line in find_candidate_lines(text)
        for span in find_candidate_spans(text, *line)
    ]
    if all(held_out for *_, held_out in candidates):
        raise ValueError(
            "The annotated texts hold nothing that looks like personal data."
        )
    feature_matrix, labels, kinds, held_out = map(
        np.array, zip(*candidates, strict=True)
    )
    trees = BoostedTrees.fit(
        feature_matrix[~held_out],
        labels[~held_out],
        settings.n_trees,
        settings.depth,
        settings.rate,
    )
    margins, labels, kinds = (
        trees.margins(feature_matrix[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    calibration = Calibration.fit(margins, labels)
    probabilities = calibration.chances(margins)
    thresholds = {
        kind: threshold_for_precision(
            probabilities[kinds == kind], labels[kinds == kind], settings.precision
        )
        for kind in CANDIDATE_KINDS
    }
    return PiiModel(trees, calibration, thresholds)


def find_personal_data(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add `spans` and `redacted`, the text with each span replaced by a tag such as [EMAIL]. Requires no shuffle.

    Each span has a `kind`, `start` and `end` offsets in code points, and a probability (`chance`), which is 1 for
    `STRICT_KINDS`. Spans are sorted by start, then in `PII_KINDS` order. Strict matches of different kinds may
    overlap, in which case they share the first one's tag. Null or empty text yields no spans and an empty `redacted`.
    """
    detect_udf = batch_udf(
        model.spans, "array<struct<kind: string, start: int, end: int, chance: double>>"
    )
    redact_udf = batch_udf(_redact_spans, "string")
    return docs.withColumn("spans", detect_udf(text_string())).withColumn(
        "redacted", redact_udf(text_string(), "spans")
    )


def _redact_spans(text: str, spans: list[Row]) -> str:
    parts, position = [], 0
    for span in spans:
        if span["start"] >= position:
            parts += [text[position : span["start"]], f"[{span['kind'].upper()}]"]
        position = max(position, span["end"])
    return "".join([*parts, text[position:]])
