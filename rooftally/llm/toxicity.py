"""Document toxicity scoring with a factorization machine over hashed words and word stems."""

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, explode, log, when
from xxhash import xxh32_intdigest

from rooftally.llm.batches import batch_udf
from rooftally.llm.corpus import text_string
from rooftally.llm.factorization import FactorizationMachine, TrainingSettings
from rooftally.llm.memo import BoundedCache
from rooftally.llm.sampling import balanced_sample
from rooftally.llm.steps import store, store_with_metrics

TOXICITY_THRESHOLD = 0.7

_WORD_PATTERN = re.compile(r"\w+")
# Word prefixes of these lengths are also terms, so the model generalises to unseen forms of a toxic word.
_STEM_LENGTHS = (3, 4, 5, 6, 7)
# Term frequency saturation: a feature reaches 0.5 at two occurrences, plus one per this many words of text.
_SATURATION_WORDS = 60


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for training the model on at most `max_texts` labelled documents.

    The features are the `telling_terms` terms most associated with toxicity and the `common_terms` most frequent
    terms, which may matter in pairwise interactions even if they are not predictive on their own.
    """

    max_texts: int = 8000
    telling_terms: int = 512
    common_terms: int = 256
    training: TrainingSettings = TrainingSettings()


@dataclass(frozen=True)
class ToxicityModel:
    """A trained factorization machine and its mapping from term hash to feature index."""

    features: dict[int, int]
    machine: FactorizationMachine


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a binary classifier for `labels.toxic` on a size-limited, class-balanced sample of the labelled `docs`.

    Terms with weaker evidence are regularised more strongly, so few labels are needed. Labels other than 0 or 1,
    null ids and ids without a document are ignored. An id with both labels is treated as toxic.
    """
    key = col("doc_id").alias("key")
    valid_labels = (
        labels.where(col("toxic").isin(0, 1))
        .groupBy(key)
        .agg(F.max("toxic").alias("label"))
    )
    sample_df = balanced_sample(
        valid_labels, docs.select(key, text_string().alias("value")), settings.max_texts
    )
    train_df, counts = store_with_metrics(
        sample_df, texts=F.count("*"), toxic=count_if(col("label") == 1)
    )
    term_scores = _select_terms(train_df, counts["texts"], counts["toxic"], settings)
    features = {term: index for index, term in enumerate(term_scores)}
    featurise = _make_featuriser(features)

    def to_dense_bytes(text: str) -> bytes:
        vector = np.zeros(len(features), np.float32)
        vector.put(*featurise(text))
        return vector.tobytes()

    examples = sorted(
        train_df.select("label", batch_udf(to_dense_bytes, "binary")("value")).collect()
    )
    vectors = np.frombuffer(b"".join(row for _, row in examples), np.float32).reshape(
        len(examples), len(features)
    )
    targets = np.array([label for label, _ in examples], np.float32)
    penalties = 1 / (1 + np.fromiter(term_scores.values(), np.float32) ** 2)
    return ToxicityModel(
        features,
        FactorizationMachine.fit(vectors, targets, penalties, settings.training),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`) without a shuffle.

    Null texts and texts without words are scored from the intercept alone. A model fitted on no labels returns 0.5.
    """
    return docs.withColumn("score", _score_column(model)).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, with the schema unchanged."""
    return docs.where(_score_column(model) < threshold)


def _tokenize(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.lower())


def _hash_terms(word: str) -> list[int]:
    stems = (f"{word[:length]}*" for length in _STEM_LENGTHS if length <= len(word))
    return [xxh32_intdigest(term.encode()) for term in (word, *stems)]


def _make_featuriser(
    features: dict[int, int],
) -> Callable[[str], tuple[np.ndarray, np.ndarray]]:
    """Return a function that maps a text to sparse feature indices and saturated term frequencies below 1."""
    feature_cache = BoundedCache(
        lambda word: tuple(
            features[term] for term in _hash_terms(word) if term in features
        )
    )

    def featurise(text: str) -> tuple[np.ndarray, np.ndarray]:
        words = _tokenize(text)
        counts_by_feature = Counter(
            chain.from_iterable(map(feature_cache.__getitem__, words))
        )
        counts = np.fromiter(counts_by_feature.values(), float)
        return np.fromiter(counts_by_feature, int), counts / (
            counts + 2 + len(words) / _SATURATION_WORDS
        )

    return featurise


def _score_column(model: ToxicityModel) -> Column:
    featurise = _make_featuriser(model.features)

    def score_text(text: str) -> float:
        indices, values = featurise(text)
        return float(model.machine.restricted(indices).chances(values))

    return batch_udf(score_text, "double")(text_string())


def _select_terms(
    train_df: DataFrame, n_texts: int, n_toxic: int, settings: ToxicitySettings
) -> dict[int, float]:
    """Select the most predictive and the most frequent terms, and map each to its toxicity association score.

    The score is the log-likelihood ratio of per-label rates against a single pooled rate, or 0 if the term is
    not more frequent in toxic texts.
    """
    term_cache = BoundedCache(_hash_terms)

    def extract_terms(text: str) -> list[int]:
        return list(
            set(chain.from_iterable(map(term_cache.__getitem__, _tokenize(text))))
        )

    def log_lik(hits: Column, trials: int) -> Column:
        return sum(
            when(count > 0, count * log(count / trials)).otherwise(0)
            for count in (hits, trials - hits)
        )

    doc_freq = F.count("*")
    toxic_freq = F.sum("label")
    llr = (
        log_lik(toxic_freq, n_toxic)
        + log_lik(doc_freq - toxic_freq, n_texts - n_toxic)
        - log_lik(doc_freq, n_texts)
    )
    score = when(toxic_freq * n_texts > doc_freq * n_toxic, llr).otherwise(0.0)
    occurrences = train_df.select(
        "label",
        explode(batch_udf(extract_terms, "array<bigint>")("value")).alias("term"),
    )
    term_stats = occurrences.groupBy("term").agg(
        score.alias("evidence"), doc_freq.alias("texts")
    )
    candidates = store(term_stats.where("texts > 1"))
    predictive_terms = candidates.orderBy(desc("evidence"), "term").limit(
        settings.telling_terms
    )
    common_terms = candidates.orderBy(desc("texts"), "term").limit(
        settings.common_terms
    )
    return dict(
        sorted(
            predictive_terms.union(common_terms).select("term", "evidence").collect()
        )
    )
