"""Document language identification using a convolutional network over fixed-length byte windows."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when, xxhash64

from rooftally.llm.batches import Row, batch_udf
from rooftally.llm.convnet import ByteConvNet
from rooftally.llm.corpus import text_string, with_struct_fields
from rooftally.llm.learning import Adam
from rooftally.llm.sampling import balanced_sample, sample_excerpt

UNDETERMINED = "und"

_WINDOW_BATCH_SIZE = 48


@dataclass(frozen=True)
class LanguageSettings:
    """Network and training settings. Uses one excerpt of up to `excerpt_chars` from at most `max_texts` documents."""

    window_bytes: int = 64
    widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 24
    max_texts: int = 8000
    excerpt_chars: int = 1024
    steps: int = 800
    windows_per_step: int = 96
    rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and the language label for each output class."""

    languages: tuple[str, ...]
    network: ByteConvNet
    window_bytes: int

    def predict(self, text: str | None) -> Row:
        """Predict the language by averaging class probabilities over sliding windows.

        Windows overlap just enough for each filter to cover every position.
        """
        if text is None or not self.languages:
            return {"lang_pred": UNDETERMINED, "score": 0.0}
        content = _preprocess_text(text)
        stride = self.window_bytes - max(map(len, self.network.banks)) + 1
        padded = np.frombuffer(content + b" " * (self.window_bytes - 1), np.uint8)
        windows = sliding_window_view(padded, self.window_bytes)[::stride]
        weights = np.minimum(
            len(content) - stride * np.arange(len(windows)), stride
        ) / len(content)
        batches = (
            slice(start, start + _WINDOW_BATCH_SIZE)
            for start in range(0, len(windows), _WINDOW_BATCH_SIZE)
        )
        probabilities = sum(
            weights[batch] @ self.network.probabilities(windows[batch])
            for batch in batches
        )
        return {
            "lang_pred": self.languages[probabilities.argmax()],
            "score": min(float(probabilities.max()), 1.0),
        }


def fit_language_model(
    labelled_docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a classifier to predict `lang` from `text` on a bounded sample balanced across languages.

    Rows with a null language or no letters are ignored, and duplicate texts count once.
    """
    text = text_string()
    key = xxhash64("text", "lang")
    valid_docs = labelled_docs.where(col("lang").isNotNull() & _has_letter(text))
    labels = valid_docs.select(
        key.alias("key"), col("lang").cast("string").alias("label")
    )
    excerpts = valid_docs.select(
        key.alias("key"), sample_excerpt(text, settings.excerpt_chars).alias("value")
    )
    return _train(
        sorted(balanced_sample(labels, excerpts, settings.max_texts).collect()),
        settings,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score`, the predicted language's mean probability over the full text, without a shuffle.

    Null texts and texts with no letters get "und" and a score of 0, as do all texts if the model had no training data.
    """
    predict_udf = batch_udf(model.predict, "struct<lang_pred: string, score: double>")
    return with_struct_fields(
        docs, predict_udf(when(_has_letter(text_string()), text_string()))
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _preprocess_text(text: str) -> bytes:
    return f" {text.lower()}".encode()


def _train(
    examples: list[tuple[str, str]], settings: LanguageSettings
) -> LanguageModel:
    """Train the network, sampling a new batch of windows uniformly across languages at each step."""
    rng = np.random.default_rng(settings.seed)
    window_size = settings.window_bytes
    languages, class_starts, class_counts = np.unique(
        [label for label, _ in examples], return_index=True, return_counts=True
    )
    network = ByteConvNet.untrained(
        settings.widths, settings.filters_per_width, len(languages), rng
    )
    if len(languages) > 1:
        contents = [_preprocess_text(text).ljust(window_size) for _, text in examples]
        lengths = np.array([len(content) for content in contents])
        offsets = np.cumsum(lengths) - lengths
        windows = sliding_window_view(
            np.frombuffer(b"".join(contents), np.uint8), window_size
        )
        optimiser = Adam(network.parameters)
        for step in range(settings.steps):
            labels = rng.integers(len(languages), size=settings.windows_per_step)
            sample_indices = class_starts[labels] + rng.integers(class_counts[labels])
            batch = windows[
                offsets[sample_indices]
                + rng.integers(lengths[sample_indices] - window_size + 1)
            ]
            # Randomly truncate some windows to mimic the padded final window of a text.
            batch[
                np.arange(window_size)
                > rng.integers(4, 3 * window_size, (len(batch), 1))
            ] = ord(" ")
            optimiser.step(
                network.gradients(batch, labels),
                settings.rate * (1 - step / settings.steps),
            )
    return LanguageModel(tuple(languages.tolist()), network, window_size)
