"""Language identification with a small byte-level convolutional network.

Filters of several widths are convolved over a fixed-length window, max-pooled, and passed to a
softmax layer that predicts the language. The full text is split into such windows, and their
probabilities are averaged, weighted by each window's letter count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    substring,
)

from fleetlens.llm.batches import map_batches
from fleetlens.llm.columns import text_or_empty, with_struct_fields
from fleetlens.llm.descent import minimize
from fleetlens.llm.sampling import balanced_sample

UNDETERMINED = "und"

_UNDETERMINED_PREDICTION = (UNDETERMINED, 0.0)
_WINDOWS_PER_BATCH = 128
_SPACE = ord(" ")


@dataclass(frozen=True)
class NetworkConfig:
    """Network architecture and training hyperparameters.

    Training uses at most ``max_examples`` excerpts of ``excerpt_chars`` characters each.
    """

    window_bytes: int = 64
    widths: Sequence[int] = (2, 3, 4)
    filters_per_width: int = 16
    max_examples: int = 12_000
    excerpt_chars: int = 512
    steps: int = 700
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network. Each filter bank is a weight array indexed by (offset, byte, filter)."""

    languages: Sequence[str]
    window_bytes: int
    banks: Sequence[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    def _responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Convolve byte windows, returning one (position, window, filter) feature map per width."""
        byte_ids = windows.T.astype(np.intp, order="C")
        feature_maps = []
        for bank in self.banks:
            n_positions = len(byte_ids) - len(bank) + 1
            feature_map = bank[0].take(byte_ids[:n_positions], axis=0)
            for offset in range(1, len(bank)):
                feature_map += bank[offset].take(
                    byte_ids[offset : offset + n_positions], axis=0
                )
            feature_maps.append(feature_map)
        return feature_maps

    def _classify(
        self, feature_maps: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        logits = pooled @ self.output + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the language probabilities for each window."""
        return self._classify(self._responses(windows))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return mean cross-entropy gradients for the filter banks, output weights and bias."""
        feature_maps = self._responses(windows)
        pooled, logit_grad = self._classify(feature_maps)
        logit_grad[np.arange(len(labels)), labels] -= 1
        logit_grad /= len(labels)
        pooled_grads = np.hsplit(
            logit_grad @ self.output.T * (pooled > 0), len(self.banks)
        )
        bank_grads = [np.zeros_like(bank) for bank in self.banks]
        for bank_grad, feature_map, pooled_grad in zip(
            bank_grads, feature_maps, pooled_grads, strict=True
        ):
            # Max pooling backpropagates only to the bytes at each filter's argmax position.
            max_positions = feature_map.argmax(axis=0)
            filters = np.arange(pooled_grad.shape[1])
            for offset, byte_grad in enumerate(bank_grad):
                np.add.at(
                    byte_grad,
                    (np.take_along_axis(windows, max_positions + offset, 1), filters),
                    pooled_grad,
                )
        return [*bank_grads, pooled.T @ logit_grad, logit_grad.sum(axis=0)]

    def predict(self, batch: pa.Array) -> list[tuple[str, float]]:
        """Return the most likely language and its probability for each text."""
        if not self.languages:
            return [_UNDETERMINED_PREDICTION] * len(batch)
        width = self.window_bytes
        texts = [
            _to_normalized_bytes(text) if _has_letter(text) else b""
            for text in batch.to_pylist()
        ]
        padded = [text + b" " * (-len(text) % width) for text in texts]
        windows = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, width)
        text_indices = np.repeat(
            np.arange(len(texts)), [len(text) // width for text in padded]
        )
        letter_counts = (windows >= ord("a")).sum(axis=1, keepdims=True)
        scores = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            chunk = slice(start, start + _WINDOWS_PER_BATCH)
            np.add.at(
                scores,
                text_indices[chunk],
                self.probabilities(windows[chunk]) * letter_counts[chunk],
            )
        return [
            (
                (self.languages[row.argmax()], row.max() / row.sum())
                if text
                else _UNDETERMINED_PREDICTION
            )
            for text, row in zip(texts, scores, strict=True)
        ]


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _to_normalized_bytes(text: str) -> bytes:
    """Lowercase and UTF-8 encode text, prepending a space so the first word has a boundary too."""
    return f" {text.lower()}".encode()


def _fit(examples: list[tuple[str, str]], config: NetworkConfig) -> LanguageModel:
    rng = np.random.default_rng(config.seed)
    languages, labels = np.unique(
        [language for language, _ in examples], return_inverse=True
    )

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape).astype(np.float32)

    model = LanguageModel(
        languages.tolist(),
        config.window_bytes,
        [init_weights(width, 256, config.filters_per_width) for width in config.widths],
        init_weights(len(config.widths) * config.filters_per_width, len(languages)),
        init_weights(len(languages)),
    )
    if not examples:
        return model
    excerpts = [_to_normalized_bytes(text) for _, text in examples]
    data = np.frombuffer(b"".join(excerpts), np.uint8)
    sizes = np.array([len(excerpt) for excerpt in excerpts])
    ends = sizes.cumsum()
    positions = np.arange(config.window_bytes)

    def compute_batch_gradients() -> list[np.ndarray]:
        batch_idx = rng.integers(len(excerpts), size=_WINDOWS_PER_BATCH)
        # Pad about half of the windows to match short texts and final windows at inference time.
        target_lengths = rng.integers(
            config.window_bytes // 8, 2 * config.window_bytes, len(batch_idx)
        )
        lengths = np.minimum(
            target_lengths, np.minimum(sizes[batch_idx], config.window_bytes)
        )
        starts = rng.integers(
            ends[batch_idx] - sizes[batch_idx], ends[batch_idx] - lengths + 1
        )
        windows = data.take(starts[:, None] + positions, mode="clip")
        windows[positions >= lengths[:, None]] = _SPACE
        return model.gradients(windows, labels[batch_idx])

    minimize(
        [*model.banks, model.output, model.bias],
        compute_batch_gradients,
        config.steps,
        rate=0.03,
    )
    return model


def train_language_model(
    docs: DataFrame, config: NetworkConfig = NetworkConfig()
) -> LanguageModel:
    """Train the network on a bounded, class-balanced sample of ``text`` and ``lang`` rows.

    Rows with no language or no letters are skipped, and excerpts are deduplicated. With no training
    examples, the model predicts every text as undetermined. Training is deterministic.
    """
    text = text_or_empty()
    n_start_positions = greatest(length(text) - config.excerpt_chars + 1, lit(1))
    excerpt = substring(
        text, pmod(F.hash(text), n_start_positions) + 1, config.excerpt_chars
    )
    excerpts_df = docs.select("lang", make_valid_utf8(excerpt).alias("excerpt"))
    sample = balanced_sample(
        excerpts_df, "lang", col("excerpt"), config.max_examples
    ).collect()
    examples = {(row.lang, row.excerpt) for row in sample if _has_letter(row.excerpt)}
    return _fit(sorted(examples), config)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, using only the full ``text`` as input.

    Text that is null or has no letters is labeled ``und`` with score 0. Ties go to the language
    that sorts first. Duplicate rows are kept and empty input produces empty output. Other columns
    pass through unchanged, including nulls, unless replaced by an output column of the same name.
    """
    text = make_valid_utf8(text_or_empty())
    prediction = map_batches(
        text, lambda: model.predict, "lang_pred string, score double"
    )
    return with_struct_fields(docs, prediction)
