"""Identify the language of documents with a `ByteNetwork`."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.arrays import slice_by_bytes, decode_texts
from firmlake.llm.byte_network import PADDING, Adam, ByteNetwork
from firmlake.llm.columns import (
    document_id,
    text_bytes,
    deterministic_uniform,
    text_or_empty,
)
from firmlake.llm.frames import sample_labelled_documents

UNDETERMINED = "und"
WINDOW_BYTES = 96

_LETTER = r"\p{L}"
_EXCERPT_CHARS = 1000
_TRAINING_BATCH_SIZE = 128
_LEARNING_RATE = 0.03
_BATCH_BYTES = 1 << 20
_WINDOW_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the language label for each of its output classes."""

    languages: tuple[str, ...]
    network: ByteNetwork


def fit_language_identifier(
    documents: DataFrame,
    max_examples: int = 8_000,
    widths: tuple[int, ...] = (2, 3, 4),
    filters: int = 16,
    steps: int = 600,
) -> LanguageIdentifier:
    """Train a language identifier on `text` and `lang`. Training is deterministic.

    Rows with no language label or no letters are skipped. If no rows remain, the identifier
    predicts `und` for every text.

    Args:
        documents: DataFrame with `doc_id`, `text` and `lang` columns.
        max_examples: Maximum size of the training sample, which is balanced across languages. An
            excerpt at a pseudorandom offset in each sampled text is collected to the driver.
        widths: Filter widths in bytes.
        filters: Number of filters per width. Increase this and `steps` for dozens of languages.
        steps: Number of training batches.
    """
    labels = documents.select("doc_id", F.col("lang").cast("string").alias("label"))
    texts = documents.select("doc_id", "text")
    sample = sample_labelled_documents(texts, labels, max_examples, balanced=True)
    max_offset = F.greatest(F.length(text_or_empty()) - _EXCERPT_CHARS, F.lit(0))
    start = 1 + (deterministic_uniform(text_or_empty()) * max_offset).cast("int")
    excerpt = F.substring(text_or_empty(), start, _EXCERPT_CHARS).cast("binary")
    sample_with_letters = sample.filter(text_or_empty().rlike(_LETTER))
    rows = sorted(sample_with_letters.select("label", excerpt).collect())

    languages, class_ids = np.unique([label for label, _ in rows], return_inverse=True)
    rng = np.random.default_rng(0)
    network = ByteNetwork(max(len(languages), 1), widths, filters, rng)
    if rows:
        excerpts = [
            _encode_lowercase(text.decode(errors="replace")) for _, text in rows
        ]
        _train(network, excerpts, class_ids, steps, rng)
    return LanguageIdentifier(tuple(languages.tolist()), network)


def _encode_lowercase(text: str) -> bytes:
    return text.lower().encode()


def _pad_to_windows(data: bytes) -> bytes:
    """Right-pad `data` to a multiple of `WINDOW_BYTES`, with a minimum of one window."""
    return data.ljust(
        max(-(-len(data) // WINDOW_BYTES), 1) * WINDOW_BYTES, bytes([PADDING])
    )


def _split_into_windows(padded: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(padded), np.uint8).reshape(-1, WINDOW_BYTES)


def _train(
    network: ByteNetwork,
    excerpts: list[bytes],
    class_ids: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train on random windows, truncating some to mimic the partial last window of a text."""
    sizes = np.array([len(excerpt) for excerpt in excerpts])
    optimiser = Adam(network.parameters)
    for step in range(steps):
        batch_indices = rng.integers(len(excerpts), size=_TRAINING_BATCH_SIZE)
        lengths = rng.integers(8, 3 * WINDOW_BYTES, _TRAINING_BATCH_SIZE).clip(
            max=WINDOW_BYTES
        )
        starts = rng.integers((sizes[batch_indices] - lengths).clip(0) + 1)
        spans = zip(batch_indices, starts, starts + lengths, strict=True)
        windows = _split_into_windows(
            [_pad_to_windows(excerpts[row][start:end]) for row, start, end in spans]
        )
        learning_rate = _LEARNING_RATE * (1 - step / steps)
        optimiser.step(
            network.gradients(windows, class_ids[batch_indices]), learning_rate
        )


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each row, in one scan without a shuffle.

    Texts of any length are split into windows. The score is the predicted language's mean
    probability across all windows, weighted by letter count. Ties go to the first language in
    sorted order. Null texts and texts without letters get `und` with score 0. Duplicate rows are
    preserved, other columns are ignored, and empty input returns an empty DataFrame.
    """
    network = identifier.network
    languages = pa.array(identifier.languages or [UNDETERMINED])

    @F.arrow_udf("lang_pred STRING, score DOUBLE")
    def predict(texts: pa.Array) -> pa.Array:
        batch_probs = [
            _predict_mean_probabilities(network, texts[rows])
            for rows in slice_by_bytes(texts, _BATCH_BYTES)
        ]
        probs = np.vstack(batch_probs)
        fields = [languages.take(probs.argmax(axis=1)), pa.array(probs.max(axis=1))]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    can_predict = text_or_empty().rlike(_LETTER) & F.lit(bool(identifier.languages))
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    prediction = F.when(can_predict, predict(text_bytes())).otherwise(undetermined)
    return documents.select(document_id(), prediction.alias("answer")).select(
        "doc_id", "answer.*"
    )


def _predict_mean_probabilities(network: ByteNetwork, texts: pa.Array) -> np.ndarray:
    padded = [_pad_to_windows(_encode_lowercase(text)) for text in decode_texts(texts)]
    windows = _split_into_windows(padded)
    text_ids = np.repeat(
        np.arange(len(padded)), [len(data) // WINDOW_BYTES for data in padded]
    )
    prob_sums = np.zeros((len(padded), len(network.output_bias)))
    for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
        batch = windows[start : start + _WINDOW_BATCH_SIZE]
        is_letter = (batch > 127) | ((batch >= ord("a")) & (batch <= ord("z")))
        weights = is_letter.sum(axis=1, keepdims=True) + 1e-9
        np.add.at(
            prob_sums,
            text_ids[start : start + len(batch)],
            network.probabilities(batch) * weights,
        )
    return prob_sums / prob_sums.sum(axis=1, keepdims=True)
