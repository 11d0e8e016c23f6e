"""A small convolutional network that classifies texts by their UTF-8 bytes.

Each text is split into fixed-length windows. Each window passes through a byte embedding,
convolution filters of several widths, and max pooling. The pooled activations are averaged over the
text's windows, and a softmax layer turns them into class probabilities.

The network is trained in NumPy on a bounded sample on the driver. Inference runs on the executors.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.batches import (
    select_columns,
    enumerate_runs,
    flatten_text_bytes,
    map_blocks,
    lengths_to_offsets,
)
from ebbwatch.llm.documents import text_or_empty

# A symbol is a raw byte, a byte flagged as part of a recently repeated sequence, or padding.
_REPEAT_OFFSET = 256
_PADDING_SYMBOL = 512
_SYMBOL_COUNT = 513
_WINDOWS_PER_BATCH = 512


@dataclass(frozen=True)
class Architecture:
    """Windowing and layer sizes of the network.

    Windows of ``window`` bytes start every ``stride`` bytes; the last is aligned to the text's end.

    Narrow filters cannot detect repeated words. If ``repeat_reach`` is set, a byte gets a different
    embedding when the 4-gram ending at it also occurs at most that many bytes earlier.
    """

    window: int
    stride: int
    widths: tuple[int, ...]
    filters_per_width: int
    embedding_size: int = 8
    repeat_reach: int = 0


@dataclass(frozen=True)
class TrainingSettings:
    """Sample size limits and training hyperparameters.

    Only the sample is collected to the driver. It holds up to ``max_rows`` texts, each with up to
    ``max_windows`` evenly spaced windows.
    """

    max_rows: int = 4000
    max_windows: int = 12
    steps: int = 500
    texts_per_step: int = 32
    windows_per_text: int = 4
    learning_rate: float = 0.02
    seed: int = 0


class Weights(NamedTuple):
    """Trainable parameters. ``filters`` has shape (kernel size * embedding size, filter count)."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


@dataclass(frozen=True)
class ByteConvNet:
    architecture: Architecture
    classes: tuple
    weights: Weights

    def probabilities(self, text: Column) -> Column:
        """Return an array column of class probabilities. ``text`` must not be null."""
        architecture = self.architecture
        weights = self.weights

        @F.arrow_udf("array<double>")
        def classify(texts: pa.Array) -> pa.Array:
            probs = _predict_probabilities(texts, architecture, weights)
            offsets = probs.shape[1] * np.arange(len(texts) + 1)
            return pa.ListArray.from_arrays(offsets, probs.ravel())

        # The UDF is deterministic; the flag only stops Catalyst from duplicating the call.
        return classify.asNondeterministic()(text)


def fit_network(
    docs: DataFrame,
    labels: DataFrame,
    architecture: Architecture,
    settings: TrainingSettings,
    classes: tuple | None = None,
    balanced: bool = False,
) -> ByteConvNet:
    """Train on a reproducible sample of the documents in ``labels`` (``doc_id``, ``label``).

    Rows with a null id or label are ignored. ``classes`` defaults to the labels in the sample.
    With ``balanced``, each label is sampled about equally, limited by the rows available for it.
    If the sample is empty, the network predicts a uniform distribution.
    """
    sample = _sample_training_data(docs, labels, architecture, settings, balanced)
    sample_labels = sample["label"].to_pylist()
    classes = classes or tuple(sorted(set(sample_labels)))
    rng = np.random.default_rng(settings.seed)
    weights = initialise_weights(architecture, max(len(classes), 1), rng)
    if sample_labels:
        symbols, offsets = flatten_text_bytes(sample["symbols"].combine_chunks())
        windows = symbols.view(np.int16).reshape(-1, _padded_length(architecture))
        targets = np.array([classes.index(label) for label in sample_labels])
        _optimise_with_adam(
            weights, windows, offsets // windows[0].nbytes, targets, settings, rng
        )
    return ByteConvNet(architecture, classes, weights)


def initialise_weights(
    architecture: Architecture, class_count: int, rng: np.random.Generator
) -> Weights:
    """Initialise embeddings and filters randomly, and the biases and output layer to zero.

    Narrower filters are zero-padded to the largest width.
    """
    embedding_size = architecture.embedding_size
    fan_in = embedding_size * np.repeat(
        architecture.widths, architecture.filters_per_width
    )
    filter_mask = np.arange(fan_in.max())[:, None] < fan_in
    params = (
        rng.normal(size=(_SYMBOL_COUNT, embedding_size)) / 2,
        rng.normal(size=filter_mask.shape) * filter_mask / np.sqrt(fan_in),
        np.zeros(len(fan_in)),
        np.zeros((len(fan_in), class_count)),
        np.zeros(class_count),
    )
    return Weights(*(param.astype(np.float32) for param in params))


def loss_and_gradients(
    weights: Weights, windows: np.ndarray, targets: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean cross-entropy loss and its gradients for texts with equal window counts."""
    text_count, windows_per_text, _ = windows.shape
    symbols = windows.reshape(text_count * windows_per_text, -1)
    embedding_size = weights.embedding.shape[1]
    filter_count = len(weights.filter_bias)
    kernel_size = len(weights.filters) // embedding_size

    feature_maps = weights.filters.T @ np.ascontiguousarray(
        _extract_patches(symbols, weights)
    ).swapaxes(1, 2)
    max_indices = feature_maps.argmax(axis=2, keepdims=True)
    hidden = np.maximum(
        np.take_along_axis(feature_maps, max_indices, 2)[:, :, 0] + weights.filter_bias,
        0,
    )
    features = hidden.reshape(text_count, windows_per_text, -1).mean(axis=1)
    probs = _softmax(features @ weights.output + weights.output_bias)
    is_target = np.arange(probs.shape[1]) == targets[:, None]

    grad_logits = (probs - is_target) / text_count
    grad_pooled = np.repeat(
        grad_logits @ weights.output.T / windows_per_text, windows_per_text, axis=0
    ) * (hidden > 0)
    # Gradients flow only through the argmax patch. Sum them by symbol, filter and kernel position.
    patch_symbols = symbols[
        np.arange(len(symbols))[:, None, None], max_indices + np.arange(kernel_size)
    ]
    tap_indices = np.arange(filter_count * kernel_size).reshape(
        filter_count, kernel_size
    )
    grad_sums = np.bincount(
        (patch_symbols.astype(np.int64) * tap_indices.size + tap_indices).ravel(),
        np.repeat(grad_pooled.ravel(), kernel_size),
        _SYMBOL_COUNT * tap_indices.size,
    ).reshape(_SYMBOL_COUNT, -1)
    gradients = Weights(
        grad_sums @ weights.filters.T.reshape(-1, embedding_size),
        (grad_sums.T @ weights.embedding).reshape(filter_count, -1).T,
        grad_pooled.sum(axis=0),
        features.T @ grad_logits,
        grad_logits.sum(axis=0),
    )
    return -np.log(probs[is_target]).mean(), gradients


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    architecture: Architecture,
    settings: TrainingSettings,
    balanced: bool,
) -> pa.Table:
    """Collect a sample of labelled texts as encoded windows.

    Ids are sampled first, so only the sampled texts are windowed and no text is shuffled.
    """
    eligible = (
        labels.select("doc_id", "label").dropna().join(docs, "doc_id", "left_semi")
    )
    sort_key = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(settings.seed)), 1).cast(
        "double"
    )
    if balanced:
        eligible = eligible.join(eligible.groupBy("label").count(), "label")
        sort_key = sort_key * F.col("count")
    sampled_labels = (
        eligible.orderBy(sort_key, "label")
        .limit(settings.max_rows)
        .select("doc_id", "label")
    )

    def sample_windows(batch: pa.RecordBatch) -> dict:
        data, offsets = flatten_text_bytes(batch["text"])
        counts = _window_counts(offsets, architecture)
        sample_counts = np.minimum(counts, settings.max_windows)
        text_indices, ranks = enumerate_runs(sample_counts)
        window_indices = (
            (2 * ranks + 1) * counts[text_indices] // (2 * sample_counts[text_indices])
        )
        symbols = _encode_windows(
            data, offsets, text_indices, window_indices, architecture
        )
        packed = [
            windows.tobytes()
            for windows in np.split(symbols, lengths_to_offsets(sample_counts)[1:-1])
        ]
        return {**select_columns(batch, ["doc_id", "label"]), "symbols": packed}

    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    schema = (
        f"doc_id long, label {dict(sampled_labels.dtypes)['label']}, symbols binary"
    )
    sample = map_blocks(texts, sample_windows, schema)
    return sample.orderBy(sample.columns).limit(settings.max_rows).toArrow()


def _optimise_with_adam(
    weights: Weights,
    windows: np.ndarray,
    offsets: np.ndarray,
    targets: np.ndarray,
    settings: TrainingSettings,
    rng: np.random.Generator,
) -> None:
    """Update ``weights`` in place with Adam, decaying the learning rate linearly to zero."""
    filter_mask = weights.filters != 0
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    batch_shape = settings.texts_per_step, settings.windows_per_text
    for step in range(1, settings.steps + 1):
        text_indices = rng.integers(len(targets), size=settings.texts_per_step)
        window_indices = rng.integers(
            offsets[text_indices, None], offsets[text_indices + 1, None], batch_shape
        )
        _, gradients = loss_and_gradients(
            weights, windows[window_indices], targets[text_indices]
        )
        gradients.filters[~filter_mask] = 0
        step_size = settings.learning_rate * (1 - (step - 1) / settings.steps)
        step_size *= np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for param, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)


def _predict_probabilities(
    texts: pa.Array, architecture: Architecture, weights: Weights
) -> np.ndarray:
    """Return class probabilities per text, batching windows to bound memory use on long texts."""
    data, offsets = flatten_text_bytes(texts)
    counts = _window_counts(offsets, architecture)
    text_indices, window_indices = enumerate_runs(counts)
    feature_sums = np.zeros((len(texts), len(weights.filter_bias)))
    for start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
        batch = slice(start, start + _WINDOWS_PER_BATCH)
        symbols = _encode_windows(
            data, offsets, text_indices[batch], window_indices[batch], architecture
        )
        pooled = np.full((len(symbols), feature_sums.shape[1]), -np.inf, np.float32)
        for patches in _extract_patches(symbols, weights).swapaxes(0, 1):
            np.maximum(pooled, patches @ weights.filters, out=pooled)
        hidden = np.maximum(pooled + weights.filter_bias, 0)
        unique_indices, group_starts = np.unique(text_indices[batch], return_index=True)
        feature_sums[unique_indices] += np.add.reduceat(
            hidden, group_starts, dtype=np.float64
        )
    return _softmax(
        feature_sums / counts[:, None] @ weights.output + weights.output_bias
    )


def _window_counts(offsets: np.ndarray, architecture: Architecture) -> np.ndarray:
    remaining_bytes = np.maximum(np.diff(offsets) - architecture.window, 0)
    return 1 + (remaining_bytes + architecture.stride - 1) // architecture.stride


def _padded_length(architecture: Architecture) -> int:
    return architecture.window + max(architecture.widths) - 1


def _encode_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    text_indices: np.ndarray,
    window_indices: np.ndarray,
    architecture: Architecture,
) -> np.ndarray:
    """Encode each window as a padded row of symbols. The windows must be in text order."""
    window_size = architecture.window
    padded_length = _padded_length(architecture)
    lengths = offsets[text_indices + 1] - offsets[text_indices]
    relative_starts = np.minimum(
        window_indices * architecture.stride, np.maximum(lengths - window_size, 0)
    )
    starts = offsets[text_indices] + relative_starts
    buffer = np.concatenate(
        [data[starts[0] : starts[-1] + window_size], np.zeros(padded_length, np.uint8)]
    )
    windows = sliding_window_view(buffer, padded_length)[starts - starts[0]]
    symbols = windows.astype(np.int16)
    if architecture.repeat_reach:
        four_grams = np.ndarray(
            (padded_length - 3, len(windows)),
            "<u4",
            windows,
            strides=(1, padded_length),
        ).copy()
        is_repeat = np.zeros(four_grams.shape, bool)
        for distance in range(1, architecture.repeat_reach + 1):
            is_repeat[distance:] |= four_grams[distance:] == four_grams[:-distance]
        symbols[:, 3:] += is_repeat.T * np.int16(_REPEAT_OFFSET)
    symbols[np.arange(padded_length) >= np.minimum(lengths, window_size)[:, None]] = (
        _PADDING_SYMBOL
    )
    return symbols


def _extract_patches(symbols: np.ndarray, weights: Weights) -> np.ndarray:
    """Return a strided view of the flattened embedding patches, indexed by window and position."""
    embedded = weights.embedding.take(symbols, axis=0).reshape(len(symbols), -1)
    patches = sliding_window_view(embedded, len(weights.filters), axis=1)
    return patches[:, :: weights.embedding.shape[1]]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True), dtype=np.float64)
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
