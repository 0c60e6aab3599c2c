"""A small convolutional text classifier in numpy.

The network follows Kim, "Convolutional Neural Networks for Sentence Classification" (2014): filters of
several widths are convolved over word vectors, and their max-pooled outputs feed a logistic unit. A word's
vector is the sum of the hashed embeddings of the word and of its byte prefixes, so that a learned stem
generalises to unseen suffixes. There is no vocabulary: each of these features is hashed to two rows of one
table, and its embedding is their minimum, as in a count-min sketch. A neutral word that collides with a
predictive word in only one row is therefore unaffected by it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotledger.llm import arrays
from lotledger.llm.execution import slice_texts
from lotledger.llm.shingles import hash_shingles

KERNEL_WIDTHS = (1, 2, 3)
NUM_FILTERS = 8
EMBEDDING_DIM = 8
STEM_BYTES = (4, 5, 6)
TABLE_ROWS = 2**18
EPOCHS = 3
# Label noise: the loss assumes this probability of a positive label unrelated to the text, to avoid memorising those.
UNEXPLAINED = 0.1

# Features below this document frequency get no initial evidence and are learned by gradient descent alone.
_MIN_DOCUMENTS = 3
# Small samples get extra epochs, so that gradient descent has at least this many steps to converge.
_MIN_STEPS = 400
_PADDING = max(KERNEL_WIDTHS) - 1
_BATCH_SIZE = 32

# A model is a plain dict of arrays, which can be broadcast or saved with numpy.savez.
Model = dict[str, np.ndarray]


def predict(model: Model, texts: pa.Array) -> np.ndarray:
    """Return the probability of label 1 for each full text. Null texts are scored as empty strings."""
    rows, bounds = _embedding_indices(model, texts)
    feature_maps = _convolve(model, _word_vectors(model, rows))
    return _probabilities(
        model,
        _hidden_activations(
            model, np.maximum.reduceat(feature_maps, bounds[:-1], axis=1)
        ),
    )


def fit(
    texts: pa.Array,
    labels: np.ndarray,
    *,
    epochs: int = EPOCHS,
    table_rows: int = TABLE_ROWS,
    seed: int = 0,
) -> Model:
    """Train on binary labels by gradient descent on the log loss, using class-balanced batches.

    Training samples ``epochs`` times the number of input texts. All words are hashed into ``table_rows`` embeddings.
    If either class is missing, every text gets the same score, which is below 0.5 if there are no positive labels.
    """
    rng = np.random.default_rng(seed)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(len(indices) for indices in class_indices):
        model = _initial_model(np.zeros(0, np.uint64), np.zeros(0), table_rows, rng)
        model["output"][:], model["output_bias"][:] = 0, (
            4 if len(class_indices[1]) else -4
        )
        return model

    weights = _inverse_duplicate_weights(texts)
    model = _initial_model(*_rank_features(texts, labels, weights), table_rows, rng)
    sample_probs = [
        weights[indices] / weights[indices].sum() for indices in class_indices
    ]
    num_steps = max(_MIN_STEPS, -(-epochs * len(texts) // _BATCH_SIZE))
    second_moments = dict.fromkeys(
        ("filters", "filter_bias", "output", "output_bias"), 0.0
    )
    for step in range(num_steps):
        batch = np.concatenate(
            [
                rng.choice(indices, _BATCH_SIZE // 2, p=p)
                for indices, p in zip(class_indices, sample_probs)
            ]
        )
        rows, bounds = _embedding_indices(model, texts.take(batch))
        grads = _gradients(model, rows, bounds, labels[batch])
        lr_scale = 1 - step / num_steps
        # Plain SGD moves an embedding in proportion to how often it contributes, so rare words stay near zero.
        model["embeddings"] -= 0.01 * lr_scale * grads["embeddings"]
        for name in second_moments:
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * np.mean(
                grads[name] ** 2
            )
            model[name] -= (
                0.01
                * lr_scale
                * grads[name]
                / (np.sqrt(second_moments[name] / (1 - 0.99 ** (step + 1))) + 1e-6)
            )
    return model


def _gradients(
    model: Model, rows: np.ndarray, bounds: np.ndarray, labels: np.ndarray
) -> Model:
    """Compute the gradients of the mean log loss. Max pooling backpropagates only through the argmax window."""
    vectors = _word_vectors(model, rows)
    feature_maps = _convolve(model, vectors)
    max_indices = np.column_stack(
        [
            start + feature_maps[:, start:end].argmax(axis=1)
            for start, end in pairwise(bounds)
        ]
    )
    hidden = _hidden_activations(
        model, np.take_along_axis(feature_maps, max_indices, axis=1)
    )
    scores = _probabilities(model, hidden)
    signal_probs = (1 - UNEXPLAINED) * scores
    label_confidence = np.where(labels, signal_probs / (UNEXPLAINED + signal_probs), 1)
    grad_logits = (label_confidence * (scores - labels) / len(labels)).astype(
        hidden.dtype
    )
    grad_pooled = model["output"][:, None] * grad_logits * (hidden > 0)

    grad_filters = np.zeros_like(model["filters"])
    grad_embeddings = np.zeros_like(model["embeddings"])
    for tap, (filter_slice, offset) in enumerate(_filter_taps()):
        word_indices = max_indices[filter_slice] + offset
        grad_filters[tap] = np.einsum(
            "ft,ftd->fd", grad_pooled[filter_slice], vectors[word_indices]
        )
        grad_vectors = (
            grad_pooled[filter_slice, :, None] * model["filters"][tap, :, None, :]
        )
        for row_pairs in rows[:, :, word_indices]:
            # On a tie, update both rows; otherwise the minimum could not increase.
            is_min = (
                model["embeddings"][row_pairs] <= model["embeddings"][row_pairs[::-1]]
            )
            np.add.at(grad_embeddings, row_pairs, is_min * grad_vectors)
    grad_embeddings[0] = 0
    return {
        "embeddings": grad_embeddings,
        "filters": grad_filters,
        "filter_bias": grad_pooled.sum(axis=1),
        "output": hidden @ grad_logits,
        "output_bias": grad_logits.sum(keepdims=True),
    }


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hashes, one column per word, and each text's word count."""
    data, bounds = arrays.flatten_bytes(pc.utf8_lower(texts))
    in_word = (
        (data >= 128)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )
    # In UTF-8 these lead bytes begin quotation marks, dashes, spaces and symbols.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    # Lead bytes of Chinese and Japanese, which are not space-delimited: treat each character as a word.
    cjk_starts = np.flatnonzero((data >= 0xE3) & (data <= 0xE9))
    starts, lengths, _ = arrays.find_word_spans(
        in_word, np.concatenate([bounds, cjk_starts, cjk_starts + 3])
    )
    prefixes = arrays.read_leading_bytes(data, starts, lengths)
    stems = [
        arrays.mix64(prefixes << (64 - 8 * num_bytes) | num_bytes)
        for num_bytes in STEM_BYTES
    ]
    return np.stack([arrays.hash_spans(data, starts, lengths), *stems]), np.diff(
        np.searchsorted(starts, bounds)
    )


def _inverse_duplicate_weights(texts: pa.Array) -> np.ndarray:
    """Weight texts so that near-duplicates count once in total; otherwise their rare words would look predictive."""
    slices = slice_texts(texts)
    duplicate_hashes, occurrences = _frequent_hashes(
        (hash_shingles(texts[text_slice], 5)[0] for text_slice in slices), 2
    )
    weights = []
    for text_slice in slices:
        shingles, bounds = hash_shingles(texts[text_slice], 5)
        matches, positions = _search_sorted(duplicate_hashes, shingles)
        counts = np.diff(bounds)
        overlap = np.bincount(
            arrays.explode_indices(counts)[0][matches],
            1 - 1 / occurrences[positions],
            len(counts),
        )
        weights.append(1 - overlap / (counts + 1))
    return np.concatenate(weights)


def _frequent_hashes(
    chunks: Iterable[np.ndarray], min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes seen at least ``min_count`` times, and their counts. Holds only one copy of the input."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk.tobytes()
    hashes = np.frombuffer(buffer, np.uint64)
    hashes.sort()
    reaches_min_count = hashes[min_count - 1 :] == hashes[: 1 - min_count]
    reaches_min_count[1:] &= hashes[min_count:] != hashes[:-min_count]
    frequent = hashes[min_count - 1 :][reaches_min_count]
    return frequent, hashes.searchsorted(frequent, "right") - hashes.searchsorted(
        frequent
    )


def _search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``queries`` present in ``sorted_values``, and their positions in it."""
    positions = sorted_values.searchsorted(queries)
    matches = np.flatnonzero(positions < len(sorted_values))
    matches = matches[sorted_values[positions[matches]] == queries[matches]]
    return matches, positions[matches]


def _feature_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for text_slice in slice_texts(texts):
        hashes, word_counts = _extract_features(texts[text_slice])
        for text_hashes in np.split(hashes, np.cumsum(word_counts)[:-1], axis=1):
            yield arrays.sorted_distinct(text_hashes.ravel())


def _rank_features(
    texts: pa.Array, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and evidence of all frequent features, by descending evidence and then document frequency.

    Evidence, from 0 to 1, measures how much a feature raises the positive rate. It is discounted when
    such a skew would be expected by chance among features of the same frequency.
    """
    hashes, _ = _frequent_hashes(_feature_sets(texts), _MIN_DOCUMENTS)
    counts = np.zeros((2, len(hashes)))
    totals = np.ones(2)
    for features, label, weight in zip(_feature_sets(texts), labels, weights):
        counts[label, _search_sorted(hashes, features)[1]] += weight
        totals[label] += weight * len(features)

    prior = totals[1] / totals.sum()
    doc_freq = counts.sum(axis=0)
    pos_rate = (counts[1] / doc_freq).clip(prior, 1 - 1e-9)
    log_likelihood_ratio = doc_freq * (
        pos_rate * np.log(pos_rate / prior)
        + (1 - pos_rate) * np.log((1 - pos_rate) / (1 - prior))
    )
    freq_bins = np.ceil(doc_freq).astype(np.int64)
    num_comparisons = np.bincount(freq_bins)[freq_bins] * freq_bins
    evidence = (
        _sigmoid(log_likelihood_ratio - np.log(num_comparisons))
        * ((pos_rate - prior) / (1 - prior)) ** 4
    )
    order = np.lexsort([-doc_freq, -evidence.round(2)])
    return hashes[order], evidence[order]


def _initial_model(
    hashes: np.ndarray, evidence: np.ndarray, table_rows: int, rng: np.random.Generator
) -> Model:
    """Initialise the model from feature evidence, so unknown words have zero weight. An extra row 0 is for padding.

    Features are assigned round-robin to dimensions, each with its own filters, so that several predictive words add up.
    """
    embeddings = np.zeros((table_rows + 1, EMBEDDING_DIM), np.float32)
    for rows in _double_hash_indices(hashes, table_rows):
        np.maximum.at(
            embeddings, (rows, np.arange(len(rows)) % EMBEDDING_DIM), evidence
        )
    filters = rng.normal(
        0, 0.03, (sum(KERNEL_WIDTHS), NUM_FILTERS, EMBEDDING_DIM)
    ) + np.eye(NUM_FILTERS, EMBEDDING_DIM)
    weights = {
        "embeddings": embeddings,
        "filters": filters,
        "filter_bias": np.zeros(len(KERNEL_WIDTHS) * NUM_FILTERS),
        "output": np.full(len(KERNEL_WIDTHS) * NUM_FILTERS, 0.3),
        "output_bias": np.full(1, -2.0),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _double_hash_indices(hashes: np.ndarray, table_rows: int) -> list[np.ndarray]:
    """Map each hash to two 1-based row indices, one in each half of the table."""
    half = table_rows // 2
    low, high = (
        (bits * half >> 32).astype(np.int32)
        for bits in (hashes >> 32, hashes & 2**32 - 1)
    )
    return [1 + low, 1 + half + high]


def _embedding_indices(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices shaped (feature, half, word) and each text's bounds, padded so no window spans two texts."""
    hashes, word_counts = _extract_features(texts)
    pad_indices = arrays.lengths_to_offsets(word_counts).repeat(_PADDING)
    table_rows = len(model["embeddings"]) - 1
    padded = [
        [
            np.insert(rows, pad_indices, 0)
            for rows in _double_hash_indices(feature, table_rows)
        ]
        for feature in hashes
    ]
    return np.array(padded), arrays.lengths_to_offsets(word_counts + _PADDING)


def _word_vectors(model: Model, rows: np.ndarray) -> np.ndarray:
    return sum(
        np.minimum(*model["embeddings"].take(row_pairs, axis=0)) for row_pairs in rows
    )


def _filter_taps() -> list[tuple[slice, int]]:
    """Return, for each matrix in ``filters``, its slice of the filters and its word offset within their window."""
    filter_slices = [
        slice(i * NUM_FILTERS, (i + 1) * NUM_FILTERS) for i in range(len(KERNEL_WIDTHS))
    ]
    return [
        (filter_slice, offset)
        for filter_slice, width in zip(filter_slices, KERNEL_WIDTHS)
        for offset in range(width)
    ]


def _convolve(model: Model, vectors: np.ndarray) -> np.ndarray:
    """Compute the feature maps, with one row per filter and one column per window."""
    num_windows = len(vectors) - _PADDING
    feature_maps = np.zeros(
        (len(KERNEL_WIDTHS) * NUM_FILTERS, num_windows), vectors.dtype
    )
    for weights, (filter_slice, offset) in zip(model["filters"], _filter_taps()):
        feature_maps[filter_slice] += weights @ vectors[offset : offset + num_windows].T
    return feature_maps


def _hidden_activations(model: Model, pooled: np.ndarray) -> np.ndarray:
    return np.maximum(pooled + model["filter_bias"][:, None], 0)


def _probabilities(model: Model, hidden: np.ndarray) -> np.ndarray:
    return _sigmoid(model["output"].astype(np.float64) @ hidden + model["output_bias"])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
