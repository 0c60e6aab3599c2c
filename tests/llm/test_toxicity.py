"""Test toxicity classifier training, scoring and threshold calibration. The "toxic" words are synthetic."""

import random

import numpy as np
import pyarrow as pa

from lotledger.llm import text_cnn, toxicity
from tests.helpers import make_df
from tests.llm.corpus import collect_sorted, with_conflicting_columns, words
from tests.scans import filter_operators, get_executed_operators

DDL = "doc_id bigint, text string, lang string"


def examples(count):
    rng = random.Random(0)
    labels = [int(i % 4 == 0) for i in range(count)]
    token_lists = [
        [*words(rng, 20), f"grumbl{rng.randrange(99)}" * label, *words(rng, 20)]
        for label in labels
    ]
    return [" ".join(tokens) for tokens in token_lists], labels


def random_model(rng):
    template = text_cnn.fit(pa.array([], pa.string()), np.zeros(0), table_rows=500)
    model = {
        name: rng.normal(0, 0.2, weights.shape) for name, weights in template.items()
    }
    model["embeddings"][0] = 0
    return model


def test_scores_match_reference_convolution():
    def embed_word(word):
        hash_halves = [
            divmod(int(feature), 2**32)
            for feature in text_cnn._extract_features(pa.array([word]))[0].ravel()
        ]
        indices = [
            [1 + high * 250 // 2**32, 251 + low * 250 // 2**32]
            for high, low in hash_halves
        ]
        return model["embeddings"][indices].min(axis=1).sum(axis=0)

    def score_text(text):
        padding = [np.zeros(text_cnn.EMBEDDING_DIM)] * 2
        vectors = [*padding, *map(embed_word, text.split()), *padding]
        filter_taps = iter(model["filters"])
        pooled = []
        for width in text_cnn.KERNEL_WIDTHS:
            weights = [next(filter_taps) for _ in range(width)]
            windows = [
                vectors[start : start + width] for start in range(len(vectors) - 2)
            ]
            pooled += list(
                np.max(
                    [sum(map(np.matmul, weights, window)) for window in windows], axis=0
                )
            )
        logit = (
            model["output"] @ np.maximum(pooled + model["filter_bias"], 0)
            + model["output_bias"][0]
        )
        return 1 / (1 + np.exp(-logit))

    model = random_model(np.random.default_rng(1))
    samples = ["", "one", *examples(10)[0], "two words"]
    assert np.allclose(
        text_cnn.predict(model, pa.array(samples)),
        [score_text(text) for text in samples],
    )


def test_training_steps_scale_with_sample_size(monkeypatch):
    steps, compute_gradients = [], text_cnn._gradients
    monkeypatch.setattr(
        text_cnn,
        "_gradients",
        lambda *args: steps.append(1) or compute_gradients(*args),
    )
    samples, labels = examples(3200)
    text_cnn.fit(pa.array(samples), np.array(labels), epochs=5, table_rows=1000)
    assert len(steps) == 5 * 3200 // 32


def test_detects_word_in_unsegmented_cjk_text():
    rng = random.Random(0)
    labels = np.arange(400) % 4 == 0
    filler = [
        "".join(chr(0x4E00 + rng.randrange(300)) for _ in range(60)) for _ in labels
    ]
    samples = pa.array(
        [
            text[:30] + "咕哝" * int(label) + text[30:]
            for text, label in zip(filler, labels)
        ]
    )
    model = text_cnn.fit(samples[:300], labels[:300].astype(int))
    assert np.array_equal(text_cnn.predict(model, samples[300:]) >= 0.5, labels[300:])


def test_distinguishes_phrase_from_non_adjacent_words():
    rng = random.Random(0)
    labels = np.arange(1200) % 2 == 0
    gaps = [[] if label else words(rng, 5, 200) for label in labels]
    token_lists = [
        [*words(rng, 9, 200), "mumble", *gap, "grumble", *words(rng, 9 - len(gap), 200)]
        for gap in gaps
    ]
    samples = pa.array(map(" ".join, token_lists))
    model = text_cnn.fit(
        samples[:1000], labels[:1000].astype(int), epochs=40, table_rows=4096
    )
    assert (
        np.mean((text_cnn.predict(model, samples[1000:]) >= 0.5) == labels[1000:])
        > 0.95
    )


def test_gradients_match_finite_differences():
    samples, labels = examples(24)
    samples, labels, rng = pa.array(samples), np.array(labels), np.random.default_rng(0)
    model = random_model(rng)
    gradients = text_cnn._gradients(
        model, *text_cnn._embedding_indices(model, samples), labels
    )

    def compute_loss(name, delta):
        scores = text_cnn.predict(model | {name: model[name] + delta}, samples)
        scores = text_cnn.UNEXPLAINED + (1 - text_cnn.UNEXPLAINED) * scores
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    for name in model:
        step = 1e-7 * rng.normal(size=model[name].shape) * (model[name] != 0)
        assert np.isclose(
            (compute_loss(name, step) - compute_loss(name, -step)) / 2,
            np.sum(gradients[name] * step),
            rtol=1e-4,
            atol=0,
        )


def test_edge_case_rows_are_scored_on_full_text(spark):
    samples, labels = examples(200)
    filler = "harmless “words” " * 100_000
    edge_cases = [
        (-1, None, "en"),
        (-2, "", None),
        (-3, filler, "en"),
        *[(-4, filler + "«GRUMBLING»", "xx")] * 2,
    ]
    edge_cases += [(None, "grumbler", None)]
    documents_df = with_conflicting_columns(
        make_df(
            spark,
            DDL,
            [*edge_cases, *[(n, text, "en") for n, text in enumerate(samples)]],
        )
    )
    labels_df = make_df(
        spark,
        "doc_id bigint, toxic int",
        [*enumerate(labels), (0, 0), (1, None), (None, 1), (-1, 1)],
    )

    classified_df = toxicity.classify_toxicity(
        documents_df,
        labels_df,
        toxicity.train(documents_df, labels_df, max_examples=120),
    )
    expected = [
        (-1, False),
        (-2, False),
        (-3, False),
        (-4, True),
        (-4, True),
        (None, True),
    ]
    assert collect_sorted(classified_df, "doc_id", "rejected") == sorted(
        [*expected, *enumerate(map(bool, labels))], key=repr
    )
    scores = dict(collect_sorted(classified_df, "doc_id", "score"))
    assert scores[-1] == scores[-2] and all(
        0 <= score <= 1 for score in scores.values()
    )


def test_keeps_clean_row_sharing_id_with_toxic_row(spark):
    samples, labels = examples(200)
    clean_rows = [(1, "harmless", "en"), (1, None, None), (None, "harmless", None)]
    documents_df = with_conflicting_columns(
        make_df(
            spark,
            DDL,
            [*clean_rows, (1, "grumbler", "en"), *[(None, "grumbler", None)] * 2],
        )
    )
    model = text_cnn.fit(pa.array(samples), np.array(labels))
    empty_labels_df = make_df(spark, "doc_id bigint, toxic int", [])
    filtered_df = toxicity.drop_toxic(documents_df, empty_labels_df, model)
    assert not filter_operators(get_executed_operators(filtered_df), "Exchange", "row")
    assert filtered_df.columns == documents_df.columns
    assert collect_sorted(filtered_df, "doc_id", "text", "lang") == clean_rows


def test_calibrated_thresholds_minimize_errors_per_language(spark):
    scores = {"high": (0.7, 0.9), "low": (0.1, 0.3), "plain": (0.0, 1.0)}
    rows = [
        (language, pair[label], label)
        for language, pair in scores.items()
        for label in (0, 1)
    ] * 2
    labelled_df = make_df(
        spark,
        "language string, score double, label int",
        [*rows, ("rare", 0.8, 0), ("rare", 0.9, 1)],
    )
    assert collect_sorted(toxicity.calibrate_thresholds(labelled_df, 2)) == [
        ("high", 0.71),
        ("low", 0.3),
        ("plain", 0.5),
    ]
