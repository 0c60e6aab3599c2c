"""Score documents for toxicity and filter them with per-language thresholds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm import text_cnn
from lotledger.llm.execution import pack_row, map_text_batches, materialize, unpack_row
from lotledger.operators.keyed import aggregate
from lotledger.sources.folder import create_local_dataframe

DEFAULT_THRESHOLD = 0.5
# Candidate thresholds are multiples of 1 / _THRESHOLD_STEPS.
_THRESHOLD_STEPS = 100
_SCORE_BYTES = 2**17


def train(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 6000,
    max_bytes: int = 24 * 2**20,
    epochs: int = text_cnn.EPOCHS,
    table_rows: int = text_cnn.TABLE_ROWS,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> text_cnn.Model:
    """Train the classifier for ``epochs`` on a seeded sample of untruncated labelled texts.

    The sample is capped at ``max_examples`` and ``max_bytes`` of text, with a third of each budget for toxic texts
    and the rest for clean ones. Texts are deduplicated. Labels other than 0 and 1, null ids and null texts
    are ignored, and conflicting labels resolve to 1. Without toxic examples, nothing is scored as toxic.
    Every word is hashed into a table of ``table_rows`` embeddings of 32 bytes each, which fixes the model's size.
    """
    text = F.col(text_column)
    sample_hash = F.xxhash64(F.lit(seed), text)
    texts = documents.select(
        F.col(id_column).alias("id"), sample_hash.alias("draw"), text.alias("text")
    )
    text_sizes = texts.selectExpr("id", "draw", "octet_length(text) AS bytes").filter(
        "bytes IS NOT NULL"
    )
    labelled = text_sizes.join(_valid_labels(labels, id_column, label_column), "id")
    deduplicated = materialize(
        aggregate(labelled, ["draw", "bytes"], "min(id) AS id", "max(label) AS label")
    )

    sample = []
    for label, fraction in ((0, 2 / 3), (1, 1 / 3)):
        remaining_bytes = fraction * max_bytes
        for row in (
            deduplicated.filter(f"label = {label}")
            .orderBy("draw")
            .take(int(fraction * max_examples))
        ):
            if row.bytes <= remaining_bytes:
                sample.append(row)
                remaining_bytes -= row.bytes
    columns = {name: [row[name] for row in sample] for name in ("id", "draw", "label")}
    sample_df = create_local_dataframe(
        documents.sparkSession, "id bigint, draw bigint, label bigint", **columns
    )
    examples = texts.join(F.broadcast(sample_df), ["id", "draw"]).withColumn(
        "text", F.make_valid_utf8("text")
    )
    training_table = examples.distinct().toArrow().sort_by("draw")
    fit_params = {"epochs": epochs, "table_rows": table_rows, "seed": seed}
    return text_cnn.fit(
        training_table["text"].combine_chunks(),
        training_table["label"].to_numpy(),
        **fit_params,
    )


def toxicity_score(spark: SparkSession, model: text_cnn.Model, text: Column) -> Column:
    """Score each full text independently from 0 to 1, treating null as empty. The broadcast model has a fixed size."""
    broadcast_model = spark.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(np.round(text_cnn.predict(broadcast_model.value, texts), 6))

    return map_text_batches(
        F.make_valid_utf8(text), score_batch, "double", _SCORE_BYTES
    )


def classify_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    model: text_cnn.Model,
    *,
    min_examples: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    label_column: str = "toxic",
) -> DataFrame:
    """Return the id, language, ``score``, per-language ``threshold`` and ``rejected`` flag for each input row.

    Each language's threshold minimises misclassifications on all its labelled documents, with ties going to
    the one closest to DEFAULT_THRESHOLD. The default applies to a null language and to languages with fewer than
    ``min_examples`` of either label. Null, empty and very long texts are scored normally, as are
    duplicate rows and rows with a null id. Other columns are ignored.
    """
    scored = _score_documents(documents, model, id_column, text_column, language_column)
    classified = _apply_thresholds(
        scored.drop("row"), _valid_labels(labels, id_column, label_column), min_examples
    )
    renamed_columns = [
        F.col("id").alias(id_column),
        F.col("language").alias(language_column),
    ]
    return classified.select(*renamed_columns, "score", "threshold", "rejected")


def drop_toxic(
    documents: DataFrame,
    labels: DataFrame,
    model: text_cnn.Model,
    *,
    min_examples: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    label_column: str = "toxic",
) -> DataFrame:
    """Drop the rows that :func:`classify_toxicity` would reject, keeping all columns. Ids may be duplicated or null.

    Rows are materialized with their scores before the thresholds are calibrated, so no text is scored twice or shuffled.
    """
    scored = _score_documents(documents, model, id_column, text_column, language_column)
    classified = _apply_thresholds(
        scored, _valid_labels(labels, id_column, label_column), min_examples
    )
    return unpack_row(classified.filter("NOT rejected"), {})


def _score_documents(
    documents: DataFrame,
    model: text_cnn.Model,
    id_column: str,
    text_column: str,
    language_column: str,
) -> DataFrame:
    score = toxicity_score(documents.sparkSession, model, F.col(text_column)).alias(
        "score"
    )
    return documents.select(
        F.col(id_column).alias("id"),
        F.col(language_column).alias("language"),
        score,
        pack_row(),
    )


def _apply_thresholds(
    scored: DataFrame, labels: DataFrame, min_examples: int
) -> DataFrame:
    scored = materialize(scored)
    thresholds = materialize(
        calibrate_thresholds(scored.join(labels, "id"), min_examples)
    )
    with_thresholds = scored.join(thresholds, "language", "left").fillna(
        DEFAULT_THRESHOLD, ["threshold"]
    )
    return with_thresholds.withColumn("rejected", F.col("score") >= F.col("threshold"))


def calibrate_thresholds(labelled: DataFrame, min_examples: int) -> DataFrame:
    """Compute (language, threshold) from (language, score, label) rows, using a histogram of bounded size."""
    score_bin = F.expr(f"int(score * {_THRESHOLD_STEPS}) AS level")
    histogram = aggregate(
        labelled,
        ["language", score_bin],
        "count_if(label = 0) AS clean",
        "count_if(label = 1) AS toxic",
    )
    agg_exprs = [
        "collect_list(struct(level, clean, toxic)) AS bars",
        "least(sum(clean), sum(toxic)) AS examples",
    ]
    languages = aggregate(histogram, ["language"], *agg_exprs).filter(
        F.col("examples") >= min_examples
    )
    errors = "aggregate(bars, 0L, (wrong, bar) -> wrong + IF(bar.level >= step, bar.clean, bar.toxic))"
    distance = f"abs(step - {DEFAULT_THRESHOLD * _THRESHOLD_STEPS})"
    candidate = f"struct({errors} AS errors, {distance} AS distance, step AS step)"
    best_step = f"array_min(transform(sequence(1, {_THRESHOLD_STEPS - 1}), step -> {candidate})).step"
    return languages.selectExpr(
        "language", f"{best_step} / {_THRESHOLD_STEPS} AS threshold"
    )


def _valid_labels(labels: DataFrame, id_column: str, label_column: str) -> DataFrame:
    normalized = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
    )
    return aggregate(
        normalized.filter("label IN (0, 1)"), ["id"], "max(label) AS label"
    )
