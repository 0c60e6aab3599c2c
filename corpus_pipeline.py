"""Five-stage pipeline that turns raw documents into a tokenized training mix, writing a table per stage.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory. All but the last
preserve the columns of ``docs``. Extra columns may have any name, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm import jaccard, lines, mixing, queries, toxicity
from lotledger.sources.scratch import new_folder, scratch_space


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score reaches their language's threshold, learned from the ``labels`` table.

    Null and empty texts get the same score, long texts are not truncated, and duplicate rows are kept or
    dropped together.
    """
    labels_df = queries.read_training_labels(spark, sf_dir)
    return toxicity.drop_toxic(docs, labels_df, toxicity.train(docs, labels_df))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, recompute ``n_chars``, and drop documents left blank by the removal.

    Null and empty texts are kept, lines of any length are compared in full, and duplicate rows lose the same lines.
    """
    other_columns = F.struct(*[f"`{name}`" for name in docs.columns if name != "text"])
    deduped_df = lines.dedup_lines(
        docs.select("doc_id", "text", other_columns.alias("others"))
    )
    filtered_df = deduped_df.filter(r"n_removed = 0 OR text RLIKE r'(?U)\S'")
    overrides = {
        "text": F.col("text"),
        "n_chars": F.expr("IF(n_removed = 0, others.n_chars, length(text))"),
    }
    return filtered_df.select(
        *[
            overrides.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        ]
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles).

    Null or blank texts and rows without an id are always kept. Long texts are compared in full, and
    duplicate rows are reduced to one.
    """
    return jaccard.drop_near_duplicates(docs, words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target source weights. Upsampled copies keep their id.

    Null or blank texts, which contribute no words, and rows without an id are dropped. Long texts are never
    split, and duplicate rows are sampled the same number of times.
    """
    return mixing.sample_documents(
        docs, mixing.mix_sources(docs, queries.SOURCE_WEIGHTS, shards=queries.SHARDS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ``ids``, the token count, and digests of the ids and the decoded text.

    Null and empty texts have no tokens, long texts are not truncated, and duplicate rows are preserved.
    """
    return queries.tokenize(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage reads the previous stage's output from the shared directory. Its temporary data is cleaned up.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, name)
        with scratch_space(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
