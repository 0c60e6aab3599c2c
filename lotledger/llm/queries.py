"""Queries that run each operator with its production settings on a directory of Parquet tables."""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm import (
    bpe,
    embeddings,
    jaccard,
    lines,
    mixing,
    neighbours,
    pseudonyms,
    sharding,
    toxicity,
    url_rules,
)
from lotledger.llm.prefix_trie import build_prefix_trie
from lotledger.llm.repair import FAULTS, repair_conversations
from lotledger.llm.turns import ordered_concat_sha256
from lotledger.operators.keyed import aggregate
from lotledger.session import prepare_session
from lotledger.sources.folder import create_local_dataframe

SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)
RANKS_FILE = "byte_bpe_50k.tiktoken"
# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
SECRET_CONF_KEY = "spark.lotledger.pseudonyms.secret"
SECRET_ENV_VAR = "LOTLEDGER_PSEUDONYM_SECRET"

# Hold out 20% of the documents from training to evaluate the classifier.
_HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"
_RECORD_OVERHEAD_BYTES = 16
_QUERY_VECTOR_CONDITION = "vec_id % 50 = 0"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return prepare_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.9 over three-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return jaccard.find_jaccard_components(
        documents, words=3, threshold=0.9, count_links=False
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label and flag the one to keep in each cluster."""
    vectors = read_table(spark, data_dir, "embeddings")
    return embeddings.find_embedding_components(
        vectors, threshold=0.93, label_column="label"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize personal data using the secret from SECRET_CONF_KEY, falling back to SECRET_ENV_VAR."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(
        documents, spark.conf.get(SECRET_CONF_KEY, os.environ.get(SECRET_ENV_VAR, ""))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, holdout flag and verdict under its language's threshold."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_training_labels(spark, data_dir)
    classified = toxicity.classify_toxicity(
        documents, labels, toxicity.train(documents, labels)
    )
    prediction_sql = f"int(score >= {toxicity.DEFAULT_THRESHOLD}) AS predicted"
    return classified.selectExpr(
        "doc_id",
        f"{_HOLDOUT_CONDITION} AS held_out",
        "score",
        prediction_sql,
        "threshold",
        "rejected",
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels used to train and calibrate the classifier, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(f"NOT ({_HOLDOUT_CONDITION})")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of similar byte size. Identical texts are co-located unless they form a hot key."""
    records = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        f"bigint(coalesce(octet_length(text), 0)) + {_RECORD_OVERHEAD_BYTES} AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "xxhash64(text) AS text_hash",
    )
    sharded = sharding.assign_shards(
        records, SHARDS, key=F.col("text_hash"), size=F.col("size")
    )
    shard_columns = ["'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"]
    return sharded.selectExpr("doc_id", "size", "text_crc32", *shard_columns)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    return tokenize(read_table(spark, data_dir, "documents")).drop("ids")


def tokenize(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode documents using RANKS_FILE in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    tokenizer = bpe.Tokenizer(documents.sparkSession, bpe.Vocabulary.from_file(path))
    return documents.select(
        "doc_id", tokenizer.round_trip(F.col("text")).alias("tokens")
    ).select(
        "doc_id",
        bpe.token_count(F.col("tokens.ids")).alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
        "tokens.ids",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, either exactly or within an edit distance of three."""
    return lines.dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a corpus-sized mix weighted by SOURCE_WEIGHTS."""
    mix = mixing.mix_sources(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, shards=SHARDS
    )
    return mix.drop("pieces", "seed")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply URL_RULES to each page. Pages that match no rule are allowed."""
    hosts, paths, verdicts = zip(*URL_RULES)
    rules = create_local_dataframe(
        spark,
        "host string, path string, verdict string",
        host=hosts,
        path=paths,
        verdict=verdicts,
    )
    return url_rules.apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the graph index for the five nearest neighbours of every fiftieth vector, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter(_QUERY_VECTOR_CONDITION), k=5
    )


def build_repair_report(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """Report the faults, minimum-cost repair and digest of repaired ``role:text`` lines for each conv_id in ``ids``.

    A conversation with no rows gets zero faults, an empty audit and the digest of the empty string.
    """
    repair = repair_conversations(conversations)
    transcript = repair.turns.selectExpr(
        "conv_id", "place", "role || ':' || text AS piece"
    )
    digests = ordered_concat_sha256(transcript, "conv_id", "\n")
    return (
        ids.distinct()
        .join(repair.report, "conv_id", "left")
        .join(digests, "conv_id", "left")
        .selectExpr(
            "conv_id",
            *[
                f"nvl({metric}, 0) AS {metric}"
                for metric in ("gaps", *FAULTS, "illegal", "cost")
            ],
            "nvl(audit, '') AS audit",
            "nvl(sha256, sha2('', 256)) AS repaired_sha256",
        )
    )


def build_trie_report(
    conversations: DataFrame, ids: DataFrame | None = None
) -> DataFrame:
    """Return the prefix trie nodes, each with a digest of the sorted ids of the conversations that end there."""
    trie = build_prefix_trie(conversations, ids)
    id_chunks = aggregate(
        trie.endings,
        ["node", F.expr("shiftright(conv_id, 14) AS place")],
        "array_join(CAST(sort_array(collect_list(conv_id)) AS array<string>), ',') AS piece",
    )
    nodes = trie.nodes.join(
        ordered_concat_sha256(id_chunks, "node", ","), "node", "left"
    )
    return nodes.selectExpr(
        "* EXCEPT (node, parent, sha256)", "nvl(sha256, sha2('', 256)) AS ends_sha256"
    )


def get_reference_sql(name: str) -> str:
    """Load the DuckDB reference SQL that tests compare a query against. It is not designed to scale."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text()
