"""Tests for the queries and the corpus pipeline, run on the test tables and on empty tables."""

import hashlib
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lotledger.llm import queries
from lotledger.llm.execution import materialize
from tests.helpers import make_df, read_rows
from tests.llm.corpus import run_reference_sql, collect_sorted, with_conflicting_columns

TABLES = ("documents", "embeddings", "labels", "pages")
EXPECTED_SCHEMAS = {
    "similar_documents": "doc_id:bigint,n_shingles:bigint,component_id:bigint",
    "similar_embeddings": "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    "pseudonymized_documents": "doc_id:bigint,text:string,n_replaced:bigint,pseudonyms:array<string>",
    "toxicity_scores": "doc_id:bigint,held_out:boolean,score:double,predicted:int,threshold:double,rejected:boolean",
    "document_shards": "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int",
    "token_digests": "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    "deduplicated_lines": "doc_id:bigint,text:string,removed_lines:array<int>,n_removed:bigint,n_near_removed:bigint",
    "source_mix": (
        "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint,source:string,first_shard:int"
    ),
    "url_verdicts": "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    "nearest_neighbours": "query_id:bigint,rank:int,vec_id:bigint,score:double",
}


@pytest.fixture(scope="module")
def folder(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture(autouse=True)
def secret(monkeypatch):
    monkeypatch.setenv(queries.SECRET_ENV_VAR, "made up for the tests")


def test_pseudonymization_requires_a_secret(spark, folder, monkeypatch):
    monkeypatch.delenv(queries.SECRET_ENV_VAR)
    with pytest.raises(ValueError, match="need a secret"):
        queries.pseudonymized_documents(spark, folder)


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_empty_tables_return_empty_result_with_expected_schema(
    spark, folder, tmp_path, name
):
    for table in TABLES:
        pq.write_table(
            pq.read_schema(f"{folder}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    result_df = getattr(queries, name)(spark, str(tmp_path))
    assert result_df.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[name]}>"
    assert result_df.collect() == []


@pytest.mark.parametrize(
    "name", ["similar_documents", "similar_embeddings", "url_verdicts"]
)
def test_queries_match_reference_sql(spark, folder, name):
    expected = run_reference_sql(folder, name)
    assert expected and collect_sorted(getattr(queries, name)(spark, folder)) == sorted(
        expected, key=repr
    )


def test_nearest_neighbour_index_has_high_recall(spark, test_data):
    expected = {
        (row[0], row[2]): row[3]
        for row in run_reference_sql(test_data / "sf0.1", "nearest_neighbours")
    }
    actual = {
        (row[0], row[2]): row[3]
        for row in queries.nearest_neighbours(spark, str(test_data / "sf0.1")).collect()
    }
    assert len(actual) == len(expected) and len(
        actual.keys() & expected.keys()
    ) >= 0.97 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-14)
        for pair in actual.keys() & expected.keys()
    )


def test_toxicity_precision_and_recall_on_held_out_documents(spark, test_data):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(test_data / "sf0.1", "labels")
    }
    scored = queries.toxicity_scores(spark, str(test_data / "sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        >= 0.97
    )
    # The recall threshold is lower because some texts labelled toxic are junk with no toxic words left.
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        >= 0.9
    )


def test_each_pipeline_stage_takes_effect(spark, folder):
    # Synthetic near duplicate that line dedup cannot detect because its line breaks differ.
    base_text = " ".join(f"fresh{i}" for i in range(200))
    edge_cases = [
        (-1, None, None, None, None),
        (-2, "", "en", "src1", 0),
        (-4, base_text, "en", "src1", len(base_text)),
    ]
    edge_cases += [
        (-3, base_text.replace("0 ", "0\n"), "en", "src1", len(base_text)),
        (None, "no id", "en", "src1", 5),
    ]
    base_df = queries.read_table(spark, folder, "documents")
    documents_df = with_conflicting_columns(
        base_df.union(make_df(spark, base_df.schema.toDDL(), edge_cases))
    )
    columns, results = documents_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert documents_df.columns == columns
        documents_df = materialize(stage(spark, documents_df, folder))
        results.append(documents_df.collect())
    non_toxic, line_deduped, doc_deduped, mixed, tokenized = results

    retained_ids = {row.doc_id for row in non_toxic}
    outcomes = Counter(
        (row["toxic"], row["doc_id"] in retained_ids)
        for row in read_rows(folder, "labels")
    )
    # With only about 40 toxic examples, the classifier does not learn the rarer languages.
    assert (
        outcomes[1, False] > 5 * outcomes[1, True]
        and outcomes[0, True] > 50 * outcomes[0, False]
    )

    lines = [
        line
        for row in line_deduped
        for line in (row.text or "").split("\n")
        if line.strip()
    ]
    assert len(lines) == len(set(lines)) and len(line_deduped) < len(non_toxic)
    assert all(
        row.n_chars == len(row.text) for row in line_deduped if row.text is not None
    )

    assert -3 in {row.doc_id for row in line_deduped} - {
        row.doc_id for row in doc_deduped
    }
    assert {-1, -2, -4, None} <= {row.doc_id for row in doc_deduped}

    input_words, sampled_words = Counter(), Counter()
    for counts, rows in ((input_words, doc_deduped), (sampled_words, mixed)):
        for row in rows:
            counts[row.source] += len((row.text or "").split())
    assert sampled_words.total() == pytest.approx(input_words.total(), rel=0.03)
    assert (
        sampled_words["src0"] > 2 * sampled_words["src1"] > 3 * sampled_words["src10"]
    )

    digests = [
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in mixed
    ]
    assert sorted((row.doc_id, row.decoded_sha256) for row in tokenized) == sorted(
        digests
    )


def test_each_pipeline_stage_handles_duplicate_rows_and_long_text(spark, folder):
    # Synthetic test data.
    long_text = " ".join(f"w{i}" for i in range(100_000))
    edge_cases = [(-1, "w1 w2 w3 twice", "en", "a", 14)] * 2 + [
        (-2, long_text, "en", "a", len(long_text)),
        (-3, None, None, None, None),
    ]
    base_df = queries.read_table(spark, folder, "documents")
    documents_df = base_df.union(make_df(spark, base_df.schema.toDDL(), edge_cases))
    results = {
        name: stage(spark, documents_df, folder).filter("doc_id < 0").collect()
        for name, stage in corpus_pipeline.STAGES
    }
    row_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in results.items()
    }
    assert (
        row_counts["toxicity"]
        == row_counts["line_dedup"]
        == row_counts["byte_bpe"]
        == {-1: 2, -2: 1, -3: 1}
    )
    assert row_counts["jaccard_join"] == {-1: 1, -2: 1, -3: 1}
    assert row_counts["source_mixing"].items() <= {(-1, 2), (-2, 1)}
    tokenized = results.pop("byte_bpe")
    assert {
        row.text for rows in results.values() for row in rows if row.doc_id == -2
    } == {long_text}
    assert hashlib.sha256(long_text.encode()).hexdigest() in [
        row.decoded_sha256 for row in tokenized
    ]


def test_each_pipeline_stage_handles_empty_input(spark, folder):
    documents_df = with_conflicting_columns(
        queries.read_table(spark, folder, "documents")
    ).limit(0)
    columns = documents_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert documents_df.columns == columns
        documents_df = materialize(stage(spark, documents_df, folder))
        assert documents_df.isEmpty()
