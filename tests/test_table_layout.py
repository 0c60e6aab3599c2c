"""Test that jobs scan only the stored documents and records they need, without shuffling them. All data is synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lotledger.jobs import requested, transform
from lotledger.jobs.run import Run
from lotledger.jobs.writes import keep_documents, mark_processed
from lotledger.plans.models import built_in_rules
from lotledger.schemas import LISTINGS, MODEL_MAPPINGS, RAW_LISTING_JSON, REJECTS
from lotledger.sites import SITE2
from lotledger.sources import pruning, table_files
from lotledger.sources import store as store_module
from lotledger.sources.lookup import lookup_rows
from lotledger.sources.store import Store, Write
from tests.helpers import assert_rows_equal, make_df, june, collect_tuples, write_table
from tests.samples import payload, make_stored_row
from tests.scans import (
    filter_operators,
    get_executed_operators,
    get_scan_metrics,
    corrupt_row_groups,
)

pytestmark = pytest.mark.usefixtures("interpreted")

RAW_TABLE = RAW_LISTING_JSON
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def document(row_id, site="site2", **overrides):
    row = (
        make_stored_row(
            row_id, site, f"lot{row_id:05d}", raw_json=payload(mileage=row_id)
        )
        | overrides
    )
    return {name: row[name] for name in RAW_TABLE.columns}


def write_raw_rows(store, rows, **options):
    store.commit(
        [Write(RAW_TABLE, make_df(store.spark, RAW_TABLE.ddl, rows), **options)]
    )


def make_requests_df(spark, *row_ids):
    rows = [(row_id, "site2", f"lot{row_id:05d}") for row_id in row_ids]
    return make_df(
        spark, "run_id bigint, source_site string, source_listing_id string", rows
    )


@pytest.mark.parametrize("listed_values", [2, 2000], ids=["many keys", "few keys"])
def test_transform_reads_bodies_only_from_partitions_with_pending_rows(
    spark, store, monkeypatch, listed_values
):
    monkeypatch.setattr(pruning, "MAX_VALUES", listed_values)
    rules = built_in_rules(spark)
    loaded_rows = [
        document(row_id, created_at=june(1 + row_id % 12, 23, 59))
        for row_id in range(120)
    ]
    write_raw_rows(
        store,
        [
            *loaded_rows,
            document(500, raw_json="[]", created_at=june(3)),
            document(501, "site3", created_at=june(20)),
        ],
    )
    transform.transform_discovered(store, rules, Run(), [SITE2])
    write_raw_rows(
        store, [document(row_id, created_at=june(20)) for row_id in range(600, 604)]
    )

    scans = filter_operators(
        get_executed_operators(transform.get_pending_documents(store, SITE2)),
        "Scan",
        "raw_json",
    )
    assert sum(scan.longMetric("numPartitions").value() for scan in scans) == 2
    assert (
        get_scan_metrics(
            transform.get_pending_documents(store, SITE2, batch_size=1), "raw_json"
        )["files"]
        == 1
    )
    partition_dirs = list(
        Path(store.root.removeprefix("file:")).glob(
            f"{RAW_TABLE.name}/*/*/site=*/ingest_day=*"
        )
    )
    pruned_dirs = [
        path
        for path in partition_dirs
        if not path.match("site=site2/*-06-03") and not path.match("site=site2/*-06-20")
    ]
    assert len(pruned_dirs) == 12 and all(
        corrupt_row_groups(path, "raw_json") for path in pruned_dirs
    )
    summary = transform.transform_discovered(store, rules, Run(), [SITE2])
    assert collect_tuples(
        summary, "counters['transformed_and_loaded']", "counters['transform_failed']"
    ) == [(4, 1)]


def test_reingested_documents_move_to_new_partition_and_remain_after_compaction(
    spark, store
):
    def count_by_ingest_day():
        return collect_tuples(
            store.locate(RAW_TABLE).groupBy("ingest_day").count(), "ingest_day", "count"
        )

    rows = [document(row_id, created_at=june(1 + row_id % 2)) for row_id in range(10)]
    write_raw_rows(store, rows)
    store.commit(
        [
            keep_documents(
                store,
                SITE2,
                SITE2.kept_documents(make_df(spark, RAW_TABLE.ddl, rows[:4])),
                Run(june(20)),
            )
        ]
    )
    assert count_by_ingest_day() == [
        ("2026-06-01", 3),
        ("2026-06-02", 3),
        ("2026-06-20", 4),
    ]
    store.compact([RAW_TABLE])
    assert count_by_ingest_day() == [
        ("2026-06-01", 3),
        ("2026-06-02", 3),
        ("2026-06-20", 4),
    ]
    assert_rows_equal(store.read(RAW_TABLE), rows)


def test_attached_data_reads_skip_files_without_matching_rows(
    spark, store, monkeypatch, tmp_path
):
    monkeypatch.setattr(pruning, "MAX_VALUES", 2)
    for part in range(5):
        write_table(
            tmp_path,
            RAW_TABLE,
            [document(n, processed=part != 1) for n in range(part, 50, 5)],
            f"part-{part}",
        )
    store.attach({RAW_TABLE: tmp_path / f"{RAW_TABLE.name}.parquet"})
    assert (
        corrupt_row_groups(
            tmp_path,
            "raw_json",
            unless=lambda row_group: row_group["id"][0].as_py() in (1, 3),
        )
        == 3
    )
    transform.transform_discovered(store, built_in_rules(spark), Run(), [SITE2])
    requested.transform_listings(
        store, built_in_rules(spark), make_requests_df(spark, 3, 23, 48), Run(), [SITE2]
    )
    assert store.read(LISTINGS).count() == 10 + 3


def test_point_lookup_reads_single_row_group(spark, store, monkeypatch, tmp_path):
    monkeypatch.setattr(table_files, "ROW_GROUP_ROWS", 100)
    for remainder in range(3):
        write_raw_rows(
            store,
            [
                document(row_id, created_at=june(1 + row_id % 2))
                for row_id in range(remainder, 6000, 3)
            ],
        )
    files = [
        pq.ParquetFile(file)
        for file in (tmp_path / "store" / RAW_TABLE.name).rglob("*.parquet")
    ]
    assert len(files) == 3 * 2 * 4 and sum(file.num_row_groups for file in files) > 60
    assert all(
        ids == sorted(ids)
        for ids in (file.read()["source_listing_id"].to_pylist() for file in files)
    )

    # The key is within a row group's min/max range in every file of its bucket, so Bloom filters must prune five.
    locate_metrics = get_scan_metrics(
        store.locate(RAW_TABLE, make_requests_df(spark, 3001)), "url"
    )
    assert locate_metrics["files"] == 6 and 0 < locate_metrics["rows"] <= 100
    assert get_scan_metrics(
        lookup_rows(store, RAW_TABLE, make_requests_df(spark, 3001)), "raw_json"
    ) == {"files": 1, "rows": locate_metrics["rows"]}
    lookup_ids = range(100, 6000, 400)
    assert get_scan_metrics(
        lookup_rows(store, RAW_TABLE, make_requests_df(spark, *lookup_ids)), "raw_json"
    )["rows"] <= 100 * len(lookup_ids)

    corrupt_row_groups(
        tmp_path / "store" / RAW_TABLE.name,
        *RAW_TABLE.columns,
        unless=lambda row_group: 3001 in row_group["id"].to_pylist(),
    )
    summaries = requested.transform_listings(
        store, built_in_rules(spark), make_requests_df(spark, 3001, 7000), Run()
    )
    assert collect_tuples(summaries, "request_id", "outcome") == [
        (3001, "loaded"),
        (7000, "transform_failed"),
    ]
    assert collect_tuples(store.read(LISTINGS), "mileage") == [(3001,)]


@pytest.mark.parametrize("partitions", [3, 4, 9])
def test_merge_on_read_does_not_shuffle_document_bodies(
    spark, store, set_conf, partitions
):
    rows = {
        row_id: document(row_id, created_at=june(1 + row_id % 3))
        for row_id in range(60)
    }
    other_site_row = document(7, "site3", id=1000)
    write_raw_rows(store, [*rows.values(), other_site_row])
    set_conf(NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": partitions})
    for changed_ids in (range(5, 15), range(10, 70, 2)):
        rows |= {
            row_id: document(
                row_id, created_at=june(9), raw_json=f"[{changed_ids.step}]"
            )
            for row_id in changed_ids
        }
        deletes_df = make_df(spark, RAW_TABLE.ddl, [rows.pop(changed_ids.step)])
        write_raw_rows(
            store, [rows[row_id] for row_id in changed_ids], deleted=deletes_df
        )
    store.commit(mark_processed(store, [SITE2], make_requests_df(spark, 0, 7, 12)))
    rows |= {row_id: rows[row_id] | {"processed": True} for row_id in (0, 7, 12)}

    requests_df = make_requests_df(spark, 0, 1, 7, 11, 12)
    assert_rows_equal(store.read(RAW_TABLE), [*rows.values(), other_site_row])
    assert_rows_equal(
        store.read(RAW_TABLE, requests_df), [rows[row_id] for row_id in (0, 7, 11, 12)]
    )
    for result in (
        store.read(RAW_TABLE),
        store.read(RAW_TABLE, requests_df),
        lookup_rows(store, RAW_TABLE, requests_df),
    ):
        operators = get_executed_operators(result)
        assert filter_operators(operators, "Join", "raw_json") and not filter_operators(
            operators, "Exchange", "raw_json"
        )
        assert not filter_operators(operators, "Sort", "raw_json")


def test_read_falls_back_to_bucketed_sort_merge_join_when_changed_keys_exceed_memory(
    store, set_conf
):
    rows = [document(row_id) for row_id in range(60)]
    write_raw_rows(store, rows[:40])
    write_raw_rows(store, rows[20:])
    limits = ("maxShuffledHashJoinLocalMapThreshold", "advisoryPartitionSizeInBytes")
    set_conf(
        NO_BROADCAST_CONF | {f"spark.sql.adaptive.{limit}": "16b" for limit in limits}
    )
    operators = get_executed_operators(store.read(RAW_TABLE))
    assert filter_operators(
        operators, "SortMergeJoin", "raw_json"
    ) and not filter_operators(operators, "Exchange", "raw_json")
    assert_rows_equal(store.read(RAW_TABLE), rows)


def test_compaction_buckets_attached_data_and_updates_bucket_count(
    spark, store, set_conf, tmp_path
):
    set_conf(NO_BROADCAST_CONF)
    rows = [document(row_id) for row_id in range(40)]
    write_table(tmp_path, RAW_TABLE, rows[:30])
    store.attach({RAW_TABLE: tmp_path / f"{RAW_TABLE.name}.parquet"})
    store.compact([RAW_TABLE])
    assert len(store.read(RAW_TABLE).inputFiles()) == 4

    six_bucket_store = Store(spark, store.root, buckets=6)
    write_raw_rows(six_bucket_store, rows[20:])
    assert_rows_equal(six_bucket_store.read(RAW_TABLE), rows)
    assert not filter_operators(
        get_executed_operators(six_bucket_store.read(RAW_TABLE)), "Exchange", "raw_json"
    )
    six_bucket_store.compact([RAW_TABLE])
    store.refresh()
    store.compact([RAW_TABLE])
    assert (len(store.read(RAW_TABLE).inputFiles()), store.version) == (
        6,
        six_bucket_store.version,
    )
    assert spark.catalog.listTables() == []


def test_folders_without_partitioning_or_bucketing_are_read_and_merged(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MERGE_FOLDERS", 4)
    monkeypatch.setattr(Store, "_bytes", lambda *_: 1)
    rows = [document(row_id) for row_id in range(8)]
    store.commit(
        [
            Write(
                replace(RAW_TABLE, partitions=(), bucket_by=None),
                make_df(spark, RAW_TABLE.ddl, rows[:4]),
            )
        ]
    )
    write_raw_rows(store, [], deleted=make_requests_df(spark, 0))
    write_raw_rows(store, rows[2:6])
    assert_rows_equal(
        lookup_rows(store, RAW_TABLE, make_df(spark, RAW_TABLE.ddl, rows)), rows[1:6]
    )
    write_raw_rows(store, rows[5:])
    assert_rows_equal(store.read(RAW_TABLE), rows[1:])
    assert (
        len(
            {
                file.partition("commit=")[2][:8]
                for file in store.read(RAW_TABLE).inputFiles()
            }
        )
        == 1
    )


@pytest.mark.parametrize("listed_values", [1, 2000])
def test_write_and_lookup_handle_special_characters_and_extreme_timestamps(
    spark, tmp_path, monkeypatch, listed_values
):
    monkeypatch.setattr(pruning, "MAX_VALUES", listed_values)
    store = Store(spark, str(tmp_path / "a store's folder"))
    keys = [
        "",
        " ",
        "-",
        "a/b=c%20",
        "é😀" * 200,
        "it's \\ ${env:HOME}",
        "__HIVE_DEFAULT_PARTITION__",
        "A",
        "a",
        "07",
    ]
    timestamps = [june(1) + timedelta(days=days) for days in (-40_000, 0, 2_900_000)]
    rows = [
        document(n, key, source_listing_id=key, created_at=timestamps[n % 3])
        for n, key in enumerate(keys)
    ]
    write_raw_rows(store, rows)
    for batch in (rows[::2], rows[1::2]):
        assert_rows_equal(
            lookup_rows(
                store,
                RAW_TABLE,
                make_df(
                    spark,
                    RAW_TABLE.ddl,
                    [row | {"created_at": june(9)} for row in batch],
                ),
            ),
            batch,
        )


def test_run_records_are_read_only_from_matching_date_partitions(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MERGE_FOLDERS", 5)
    write_raw_rows(store, [document(1, raw_json="[]")])
    rules = built_in_rules(spark)
    for day in range(1, 7):
        transform.transform_discovered(
            store, rules, Run(june(day, 3), f"day {day}"), [SITE2]
        )
    transform.transform_discovered(
        store, rules, Run(june(7), "day 6"), [SITE2], batch_size=1
    )
    assert get_scan_metrics(store.read(REJECTS), "reason")["files"] == 7
    for run_id, timestamps in {
        "day 2": [june(2, 3)],
        "day 6": [june(6, 3), june(7)],
        "unknown": [],
    }.items():
        rejects = Run(id=run_id).recorded(store, table=REJECTS)
        assert collect_tuples(rejects, "recorded_at") == [(ts,) for ts in timestamps]
        assert get_scan_metrics(rejects, "reason")["files"] == len(timestamps)


def test_rule_change_reprocesses_request_with_same_run_id(spark, store):
    write_raw_rows(store, [document(1)])
    run = Run()
    for model in ("First", "Second"):
        rules = make_df(spark, MODEL_MAPPINGS.ddl, [(1, "Varnholt", "W2", model)])
        requested.transform_listings(
            store, rules, make_requests_df(spark, 1), run, [SITE2]
        )
        assert collect_tuples(store.read(LISTINGS), "model_normalized") == [(model,)]
