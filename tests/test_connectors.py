"""Round-trip tests for partitioned exports, landed files and a relational database, using synthetic rows."""

from __future__ import annotations

from datetime import date

import pytest

from lotledger.jobs.export import export_listings, read_export
from lotledger.jobs.transform import transform_discovered
from lotledger.schemas import LISTINGS
from lotledger.sources.landed_files import BROKEN_FILES, LANDED_PAGES, import_page_files
from tests.helpers import assert_rows_equal, collect, make_df, collect_tuples
from tests.samples import make_stored_row


def test_reexporting_month_overwrites_only_its_partitions(spark, tmp_path):
    may = {"auction_end_date": date(2026, 5, 31)}
    unchanged_rows = [
        make_stored_row(n, site, "a", model_raw=' "é" \n', vin="")
        for n, site in enumerate(["site1", "", "a/b=c %41*"])
    ]
    initial_df = make_df(
        spark,
        LISTINGS.ddl,
        [
            *unchanged_rows,
            make_stored_row(7, "site1", "b", **may),
            make_stored_row(8, "site2", "gone", **may),
        ],
    )
    updated_df = make_df(
        spark,
        LISTINGS.ddl,
        [*unchanged_rows, make_stored_row(7, "site1", "b", sale_price=1, **may)],
    )

    partitions_before = set(
        collect_tuples(export_listings(initial_df, tmp_path), "end_month", "folder")
    )
    assert_rows_equal(read_export(spark, tmp_path), collect(initial_df))
    partitions_after = set(
        collect_tuples(
            export_listings(updated_df, tmp_path, months=[date(2026, 5, 9)]),
            "end_month",
            "folder",
        )
    )
    assert_rows_equal(read_export(spark, tmp_path), collect(updated_df))
    assert [month for month, _ in partitions_before & partitions_after] == [
        date(2026, 6, 1)
    ] * 3


def test_import_preserves_file_content_and_records_malformed_files(store, tmp_path):
    files = {
        "site=site1/2026/06/run-1-page-2.json": '{\r\n"items": ["é"]}\n',
        "site=a%2Fb%20c+d/run-3-page-4.json": '{"items": [',
        "site=site2/run-5-page-6.json": "[]",
        "stray.txt": "{}",
    }
    for name, text in files.items():
        (tmp_path / "landed" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "landed" / name).write_bytes(text.encode())
    import_page_files(store, str(tmp_path / "landed"))
    rows = collect_tuples(
        store.read(LANDED_PAGES),
        "run_id",
        "page",
        "source_site",
        "is_json_object",
        "body",
    )
    expected_metadata = [
        (1, 2, "site1", True),
        (3, 4, "a/b c+d", False),
        (5, 6, "site2", False),
        (None, None, None, True),
    ]
    assert rows == [
        (*metadata, text) for metadata, text in zip(expected_metadata, files.values())
    ]
    assert store.read(BROKEN_FILES).count() == 2
