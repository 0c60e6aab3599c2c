"""Edge cases appended to a dataset. All of them, including the corrupted text, are synthetic test data."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import june
from tests.samples import (
    API_URL,
    DETAILS,
    JUNE_15_EPOCH_SECONDS,
    OMIT,
    make_staged_change,
    fetch,
    group,
    make_index_page,
    item,
    page,
    payload,
    request,
    make_response,
    make_stored_row,
)

_FIRST_ID = 9_000_000
_PRODUCT = '{"@type": "Product", "name": "%s", "offers": {"price": 7}}'
_INVALID_JSON = [
    "",
    " ",
    '{"a": 1} x',
    '{"a": 1}{"b": 2}',
    "1, 2",
    '{"a": 1}]',
    "NaN",
    "{'a': 1}",
    '{"a": ',
    "\ufeff{}",
]
_END_TIMES = [
    *[
        "2026-06-15",
        "20260615",
        "20260615T101500Z",
        "2026-06-15 10:15",
        "2026-06-15T10:15:00,5+0530",
        "2026-06-15T10",
    ],
    *[
        "2026-02-30",
        "2026-06-15T25:00:00",
        "2026-6-15",
        "0000-01-01",
        " 2026-06-15",
        "2026-06-15\n",
        "2026-06-15T",
    ],
    *["", " ", None, 20260615, True],
]
_MILEAGE_LINES = [
    *[
        "7.5k Miles",
        "1 Mile",
        "12,34 Miles",
        "50,000&nbsp;miles",
        "１２ Miles",
        "Mileage Unknown",
        "Smiles",
        "0 Miles",
    ],
    *[
        "99999999999999999999 Miles",
        "9999999999999999k Miles Shown",
        "3,000,000,000 Miles",
        "5 milesé, TMU",
    ],
]

PAGES = [
    *[
        page(price=price)
        for price in (
            0,
            0.0,
            "0",
            "",
            None,
            False,
            True,
            [],
            [5],
            "12.9",
            -3.9,
            "1e3",
            1e30,
        )
    ],
    *[
        page(price=price)
        for price in ("nan", "inf", "1,000", " 15 ", 2**31, 2**63, 0.4)
    ],
    *[
        page(script=script)
        for script in (
            *_INVALID_JSON,
            f"[1, {_PRODUCT % 'No year'}]",
            f"[[{_PRODUCT % 'Deep'}]]",
        )
    ],
    *[
        page(script=script)
        for script in (
            _PRODUCT % "",
            _PRODUCT % "x 12345\\u00a0 y\\nz",
            '{"@type": ["Product"]}',
        )
    ],
    page(
        script='{"@type": "Thing", "@type": "Product", "name": 5, "offers": [{"price": 3}]}'
    ),
    *[page(details=(DETAILS[0], line, DETAILS[2])) for line in _MILEAGE_LINES],
    *[
        page(details=(line, *DETAILS[1:]))
        for line in ("chassis:&nbsp;ab1oq", "Chassis: OQ", "No Chassis: AB1", "")
    ],
    *[
        page(details=(*DETAILS[:2], line))
        for line in (
            "Column-Shift 3-Speed Automatic",
            "Gearboxes",
            "Automated Manual Gearbox",
        )
    ],
    page(details=()),
    page(
        details=(
            "Chassis: <a href='/?a=1&b=>'>AB1</a><!-- 5 miles -->2",
            "a < b<ul><li>Gearbox</ul>",
        )
    ),
    page(
        groups=group("Make", "")
        + '<strong class="group-title-label">Make</strong> Loose'
    ),
    page(
        groups=f'<a class="group-link">Before {group("Make", "Inner")}</a>'
        + group("Category", "Hot&nbsp; RODS")
    ),
    page(
        groups='<a class="x group-link">A <strong class="group-title-label">Make</strong> B</a>'
        + group("Category", "Open")
    ),
    *[page(country=country) for country in ("", "usa", " USA&nbsp;", "<b>US</b>A")],
    *[
        page(availability=text)
        for text in ("WITHDRAWN", "Sold for 1, Bid to 2", "sold for")
    ],
    *[
        page(end=f'<span class="date-localize date" data-timestamp="{value}"/>')
        for value in ("", " -1 ", "1.5", 10**12)
    ],
    page(end='<span class="date date-localize" data-timestamp="86400"</span>'),
    page(end="<span class='date date-localize' data-timestamp></span>"),
    page(price=0, extra="<p>Winning Bid outside a row</p>"),
    page(
        price=0,
        extra="<script>'Winning Bid'</script><tr><td>Winning&#32;Bid</td><td>$,</td></tr>",
    ),
    *["", "plain text", "<div><p>"],
]
PAYLOADS = [
    *[
        payload(year=year)
        for year in (
            1945.9,
            1946.5,
            1947.5,
            " 1994 ",
            "+1994",
            "19_94",
            "1994.0",
            True,
            None,
            OMIT,
            10**25,
        )
    ],
    *[
        payload(mileage=mileage)
        for mileage in (0, -1, 2.5, "12", "1,200", False, [1], 2**31, 2**63, OMIT)
    ],
    *[
        payload(mileage=None, mileage_text=text)
        for text in ("", "1 mile", "~7.5K\u00a0Miles", "9" * 20 + " miles", 5, OMIT)
    ],
    *[payload(transmission=code) for code in (1, 1.0, "1", True, 3, None, OMIT)],
    *[
        payload(model=model)
        for model in (
            " Golf\u00a0 CART ",
            "Custom Cab",
            757,
            757.0,
            10**22,
            None,
            ["kart"],
            OMIT,
        )
    ],
    *[
        payload(make=make)
        for make in ("OTHER", "", " éclavier", None, 5, {"a": 1}, OMIT)
    ],
    *[payload(is_not_car=flag) for flag in (True, "true", 1)],
    *[
        payload(status=status)
        for status in (" Canceled", "canceled", "", 1, None, OMIT)
    ],
    *[
        payload(stats={"sale_amount": amount})
        for amount in (0, None, OMIT, "x", 0.5, -1, False)
    ],
    *[
        payload(stats={"sale_amount": None, "current_bid": bid})
        for bid in (None, {}, {"amount": None}, [1], OMIT)
    ],
    *[payload(stats={"auction_end": end}) for end in _END_TIMES],
    payload(engine=OMIT, sections=OMIT),
    payload(
        engine=5,
        highlighted_points={"a": []},
        Engine="other",
        **{"odd.key": 1.5, "": None},
    ),
    *[
        "null",
        "[]",
        "7",
        '"text"',
        "{}",
        '{"listing": [], "stats": 3}',
        '{"listing": {}}',
    ],
]
_LINKS = [
    *[
        "listing/rel-a",
        "./listing/rel-b/",
        "../listing/rel-c",
        "/x/../listing/rel-d/?q#f",
        "//SITE1.example/listing/Abc",
    ],
    *[
        "ftp://site1.example/listing/ftp",
        "https://site1.example:443/listing/port/",
        "https://u@site1.example/listing/user/",
    ],
    *[
        "https://site1xexample/listing/dot/",
        "/listing/a b%zz/",
        "/listing//",
        "/listing/a//",
        "/Listing/a/",
        "/listing/..",
    ],
    *[
        " /listing/padded",
        "https://site1.example?/listing/query",
        "mailto:/listing/mail",
        "",
        None,
        7,
    ],
]
_QUERY_STRINGS = [
    "status=closed&timestamp=1&signature=a%2Bb+c%zz%C3%A9",
    "status=&st%61tus=clos%65d&timestamp=&timestamp=2&signature==x&signature=y#status=live",
    "status=closed&status=closed&timestamp=1&signature=a",
    "Status=closed&timestamp=1&signature=a",
    "status=closed&timestamp=1&signature",
]


def _build_crawls() -> tuple[list[dict], list[dict]]:
    site1_items = [
        {"url": link, "title": " t\u00a0", "timestamp_end": JUNE_15_EPOCH_SECONDS}
        for link in _LINKS
    ]
    site1_items += [
        item(f"end-{n}", end)
        for n, end in enumerate(
            [
                None,
                "",
                " ",
                f" {JUNE_15_EPOCH_SECONDS}",
                JUNE_15_EPOCH_SECONDS + 0.5,
                True,
                10**12,
                [1],
            ]
        )
    ]
    site1_items += [
        item("retitled", title=title) for title in ("a", "", " ", 5, "a")
    ] + [None, 3, [], "x"]
    site2_items = [
        {"id": raw_id, "auction_end": "2026-06-15"}
        for raw_id in (5, -5, 5.0, 10**22, "\u00a0Ab ", "ab", " ", True, None)
    ]
    site2_items += [
        {"id": f"end-{n}", "title": "t", "auction_end": end}
        for n, end in enumerate(_END_TIMES)
    ]
    recent_items = [item("w1"), None, item("w2", None), item("w3")]
    stale_item = item("old", 86400)
    runs = [
        ("site1", None, {1: site1_items}),
        ("site2", None, {1: site2_items}),
        *[
            (
                "site1",
                limit,
                {
                    1: [*recent_items, None],
                    2: [None, item("w4"), stale_item, item("w5")],
                    3: recent_items,
                },
            )
            for limit in (0, 2, 3, 4, 5, 6)
        ],
        *[
            ("site1", None, pages)
            for pages in (
                {0: recent_items, 2: recent_items},
                {1: recent_items, 3: recent_items},
                {1: [None], 2: [], 3: recent_items},
            )
        ],
        *[
            (site, None, {1: body})
            for site in ("site1", "site2")
            for body in ("{}", '{"items": null}', '{"items": ""}', "null")
        ],
        *[
            ("site1", None, {1: body})
            for body in ('{"items": [1]} x', '{"items": 1, "items": [{"url": 7}]}')
        ],
    ]
    requests, pages = [], []
    for run_id, (site, limit, bodies) in enumerate(runs, _FIRST_ID):
        requests.append(request(run_id, site, "discover", max_candidates=limit))
        pages += [
            make_index_page(run_id, page_number, body, site)
            for page_number, body in bodies.items()
        ]
    requests.append(
        request(
            _FIRST_ID - 1,
            "site2",
            "discover",
            scrape_date=None,
            requested_at=june(20, 2),
        )
    )
    pages += [
        make_index_page(_FIRST_ID - 1, 1, recent_items),
        make_index_page(_FIRST_ID - 1, 2, site2_items, "site2", status=304),
    ]
    return requests, [
        *pages,
        *pages[:3],
        make_index_page(_FIRST_ID - 2, 1, recent_items, "site3"),
    ]


def _build_listings() -> list[dict]:
    start = date(2024, 2, 29)
    chain = [
        {"mileage": 4321, "auction_end_date": start + timedelta(days=90 * step)}
        for step in (3, 0, 6, 1, 5, 2, 4)
    ]
    rows = [
        *chain,
        *[chain[0] | {"vin": vin} for vin in ("CHAIN0001", " chain0002\u00a0")],
        *[
            {"vin": vin, "mileage": 777}
            for vin in ("CHAIN0001", "CHAIN0003", "CHAIN-004X")
        ],
        {"mileage": 4321, "auction_end_date": start - timedelta(days=91)},
        *[
            {"vin": "BACK00001", "mileage": miles, "tmu": tmu}
            for miles, tmu in ((9, False), (99, True), (10, False), (8, False))
        ],
        *[
            {"make": "\u00a0odd  MAKE", "model_raw": model}
            for model in ("k7_s", "(K7)", "K7i", "1K7", "é K7é", "a\t+b", " ", None)
        ],
        *[
            {"make": "Odd Make", "model_raw": "K7", "sale_price": price}
            for price in (0, 2**31 - 1, 2**31 - 1, 5000, 80000)
        ],
        *[
            {"make": "", "listing_details_raw": details}
            for details in ('["Odd", " odd", 5, ""]', '"Odd"', "null", "{}")
        ],
        *[
            {
                "listing_details_raw": '{"highlighted_points": ["ODD", ["x"]]}',
                "source_site": site,
            }
            for site in ("", "a/b=c", " ", "%41")
        ],
    ]
    return [
        make_stored_row(row_id, "site1", f"odd-{row_id}") | row
        for row_id, row in enumerate(rows, _FIRST_ID)
    ]


def _build_changes() -> list[dict]:
    end_dates = (
        "2026-6-1",
        "2026-06-01 ",
        "2026-06-01\n",
        "2026-02-29",
        "0000-01-01",
        "20260601",
        "2024-02-29",
    )
    rows = [
        *[{"auction_end_date": end_date} for end_date in end_dates],
        *[
            {"listing_details_raw": text}
            for text in (*_INVALID_JSON, "null", ' {"a": 1, "a": 2} ')
        ],
        *[
            {"year": year, "sale_price": year}
            for year in (1885, 1886, 2100, 2101, 2**40)
        ],
        *[
            {column: value}
            for column in ("mileage", "sale_price")
            for value in (-1, 0, 2**31 - 1, 2**31)
        ],
        *[
            {"transmission": "Manual"},
            {"listing_id": None, "url": None},
            {"source_site": "", "listing_id": "", "make": ""},
        ],
    ]
    return [
        make_staged_change(change_id) | row
        for change_id, row in enumerate(rows, _FIRST_ID)
    ] * 2


def _edge_case_rows() -> dict[str, list[dict]]:
    ids = count(_FIRST_ID)
    slugs = [f"1994-odd-{n}" for n in range(len(PAGES))] + [
        "1994",
        "1945-a",
        "19945-a",
        "x-1994",
        "0001-a",
        "2101-a",
    ]
    html_by_slug = dict(zip(slugs, [*PAGES, *[page()] * 6]))
    stored_payloads = {f"odd{n}X": text for n, text in enumerate(PAYLOADS)}
    captured_payloads = stored_payloads | {
        f"cut{n}X": text
        for n, text in enumerate(
            [*_INVALID_JSON, '{"listing": 1, "listing": {"year": 2000}}']
        )
    }
    keys = [("site1", slug) for slug in html_by_slug] + [
        ("site2", listing_id) for listing_id in captured_payloads
    ]
    requests, index_pages = _build_crawls()
    requests += [
        request(next(ids) + 1000, site, command, source_listing_id=listing_id)
        for command, selected_keys in (
            ("ingest", keys[::3]),
            ("transform", keys[1::3]),
            ("run", keys[2::3] * 2),
        )
        for site, listing_id in selected_keys
    ]
    retries = [
        (june(3, 23, 59), 500),
        (june(4), 429),
        (june(4), 200),
        (june(5), 302),
        (june(6), 404),
        (june(6), None),
    ]
    decision = {
        "source_site": "site1",
        "source_listing_id": "1994",
        "eligible": False,
        "decided_at": june(3),
    }
    rule = {"make": "Odd\u00a0make ", "model_normalized": "K7"}
    return {
        "run_requests": requests,
        "index_pages": index_pages,
        "fetch_log": [
            fetch(next(ids), slug, body) for slug, body in html_by_slug.items()
        ]
        + [
            fetch(
                next(ids), "1994-retried", page(), fetched_at=fetched_at, status=status
            )
            for fetched_at, status in retries
        ]
        * 2,
        "response_log": [
            make_response(next(ids), 1, listing_id, body)
            for listing_id, body in captured_payloads.items()
        ]
        + [
            make_response(
                next(ids), 1, None, '{"auctions": [1, null]}', url=f"{API_URL}?{query}"
            )
            for query in _QUERY_STRINGS
        ]
        + [
            make_response(
                next(ids), 1, None, body, url=f"{API_URL}?{_QUERY_STRINGS[0]}"
            )
            for body in ("null", '{"auctions": {}}', "[] x")
        ],
        "eligibility_decisions": [
            decision | {"decision_id": next(ids), "reason": reason}
            for reason in (" why ", "\u00a0\t", None)
        ],
        "listing_changes": _build_changes(),
        "discovered_listings": [
            make_stored_row(next(ids), *key, url="", eligibility_reason="left over")
            for key in [*keys, ("site1", "1994-retried")]
        ],
        "raw_listing_html": [
            make_stored_row(
                next(ids), "site1", slug, raw_html=body, created_at=june(30)
            )
            for slug, body in html_by_slug.items()
        ],
        "raw_listing_json": [
            make_stored_row(next(ids), "site2", key, raw_json=body, created_at=june(30))
            for key, body in stored_payloads.items()
        ],
        "listings": _build_listings(),
        "model_mappings": [
            rule | {"rule_id": next(ids), "token": token}
            for token in ("a\t+", "A +B", "K7", " ", "\\E(")
        ],
        "exclusion_terms": [
            {"term_id": next(ids), "applies_to": "model", "term": "golf\tcart"}
        ],
    }


def build_dataset(base_dir: Path, output_dir: Path) -> str:
    """Copy the tables in ``base_dir`` to ``output_dir`` with the edge cases appended."""
    for name, rows in _edge_case_rows().items():
        table = pq.read_table(base_dir / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
