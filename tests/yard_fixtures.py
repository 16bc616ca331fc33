"""A second small capture folder, made up for the tests: bmw, landrover and autosports pages.

It holds links in every relative form, a page cut off in the middle, a page without its dealer
script, a vehicle page that no list links to, and a car listed by two dealers.
"""

from __future__ import annotations

import json
import os

from stockfeed.operators.dealers import AUTOSPORTS_BASE, BMW_START
from stockfeed.schemas import TABLE_SCHEMAS
from tests import capture_fixtures as cf

BMW = "https://www.bmw-harbour.example/preowned"
B1, B2, B3 = f"{BMW}/B1", f"{BMW}/listing/B2", f"{BMW}/listing/B3"
LR = "https://www.landrover-quotes.example"
LR_SEED, L1, L2 = f"{LR}/list?q=ownerid:7", f"{LR}/vehicle/L1", f"{LR}/vehicle/L2"
A2 = "https://www.autosports-group.example/stock/A2"
NO_PAGES_SEED = AUTOSPORTS_BASE + "Name Only Motors"

BMW_LIST_HTML = """<html><head><LINK HREF="/style.css"></head><body>
<!-- <a href="/in-a-comment">no</a> -->
<script>document.write('<a href="/in-a-script">no</a>');</script>
<div class="car-padding"><h2><a href="/preowned/B1">320i</a></h2></div>
<div class="car-padding"><h2><a href='../B1'>320i again</a></h2></div>
<div class="car-padding"><h2><a href="//WWW.elsewhere.example/B9?a=1&amp;b=2">partner</a></h2></div>
<div class="car-padding"><h2><a href=" B2 ">M3</a></h2></div>
<div class="car-padding"><h2><a href="./x/../B3">X5</a></h2></div>
<div class="pagination"><ul></ul><li><a href="?page=2">Next Page</a></li></div>
<a href="">here</a> <a href="#top">top</a></body></html>"""

# href values of the page above in document order, and where each leads
BMW_LINKS = [
    ("/style.css", "https://www.bmw-harbour.example/style.css"),
    ("/preowned/B1", B1),
    ("../B1", B1),
    ("//WWW.elsewhere.example/B9?a=1&b=2", "https://WWW.elsewhere.example/B9?a=1&b=2"),
    (" B2 ", B2),
    ("./x/../B3", B3),
    ("?page=2", BMW_START + "?page=2"),
    ("", BMW_START),
    ("#top", BMW_START + "#top"),
]

BMW_CAR = {
    "id": "B1", "state_vehicle": "Demo", "model": "3 Series", "colour": "Portimao Blue", "year": 2022,
    "transmission": "Automatic", "price": "64990", "pageName": "BMW 320i", "kms": 1250, "vin": "WBA1",
    "mane": "BMW", "body": "Sedan",
}
BMW_DEALER = {
    "name": "BMW Harbour", "streetAddress": "5 Quay St",
    "address": {"addressLocality": "Sydney", "addressRegion": "NSW"},
}


def _bmw_page(*later_scripts: str) -> str:
    scripts = ["var a = 1;", f"ddDataLayer.push({json.dumps(BMW_CAR)});", *later_scripts]
    thumbs = "".join(
        f"<div class='sd-gallery-thumb'><div class='embla__slide__inner'><img src='https://media.example/b/{i}.jpg'></div></div>"
        for i in range(6)
    )
    return "<html><body>" + "".join(f"<script>{s}</script>" for s in scripts) + thumbs + "</body></html>"


BMW_HTML = _bmw_page("3", "4", "5", "6", f" {json.dumps(BMW_DEALER)} ")
BMW_NO_DEALER_HTML = _bmw_page("3")

LR_LIST_HTML = (
    "<html><body><span><a class='item-name-desc' href='/vehicle/L1'>Discovery</a></span>"
    "<ul><li class='pagination-alt'><a href='/list?page=2'>&raquo;</a></li></ul></body></html>"
)


def _landrover_page(sku: str, name: str, script: str) -> str:
    car = {"sku": sku, "name": name, "vehicleIdentificationNumber": f"SAL{sku}", "offers": {"price": 81000}}
    return (
        '<html><body><script data-type="application/ld+json">{"name": "another block"}</script>'
        f"<script id='c' type='application/ld+json'>{json.dumps(car)}</script><script>{script}</script>"
        "<div id='comments-tab'><p><div class='big normal-text-meta'>Tow &amp; go<br/>Two <b>new</b> keys</div></p></div>"
        "</body></html>"
    )


AS_CUT_HTML = cf.AS_DETAIL_HTML[: cf.AS_DETAIL_HTML.index("dd_stock_year")]

AUDI_ELSEWHERE = cf.AUDI_FULL | {
    "typedPrices": [{"amount": 60000}],
    "dealer": cf.AUDI_FULL["dealer"] | {"name": "Audi North"},
    "pictures": [{"url": "https://media.example/north/0.jpg"}],
}
MB_OTHER_SPELLING = cf.MB_PRODUCTS[0] | {
    "code": "MB4", "pointOfServices": [{"displayName": "mercedes-benz  HARBOUR "}],
}


def json_rows() -> list[tuple]:
    audi = json.dumps({"vehicleBasic": [AUDI_ELSEWHERE]})
    mercedes = json.dumps({"products": [MB_OTHER_SPELLING]})
    return cf.json_rows() + [
        (8, "audi", "list", cf.AUDI_LIST_URL + "&from=200", None, None, audi, cf._ts(3), cf._ts(3 + 25 * 60)),
        (9, "mercedes", "list", cf.MB_LIST_URL + "&currentPage=1", None, None, mercedes, cf._ts(3), cf._ts(4)),
    ]


def html_rows() -> list[tuple]:
    pages = [
        (30, "bmw", "list", BMW_START, BMW_START, BMW_LIST_HTML),
        (31, "bmw", "detail", B1, BMW_START, BMW_HTML),
        (32, "bmw", "detail", B2, BMW_START, BMW_NO_DEALER_HTML),
        (40, "landrover", "list", LR_SEED, LR_SEED, LR_LIST_HTML),
        (41, "landrover", "detail", L1, LR_SEED, _landrover_page("L1", "2019 Discovery", "'Odometer: 88000 km Rego: LR1 '")),
        (42, "landrover", "detail", L2, LR_SEED, _landrover_page("L2", "Discovery 2018", "")),
        (50, "autosports", "list", cf.AS_SEED, cf.AS_SEED, cf.AS_LIST_HTML),
        (51, "autosports", "detail", cf.AS_DETAIL, cf.AS_SEED, cf.AS_DETAIL_HTML),
        (52, "autosports", "detail", A2, cf.AS_SEED, AS_CUT_HTML),
    ]
    return [(i, source, kind, url, None, seed, html, cf._ts(i), cf._ts(i + 1)) for i, source, kind, url, seed, html in pages]


def dealer_rows() -> list[tuple]:
    return cf.dealer_rows() + [
        (6, "landrover", 2, LR_SEED, "Land Rover Harbour", "300000000000001", "Land Rover", "KM", "SUV", "AWD",
         "Available", "-33.81", "151.11", None),
    ]


def write_tables(spark, folder: str, **tables: list[tuple]) -> str:
    """Write these rows as the capture tables under ``folder``; the tables not given are those above."""
    given = {
        "json_captures": json_rows(), "html_captures": html_rows(),
        "dealer_rows": dealer_rows(), "allowed_domains": cf.domain_rows(),
    } | tables
    for name, rows in given.items():
        frame = spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1)
        frame.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
