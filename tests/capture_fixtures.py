"""A tiny capture folder built by the tests: every row below is made up for the tests.

It holds the four input tables with the odd cases the jobs must handle: a URL fetched twice,
a repeated delivery, an unparsable body, records with missing keys, more than five pictures,
a detail captured twice, a list record without detail, a dealer file name listed twice and a
detail page no list links to.
"""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta

from stockfeed.schemas import TABLE_SCHEMAS

T0 = datetime(2026, 3, 2, 8, 0, 0)

AUDI_LIST_URL = "https://api.audi-stock.example/search?from=0&size=100"
AUDI_BAD_URL = "https://api.audi-stock.example/search?from=100&size=100"
MB_LIST_URL = "https://api.mb-shop.example/v2/products/search?currentPage=0&pageSize=100"
MB_DETAIL = "https://api.mb-shop.example/v2/products/{}?fields=FULL"
JAG_SEED = "https://www.jaguar-quotes.example/list?q=ownerid:1,sort:PriceDesc"
JAG_DETAIL = "https://www.jaguar-quotes.example/vehicle/J1"
JAG_ORPHAN = "https://www.jaguar-quotes.example/vehicle/J9"
AS_NAME = "Harbour Prestige Autos"
AS_SEED = "https://www.autosports-group.example/used-cars?location=" + AS_NAME
AS_DETAIL = "https://www.autosports-group.example/stock/A1"


def _pics(n: int) -> list[dict]:
    return [{"url": f"https://media.example/a/{i}.jpg"} for i in range(n)]


AUDI_FULL = {
    "weblink": "https://www.audi-stock.example/car/AU1",
    "typedPrices": [{"amount": 54990.5}],
    "symbolicCarline": {"description": "A4 Avant"},
    "modelCode": {"description": "A4 Avant 40 TFSI"},
    "symbolicCarlineGroup": {"description": "A4"},
    "extColor": {"description": "Mythos Black"},
    "used": {"mileage": 1200},
    "modelYear": 2023,
    "io": {"fuels": [{"fuel": "Petrol"}, {}, {"fuel": "Electric"}]},
    "gearType": {"description": "S tronic"},
    "decodedCarId": "AU1",
    "dealer": {"name": "Audi Centre Harbour", "street": "1 Main St", "city": "Sydney",
               "geoLocation": {"lat": -33.86, "lon": 151.2}},
    "bodyType": {"description": "Wagon"},
    "driveType": {"description": "quattro"},
    "pictures": _pics(7),
}
AUDI_NO_COLOUR = {k: v for k, v in AUDI_FULL.items() if k != "extColor"} | {"decodedCarId": "AU2"}
AUDI_BARE = {
    "weblink": "https://www.audi-stock.example/car/none",
    "symbolicCarline": {"description": "Q3"},
    "modelCode": {"description": "Q3 35"},
    "extColor": {"description": "Glacier White"},
    "used": {"mileage": "15"},
    "modelYear": "2021",
    "gearType": {"description": "Auto"},
    "dealer": {"name": "Audi Centre Harbour", "geoLocation": {"lat": -33.86, "lon": 151.2}},
}


def _features(**kv) -> list[dict]:
    return [{"name": k, "featureValues": [{"value": v}]} for k, v in kv.items()]


MB_PRODUCTS = [
    {
        "code": "MB1", "price": {"value": 65000}, "name": "GLC 300", "description": "Demo GLC",
        "categories": [{"code": "1_New"}, {"code": "4_Demonstrator"}, {"code": "5_Certified"}],
        "model": "GLC",
        "classifications": [{"features": _features(**{"Fuel Type": "Petrol", "Colour": "Obsidian Black"})}],
        "mileage": {"value": 10, "unit": "km"}, "modelYear": 2022, "gearBox": "9G-TRONIC",
        "vin": "WDD0000001", "bodyType": "SUV",
        "pointOfServices": [{"displayName": "Mercedes-Benz Harbour",
                             "address": {"town": "Sydney", "line1": "2 Road", "country": {"name": "Australia"}}}],
        "images": [{"url": "https://media.example/m/0.jpg"}, {"url": "https://media.example/m/1.jpg"}],
    },
    {
        "code": "MB2", "name": "A 180", "categories": [], "classifications": [{"features": []}],
        "pointOfServices": [{"displayName": "Unknown Motors", "address": {"town": "Perth"}}],
    },
    {"code": "MB3", "name": "C 200", "classifications": [{"features": []}],
     "pointOfServices": [{"displayName": "Mercedes-Benz Harbour"}]},
]


def _detail(code: str, rego: str, comment: str) -> str:
    return json.dumps({"code": code, "classifications": [
        {"features": _features(**{"Registration Number": rego})},
        {"features": _features(**{"Dealer comments": comment})},
    ]})


JAG_LIST_HTML = (
    "<html><body><div class='tile'><span class='t'>"
    "<a class=\"item-name-desc\" href=\"/vehicle/J1\">2021 F-PACE</a></span>"
    "<a href=\"https://ads.tracker.example/c?id=1\">ad</a></div>"
    "<ul class='pagination'><li class=\"pagination-alt disabled\"><a href=\"#\">&laquo;</a></li></ul>"
    "</body></html>"
)
JAG_DETAIL_HTML = (
    "<html><head><title>2021 F-PACE</title></head><body>"
    '<script type="application/ld+json">{"@type": "Car", "sku": "J1", "name": "2021 F-PACE R-Dynamic",'
    ' "description": "One owner", "itemCondition": "Used", "model": "F-PACE", "color": "Fuji White",'
    ' "fuelType": "Diesel", "vehicleTransmission": "Automatic", "vehicleIdentificationNumber": "SAJ1",'
    ' "offers": {"price": "75000"}}</script>'
    '<script>var spec = "Odometer: 14659 km; Rego: XYZ12 Colour: White";</script>'
    "<div id='comments-tab'><div class='normal-text-meta'>Low kms &amp; serviced<br>Finance available</div></div>"
    "<div class='slide-gallery'><div><a href='https://media.example/j/0.jpg'>0</a>"
    "<a href='https://media.example/j/x.jpg'>x</a></div>"
    "<div><a href='https://media.example/j/1.jpg'>1</a></div></div>"
    "</body></html>"
)
JAG_ORPHAN_HTML = JAG_DETAIL_HTML.replace('"sku": "J1"', '"sku": "J9"')

AS_LIST_HTML = (
    "<html><body><div class=\"stockLeft\"><a href=\"/stock/A1\"><img src='/t/1.jpg'></a></div>"
    "</body></html>"
)
AS_DETAIL_HTML = (
    "<html><body><script>var t0 = 1;</script>"
    '<script>\nddDataLayer.push({"dd_stock_price": "0", "dd_stock_type": "Used", "dd_stock_model": "Q5",'
    ' "dd_stock_colour": "Blue", "dd_stock_year": "2020", "dd_stock_fuel": "Diesel",'
    ' "dd_stock_trans": "Auto", "dd_stock_number": "A1"});\n</script>'
    "<h4 class='fullPrice'> $42,106 </h4>"
    "<div class='stockItemComment'><p>Immaculate</p><p>second</p></div>"
    "<ul class='specs'><li>VIN: <span class='info'>WAU1</span></li>"
    "<li>Vehicle Description: <span class='info'>2020 Q5 TDI</span></li>"
    "<li>Vehicle: <span class='info'>Audi Q5</span></li>"
    "<li>Registration: <span class='info'>REG1</span></li>"
    "<li>Odometer: <span class='info'>75,629 kms</span></li></ul>"
    "<div class='stockItemGallery'><a href='https://media.example/s/0.jpg'>0</a></div>"
    "</body></html>"
)


def _ts(minutes: int) -> datetime:
    return T0 + timedelta(minutes=minutes)


def json_rows() -> list[tuple]:
    audi_body = json.dumps({"vehicleBasic": [AUDI_FULL, AUDI_NO_COLOUR, AUDI_BARE]})
    refetch = json.dumps({"vehicleBasic": [AUDI_BARE]})
    mb_body = json.dumps({"products": MB_PRODUCTS})
    return [
        (1, "audi", "list", AUDI_LIST_URL, None, None, audi_body, _ts(0), _ts(1)),
        (2, "audi", "list", AUDI_LIST_URL, None, None, refetch, _ts(60), _ts(61)),
        (3, "audi", "list", AUDI_BAD_URL, None, None, "<html>502 Bad Gateway</html>", _ts(2), _ts(3)),
        (4, "mercedes", "list", MB_LIST_URL, None, None, mb_body, _ts(0), _ts(1)),
        (5, "mercedes", "detail", MB_DETAIL.format("MB1"), MB_LIST_URL, None,
         _detail("MB1", "ABC123", "Nice car"), _ts(10), _ts(11)),
        (6, "mercedes", "detail", MB_DETAIL.format("MB1"), MB_LIST_URL, None,
         _detail("MB1", "ABC123", "Changed later"), _ts(20), _ts(21)),
        (7, "mercedes", "detail", MB_DETAIL.format("MB7"), None, None,
         _detail("MB7", "NOLIST", "No list record"), _ts(30), _ts(31)),
    ]


def html_rows() -> list[tuple]:
    return [
        (10, "jaguar", "list", JAG_SEED, None, JAG_SEED, JAG_LIST_HTML, _ts(0), _ts(1)),
        (11, "jaguar", "detail", JAG_DETAIL, JAG_SEED, JAG_SEED, JAG_DETAIL_HTML, _ts(5), _ts(6)),
        # the same delivery twice: identical copies with one capture id
        (11, "jaguar", "detail", JAG_DETAIL, JAG_SEED, JAG_SEED, JAG_DETAIL_HTML, _ts(5), _ts(6)),
        (12, "jaguar", "detail", JAG_ORPHAN, None, JAG_SEED, JAG_ORPHAN_HTML, _ts(7), _ts(8)),
        (20, "autosports", "list", AS_SEED, None, AS_SEED, AS_LIST_HTML, _ts(0), _ts(1)),
        (21, "autosports", "detail", AS_DETAIL, AS_SEED, AS_SEED, AS_DETAIL_HTML, _ts(5), _ts(6)),
    ]


def dealer_rows() -> list[tuple]:
    addr = "{'addr1': '9 Shore Rd', 'city': 'Sydney', 'region': 'NSW', 'country': 'Australia'}"
    return [
        (1, "jaguar", 2, JAG_SEED, "Jaguar Harbour", "100000000000001", "Jaguar", "KM", "SUV",
         "AWD", "Available", "-33.80", "151.10", addr),
        (2, "mercedes", 2, None, "Mercedes-Benz Harbour", "200000000000001", None, None, None,
         None, None, "-33.70", "151.00", addr),
        (3, "mercedes", 5, None, "Mercedes-Benz Harbour", "200000000000002", None, None, None,
         None, None, "-33.71", "151.01", None),
        (4, "autosports", 2, None, AS_NAME, " ", "Audi", "KM", "Wagon", "FWD", "Available",
         "-33.90", "151.20", addr),
        (5, "autosports", 3, None, "Name Only Motors", None, None, None, None, None, None, None,
         None, None),
    ]


def domain_rows() -> list[tuple]:
    return [
        ("audi-stock.example", "audi"),
        ("mb-shop.example", "mercedes"),
        ("jaguar-quotes.example", "jaguar"),
        ("landrover-quotes.example", "landrover"),
        ("bmw-harbour.example", "bmw"),
        ("autosports-group.example", "autosports"),
    ]


def write_capture_folder(spark, folder: str) -> str:
    """Write the four tables as Parquet under ``folder`` and return it."""
    tables = {
        "json_captures": json_rows(),
        "html_captures": html_rows(),
        "dealer_rows": dealer_rows(),
        "allowed_domains": domain_rows(),
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
