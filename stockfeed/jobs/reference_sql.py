"""Reference SQL (DuckDB dialect) stating what some named queries return.

Each constant is an independent, single-machine statement of a query's result over views
named after the input tables (json_captures, html_captures, dealer_rows, allowed_domains).
The tests run both and compare rows; the Spark jobs never use these.
"""

from __future__ import annotations

# Capture ids kept by the one-capture-per-URL rule: earliest fetch, ties to the lowest id.
_KEPT_JSON = """
kept AS (
    SELECT capture_id FROM (
        SELECT capture_id, row_number() OVER (PARTITION BY url ORDER BY fetched_at, capture_id) AS rn
        FROM json_captures
    ) WHERE rn = 1
)"""

# Vehicle elements of kept, parsable list pages of one source, with their 1-based position.
_ELEMENTS = """
pages AS (
    SELECT j.capture_id, j.body FROM json_captures j JOIN kept USING (capture_id)
    WHERE j.source = '{source}' AND j.kind = 'list' AND json_valid(j.body)
      AND json_type(j.body) = 'OBJECT' AND json_type(j.body, '$.{key}') = 'ARRAY'
),
arr AS (SELECT capture_id, json_extract(body, '$.{key}[*]') AS els FROM pages),
el AS (
    SELECT capture_id, unnest(els) AS v, unnest(range(1, len(els) + 1)) AS pos FROM arr
)"""


def _elements(source: str, key: str) -> str:
    return "WITH " + _KEPT_JSON + "," + _ELEMENTS.format(source=source, key=key)


FIRST_CAPTURE_PER_URL_SQL = """
WITH u AS (
    SELECT 'json_captures' AS "table", url, source, kind, seed_id, capture_id, fetched_at FROM json_captures
    UNION ALL
    SELECT 'html_captures' AS "table", url, source, kind, seed_id, capture_id, fetched_at FROM html_captures
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY "table", url ORDER BY fetched_at, capture_id) AS rn FROM u
),
counts AS (SELECT "table", url, count(DISTINCT capture_id) AS captures FROM u GROUP BY ALL)
SELECT r."table", r.url, r.source, r.kind, r.seed_id, r.capture_id, r.fetched_at, c.captures
FROM ranked r JOIN counts c USING ("table", url) WHERE r.rn = 1
"""

LAST_DEALER_ROW_PER_NAME_SQL = """
SELECT dealer_file, dealer_name, url, fb_page_id, make, mileage_unit, body_style, drivetrain,
       availability, latitude, longitude, address, row_id, line_no
FROM (
    SELECT *, row_number() OVER (PARTITION BY dealer_file, dealer_name ORDER BY line_no DESC) AS rn
    FROM dealer_rows WHERE dealer_name IS NOT NULL
) WHERE rn = 1
"""

AUDI_FIRST_PRICE_SQL = _elements("audi", "vehicleBasic") + r"""
, a AS (
    SELECT capture_id, pos, v,
           json_extract(v, '$.typedPrices') AS tp,
           trim(json_extract_string(v, '$.typedPrices[0].amount')) AS amount
    FROM el
)
SELECT CASE
         WHEN tp IS NULL OR json_type(tp) <> 'ARRAY' OR json_array_length(tp) = 0 THEN '0'
         WHEN regexp_full_match(amount, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
           THEN CAST(CAST(trunc(CAST(amount AS DOUBLE)) AS BIGINT) AS VARCHAR)
       END AS price,
       capture_id, CAST(pos AS INTEGER) AS pos
FROM a
"""

AUDI_FUEL_NAMES_SQL = _elements("audi", "vehicleBasic") + """
SELECT coalesce(array_to_string(
           list_transform(
               list_filter(json_extract(v, '$.io.fuels[*]'), lambda x: json_extract_string(x, '$.fuel') IS NOT NULL),
               lambda x: json_extract_string(x, '$.fuel')),
           ', '), '') AS fuel_type,
       capture_id, CAST(pos AS INTEGER) AS pos
FROM el
"""

MERCEDES_FEATURE_VALUES_SQL = _elements("mercedes", "products") + """
, f AS (SELECT capture_id, pos, v, json_extract(v, '$.classifications[0].features[*]') AS feats FROM el)
SELECT json_extract_string(v, '$.code') AS vehicle_id,
       json_extract_string(list_filter(feats, lambda x: json_extract_string(x, '$.name') = 'Colour')[1],
                           '$.featureValues[0].value') AS colour,
       json_extract_string(list_filter(feats, lambda x: json_extract_string(x, '$.name') = 'Fuel Type')[1],
                           '$.featureValues[0].value') AS fuel,
       capture_id, CAST(pos AS INTEGER) AS pos
FROM f
"""

MERCEDES_VEHICLE_STATE_SQL = _elements("mercedes", "products") + """
, c AS (
    SELECT capture_id, pos, v,
           list_filter(list_transform(json_extract(v, '$.categories[*]'), lambda x: json_extract_string(x, '$.code')),
                       lambda x: x IN ('5_Certified', '4_Demonstrator'))[1] AS code
    FROM el WHERE json_type(v, '$.categories') = 'ARRAY'
)
SELECT json_extract_string(v, '$.code') AS vehicle_id,
       CASE code WHEN '5_Certified' THEN 'Certified' WHEN '4_Demonstrator' THEN 'Demonstrator' ELSE '' END
           AS state_of_vehicle,
       capture_id, CAST(pos AS INTEGER) AS pos
FROM c
"""

MERCEDES_FIRST_DETAIL_SQL = """
WITH d AS (
    SELECT capture_id, fetched_at, body, regexp_extract(url, '/products/([^?]*)', 1) AS car_id
    FROM json_captures
    WHERE source = 'mercedes' AND kind = 'detail' AND url LIKE '%/products/%'
      AND json_valid(body) AND json_type(body) = 'OBJECT'
),
first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY car_id ORDER BY fetched_at, capture_id) AS rn FROM d
    ) WHERE rn = 1
)
SELECT car_id,
       json_extract_string(list_filter(json_extract(body, '$.classifications[0].features[*]'),
                           lambda x: json_extract_string(x, '$.name') = 'Registration Number')[1],
                           '$.featureValues[0].value') AS rego,
       json_extract_string(list_filter(json_extract(body, '$.classifications[1].features[*]'),
                           lambda x: json_extract_string(x, '$.name') = 'Dealer comments')[1],
                           '$.featureValues[0].value') AS comments,
       fetched_at
FROM first
"""

MERCEDES_DETAIL_REQUESTS_SQL = _elements("mercedes", "products") + """
, codes AS (SELECT DISTINCT json_extract_string(v, '$.code') AS car_id FROM el
            WHERE json_extract_string(v, '$.code') IS NOT NULL),
req AS (SELECT car_id, 'https://api.mb-shop.example/v2/products/' || car_id || '?fields=FULL' AS url FROM codes),
det AS (SELECT DISTINCT url FROM json_captures WHERE source = 'mercedes' AND kind = 'detail')
SELECT r.car_id, r.url, d.url IS NOT NULL AS captured FROM req r LEFT JOIN det d USING (url)
"""

# Complete script elements of a page, in document order.
_SCRIPTS = r"regexp_extract_all(html, '(?is)<script[^>]*>(.*?)</script>', 1)"

NTH_SCRIPT_SQL = f"""
WITH p AS (
    SELECT DISTINCT capture_id, html FROM html_captures
),
s AS (SELECT capture_id, {_SCRIPTS} AS scripts FROM p)
SELECT scripts[n] AS script_text, capture_id, CAST(n AS INTEGER) AS n
FROM s, (VALUES (2), (7)) AS t(n)
"""

ODOMETER_TEXT_SQL = f"""
WITH p AS (
    SELECT DISTINCT capture_id, html FROM html_captures
    WHERE source IN ('jaguar', 'landrover') AND kind = 'detail'
),
s AS (
    SELECT capture_id,
           list_filter({_SCRIPTS}, lambda x: contains(x, 'Odometer:') AND regexp_matches(x, 'Odometer: '))[1] AS hit
    FROM p
)
SELECT CASE WHEN hit IS NULL THEN 'N/A' ELSE regexp_extract(hit, 'Odometer: (\\p{{Nd}}*)', 1) END AS value,
       capture_id
FROM s
"""

REGISTRATION_TEXT_SQL = f"""
WITH p AS (
    SELECT DISTINCT capture_id, html FROM html_captures
    WHERE source IN ('jaguar', 'landrover') AND kind = 'detail'
),
s AS (
    SELECT capture_id,
           list_filter({_SCRIPTS},
                       lambda x: contains(x, 'Rego:') AND regexp_matches(x, 'Rego: [\\p{{L}}\\p{{M}}\\p{{Nd}}\\p{{Pc}}]* '))[1]
               AS hit
    FROM p
)
SELECT CASE WHEN hit IS NULL THEN 'N/A'
            ELSE regexp_extract(hit, 'Rego: ([\\p{{L}}\\p{{M}}\\p{{Nd}}\\p{{Pc}}]*) ', 1) END AS value,
       capture_id
FROM s
"""

# Query name -> its reference SQL.
REFERENCE_SQL = {
    "capture_dedupe": FIRST_CAPTURE_PER_URL_SQL,
    "dealer_last_wins": LAST_DEALER_ROW_PER_NAME_SQL,
    "first_price_or_zero": AUDI_FIRST_PRICE_SQL,
    "fuel_join": AUDI_FUEL_NAMES_SQL,
    "feature_lookup": MERCEDES_FEATURE_VALUES_SQL,
    "vehicle_state": MERCEDES_VEHICLE_STATE_SQL,
    "mercedes_detail_map": MERCEDES_FIRST_DETAIL_SQL,
    "mercedes_detail_requests": MERCEDES_DETAIL_REQUESTS_SQL,
    "nth_script": NTH_SCRIPT_SQL,
    "odometer_regex": ODOMETER_TEXT_SQL,
    "rego_regex": REGISTRATION_TEXT_SQL,
}
