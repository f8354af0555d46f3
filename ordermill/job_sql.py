"""Each job's expected result as plain SQL over the raw tables (DuckDB dialect).

These statements restate what the jobs compute, independently of Spark, so
tests can compare a job's DataFrame with them.  They read the raw tables as
views named ``order_snapshot``, ``order_events``, ``upload_objects`` and
``product_catalog``.  Timestamps come out as UTC wall-clock values.

Shared steps are common-table expressions combined per job below.
"""

from __future__ import annotations

from ordermill.functions.text import WHITESPACE_CLASS

# Fixed parameters the jobs use when run without arguments.
RUN_TIME = "TIMESTAMP '2027-01-01 02:00:00'"
MERGE_CUTOFF = "TIMESTAMP '2026-07-01 00:00:00'"

_CANONICAL = (
    "order_id, customer_id, product_id, quantity, unit_price, order_total, order_status, "
    "region, created_at, updated_at, order_date, source, ingested_at"
)
_STATUS_LIST = "('PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED')"
_SIGNED_DIGITS = r"[+-]?[0-9]+"
_DECIMAL_TEXT = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
_STREAM_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|\+00:00)"
_ISO_TIME = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?"
)
_WS = WHITESPACE_CLASS


def _instant(text: str, pattern: str) -> str:
    """SQL for the UTC instant of an ISO text (naive means UTC), NULL unless it matches."""
    zoned = (
        f"regexp_replace(regexp_replace({text}, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})[T ]([0-9:.]+)$', "
        f"'\\1T\\2Z'), '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}) ', '\\1T')"
    )
    return (
        f"CASE WHEN regexp_full_match({text}, '{pattern}') "
        f"THEN TRY_CAST({zoned} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END"
    )


# -- batch route ----------------------------------------------------------------
BATCH_VALID = """
SELECT * FROM order_snapshot
WHERE order_id IS NOT NULL AND quantity > 0 AND unit_price >= 0
"""

BATCH_LATEST = f"""
SELECT * FROM ({BATCH_VALID})
QUALIFY row_number() OVER (
  PARTITION BY order_id
  ORDER BY updated_at DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
           quantity DESC NULLS LAST, unit_price DESC NULLS LAST, order_status DESC NULLS LAST,
           region DESC NULLS LAST, created_at DESC NULLS LAST) = 1
"""

SNAPSHOT_COLUMNS = (
    "order_id, customer_id, product_id, quantity, unit_price, order_status, "
    "created_at AT TIME ZONE 'UTC' AS created_at, updated_at AT TIME ZONE 'UTC' AS updated_at, region"
)

BATCH_STAGING = f"""
SELECT order_id, customer_id, product_id, CAST(quantity AS BIGINT) AS quantity,
       CAST(unit_price AS DECIMAL(18,6)) AS unit_price,
       CAST(round(quantity * unit_price, 2) AS DECIMAL(18,2)) AS order_total,
       order_status, trim(region, ' ') AS region,
       created_at AT TIME ZONE 'UTC' AS created_at, updated_at AT TIME ZONE 'UTC' AS updated_at,
       CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS order_date,
       'batch' AS source, {RUN_TIME} AS ingested_at
FROM ({BATCH_LATEST})
"""

SNAPSHOT_SCAN = f"SELECT {SNAPSHOT_COLUMNS} FROM order_snapshot"
BATCH_QUALITY_FILTER = f"SELECT {SNAPSHOT_COLUMNS} FROM ({BATCH_VALID})"
DEDUP_LATEST_UPDATE = f"SELECT {SNAPSHOT_COLUMNS} FROM ({BATCH_LATEST})"

_LENGTH_RULES = [
    ("order_id", 36), ("customer_id", 36), ("product_id", 36), ("order_status", 20), ("region", 20),
]
_SNAPSHOT_FIELDS = [
    "order_id", "customer_id", "product_id", "quantity", "unit_price",
    "order_status", "created_at", "updated_at", "region",
]
CONSTRAINT_AUDIT = (
    "SELECT 'order_id_unique' AS rule, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS violations FROM "
    "(SELECT order_id, count(*) AS n FROM order_snapshot WHERE order_id IS NOT NULL GROUP BY order_id)\n"
    + "".join(
        f"UNION ALL SELECT '{c}_not_null', CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) FROM order_snapshot\n"
        for c in _SNAPSHOT_FIELDS
    )
    + "UNION ALL SELECT 'quantity_positive', CAST(count(*) FILTER (WHERE quantity <= 0) AS BIGINT) FROM order_snapshot\n"
    + "UNION ALL SELECT 'unit_price_nonnegative', CAST(count(*) FILTER (WHERE unit_price < 0) AS BIGINT) FROM order_snapshot\n"
    + f"UNION ALL SELECT 'status_domain', CAST(count(*) FILTER (WHERE order_status NOT IN {_STATUS_LIST}) AS BIGINT) FROM order_snapshot\n"
    + "".join(
        f"UNION ALL SELECT '{c}_length', CAST(count(*) FILTER (WHERE length({c}) > {n}) AS BIGINT) FROM order_snapshot\n"
        for c, n in _LENGTH_RULES
    )
)

# -- stream route ---------------------------------------------------------------
_EVENT_KEYS = sorted([
    "order_id", "customer_id", "product_id", "quantity",
    "unit_price", "order_status", "region", "event_timestamp",
])

MESSAGES_ONCE = "SELECT DISTINCT ON (message_id) message_id, publish_time, payload FROM order_events"

EVENT_PARSED = f"""
SELECT message_id, publish_time, payload, txt, j,
  CASE WHEN txt IS NULL THEN 'invalid_utf8'
       WHEN j IS NULL THEN 'invalid_json'
       WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
       WHEN len(missing) > 0 THEN 'missing_keys' END AS parse_reason,
  missing
FROM (
  SELECT *, list_filter([{", ".join(f"CASE WHEN json_type(j, '$.{k}') IS NULL THEN '{k}' END" for k in _EVENT_KEYS)}],
                        lambda x: x IS NOT NULL) AS missing
  FROM (SELECT *, CASE WHEN json_valid(txt) THEN CAST(txt AS JSON) END AS j
        FROM (SELECT *, try(decode(payload)) AS txt FROM ({MESSAGES_ONCE})))
)
"""

_QTY = """
  CASE WHEN json_type(j, '$.quantity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.quantity') AS BIGINT)
       WHEN json_type(j, '$.quantity') = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(j, '$.quantity') AS DOUBLE)) AS BIGINT)
       WHEN json_type(j, '$.quantity') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.quantity'), '{digits}')
         THEN TRY_CAST(json_extract_string(j, '$.quantity') AS BIGINT) END
""".replace("{digits}", _SIGNED_DIGITS)

_PRICE = """
  CASE WHEN json_type(j, '$.unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(j, '$.unit_price') AS DECIMAL(18,6))
       WHEN json_type(j, '$.unit_price') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.unit_price'), '{dec}')
         THEN TRY_CAST(trim(json_extract_string(j, '$.unit_price')) AS DECIMAL(18,6)) END
""".replace("{dec}", _DECIMAL_TEXT)

_STATUS = "CASE WHEN json_type(j, '$.order_status') = 'VARCHAR' THEN json_extract_string(j, '$.order_status') END"
_EVENT_TEXT = "CASE WHEN json_type(j, '$.event_timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.event_timestamp') END"

EVENT_VALIDATED = f"""
SELECT *, coalesce(parse_reason,
    CASE WHEN q IS NULL THEN 'bad_quantity'
         WHEN p IS NULL THEN 'bad_price'
         WHEN q <= 0 THEN 'nonpositive_quantity'
         WHEN st IS NULL OR st NOT IN {_STATUS_LIST} THEN 'bad_status'
         WHEN et IS NULL THEN 'bad_timestamp' END) AS reject_reason
FROM (
  SELECT *, {_QTY} AS q, {_PRICE} AS p, {_STATUS} AS st, {_instant(_EVENT_TEXT, _STREAM_TIME)} AS et
  FROM ({EVENT_PARSED})
)
"""

STREAM_STAGING = f"""
SELECT json_extract_string(j, '$.order_id') AS order_id, json_extract_string(j, '$.customer_id') AS customer_id,
       json_extract_string(j, '$.product_id') AS product_id, q AS quantity, p AS unit_price,
       CAST(round(q * p, 2) AS DECIMAL(18,2)) AS order_total, st AS order_status,
       json_extract_string(j, '$.region') AS region, et AS created_at, et AS updated_at,
       CAST(et AS DATE) AS order_date, 'streaming' AS source,
       publish_time AT TIME ZONE 'UTC' AS ingested_at
FROM ({EVENT_VALIDATED}) WHERE reject_reason IS NULL
"""

EVENT_PARSE = f"""
SELECT message_id, parse_reason IS NULL AS parse_ok, parse_reason AS reject_reason,
       CASE WHEN parse_reason = 'missing_keys' THEN missing END AS missing_keys
FROM ({EVENT_PARSED})
"""

EVENT_VALIDATE = f"""
SELECT message_id, reject_reason IS NULL AS accepted, reject_reason,
       CASE WHEN reject_reason IS NULL THEN q END AS quantity,
       CASE WHEN reject_reason IS NULL THEN p END AS unit_price
FROM ({EVENT_VALIDATED})
"""

EVENT_REJECTS = f"SELECT message_id, payload, reject_reason FROM ({EVENT_VALIDATED}) WHERE reject_reason IS NOT NULL"

EVENT_REJECT_SUMMARY = f"SELECT reject_reason, count(*) AS rejected FROM ({EVENT_REJECTS}) GROUP BY reject_reason"

_LINES = f"""
SELECT message_id, regexp_replace(try(decode(payload)), '^{_WS}+|{_WS}+$', '', 'g') AS line
FROM ({MESSAGES_ONCE})
"""

EVENT_LOG_SCAN = f"SELECT message_id, line FROM ({_LINES}) WHERE line IS NULL OR line <> ''"

EVENT_PREFLIGHT = f"""
SELECT message_id, reason IS NULL AS ok, reason AS reject_reason FROM (
  SELECT message_id, coalesce(
      CASE WHEN line IS NULL THEN 'invalid_utf8'
           WHEN j IS NULL THEN 'invalid_json'
           WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
           WHEN len(missing) > 0 THEN 'missing_keys' END,
      CASE WHEN q IS NULL OR q <= 0 THEN 'bad_quantity'
           WHEN st IS NULL OR st NOT IN {_STATUS_LIST} THEN 'bad_status'
           WHEN ts IS NULL THEN 'bad_timestamp' END) AS reason
  FROM (
    SELECT *, {_QTY} AS q, {_STATUS} AS st, {_instant(_EVENT_TEXT, _ISO_TIME)} AS ts,
      list_filter([{", ".join(f"CASE WHEN json_type(j, '$.{k}') IS NULL THEN '{k}' END" for k in _EVENT_KEYS)}],
                  lambda x: x IS NOT NULL) AS missing
    FROM (SELECT *, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j FROM ({EVENT_LOG_SCAN}))
  )
)
"""

PREFLIGHT_SUMMARY = f"""
SELECT CASE WHEN ok THEN 'ok' ELSE reject_reason END AS verdict, count(*) AS lines
FROM ({EVENT_PREFLIGHT}) GROUP BY 1
"""

LATE_EVENT_REPORT = f"""
SELECT CAST(ingested_at AS DATE) AS publish_date, count(*) AS late_events,
       max((epoch_us(ingested_at) - epoch_us(created_at)) // 3600000000) AS max_lag_hours
FROM ({STREAM_STAGING})
WHERE epoch_us(ingested_at) - epoch_us(created_at) > 86400000000
GROUP BY 1
"""

LOOKUP_ROWS_RANKED = f"""
SELECT customer_id || '#' || strftime(order_date, '%Y-%m-%d') AS row_key,
       {{'order_id': order_id, 'product_id': product_id,
        'order_total': CAST(order_total AS VARCHAR), 'status': order_status, 'region': region}} AS "order",
       ingested_at, created_at, order_id AS oid
FROM ({STREAM_STAGING}) WHERE customer_id IS NOT NULL
"""

LOOKUP_ROWS = f'SELECT row_key, "order" FROM ({LOOKUP_ROWS_RANKED})'

LOOKUP_UPSERT = f"""
SELECT row_key, "order" FROM ({LOOKUP_ROWS_RANKED})
QUALIFY row_number() OVER (PARTITION BY row_key
  ORDER BY ingested_at DESC NULLS LAST, created_at DESC NULLS LAST, oid DESC NULLS LAST,
           "order".product_id DESC NULLS LAST, "order".order_total DESC NULLS LAST,
           "order".status DESC NULLS LAST, "order".region DESC NULLS LAST) = 1
"""

LOOKUP_COLLISIONS = f"""
SELECT row_key, count(DISTINCT "order".order_id) AS orders, count(DISTINCT "order".order_id) - 1 AS hidden
FROM ({LOOKUP_ROWS}) GROUP BY row_key HAVING count(DISTINCT "order".order_id) >= 2
"""

STREAM_REJECT_COUNTS = EVENT_REJECT_SUMMARY
STREAM_STAGING_COUNTS = f"SELECT order_date, count(*) AS rows FROM ({STREAM_STAGING}) GROUP BY order_date"
EVENT_STREAM_SOURCE = (
    f"SELECT message_id, publish_time AT TIME ZONE 'UTC' AS publish_time, payload FROM ({MESSAGES_ONCE})"
)

# -- upload route ---------------------------------------------------------------
_QUOTED = '"(?:[^"]|"")*"'
_RECORD_FIELD = f'(?:{_QUOTED}|[^,"\\r\\n][^,\\r\\n]*|)'
_RECORD_RE = f"{_RECORD_FIELD}(?:,{_RECORD_FIELD})*"
_FIELD_RE = f'({_QUOTED}|[^,"][^,]*|),'
_UPLOAD_COLUMNS = sorted([
    "order_id", "customer_id", "product_id", "quantity", "unit_price",
    "order_status", "region", "created_at", "updated_at",
])


def _unquote(x: str) -> str:
    return (
        f"CASE WHEN starts_with({x}, '\"') THEN replace(regexp_extract({x}, '(?s)^\"(.*)\"$', 1), '\"\"', '\"') "
        f"ELSE {x} END"
    )


def _fields(record: str) -> str:
    return f"regexp_extract_all({record} || ',', '{_FIELD_RE}', 1)"


UPLOAD_VERSIONS = """
SELECT DISTINCT ON (object_name, generation) object_name, generation, uploaded_at, size_bytes, content
FROM upload_objects
"""

UPLOAD_PENDING = f"SELECT * FROM ({UPLOAD_VERSIONS}) WHERE starts_with(object_name, 'raw/uploads/')"

UPLOAD_FILES = f"""
SELECT *, CASE WHEN len(records) > 0 THEN list_transform({_fields("records[1]")}, lambda f: {_unquote("f")})
               ELSE [] END AS header,
       records[2:] AS body
FROM (
  SELECT *, coalesce(list_filter(regexp_extract_all(txt, '{_RECORD_RE}'), lambda r: r <> ''), []) AS records
  FROM (SELECT *, regexp_replace(try(decode(content)), '^\\x{{FEFF}}', '') AS txt FROM ({UPLOAD_PENDING}))
)
"""

UPLOAD_HEADERS = f"""
SELECT *, CASE WHEN txt IS NULL THEN 'undecodable' WHEN len(records) = 0 THEN 'no_header'
               WHEN len(missing) > 0 THEN 'missing_columns' END AS header_reason,
       {", ".join(f"CASE WHEN list_contains(header, '{c}') THEN len(header) - list_position(list_reverse(header), '{c}') + 1 ELSE 0 END AS pos_{c}" for c in _UPLOAD_COLUMNS)}
FROM (SELECT *, list_filter([{", ".join(f"'{c}'" for c in _UPLOAD_COLUMNS)}], lambda c: NOT list_contains(header, c)) AS missing
      FROM ({UPLOAD_FILES}))
"""


def _value(c: str) -> str:
    reached = "header[1:len(flds)]"
    raw = (
        f"CASE WHEN pos_{c} > 0 AND pos_{c} <= len(flds) THEN flds[pos_{c}] "
        f"WHEN list_contains({reached}, '{c}') "
        f"THEN flds[len({reached}) - list_position(list_reverse({reached}), '{c}') + 1] END"
    )
    return f"nullif({_unquote(raw)}, '')"


UPLOAD_RECORDS = f"""
SELECT *, coalesce(
    CASE WHEN q IS NULL THEN 'bad_quantity' END,
    CASE WHEN q <= 0 THEN 'nonpositive_quantity' END,
    CASE WHEN v_order_status IS NULL OR v_order_status NOT IN {_STATUS_LIST} THEN 'bad_status' END,
    CASE WHEN p IS NULL THEN 'bad_price' END,
    CASE WHEN ca IS NULL THEN 'bad_created_at' END,
    CASE WHEN ua IS NULL THEN 'bad_updated_at' END) AS reason
FROM (
  SELECT *,
    CASE WHEN regexp_full_match(v_quantity, '\\s*{_SIGNED_DIGITS}\\s*') THEN TRY_CAST(trim(v_quantity) AS BIGINT) END AS q,
    CASE WHEN regexp_full_match(v_unit_price, '{_DECIMAL_TEXT}') THEN TRY_CAST(trim(v_unit_price) AS DECIMAL(18,6)) END AS p,
    {_instant("v_created_at", _ISO_TIME)} AS ca,
    {_instant("v_updated_at", _ISO_TIME)} AS ua
  FROM (
    SELECT object_name, generation, uploaded_at, record_no,
           {", ".join(f"{_value(c)} AS v_{c}" for c in _UPLOAD_COLUMNS)}
    FROM (
      SELECT *, {_fields("rec")} AS flds FROM (
        SELECT object_name, generation, uploaded_at, header, {", ".join(f"pos_{c}" for c in _UPLOAD_COLUMNS)},
               unnest(body) AS rec, CAST(generate_subscripts(body, 1) + 1 AS INTEGER) AS record_no
        FROM ({UPLOAD_HEADERS}) WHERE header_reason IS NULL
      )
    )
  )
)
"""

CSV_HEADER_SCAN = f"""
SELECT object_name, generation, record_no,
       map_from_entries(list_transform(
         list_filter(
           list_transform(header, lambda n, i: {{'k': n, 'v': nullif({_unquote("flds[i]")}, ''), 'i': i}}),
           lambda e: e.i <= len(flds) AND NOT list_contains(header[e.i + 1:len(flds)], e.k)),
         lambda e: {{'key': e.k, 'value': e.v}})) AS fields
FROM (
  SELECT *, {_fields("rec")} AS flds FROM (
    SELECT object_name, generation, header, unnest(body) AS rec,
           CAST(generate_subscripts(body, 1) + 1 AS INTEGER) AS record_no
    FROM ({UPLOAD_FILES})
  )
)
"""

CSV_FILE_VERDICT = f"""
SELECT f.object_name, f.generation,
       f.header_reason IS NULL AND b.record_no IS NULL AS accepted,
       CASE WHEN f.header_reason IS NULL AND b.record_no IS NULL THEN CAST(len(f.body) AS BIGINT) END AS row_count,
       coalesce(f.header_reason, b.reason) AS reject_reason,
       CASE WHEN f.header_reason IS NULL THEN b.record_no END AS record_no
FROM ({UPLOAD_HEADERS}) f
LEFT JOIN (
  SELECT object_name, generation, min(record_no) AS record_no, arg_min(reason, record_no) AS reason
  FROM ({UPLOAD_RECORDS}) WHERE reason IS NOT NULL GROUP BY object_name, generation
) b USING (object_name, generation)
"""

CSV_HEADER_CHECK = f"""
SELECT object_name, generation, header_reason IS NULL AS header_ok, header_reason AS reject_reason,
       CASE WHEN header_reason = 'missing_columns' THEN missing END AS missing_columns
FROM ({UPLOAD_HEADERS})
"""

CSV_ROW_VALIDATE = f"""
SELECT object_name, generation, record_no, reason IS NULL AS ok, reason AS reject_reason FROM ({UPLOAD_RECORDS})
"""

UPLOAD_STAGING = f"""
SELECT v_order_id AS order_id, v_customer_id AS customer_id, v_product_id AS product_id,
       q AS quantity, p AS unit_price, CAST(round(q * p, 2) AS DECIMAL(18,2)) AS order_total,
       v_order_status AS order_status, v_region AS region, ca AS created_at, ua AS updated_at,
       TRY_CAST(substr(v_created_at, 1, 10) AS DATE) AS order_date, 'upload' AS source,
       r.uploaded_at AT TIME ZONE 'UTC' AS ingested_at
FROM ({UPLOAD_RECORDS}) r
JOIN ({CSV_FILE_VERDICT}) v USING (object_name, generation)
WHERE v.accepted
"""

UPLOAD_DISCOVERY = (
    f"SELECT object_name, generation, uploaded_at AT TIME ZONE 'UTC' AS uploaded_at, size_bytes FROM ({UPLOAD_PENDING})"
)

FILE_VERDICT_SUMMARY = f"""
SELECT CASE WHEN accepted THEN 'accepted' ELSE reject_reason END AS verdict, count(*) AS files,
       CAST(coalesce(sum(row_count), 0) AS BIGINT) AS rows_loaded
FROM ({CSV_FILE_VERDICT}) GROUP BY 1
"""

UPLOAD_LEDGER = f"""
SELECT p.object_name, p.generation, p.size_bytes, p.uploaded_at AT TIME ZONE 'UTC' AS uploaded_at,
       CASE WHEN v.accepted THEN 'accepted' ELSE 'rejected' END AS outcome
FROM ({UPLOAD_PENDING}) p JOIN ({CSV_FILE_VERDICT}) v USING (object_name, generation)
"""

UPLOAD_APPEND = f"SELECT object_name, generation, row_count FROM ({CSV_FILE_VERDICT}) WHERE accepted"

FILE_QUARANTINE = f"""
SELECT object_name, generation, 'raw/rejected/' || substr(object_name, 13) AS quarantine_path, reject_reason
FROM ({CSV_FILE_VERDICT}) WHERE NOT accepted
"""

PARTITIONED_LAYOUT = f"SELECT order_date, count(*) AS row_count FROM ({UPLOAD_STAGING}) GROUP BY order_date"

# -- curated and marts ----------------------------------------------------------
UNION_STAGING = f"""
SELECT {_CANONICAL} FROM ({BATCH_STAGING})
UNION ALL SELECT {_CANONICAL} FROM ({STREAM_STAGING})
UNION ALL SELECT {_CANONICAL} FROM ({UPLOAD_STAGING})
"""

_CURATED_ORDER = (
    "ingested_at DESC NULLS LAST, updated_at DESC NULLS LAST, source DESC NULLS LAST, "
    "customer_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST, "
    "unit_price DESC NULLS LAST, order_status DESC NULLS LAST, region DESC NULLS LAST, "
    "created_at DESC NULLS LAST, order_date DESC NULLS LAST"
)

ORDERS_ENRICHED = f"""
SELECT {_CANONICAL} FROM ({UNION_STAGING})
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {_CURATED_ORDER}) = 1
"""

EXCLUDE_CANCELLED = f"SELECT * FROM ({ORDERS_ENRICHED}) WHERE order_status <> 'CANCELLED'"
FACT_ORDERS = ORDERS_ENRICHED


def _sales(keys: str) -> str:
    return f"""
SELECT {keys}, count(*) AS order_count, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(order_total) AS DECIMAL(28,2)) AS revenue
FROM ({EXCLUDE_CANCELLED}) GROUP BY {keys}
"""


DAILY_SALES_BY_REGION = _sales("order_date, region")
AGG_DAILY_SALES = _sales("order_date")
PRODUCT_SALES = _sales("product_id")
PRODUCT_REVENUE = f"SELECT product_id, units, revenue FROM ({PRODUCT_SALES})"
TOP_PRODUCTS_BY_REVENUE = (
    f"SELECT * FROM ({PRODUCT_REVENUE}) ORDER BY revenue DESC NULLS LAST, product_id ASC NULLS LAST LIMIT 10"
)

CUSTOMER_LIFETIME_VALUE = f"""
SELECT customer_id, count(*) AS order_count, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(order_total) AS DECIMAL(28,2)) AS lifetime_value,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM ({EXCLUDE_CANCELLED}) GROUP BY customer_id
"""

DIM_CUSTOMER = (
    "SELECT customer_id, first_order_date, last_order_date, order_count, lifetime_value "
    f"FROM ({CUSTOMER_LIFETIME_VALUE})"
)
DIM_PRODUCT = "SELECT product_id, product_name, category, list_price FROM product_catalog"

CATEGORY_REVENUE = f"""
SELECT c.category, count(*) AS order_count, CAST(sum(o.quantity) AS BIGINT) AS units,
       CAST(sum(o.order_total) AS DECIMAL(28,2)) AS revenue
FROM ({EXCLUDE_CANCELLED}) o LEFT JOIN product_catalog c ON o.product_id = c.product_id
GROUP BY c.category
"""

SOURCE_ROW_COUNTS = f"""
SELECT 'batch' AS source, count(*) AS order_count FROM ({BATCH_STAGING})
UNION ALL SELECT 'streaming', count(*) FROM ({STREAM_STAGING})
UNION ALL SELECT 'uploads', count(*) FROM ({UPLOAD_STAGING})
"""

REFRESH_MODELS = f"""
SELECT 'orders_enriched' AS table_name, count(*) AS row_count FROM ({ORDERS_ENRICHED})
UNION ALL SELECT 'daily_sales_by_region', count(*) FROM ({DAILY_SALES_BY_REGION})
UNION ALL SELECT 'top_products_by_revenue', count(*) FROM ({TOP_PRODUCTS_BY_REVENUE})
UNION ALL SELECT 'customer_lifetime_value', count(*) FROM ({CUSTOMER_LIFETIME_VALUE})
UNION ALL SELECT 'dim_customer', count(*) FROM ({DIM_CUSTOMER})
UNION ALL SELECT 'dim_product', count(*) FROM ({DIM_PRODUCT})
UNION ALL SELECT 'fact_orders', count(*) FROM ({FACT_ORDERS})
UNION ALL SELECT 'agg_daily_sales', count(*) FROM ({AGG_DAILY_SALES})
"""

CURATED_KEY_AUDIT = f"""
SELECT count(*) AS total_rows, count(DISTINCT order_id) AS distinct_order_ids,
       count(*) FILTER (WHERE order_id IS NULL) AS null_order_ids,
       count(*) - count(DISTINCT order_id) - count(*) FILTER (WHERE order_id IS NULL) AS duplicate_rows
FROM ({ORDERS_ENRICHED})
"""

CURATED_SOURCE_MIX = f"SELECT source, order_status, count(*) AS orders FROM ({ORDERS_ENRICHED}) GROUP BY ALL"


def _totals(label: str, rel: str, count: str, units: str, revenue: str) -> str:
    return (
        f"SELECT '{label}' AS summary, CAST(coalesce({count}, 0) AS BIGINT) AS order_count, "
        f"CAST(coalesce(sum({units}), 0) AS BIGINT) AS units, "
        f"CAST(coalesce(sum({revenue}), 0) AS DECIMAL(38,2)) AS revenue FROM ({rel})"
    )


REVENUE_RECONCILIATION = " UNION ALL ".join([
    _totals("orders_enriched", EXCLUDE_CANCELLED, "count(*)", "quantity", "order_total"),
    _totals("daily_sales_by_region", DAILY_SALES_BY_REGION, "sum(order_count)", "units", "revenue"),
    _totals("agg_daily_sales", AGG_DAILY_SALES, "sum(order_count)", "units", "revenue"),
    _totals("customer_lifetime_value", CUSTOMER_LIFETIME_VALUE, "sum(order_count)", "units", "lifetime_value"),
    _totals("product_revenue", PRODUCT_SALES, "sum(order_count)", "units", "revenue"),
])

INGEST_BALANCE = f"""
SELECT 'batch' AS route, i AS inputs, a AS accepted, r AS rejected, i - a - r AS superseded FROM (
  SELECT (SELECT count(*) FROM order_snapshot) AS i, (SELECT count(*) FROM ({BATCH_STAGING})) AS a,
         (SELECT count(*) FROM order_snapshot) - (SELECT count(*) FROM ({BATCH_VALID})) AS r)
UNION ALL
SELECT 'streaming', (SELECT count(DISTINCT message_id) FROM order_events), (SELECT count(*) FROM ({STREAM_STAGING})),
       (SELECT count(*) FROM ({EVENT_REJECTS})), 0
UNION ALL
SELECT 'upload', (SELECT count(*) FROM ({UPLOAD_VERSIONS})),
       (SELECT count(*) FILTER (WHERE accepted) FROM ({CSV_FILE_VERDICT})),
       (SELECT count(*) FILTER (WHERE NOT accepted) FROM ({CSV_FILE_VERDICT})),
       (SELECT count(*) FROM ({UPLOAD_VERSIONS}) WHERE NOT starts_with(object_name, 'raw/uploads/'))
"""

# Jobs whose result is one of the relations above.
BATCH_ENRICH = BATCH_STAGING
BATCH_INGEST = BATCH_STAGING
SNAPSHOT_OVERWRITE = BATCH_STAGING
EVENT_ENRICH = STREAM_STAGING
EVENT_BACKFILL = STREAM_STAGING
STREAM_INGEST = STREAM_STAGING
STREAM_APPEND = STREAM_STAGING
STREAM_RESTART = STREAM_STAGING
STREAM_DUAL_WRITE = LOOKUP_UPSERT
UPLOAD_ENRICH = UPLOAD_STAGING
UPLOAD_INGEST = UPLOAD_STAGING
UPLOAD_RERUN = UPLOAD_STAGING
ORDERS_ENRICHED_MERGE = ORDERS_ENRICHED

UPLOAD_PARTNER_QUALITY = f"""
SELECT nullif(regexp_extract(v.object_name, '^raw/uploads/([^/]+)/', 1), '') AS partner,
       CAST(date_trunc('month', p.uploaded_at AT TIME ZONE 'UTC') AS DATE) AS upload_month,
       count(*) AS files, count(*) FILTER (WHERE v.accepted) AS accepted_files,
       count(*) FILTER (WHERE NOT v.accepted) AS rejected_files,
       CAST(coalesce(sum(v.row_count), 0) AS BIGINT) AS rows_loaded
FROM ({CSV_FILE_VERDICT}) v JOIN ({UPLOAD_PENDING}) p USING (object_name, generation)
GROUP BY ALL
"""

SNAPSHOT_DRIFT = f"""
SELECT s.order_id, s.order_status AS snapshot_status, c.order_status AS curated_status,
       s.order_total AS snapshot_total, c.order_total AS curated_total, c.source AS curated_source
FROM ({BATCH_STAGING}) s JOIN ({ORDERS_ENRICHED}) c USING (order_id)
WHERE s.order_status IS DISTINCT FROM c.order_status OR s.order_total IS DISTINCT FROM c.order_total
"""

STREAM_HANDOVER = STREAM_STAGING

# Every report by itself: the orders known when it ran, each in its latest version.
_LATE_ROUTES = f"SELECT {_CANONICAL} FROM ({STREAM_STAGING}) UNION ALL SELECT {_CANONICAL} FROM ({UPLOAD_STAGING})"
SALES_RESTATEMENT = f"""
WITH staged AS MATERIALIZED ({_LATE_ROUTES}),
days AS (SELECT DISTINCT order_date AS day FROM staged),
first_report AS (
  SELECT day AS order_date, count(*) AS orders, sum(order_total) AS revenue FROM (
    SELECT * FROM days JOIN staged ON ingested_at <= day + INTERVAL 26 HOUR
    QUALIFY row_number() OVER (PARTITION BY day, order_id ORDER BY {_CURATED_ORDER}) = 1
  ) WHERE order_date = day AND order_status <> 'CANCELLED' GROUP BY day
),
final_report AS (
  SELECT order_date, count(*) AS orders, sum(order_total) AS revenue FROM (
    SELECT * FROM staged QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {_CURATED_ORDER}) = 1
  ) WHERE order_status <> 'CANCELLED' GROUP BY order_date
)
SELECT order_date, coalesce(a.orders, 0) AS first_orders, CAST(coalesce(a.revenue, 0) AS DECIMAL(28,2)) AS first_revenue,
       coalesce(b.orders, 0) AS final_orders, CAST(coalesce(b.revenue, 0) AS DECIMAL(28,2)) AS final_revenue,
       CAST(coalesce(b.revenue, 0) - coalesce(a.revenue, 0) AS DECIMAL(28,2)) AS revenue_change
FROM first_report a FULL JOIN final_report b USING (order_date)
"""

ORDER_STATUS_HISTORY = f"""
WITH reports AS (
  SELECT order_id, updated_at, max(list_position(['PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED'], order_status)) AS progress
  FROM (
    SELECT order_id, order_status, updated_at AT TIME ZONE 'UTC' AS updated_at FROM ({BATCH_VALID})
    UNION ALL SELECT order_id, order_status, updated_at FROM ({STREAM_STAGING})
    UNION ALL SELECT order_id, order_status, updated_at FROM ({UPLOAD_STAGING})
  ) WHERE order_id IS NOT NULL AND updated_at IS NOT NULL AND order_status IN {_STATUS_LIST}
  GROUP BY ALL
),
changes AS (
  SELECT * FROM reports
  QUALIFY progress IS DISTINCT FROM lag(progress) OVER (PARTITION BY order_id ORDER BY updated_at)
)
SELECT order_id, ['PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED'][progress] AS order_status, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at) AS valid_to
FROM changes
"""

FULFILMENT_FUNNEL = f"""
WITH history AS MATERIALIZED ({ORDER_STATUS_HISTORY}),
placed AS (SELECT order_id, min(valid_from) AS placed_at FROM history WHERE order_status = 'PLACED' GROUP BY order_id),
orders AS (
  SELECT order_id, placed_at, bool_or(order_status = 'SHIPPED') AS shipped, bool_or(order_status = 'CANCELLED') AS cancelled,
         min(valid_from) FILTER (WHERE order_status = 'DELIVERED') AS delivered_at
  FROM history JOIN placed USING (order_id) WHERE valid_from >= placed_at GROUP BY ALL
)
SELECT CAST(date_trunc('month', placed_at) AS DATE) AS placed_month, count(*) AS placed, count(*) FILTER (WHERE shipped) AS shipped,
       count(delivered_at) AS delivered, count(*) FILTER (WHERE cancelled) AS cancelled,
       median(epoch_us(delivered_at) - epoch_us(placed_at)) / 3600000000 AS median_delivery_hours
FROM orders GROUP BY 1
"""

CUSTOMER_COHORTS = f"""
WITH orders AS MATERIALIZED (
  SELECT customer_id, date_trunc('month', order_date) AS month, order_total
  FROM ({EXCLUDE_CANCELLED}) WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
cohorts AS (SELECT customer_id, min(month) AS cohort FROM orders GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(*) AS orders, CAST(sum(order_total) AS DECIMAL(28,2)) AS revenue
FROM orders JOIN cohorts USING (customer_id) JOIN sizes USING (cohort) GROUP BY cohort, month, cohort_size
"""

SALES_CUBE = f"""
SELECT CAST(month AS DATE) AS month, region, category, grouping(month) = 1 AS all_months, grouping(region) = 1 AS all_regions,
       grouping(category) = 1 AS all_categories, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(order_total) AS DECIMAL(28,2)) AS revenue
FROM (
  SELECT date_trunc('month', order_date) AS month, region, category, customer_id, quantity, order_total
  FROM ({EXCLUDE_CANCELLED}) LEFT JOIN product_catalog USING (product_id)
) GROUP BY CUBE (month, region, category)
"""

STREAM_LOOKUP_LATENCY = f"""
WITH waits AS (
  SELECT c.batch_id, (epoch_us(c.committed_at) - epoch_us(m.publish_time)) // 1000 AS ms,
         row_number() OVER (PARTITION BY c.batch_id ORDER BY epoch_us(c.committed_at) - epoch_us(m.publish_time)) AS place,
         count(*) OVER (PARTITION BY c.batch_id) AS n
  FROM (SELECT DISTINCT ON (message_id) * FROM lookup_commits ORDER BY message_id, committed_at, batch_id) c
  JOIN (SELECT * FROM ({EVENT_VALIDATED}) WHERE reject_reason IS NULL AND json_extract_string(j, '$.customer_id') IS NOT NULL) m
  USING (message_id)
)
SELECT batch_id, count(*) AS messages, min(ms) FILTER (WHERE place >= 0.5 * n) AS p50_ms,
       min(ms) FILTER (WHERE place >= 0.95 * n) AS p95_ms, max(ms) AS max_ms
FROM waits GROUP BY batch_id
"""

_ZONED_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?"
REJECT_REPLAY = f"""
SELECT json_extract_string(j, '$.order_id') AS order_id, json_extract_string(j, '$.customer_id') AS customer_id,
       json_extract_string(j, '$.product_id') AS product_id, q AS quantity, p AS unit_price,
       CAST(round(q * p, 2) AS DECIMAL(18,2)) AS order_total, st AS order_status, json_extract_string(j, '$.region') AS region,
       t AS created_at, t AS updated_at, CAST(t AS DATE) AS order_date, 'streaming' AS source, publish_time AT TIME ZONE 'UTC' AS ingested_at
FROM (SELECT *, {_instant(_EVENT_TEXT, _ZONED_TIME)} AS t FROM ({EVENT_VALIDATED}) WHERE reject_reason = 'bad_timestamp')
WHERE t IS NOT NULL
"""

UPLOAD_COMPACTION = f"SELECT order_date, count(*) AS row_count, 1 AS files FROM ({UPLOAD_STAGING}) GROUP BY order_date"

_COLUMN_NAMES = f"string_split('{_CANONICAL}', ', ')"
ENSURE_TABLES = f"""
SELECT 'raw_orders_batch' AS table_name, true AS created, 0 AS row_count, {_COLUMN_NAMES} AS column_names
UNION ALL SELECT 'raw_orders_streaming', true, 0, {_COLUMN_NAMES}
UNION ALL SELECT 'raw_orders_uploads', false, (SELECT count(*) FROM ({UPLOAD_STAGING})), {_COLUMN_NAMES}
"""

_SALES_COLUMNS = "'order_count', 'units', 'revenue'"
_LAYER_TABLES = {
    "staging.raw_orders_batch": (BATCH_STAGING, _COLUMN_NAMES),
    "staging.raw_orders_streaming": (STREAM_STAGING, _COLUMN_NAMES),
    "staging.raw_orders_uploads": (UPLOAD_STAGING, _COLUMN_NAMES),
    "curated.orders_enriched": (ORDERS_ENRICHED, _COLUMN_NAMES),
    "curated.daily_sales_by_region": (DAILY_SALES_BY_REGION, f"['order_date', 'region', {_SALES_COLUMNS}]"),
    "curated.top_products_by_revenue": (TOP_PRODUCTS_BY_REVENUE, "['product_id', 'units', 'revenue']"),
    "curated.customer_lifetime_value": (
        CUSTOMER_LIFETIME_VALUE, "['customer_id', 'order_count', 'units', 'lifetime_value', 'first_order_date', 'last_order_date']"
    ),
    "marts.dim_customer": (DIM_CUSTOMER, "['customer_id', 'first_order_date', 'last_order_date', 'order_count', 'lifetime_value']"),
    "marts.dim_product": (DIM_PRODUCT, "['product_id', 'product_name', 'category', 'list_price']"),
    "marts.fact_orders": (FACT_ORDERS, _COLUMN_NAMES),
    "marts.agg_daily_sales": (AGG_DAILY_SALES, f"['order_date', {_SALES_COLUMNS}]"),
}
LAYER_TABLE_SCAN = " UNION ALL ".join(
    f"SELECT '{name.split('.')[0]}' AS layer, '{name.split('.')[1]}' AS table_name, count(*) AS row_count, {columns} AS column_names FROM ({rows})"
    for name, (rows, columns) in _LAYER_TABLES.items()
)
