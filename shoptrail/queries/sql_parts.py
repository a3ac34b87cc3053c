"""SQL expressions and CTEs shared by the DuckDB queries."""


def rounded(value: str, scale: int = 10_000) -> str:
    """Return SQL that rounds ``value`` half to even to a multiple of ``1 / scale``."""
    return f"round_even(CAST({value} AS DOUBLE) * {scale}, 0) / {scale}"


def rate_per_view(count: str) -> str:
    """Return SQL for the rounded ratio of ``count`` to ``total_views``."""
    return rounded(f"{count} / greatest(total_views, 1)")


def funnel(views_alias: str, carts_alias: str, purchases_alias: str) -> str:
    """Return SQL that counts view, cart and transaction events under the given aliases."""
    return f"""count(*) FILTER (event = 'view') AS {views_alias},
       count(*) FILTER (event = 'addtocart') AS {carts_alias},
       count(*) FILTER (event = 'transaction') AS {purchases_alias}"""


def status(observed: str, severity: str) -> str:
    """Return SQL for a check's status: ``severity`` if ``observed`` is positive, else PASS."""
    return f"CASE WHEN {observed} > 0 THEN {severity} ELSE 'PASS' END"


TIME = "CASE WHEN timestamp BETWEEN -9223372036854 AND 9223372036854 THEN epoch_ms(timestamp) END"
WEIGHT = "CASE event WHEN 'view' THEN 1 WHEN 'addtocart' THEN 2 WHEN 'transaction' THEN 3 END"
UNKNOWN_EVENT = "(event IS NULL OR event NOT IN ('view', 'addtocart', 'transaction'))"
MISSING_TRANSACTION_ID = "(event = 'transaction' AND transactionid IS NULL)"


def cleaned_from(source: str) -> str:
    """Build the ``active``, ``cleaned``, ``interactions`` and ``ratings`` CTEs over raw events."""
    return f"""
active AS (
    SELECT * FROM (SELECT DISTINCT timestamp, visitorid, event, itemid, transactionid
                   FROM {source} WHERE visitorid IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY visitorid) >= 2),
cleaned AS (
    SELECT * REPLACE (coalesce(transactionid, -1) AS transactionid), {TIME} AS datetime,
           CAST(datetime AS DATE) AS date, CAST(hour(datetime) AS INTEGER) AS hour,
           dayname(datetime) AS day_of_week
    FROM active),
interactions AS (
    SELECT visitorid, itemid, max({WEIGHT}) AS implicit_rating
    FROM active WHERE itemid IS NOT NULL GROUP BY ALL),
ratings AS (SELECT * FROM interactions WHERE implicit_rating IS NOT NULL)"""


def attributes_from(source: str) -> str:
    """Build the ``newest`` and ``attributes`` CTEs over a change log."""
    return f"""
newest AS (
    SELECT itemid, property, timestamp, value FROM {source}
    WHERE itemid IS NOT NULL AND property IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY itemid, property
                               ORDER BY timestamp DESC NULLS FIRST, value DESC NULLS LAST) = 1),
attributes AS (
    SELECT itemid, max(value) FILTER (property = 'categoryid') AS categoryid,
           max(value) FILTER (property = 'available') AS available,
           max(value) FILTER (property = '790') AS property_790
    FROM newest WHERE property IN ('categoryid', 'available', '790') AND value IS NOT NULL
    GROUP BY itemid)"""


CLEANED = cleaned_from("click_log")
ATTRIBUTES = attributes_from("property_log")

RAW_VIEWS = """
raw_views AS (
    SELECT itemid, count(*) AS view_count FROM click_log
    WHERE event = 'view' AND itemid IS NOT NULL GROUP BY itemid)"""

# Requires the ``cleaned`` CTE.
FEATURES = f"""
visitor_totals AS (
    SELECT visitorid, count(event) AS total_events,
           {funnel("total_views", "total_carts", "total_transactions")},
           count(DISTINCT itemid) AS unique_items_viewed,
           min(datetime) AS first_event, max(datetime) AS last_event,
           {rate_per_view("total_carts")} AS cart_rate,
           {rate_per_view("total_transactions")} AS purchase_rate,
           coalesce(date_sub('day', first_event, last_event), 0) AS session_days
    FROM cleaned GROUP BY visitorid),
item_totals AS (
    SELECT itemid, {funnel("total_views", "total_carts", "total_purchases")},
           count(DISTINCT visitorid) AS unique_visitors,
           {rate_per_view("total_carts")} AS cart_conversion,
           {rate_per_view("total_purchases")} AS purchase_conversion
    FROM cleaned WHERE itemid IS NOT NULL GROUP BY itemid),
view_matrix AS (
    SELECT visitorid, itemid, count(*) AS views FROM cleaned
    WHERE event = 'view' AND itemid IS NOT NULL GROUP BY ALL),
top_items AS (
    SELECT itemid, CAST(sum(views) AS BIGINT) AS view_count FROM view_matrix
    GROUP BY itemid ORDER BY view_count DESC, itemid LIMIT 50),
top_views AS (SELECT * FROM view_matrix SEMI JOIN top_items USING (itemid)),
top_pairs AS (
    SELECT a.itemid AS itemid_a, b.itemid AS itemid_b,
           CAST(sum(a.views * b.views) AS BIGINT) AS co_view_count
    FROM top_views a JOIN top_views b ON a.visitorid = b.visitorid AND a.itemid < b.itemid
    GROUP BY ALL)"""

SPLIT = f"""{CLEANED},
labelled AS (
    SELECT *, CASE WHEN CAST('0x' || md5(concat_ws(':', 42, visitorid, itemid))[:8] AS BIGINT)
                        < 0.2 * 4294967296 THEN 'test' ELSE 'train' END AS split
    FROM ratings),
train AS (SELECT * FROM labelled WHERE split = 'train'),
held_out AS (SELECT * FROM labelled WHERE split = 'test'),
held_out_counts AS (SELECT visitorid, count(*) AS held_out_count FROM held_out GROUP BY ALL)"""

# ``tastes`` holds the visitor embeddings: latent factors scaled by the singular values.
VISITOR_EMBEDDINGS = """
sigmas AS (SELECT list(sigma ORDER BY component) AS weights FROM factor_sigmas),
tastes AS (
    SELECT visitorid, list_transform(factors, lambda factor, i: factor * weights[i]) AS taste
    FROM visitor_factors, sigmas)"""


def top_ten(candidates_sql: str, seen_table: str) -> str:
    """Return SQL for each visitor's top ten items by score, excluding pairs in ``seen_table``."""
    return f"""
    SELECT visitorid, CAST(row_number() OVER (PARTITION BY visitorid ORDER BY score DESC, itemid)
                           AS INTEGER) AS rank, itemid, score
    FROM ({candidates_sql}) ANTI JOIN {seen_table} USING (visitorid, itemid) QUALIFY rank <= 10"""


MODEL_SCORES = """
    SELECT visitorid, itemid, list_inner_product(taste, factors) AS score
    FROM tastes, item_factors"""


def csv_text(name: str) -> str:
    """Return SQL that extracts a CSV field by header name, mapping missing values to null."""
    field = f"fields[list_position(names, {name})]"
    return f"CASE WHEN {field} NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN') THEN {field} END"


def csv_integer(text: str) -> str:
    """Return SQL that parses a CSV field as an integer, yielding null if it is invalid."""
    return rf"TRY_CAST(regexp_extract({text}, '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT)"


_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_INTEGERS = (
    "timestamp",
    "visitorid",
    "itemid",
    "transactionid",
    "categoryid",
    "parentid",
)
_TYPED_FIELDS = ", ".join(
    [f"{csv_integer(csv_text(repr(name)))} AS {name}" for name in _INTEGERS]
    + [f"{csv_text(repr(name))} AS {name}" for name in ("event", "property", "value")]
)
CSV = f"""
headers AS (
    SELECT snapshot_id, source_type, file_name, line AS header, string_split(line, ',') AS names,
           dense_rank() OVER (PARTITION BY source_type ORDER BY snapshot_id DESC) AS age
    FROM source_lines WHERE line_no = 1),
csv_lines AS (
    SELECT *, list_transform(regexp_extract_all(line || ',', '{_FIELD},', 1),
                             lambda f: IF(f[1] = '"', replace(f[2:-2], '""', '"'), f)) AS fields,
           line NOT IN ('', header) AND regexp_full_match(line, '{_FIELD}(,{_FIELD})*')
               AND len(fields) <= len(names) AS is_record
    FROM source_lines JOIN headers USING (snapshot_id, source_type, file_name)),
records AS (SELECT source_type, file_name, age, {_TYPED_FIELDS} FROM csv_lines WHERE is_record),
file_events AS (
    SELECT file_name, timestamp, visitorid, event, itemid, transactionid FROM records
    WHERE source_type = 'clickstream' AND age = 1),
file_properties AS (
    SELECT file_name, timestamp, itemid, property, value FROM records
    WHERE source_type = 'catalog' AND age = 1)"""


def _json_field(name: str, sql_type: str) -> str:
    numeric_types = "'BIGINT', 'UBIGINT'" + (
        ", 'DOUBLE'" if sql_type == "DOUBLE" else ""
    )
    value = f"TRY_CAST(record ->> '{name}' AS {sql_type})"
    return f"CASE WHEN json_type(record, '{name}') IN ({numeric_types}) THEN {value} END AS {name}"


FEED = f"""
answers AS (
    SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS document,
           json_extract(document, '$[*]') AS elements
    FROM feed_responses WHERE attempt BETWEEN 1 AND 3 AND status < 400 AND elapsed_ms <= 20000),
accepted AS (
    SELECT snapshot_id, page_id, attempt, elements FROM answers
    WHERE json_type(document) = 'ARRAY'
      AND len(list_filter(elements, lambda element: json_type(element) = 'OBJECT')) = len(elements)
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, page_id ORDER BY attempt) = 1),
feed_records AS (
    SELECT snapshot_id, page_id, CAST(record_no AS INTEGER) AS record_no,
           {_json_field("itemid", "BIGINT")}, {_json_field("view_count", "BIGINT")},
           {_json_field("popularity_score", "DOUBLE")}, {_json_field("avg_sentiment", "DOUBLE")}
    FROM (SELECT snapshot_id, page_id, unnest(elements) AS record,
                 generate_subscripts(elements, 1) AS record_no FROM accepted))"""


def online(log_table: str, entity: str, start: str = "2025-06-01 03:00:00") -> str:
    """Return SQL for each entity's latest feature row from ``start`` to the July 1 load cutoff."""
    return f"""(
    SELECT * FROM {log_table}
    WHERE event_timestamp BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '2025-07-02 03:00:00'
    QUALIFY row_number() OVER (PARTITION BY {entity} ORDER BY event_timestamp DESC) = 1)"""


def click_checks(source: str) -> str:
    """Return SQL for count-based clickstream checks as (check_name, severity, observed) rows."""
    columns = ("timestamp", "visitorid", "event", "itemid", "transactionid")
    null_checks = "".join(
        f"\n    UNION ALL SELECT 'nulls_{name}', 'WARN', count(*) - count({name}) FROM {source}"
        for name in columns
    )
    return f"""
    SELECT 'duplicates' AS check_name, 'WARN' AS severity,
           count(*) - count(DISTINCT row({", ".join(columns)})) AS observed FROM {source}{null_checks}
    UNION ALL SELECT 'event_types', 'FAIL', count(*) FILTER {UNKNOWN_EVENT} FROM {source}
    UNION ALL SELECT 'transaction_ids', 'FAIL', count(*) FILTER {MISSING_TRANSACTION_ID} FROM {source}"""


def standard_checks(events: str, properties: str, categories: str) -> str:
    """Return SQL for all source checks as (source_type, check_name, severity, observed) rows."""
    null_checks = "".join(
        f"""
    UNION ALL SELECT 'catalog', 'nulls_{name}', 'WARN', count(*) - count({name}) AS missing
    FROM {properties} HAVING missing > 0"""
        for name in ("timestamp", "itemid", "property", "value")
    )
    return f"""
    SELECT 'clickstream' AS source_type, * FROM ({click_checks(events)})
    UNION ALL SELECT 'clickstream', 'time_range', 'PASS', date_sub('day', min({TIME}), max({TIME}))
    FROM {events}{null_checks}
    UNION ALL SELECT 'catalog', 'items', 'PASS', count(DISTINCT itemid) FROM {properties}
    UNION ALL SELECT 'catalog', 'properties', 'PASS', count(DISTINCT property) FROM {properties}
    UNION ALL SELECT 'taxonomy', 'categories', 'PASS', count(*) FROM {categories}
    UNION ALL SELECT 'taxonomy', 'roots', 'PASS', count(*) - count(parentid) FROM {categories}"""
