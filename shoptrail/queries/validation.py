"""Data quality checks and profiling queries for the raw data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import schemas
from shoptrail.operators import catalog, profiling, quality
from shoptrail.operators.activity import pair_activity
from shoptrail.plans.transform import feature_tables
from shoptrail.queries import inputs
from shoptrail.queries import sql_parts as sql
from shoptrail.session import run_concurrently
from shoptrail.sources import csv_records, warehouse
from shoptrail.sources.scratch import materialize, new_folder
from shoptrail.sources.tables import read_input, replace_table


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each source file's header for schema drift."""
    return csv_records.header_drift(
        csv_records.file_headers(inputs.source_lines(spark, data_dir))
    )


CHECK_SCHEMA_SQL = """
WITH drift AS (
    SELECT *, string_split(line, ',') AS names,
           CASE source_type
           WHEN 'clickstream' THEN ['timestamp', 'visitorid', 'event', 'itemid', 'transactionid']
           WHEN 'catalog' THEN ['timestamp', 'itemid', 'property', 'value']
           ELSE names END AS expected,
           list_filter(expected, lambda name: NOT list_contains(names, name)) AS missing,
           list_filter(names, lambda name: NOT list_contains(expected, name)) AS extra
    FROM source_lines WHERE line_no = 1)
SELECT snapshot_id, source_type, file_name,
       coalesce(array_to_string(list_sort(missing), ','), '') AS missing_columns,
       coalesce(array_to_string(list_sort(extra), ','), '') AS extra_columns,
       CASE WHEN len(missing) + len(extra) > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM drift"""


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unparseable raw values in each integer column, per snapshot."""
    csv_lines = csv_records.CsvLines.from_numbered_lines(
        inputs.source_lines(spark, data_dir)
    )
    return csv_lines.type_errors()


CHECK_TYPES_SQL = f"""WITH {sql.CSV},
cells AS (
    SELECT *, unnest(CASE source_type
        WHEN 'clickstream' THEN ['timestamp', 'visitorid', 'itemid', 'transactionid']
        WHEN 'catalog' THEN ['timestamp', 'itemid']
        WHEN 'taxonomy' THEN ['categoryid', 'parentid'] END) AS column_name
    FROM csv_lines)
SELECT snapshot_id, source_type, column_name, count(text) AS value_count,
       count(text) - count({sql.csv_integer("text")}) AS bad_count,
       {sql.status("bad_count", "'FAIL'")} AS status
FROM (SELECT *, CASE WHEN is_record THEN {sql.csv_text("column_name")} END AS text FROM cells)
GROUP BY snapshot_id, source_type, column_name"""


def check_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null count and percentage for every column of the three raw tables."""
    table_names = ("click_log", "property_log", "category_tree")
    profiles = {
        name: profiling.null_profile(read_input(spark, data_dir, name))
        for name in table_names
    }
    return profiling.union_with_label("table_name", profiles)


CHECK_NULLS_SQL = "\nUNION ALL".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) - count({column}) AS null_count,
       {sql.rounded("null_count / nullif(count(*), 0) * 100", 100)} AS null_percent,
       {sql.status("null_count", "'WARN'")} AS status
FROM {table}"""
    for table, schema in [
        ("click_log", schemas.EVENTS),
        ("property_log", schemas.PROPERTIES),
        ("category_tree", schemas.CATEGORIES),
    ]
    for column in schema.names
)


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily data quality checks on the three raw tables, in one pass per table."""
    tables = {
        schemas.CLICKSTREAM: inputs.clicks(spark, data_dir),
        schemas.CATALOG: inputs.properties(spark, data_dir),
        schemas.TAXONOMY: inputs.categories(spark, data_dir),
    }
    check_results = {
        source_type: quality.run_checks(df, quality.standard_checks(source_type))
        for source_type, df in tables.items()
    }
    return profiling.union_with_label("source_type", check_results).drop(
        "check_no", "details"
    )


QUALITY_LEDGER_SQL = f"""
SELECT source_type, check_name, {sql.status("observed", "severity")} AS status, observed
FROM ({sql.standard_checks("click_log", "property_log", "category_tree")})"""


def _check_clicks(
    spark: SparkSession, data_dir: str, check: quality.QualityCheck
) -> DataFrame:
    return quality.run_checks(inputs.clicks(spark, data_dir), [check]).drop(
        "check_no", "details"
    )


def _check_result_sql(name: str) -> str:
    return f"SELECT * EXCLUDE (source_type) FROM ({QUALITY_LEDGER_SQL}) WHERE check_name = '{name}'"


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warn if the clickstream contains exact duplicate rows."""
    return _check_clicks(spark, data_dir, quality.duplicate_check(schemas.EVENTS.names))


CHECK_DUPLICATES_SQL = _check_result_sql("duplicates")


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail if any event type is null or unknown."""
    return _check_clicks(spark, data_dir, quality.event_type_check())


CHECK_DOMAIN_SQL = _check_result_sql("event_types")


def check_required_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail if any transaction event is missing its transaction ID."""
    return _check_clicks(spark, data_dir, quality.transaction_id_check())


CHECK_REQUIRED_WHEN_SQL = _check_result_sql("transaction_ids")


def check_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many whole days the clickstream spans."""
    return _check_clicks(spark, data_dir, quality.time_range())


CHECK_TIME_RANGE_SQL = _check_result_sql("time_range")


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct event types in the raw clickstream."""
    return profiling.distinct_values(inputs.clicks(spark, data_dir), "event")


DISTINCT_VALUES_SQL = "SELECT DISTINCT event FROM click_log WHERE event IS NOT NULL"


def unexpected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the event types outside the allowed set, with their row counts."""
    return quality.unexpected_values(inputs.clicks(spark, data_dir))


UNEXPECTED_VALUES_SQL = f"""
SELECT event, count(*) AS row_count FROM click_log WHERE {sql.UNKNOWN_EVENT} GROUP BY event"""


def check_future_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each log's time range and count its future-dated and invalid timestamps."""
    profiles = {
        name: profiling.timestamp_profile(
            read_input(spark, data_dir, name), inputs.END_OF_TRAFFIC
        )
        for name in ("click_log", "property_log")
    }
    return profiling.union_with_label("table_name", profiles)


CHECK_FUTURE_TIMESTAMPS_SQL = "\nUNION ALL".join(
    f"""
SELECT '{table}' AS table_name, CAST(min(moment) AS DATE) AS first_date,
       CAST(max(moment) AS DATE) AS last_date,
       date_sub('day', min(moment), max(moment)) AS span_days,
       count(timestamp) - count(moment) AS invalid_count,
       count(*) FILTER (moment > TIMESTAMP '2025-07-01') AS future_count,
       {sql.status("future_count", "'WARN'")} AS status
FROM (SELECT timestamp, {sql.TIME} AS moment FROM {table})"""
    for table in ("click_log", "property_log")
)


def event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw clickstream: row count, duplicates, cardinality, event mix and date range."""
    return profiling.event_summary(inputs.clicks(spark, data_dir))


EVENT_SUMMARY_SQL = f"""
SELECT count(*) AS total_events,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM click_log)) AS duplicate_rows,
       count(DISTINCT visitorid) AS unique_visitors, count(DISTINCT itemid) AS unique_items,
       {sql.funnel("views", "carts", "transactions")},
       count(event) - views - carts - transactions AS other_events,
       CAST(min({sql.TIME}) AS DATE) || ' to ' || CAST(max({sql.TIME}) AS DATE) AS date_range
FROM click_log"""


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records, distinct items and distinct properties in the property change log."""
    return profiling.catalog_summary(inputs.properties(spark, data_dir))


CATALOG_COVERAGE_SQL = """
SELECT count(*) AS total_records, count(DISTINCT itemid) AS unique_items,
       count(DISTINCT property) AS unique_properties
FROM property_log"""


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and root categories in the category tree."""
    return profiling.category_summary(inputs.categories(spark, data_dir))


CATEGORY_SUMMARY_SQL = """
SELECT count(*) AS total_categories, count(*) - count(parentid) AS root_categories
FROM category_tree"""


def property_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of catalog items that have each property."""
    return profiling.property_coverage(inputs.properties(spark, data_dir))


PROPERTY_COVERAGE_SQL = """
SELECT property, count(*) AS total_records, count(DISTINCT itemid) AS unique_items,
       count(DISTINCT value) AS unique_values,
       unique_items / (SELECT nullif(count(DISTINCT itemid), 0) FROM property_log) AS item_share
FROM property_log WHERE property IS NOT NULL GROUP BY property"""


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity by counting orphaned item, category and parent category IDs."""
    properties_df = inputs.properties(spark, data_dir)
    tree_df = inputs.categories(spark, data_dir)
    clicked_items_df = inputs.clicks(spark, data_dir).select("itemid")
    item_categories_df = properties_df.filter(F.col("property") == "categoryid").select(
        "value"
    )
    check_results = {
        "event_item": quality.count_orphans(
            clicked_items_df, properties_df.select("itemid")
        ),
        "item_category": quality.count_orphans(
            item_categories_df, tree_df.select(tree_df.categoryid.cast("string"))
        ),
        "category_parent": quality.count_orphans(
            tree_df.select("parentid"), tree_df.select("categoryid")
        ),
    }
    return profiling.union_with_label("check_name", check_results)


CHECK_REFERENCES_SQL = "\nUNION ALL".join(
    f"""
SELECT '{name}' AS check_name, count(link) AS checked_rows,
       count(link) FILTER (target IS NULL) AS orphan_rows,
       count(DISTINCT link) FILTER (target IS NULL) AS orphan_keys,
       {sql.status("orphan_rows", "'WARN'")} AS status
FROM (SELECT {foreign_keys_sql}) AS links(link)
LEFT JOIN (SELECT DISTINCT {referenced_keys_sql}) AS targets(target) ON link = target"""
    for name, foreign_keys_sql, referenced_keys_sql in [
        ("event_item", "itemid FROM click_log", "itemid FROM property_log"),
        (
            "item_category",
            "value FROM property_log WHERE property = 'categoryid'",
            "CAST(categoryid AS VARCHAR) FROM category_tree",
        ),
        (
            "category_parent",
            "parentid FROM category_tree",
            "categoryid FROM category_tree",
        ),
    ]
)


def quarantine_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted events and quarantined events (FAIL-level violations); return the latter."""
    accepted_df, quarantined_df = quality.split_quarantine(
        inputs.clicks(spark, data_dir)
    )
    output_dir = new_folder(spark, "screened")
    _, stored_quarantine_df = run_concurrently(
        spark,
        [
            lambda: replace_table(accepted_df, f"{output_dir}/accepted"),
            lambda: replace_table(quarantined_df, f"{output_dir}/quarantine"),
        ],
    )
    return stored_quarantine_df


QUARANTINE_EVENTS_SQL = f"""
SELECT *, CASE WHEN {sql.UNKNOWN_EVENT} THEN 'event_type' ELSE 'transaction_id' END AS reason
FROM click_log WHERE {sql.UNKNOWN_EVENT} OR {sql.MISSING_TRANSACTION_ID}"""


def warehouse_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the four feature tables against the warehouse's key and type constraints."""
    activity_df = materialize(pair_activity(inputs.cleaned_events(spark, data_dir)))
    attributes_df = catalog.item_attributes(inputs.properties(spark, data_dir))
    return warehouse.check_tables(feature_tables(activity_df, attributes_df))


WAREHOUSE_CONTRACT_SQL = f"""WITH {sql.CLEANED}, {sql.FEATURES}, {sql.ATTRIBUTES},
loaded AS (
    SELECT 'user_features' AS table_name, [visitorid] AS key, NULL AS categoryid,
           greatest(total_events, unique_items_viewed, session_days) AS largest FROM visitor_totals
    UNION ALL SELECT 'item_features', [itemid], categoryid,
           greatest(total_views, total_carts, total_purchases, unique_visitors)
    FROM item_totals LEFT JOIN attributes USING (itemid)
    UNION ALL SELECT 'item_cooccurrence', [itemid_a, itemid_b], NULL, co_view_count FROM top_pairs
    UNION ALL SELECT 'user_item_interactions', [visitorid, itemid], NULL, implicit_rating
    FROM interactions),
counted AS (
    SELECT table_name, count(*) FILTER (list_count(key) < len(key)) AS null_key,
           count(key) - count(DISTINCT key) AS repeated_key,
           count(*) FILTER (largest > 2147483647) AS int_range,
           count(*) FILTER (length(categoryid) > 100) AS text_length
    FROM (VALUES ('user_features'), ('item_features'), ('item_cooccurrence'),
                 ('user_item_interactions')) AS declared(table_name)
    LEFT JOIN loaded USING (table_name) GROUP BY table_name)
SELECT *, {sql.status("violations", "'FAIL'")} AS status FROM counted
UNPIVOT (violations FOR rule_name IN (null_key, repeated_key, int_range, text_length))"""
