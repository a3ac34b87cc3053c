"""Data-quality findings for a snapshot: affected files, columns, values and dates, with counts."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail import schemas
from shoptrail.functions import times
from shoptrail.functions.numbers import round_scaled
from shoptrail.operators import quality
from shoptrail.operators.quality import FAIL, PASS, WARN
from shoptrail.sources.csv_records import header_differences

FINDING_SCHEMA = schemas.table(
    finding=schemas.STRING,
    file_name=schemas.STRING,
    subject=schemas.STRING,
    status=schemas.STRING,
    observed=schemas.LONG,
    percent=schemas.DOUBLE,
)


def snapshot_findings(
    source_type: str, records: DataFrame, headers: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the findings observed at least once, labelled with their ``source_type``.

    ``records`` are typed and have ``bad_integers``; ``headers`` has each file's name and header.
    """
    missing_cols, extra_cols = header_differences()
    schema_drift = F.concat(
        F.transform(
            missing_cols,
            lambda name: _build_finding("missing_column", name, FAIL, 1, in_file=True),
        ),
        F.transform(
            extra_cols,
            lambda name: _build_finding("extra_column", name, FAIL, 1, in_file=True),
        ),
    )
    column_names = headers.select(F.explode(F.split("header", ",")).alias("name"))
    finding_dfs = [
        headers.select(schema_drift),
        column_names.agg(
            F.array(_build_finding("shape", "columns", PASS, F.count_distinct("name")))
        ),
        records.agg(F.array(*_record_level_findings(source_type, as_of))),
    ]
    if source_type == schemas.CLICKSTREAM:
        status = F.when(quality.outside_domain(), FAIL).otherwise(PASS)
        event_counts = records.filter(F.isnotnull("event")).groupBy("event").count()
        event_finding = _build_finding("event", F.col("event"), status, F.col("count"))
        finding_dfs.append(event_counts.select(F.array(event_finding)))
    findings = reduce(DataFrame.union, finding_dfs).toDF("findings")
    labelled = findings.select(
        F.lit(source_type).alias("source_type"), F.inline("findings")
    )
    return labelled.filter(F.col("observed") > 0)


def _record_level_findings(source_type: str, as_of: datetime) -> list[Column]:
    """Build the finding expressions that are evaluated in a single aggregation over the records."""
    columns = schemas.SOURCE_SCHEMAS[source_type].names
    findings = [_build_finding("shape", "rows", PASS, F.count("*"))]
    for name in columns:
        is_malformed = F.find_in_set(F.lit(name), "bad_integers") > 0
        findings.append(
            _build_finding("bad_integers", name, FAIL, F.count_if(is_malformed))
        )
    if "timestamp" not in columns:
        return findings
    for name in columns:
        null_count = F.count_if(F.isnull(name))
        null_percent = round_scaled(F.try_divide(null_count, F.count("*")) * 100, 2)
        findings.append(_build_finding("nulls", name, WARN, null_count, null_percent))
    first_date, last_date = (
        times.to_date(agg_fn(times.valid_ms())) for agg_fn in (F.min, F.max)
    )
    return [
        *findings,
        _build_finding(
            "time_range",
            F.concat_ws(" to ", first_date, last_date),
            PASS,
            F.count(times.valid_ms()),
        ),
        _build_finding(
            "future", "timestamp", WARN, quality.future_timestamp_check(as_of).observed
        ),
    ]


def _build_finding(
    finding: str,
    subject: Column | str,
    status: Column | str,
    observed: Column | int,
    percent: Column | None = None,
    in_file: bool = False,
) -> Column:
    values = (
        finding,
        F.col("file_name") if in_file else "",
        subject,
        status,
        observed,
        percent,
    )
    return F.struct(*map(F.lit, values)).cast(FINDING_SCHEMA)
