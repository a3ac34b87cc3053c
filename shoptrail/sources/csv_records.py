"""Parse CSV lines into typed records, resolving columns by name from each file's header."""

from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from shoptrail import schemas
from shoptrail.functions import csv_fields
from shoptrail.functions.numbers import sum_or_zero
from shoptrail.operators import quality
from shoptrail.operators.skew import skew_join
from shoptrail.session import is_broadcastable

FILE_KEY = schemas.SOURCE_FILE.names
REPEATED_HEADER = "repeated_header"
BROKEN_QUOTING = "broken_quoting"
EXTRA_FIELDS = "extra_fields"
_EMPTY = "empty"
# Broadcast the headers when their total size is within this limit.
MAX_HEADER_BYTES = 32 << 20


def file_headers(lines_df: DataFrame) -> DataFrame:
    """Extract each file's header from a DataFrame of numbered lines."""
    return lines_df.filter(F.col("line_no") == 1).select(
        *FILE_KEY, F.col("line").alias("header")
    )


def _reason() -> Column:
    """Return a line's rejection reason, or null if valid. Requires ``header`` and ``width``."""
    line = F.col("line")
    return (
        F.when(line == "", _EMPTY)
        .when(line == F.col("header"), REPEATED_HEADER)
        .when(csv_fields.breaks_quoting("line"), BROKEN_QUOTING)
        .when(csv_fields.has_more_fields("line", "width"), EXTRA_FIELDS)
    )


def _header_position(column_name: str | Column) -> Column:
    """Return the column's zero-based index in the file's header, or -1 if it is missing."""
    return F.array_position(F.split("header", ","), column_name).cast("int") - 1


def _parse_fields(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Replace the field index held in each schema column with the parsed value at that index.

    ``bad_integers`` lists the integer columns whose non-null values failed to parse.
    """
    integer_columns = _integer_columns(schema)
    invalid_columns = (
        F.when(F.col(f"_has_{name}") & F.isnull(name), name) for name in integer_columns
    )
    text_df = (
        _with_columns_evaluated_once(
            lines_df, {"fields": csv_fields.split_fields("line")}
        )
        .withColumns({name: F.get("fields", name) for name in schema.names})
        .withColumns({name: csv_fields.field_text(name) for name in schema.names})
    )
    column_exprs = {name: F.col(name) for name in schema.names}
    for name in integer_columns:
        column_exprs |= {
            name: csv_fields.to_integer(name),
            f"_has_{name}": F.isnotnull(name),
        }
    return _with_columns_evaluated_once(text_df, column_exprs).withColumn(
        "bad_integers", F.concat_ws(",", *invalid_columns)
    )


def _with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add or replace columns through a single-row generator so that each is evaluated once.

    Spark would otherwise inline their expressions into every downstream filter, once per reference.
    """
    passthrough_columns = [name for name in df.columns if name not in columns]
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(*passthrough_columns, F.inline(F.array(values)))


def count_malformed_lines(parsed_df: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Count ``copies`` of each malformed line, excluding empty lines and each file's first header."""
    first_header_count = (F.col("reason") == REPEATED_HEADER).cast("long")
    return (
        parsed_df.filter(F.col("reason") != _EMPTY)
        .groupBy(*file_key, "line", "reason")
        .agg((F.count("*") - first_header_count).alias("copies"))
        .filter(F.col("copies") > 0)
    )


class CsvLines:
    """Raw lines from a set of CSV files (including header lines), with each file's header.

    ``lines_df`` contains ``line`` and the join keys that identify its file. ``headers_df`` has one
    row per file with those keys, ``header``, and the ``labels`` columns that identify the file in
    the output. ``line_count`` is the expected number of lines, if known from a manifest.
    """

    def __init__(
        self,
        lines_df: DataFrame,
        headers_df: DataFrame,
        labels: Sequence[str],
        line_count: int | None = None,
    ):
        self._lines = lines_df
        self._labels = list(labels)
        self.line_count = line_count
        self._keys = [name for name in lines_df.columns if name != "line"]
        self._headers = headers_df.select(
            *dict.fromkeys([*self._keys, *labels]), "header"
        )

    @classmethod
    def from_numbered_lines(cls, lines_df: DataFrame) -> "CsvLines":
        """Create an instance from numbered lines, where line 1 is each file's header."""
        return cls(lines_df.select(*FILE_KEY, "line"), file_headers(lines_df), FILE_KEY)

    @classmethod
    def from_files(cls, spark: SparkSession, paths: str | list[str]) -> "CsvLines":
        """Read the CSV files at ``paths``, identifying each by ``file_path``."""
        lines_df = spark.read.text(paths).select(
            "_metadata.*", F.col("value").alias("line")
        )
        headers_df = (
            lines_df.filter(F.col("file_block_start") == 0)
            .withColumn("position", F.monotonically_increasing_id())
            .groupBy("file_path")
            .agg(F.min_by("line", "position").alias("header"))
        )
        return cls(lines_df.select("file_path", "line"), headers_df, ["file_path"])

    def records(self, schema: StructType) -> DataFrame:
        """Parse each valid line into its file labels and the schema's integer and string columns.

        Unknown columns are ignored. Missing columns, missing trailing fields and unparseable
        integers are null.
        """
        valid_df = self._with_positions(schema).filter(_reason().isNull())
        return _parse_fields(valid_df, schema).select(*self._labels, *schema.names)

    def rejected(self) -> DataFrame:
        """Return each file's malformed lines with their ``reason`` and number of ``copies``."""
        return count_malformed_lines(
            self._with_headers({}).withColumn("reason", _reason()), self._labels
        )

    def parse(self, schema: StructType) -> DataFrame:
        """Return valid and rejected rows in one pass; rejected rows have ``reason`` and ``line``."""
        line, is_valid = F.col("line"), F.isnull("reason")
        validated_df = (
            self._with_positions(schema)
            .withColumn("reason", _reason())
            .withColumns(
                {"line": F.when(is_valid, line), "_kept": F.when(~is_valid, line)}
            )
        )
        parsed_df = _parse_fields(validated_df, schema)
        rejected_line = F.col("_kept").alias("line")
        return parsed_df.select(
            *self._labels, *schema.names, "bad_integers", "reason", rejected_line
        )

    def type_errors(
        self, expected_schemas: Mapping[str, StructType] = schemas.SOURCE_SCHEMAS
    ) -> DataFrame:
        """Count non-null and unparseable values per snapshot, source type and integer column."""
        integer_columns = _lookup_by_source_type(
            {
                source: _integer_columns(schema)
                for source, schema in expected_schemas.items()
            }
        )
        column_positions = F.transform(
            integer_columns,
            lambda name: F.struct(
                name.alias("column_name"), _header_position(name).alias("place")
            ),
        )
        fields = F.when(_reason().isNull(), csv_fields.split_fields("line"))
        invalid_count = F.count("text") - F.count(csv_fields.to_integer("text"))
        return (
            self._with_headers({"columns": column_positions})
            .withColumn("fields", fields)
            .select("snapshot_id", "source_type", "fields", F.inline_outer("columns"))
            .filter(F.isnotnull("column_name"))
            .withColumn("field", F.get("fields", "place"))
            .withColumn("text", csv_fields.field_text("field"))
            .groupBy("snapshot_id", "source_type", "column_name")
            .agg(F.count("text").alias("value_count"), invalid_count.alias("bad_count"))
            .withColumn("status", quality.status(F.col("bad_count"), quality.FAIL))
        )

    def _with_positions(self, schema: StructType) -> DataFrame:
        return self._with_headers(
            {name: _header_position(name) for name in schema.names}
        )

    def _with_headers(self, derived_columns: dict[str, Column]) -> DataFrame:
        """Join each line to its file's header, column count and other header-derived columns."""
        headers_df = self._headers.withColumns(
            {"width": F.size(F.split("header", ",")), **derived_columns}
        )
        if self._headers_fit_broadcast:
            return self._lines.join(F.broadcast(headers_df), self._keys)
        return skew_join(self._lines, headers_df, self._keys)

    @cached_property
    def _headers_fit_broadcast(self) -> bool:
        total_bytes = sum_or_zero(F.octet_length(F.concat(*self._headers.columns)))
        return (
            is_broadcastable(self._headers)
            or self._headers.agg(total_bytes).first()[0] <= MAX_HEADER_BYTES
        )


def header_differences(
    expected_schemas: Mapping[str, StructType] | None = None,
) -> tuple[Column, Column]:
    """Return the missing and extra column names for a file's ``header``.

    Both are empty for source types without an expected schema. By default, only clickstream and
    catalog have one.
    """
    if expected_schemas is None:
        expected_schemas = {
            schemas.CLICKSTREAM: schemas.EVENTS,
            schemas.CATALOG: schemas.PROPERTIES,
        }
    actual = F.split("header", ",")
    expected = F.coalesce(
        _lookup_by_source_type(
            {source: schema.names for source, schema in expected_schemas.items()}
        ),
        actual,
    )
    return F.array_except(expected, actual), F.array_except(actual, expected)


def header_drift(
    headers_df: DataFrame, expected_schemas: Mapping[str, StructType] | None = None
) -> DataFrame:
    """Report each file's missing and extra columns as sorted lists; any drift fails the check."""
    missing, extra = header_differences(expected_schemas)
    return headers_df.select(
        *FILE_KEY,
        F.array_join(F.sort_array(missing), ",").alias("missing_columns"),
        F.array_join(F.sort_array(extra), ",").alias("extra_columns"),
        quality.status(F.size(missing) + F.size(extra), quality.FAIL).alias("status"),
    )


def _integer_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, LongType)]


def _lookup_by_source_type(columns_by_source: Mapping[str, list[str]]) -> Column:
    lookup = F.create_map(*map(F.lit, chain.from_iterable(columns_by_source.items())))
    return F.try_element_at(lookup, "source_type")
