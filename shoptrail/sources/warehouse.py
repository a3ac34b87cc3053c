"""Warehouse table contracts, constraint validation, and catalog and JDBC backends."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import or_
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from shoptrail import schemas
from shoptrail.functions.numbers import sum_or_zero
from shoptrail.operators import quality
from shoptrail.operators.profiling import union_with_label
from shoptrail.sources import storage

KEY_RULES = ("null_key", "repeated_key")
ALL_RULES = (*KEY_RULES, "int_range", "text_length")
_SQL_TYPES = {
    schemas.LONG: "BIGINT",
    schemas.DOUBLE: "DOUBLE PRECISION",
    schemas.TIMESTAMP: "TIMESTAMP",
}


@dataclass(frozen=True)
class TableContract:
    """A table's schema, primary key and string length limits. Non-key integers are 32-bit."""

    columns: StructType
    key: tuple[str, ...]
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    @property
    def narrow_integers(self) -> list[str]:
        """Names of the columns that the warehouse stores as 32-bit integers."""
        int_cols = (
            col.name for col in self.columns if isinstance(col.dataType, IntegralType)
        )
        return [name for name in int_cols if name not in self.key]


# Contracts for the four warehouse tables.
TABLE_CONTRACTS = {
    "user_features": TableContract(schemas.VISITOR_FEATURES, ("visitorid",)),
    "item_features": TableContract(
        schemas.table(*schemas.ITEM_DEMAND, categoryid=schemas.STRING),
        ("itemid",),
        {"categoryid": 100},
    ),
    "user_item_interactions": TableContract(schemas.RATINGS, ("visitorid", "itemid")),
    "item_cooccurrence": TableContract(schemas.COOCCURRENCE, ("itemid_a", "itemid_b")),
}


def create_table_sql(name: str) -> str:
    """Build the ``CREATE TABLE`` statement for a table from its contract."""
    contract = TABLE_CONTRACTS[name]
    sql_types = {
        **{column.name: _SQL_TYPES.get(column.dataType) for column in contract.columns},
        **dict.fromkeys(contract.narrow_integers, "INTEGER"),
        **{
            column: f"VARCHAR({max_len})"
            for column, max_len in contract.max_lengths.items()
        },
    }
    column_defs = "".join(
        f"    {column} {sql_type},\n" for column, sql_type in sql_types.items()
    )
    primary_key = ", ".join(contract.key)
    return f"CREATE TABLE IF NOT EXISTS {name} (\n{column_defs}    PRIMARY KEY ({primary_key})\n);"


def _count_violations(
    df: DataFrame, contract: TableContract, rules: tuple[str, ...]
) -> DataFrame:
    if missing := [name for name in contract.columns.names if name not in df.columns]:
        raise ValueError(f"Declared columns are absent: {', '.join(missing)}")
    int_cols = contract.narrow_integers
    conditions = {
        "null_key": [F.isnull(name) for name in contract.key],
        "int_range": [~F.col(name).between(-(2**31), 2**31 - 1) for name in int_cols],
        "text_length": [
            F.length(name) > max_len for name, max_len in contract.max_lengths.items()
        ],
    }
    per_key = df.groupBy(*contract.key).agg(
        (F.count("*") - 1).alias("repeated_key"),
        *(
            F.count_if(reduce(or_, exprs, F.lit(False))).alias(r)
            for r, exprs in conditions.items()
        ),
    )
    totals = per_key.agg(*(sum_or_zero(rule).alias(rule) for rule in rules))
    return totals.unpivot([], list(rules), "rule_name", "violations")


def check_tables(
    tables: Mapping[str, DataFrame], rules: tuple[str, ...] = ALL_RULES
) -> DataFrame:
    """Count violating rows per table and rule; raise if a contract column is missing."""
    counts = {
        name: _count_violations(df, TABLE_CONTRACTS[name], rules)
        for name, df in tables.items()
    }
    status = quality.status(F.col("violations"), quality.FAIL)
    return union_with_label("table_name", counts).withColumn("status", status)


def require_valid(tables: Mapping[str, DataFrame], rules: tuple[str, ...]) -> None:
    """Raise ``ValueError`` if any table violates any of the rules."""
    failures = check_tables(tables, rules).filter(F.col("violations") > 0).collect()
    if failures:
        details = (
            f"{row.table_name} has {row.violations} x {row.rule_name}"
            for row in failures
        )
        raise ValueError(f"Not fit for the warehouse: {'; '.join(details)}")


class Warehouse(Protocol):
    """A storage backend for named tables. ``rules`` lists the constraints a load must satisfy."""

    rules: ClassVar[tuple[str, ...]]

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``, creating it if it does not exist."""

    def read(self, name: str) -> DataFrame:
        """Read the named table."""


@dataclass(frozen=True)
class CatalogWarehouse:
    """Parquet tables under ``location``, registered in a database of the session's catalog."""

    rules: ClassVar = KEY_RULES
    spark: SparkSession
    database: str
    location: str

    def replace(self, name: str, df: DataFrame) -> None:
        location = storage.qualify_path(self.spark, self.location)
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER({name}) LOCATION {location}",
            name=self.database,
            location=location,
        )
        table = f"{self.database}.{name}"
        df.write.saveAsTable(table, "parquet", "overwrite", path=f"{location}/{name}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")


@dataclass(frozen=True)
class JdbcWarehouse:
    """SQL database tables created with ``create_table_sql`` and accessed over JDBC.

    Loads truncate the tables instead of dropping them, preserving primary keys and column types.
    """

    rules: ClassVar = ALL_RULES
    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def replace(self, name: str, df: DataFrame) -> None:
        projected = df.select(TABLE_CONTRACTS[name].columns.names)
        options = {
            "truncate": "true",
            "numPartitions": str(self.connections),
            **self.properties,
        }
        projected.write.jdbc(self.url, name, "overwrite", options)

    def read(self, name: str) -> DataFrame:
        """Read the table in parallel, with one range of the leading key column per connection."""
        key = TABLE_CONTRACTS[name].key[0]
        options = dict(self.properties)
        bounds_query = (
            f"(SELECT MIN({key}) AS low, MAX({key}) AS high FROM {name}) extremes"
        )
        lower, upper = self.spark.read.jdbc(
            self.url, bounds_query, properties=options
        ).first()
        partition_args = key, lower or 0, upper or 0, self.connections
        return self.spark.read.jdbc(self.url, name, *partition_args, properties=options)
