"""Helpers for building small test tables and comparing results."""

from collections import Counter
from collections.abc import Iterable
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallygate.sources.tables import SCHEMAS


def money(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount))


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_sale(
    day="2026-01-05",
    region="West",
    department="Retail",
    revenue=100,
    profit=20,
    orders=1,
    by="POS",
) -> tuple:
    order_date = date.fromisoformat(day) if isinstance(day, str) else day
    return order_date, region, department, money(revenue), money(profit), orders, by


def target(month="2026-01", region="West", department="Retail", amount=200) -> tuple:
    return month, region, department, money(amount)


def record(record_id: int, received_at: str, delivery_id: int = 1, **values) -> tuple:
    """Build a ``sales_deliveries`` row."""
    return (
        record_id,
        delivery_id,
        parse_utc_timestamp(received_at),
        *make_sale(**values),
    )


def make_arrow_table(table_or_ddl: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table using a named raw table's schema or a DDL schema string."""
    schema = to_arrow_schema(
        StructType.fromDDL(SCHEMAS.get(table_or_ddl, table_or_ddl))
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(table_or_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(table_or_ddl, rows))


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Count the occurrences of each row tuple for order-independent comparison."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def column(df: DataFrame, name: str) -> list:
    return [row[name] for row in df.collect()]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against a directory of Parquet tables."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return conn.sql(statement).to_arrow_table()


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
