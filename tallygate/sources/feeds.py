"""CSV headers, column names and data types for the three source feeds."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DateType, IntegerType, StringType

from tallygate.schema import MONEY


class Field(NamedTuple):
    header: str
    name: str
    data_type: DataType = StringType()


@dataclass(frozen=True)
class Feed:
    """The schema and destination table of a CSV feed."""

    name: str
    table: str
    fields: tuple[Field, ...]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{field.name} {field.data_type.simpleString()}" for field in self.fields
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the feed's columns from any DataFrame and cast them to their declared types."""
        return df.select(
            [df[field.name].cast(field.data_type) for field in self.fields]
        )


SALES = Feed(
    "sales",
    "sales_ops",
    (
        Field("OrderDate", "order_date", DateType()),
        Field("Region", "region"),
        Field("Department", "department"),
        Field("Revenue", "revenue", MONEY),
        Field("Profit", "profit", MONEY),
        Field("Orders", "order_count", IntegerType()),
        Field("DataSource", "data_source"),
    ),
)
TARGETS = Feed(
    "targets",
    "kpi_targets",
    (
        Field("Month", "month"),
        Field("Region", "region"),
        Field("Department", "department"),
        Field("RevenueTarget", "revenue_target", MONEY),
    ),
)
ACCESS = Feed(
    "access",
    "user_region",
    (Field("UserEmail", "user_email"), Field("Region", "region")),
)
FEEDS = (SALES, TARGETS, ACCESS)


class Sources(NamedTuple):
    """The raw DataFrame for each feed, in ``FEEDS`` order."""

    sales: DataFrame
    targets: DataFrame
    access: DataFrame
