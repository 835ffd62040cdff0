"""Keys, column groups and data types of the sales model.

A *unit* is a (region, department) pair. A *day key* is a unit on one trading day, the grain of
the sales feed. A *cell* is a unit in one calendar month, the grain of targets and KPIs.
"""

from pyspark.sql.types import DecimalType

UNIT_KEY = ["region", "department"]
DAY_KEY = ["order_date", *UNIT_KEY]
CELL = ["month", *UNIT_KEY]
GRANT_KEY = ["user_email", "region"]

BASE_MEASURE_COLUMNS = ["revenue", "profit", "order_count"]
SALES_COLUMNS = [*DAY_KEY, *BASE_MEASURE_COLUMNS, "data_source"]
TARGET_COLUMNS = [*CELL, "revenue_target"]

# Monetary amounts are always decimals, so sums do not depend on how rows are partitioned.
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
