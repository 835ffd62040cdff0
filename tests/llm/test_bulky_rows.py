from pyspark.sql import functions as F

from tallygate.llm.bulky_rows import BucketedRowStore
from tests.support import to_multiset, get_executed_plan


def test_joins_results_to_rows_without_shuffle(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    store = BucketedRowStore(spark.range(0, 20_000, 1, 3).toDF("run"), "key")
    doubled = F.expr("IF(run % 7 = 0, NULL, 2 * run) AS doubled")
    actual = store.with_results(store.rows.select("key", doubled).repartition(5))
    assert "Exchange" not in get_executed_plan(actual)
    assert to_multiset(actual) == {
        (n, 2 * n if n % 7 else None): 1 for n in range(20_000)
    }
    assert spark.catalog.listTables(pattern="tallygate_*") == []
