"""Skew-tolerant joins and per-key deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 32
HEAVY_KEY_ROWS = 500
MOST_HEAVY_KEYS = 4096
FILTER_WORDS = 2**20


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may have duplicate keys, to a lookup table using null-safe equality.

    No broadcast hint is set: Spark broadcasts the table if its statistics show it is small.
    Otherwise adaptive query execution (AQE) splits each hot key of ``rows`` across tasks. That
    requires both sides to come directly from a shuffle, whereas a plain join reuses the
    partitioning of an aggregated ``table``. Null-safe join keys always get their own shuffle.
    """
    renamed = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in renamed.items()]
    return rows.join(table.withColumnsRenamed(renamed), conditions, how).drop(
        *renamed.values()
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Run a ``lookup`` with ``rows`` salted on ``salt_by`` and the table replicated per salt.

    Use this for skew that AQE misses, where a key is skewed only in the join output because it
    has many rows on both sides.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*salt_by), F.lit(SALTS)))
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    )
    # Force a sort-merge join: Spark's size estimate ignores replication and could pick a broadcast.
    return lookup(salted, replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def skewed_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a ``lookup`` that counts ``rows`` per key first and salts only the hot keys.

    The salt is a hash of all columns, so rows that share a key should be distinct.
    At most ``MOST_HEAVY_KEYS`` hashes are broadcast, regardless of table size.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    counts = rows.groupBy(key_hash).count().filter(F.col("count") > HEAVY_KEY_ROWS)
    hot_keys = counts.orderBy(F.desc("count"), "_key_hash").limit(MOST_HEAVY_KEYS)
    num_salts = F.least(
        F.ceil(F.col("count") / HEAVY_KEY_ROWS), F.lit(4 * num_partitions)
    )
    salt_counts = F.broadcast(hot_keys.select("_key_hash", num_salts.alias("_salts")))

    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.select("*", key_hash)
            .join(salt_counts, "_key_hash", "left")
            .fillna({"_salts": 1})
        )

    row_salt = F.pmod(F.xxhash64(*rows.columns), F.col("_salts")).alias("_salt")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias("_salt")
    salted = with_salt_count(rows).select(*rows.columns, row_salt)
    replicated = with_salt_count(table).select(*table.columns, all_salts)
    return lookup(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def with_possible_match(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Flag rows whose key may be in the table, using a Bloom filter to avoid shuffling ``rows``.

    Matching is null-safe, and rows with the same key get the same flag. The broadcast filter has
    at most ``FILTER_WORDS`` words and no false negatives. Its false positive rate is about 1% at
    five keys per word and grows with more keys, so an exact join must follow.
    """
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(rows.schema[key].dataType) for key in keys]
    )
    word_index = F.expr(f"(_hash >> 18) & {FILTER_WORDS - 1}")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int((_hash >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    hashes = table.select(key_hash.alias("_hash"))
    bloom_filter = hashes.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = rows.withColumn("_hash", key_hash).join(
        F.broadcast(bloom_filter), word_index == F.col("_word"), "left"
    )
    might_match = F.zeroifnull("_bits").bitwiseAND(mask) == mask
    return probed.withColumn(name, might_match).drop("_hash", "_word", "_bits")


def filter_possible_matches(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep only the rows flagged by ``with_possible_match``, to reduce a later join's shuffle."""
    return (
        with_possible_match(rows, table, keys, "_possible")
        .filter("_possible")
        .drop("_possible")
    )


def latest(rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, with nulls sorting lowest.

    Uses an aggregate instead of a window, so each task shuffles at most one row per key.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_last")
    return rows.groupBy(*keys).agg(latest_row).select(*keys, "_last.*")
