"""Fuzzy name matching within an edit distance of two, without a cross join.

Uses symmetric deletion: matching names become equal after deleting at most two characters from
each, so an equi-join on deletion variants finds every match. Few variants are needed, because the
first edit can always be placed just after the common prefix and the second just before the common
suffix. These positions are *branch points*, where names with a shared prefix or suffix diverge,
and even very long names have few of them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.operators.joins import lookup
from tallygate.storage import checkpoint

_MAX_EDIT_DISTANCE = 2
_CHUNK_SIZE = 64


def with_nearest_name(df: DataFrame, known_names: DataFrame, column: str) -> DataFrame:
    """Add the closest match in ``known_names`` as ``suggestion``, with its edit ``distance``.

    Matching is case-insensitive and ties are broken by code point order. Both columns are null
    if no name is within two edits.
    """
    normalized = df.withColumn("text", F.lower(column))
    candidates = known_names.groupBy(F.lower(column).alias("text")).agg(
        F.min(column).alias("suggestion")
    )
    nearest = (
        _find_fuzzy_matches(normalized.select("text").distinct(), candidates)
        .groupBy("text")
        .agg(F.min(F.struct("distance", "suggestion")).alias("nearest"))
    )
    matched = lookup(normalized, nearest, ["text"])
    return matched.select(*df.columns, "nearest.suggestion", "nearest.distance")


def _find_fuzzy_matches(input_names: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return all (``text``, ``suggestion``) pairs within two edits, with their ``distance``."""
    # Each name explodes into dozens of rows, so repartition first to shuffle less data.
    num_partitions = int(
        input_names.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    combined = input_names.unionByName(candidates, allowMissingColumns=True)
    names = combined.withColumn("name", F.xxhash64("text")).repartition(
        num_partitions, "name"
    )
    variants = _generate_deletion_variants(
        checkpoint(names.join(_find_mismatch_positions(names), "name", "left"))
    )

    is_known = F.col("suggestion").isNotNull()
    input_variants = variants.filter(~is_known).select(
        "text", "remains", F.col("gaps").alias("own_gaps")
    )
    candidate_variants = variants.filter(is_known).select(
        "suggestion", "remains", "gaps"
    )
    # A gap in one name is an insertion or a deletion; the same gap in both is one substitution.
    edit_count = F.size(F.array_union("own_gaps", "gaps"))
    return (
        # Force a sort-merge join: Spark's size estimate ignores the explode, so it could broadcast.
        input_variants.join(candidate_variants.hint("merge"), "remains")
        .filter(edit_count <= _MAX_EDIT_DISTANCE)
        .groupBy("text", "suggestion")
        .agg(F.min(edit_count).alias("distance"))
    )


def _find_mismatch_positions(names: DataFrame) -> DataFrame:
    """Find the possible first and last mismatch positions between input and known names."""
    prefixes = _expand_prefixes(names)
    is_branch_point = (F.min("next") != F.max("next")) & (
        F.min("is_known") != F.max("is_known")
    )
    branch_points = (
        prefixes.groupBy("stem").agg(is_branch_point.alias("is_fork")).filter("is_fork")
    )
    return (
        lookup(prefixes, branch_points, ["stem"], "left_semi")
        .groupBy("name")
        .agg(
            F.collect_set("first").alias("firsts"), F.collect_set("last").alias("lasts")
        )
    )


def _expand_prefixes(names: DataFrame) -> DataFrame:
    """Hash every prefix (``stem``) and its ``next`` character, for each name and its reverse.

    Names are processed in chunks to avoid rehashing a long name from the start at every position.
    """
    directions = F.posexplode(F.array("text", F.reverse("text"))).alias(
        "backwards", "reading"
    )
    start = F.col("start")
    offset = F.col("offset")
    length = F.col("length")
    chunks = (
        names.select("*", F.length("text").alias("length"), directions)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), length, F.lit(_CHUNK_SIZE)))
        )
        .withColumn("before", F.xxhash64("backwards", F.left("reading", start)))
        .withColumn("piece", F.substring("reading", start + 1, _CHUNK_SIZE))
    )
    offsets = F.sequence(F.lit(0), F.least(length - start, F.lit(_CHUNK_SIZE - 1)))
    return chunks.withColumn("offset", F.explode(offsets)).select(
        "name",
        F.col("suggestion").isNotNull().alias("is_known"),
        F.xxhash64("before", F.left("piece", offset)).alias("stem"),
        F.xxhash64(F.substring("piece", offset + 1, 1)).alias("next"),
        F.when(F.col("backwards") == 0, start + offset).alias("first"),
        F.when(F.col("backwards") == 1, length - 1 - start - offset).alias("last"),
    )


def _generate_deletion_variants(names: DataFrame) -> DataFrame:
    """Return the hash (``remains``) and gap positions of each branch-point deletion variant.

    Positions -1 and ``length`` mean no deletion. Adjacent pairs are also tried, because the common
    prefix and suffix can overlap in a run like "aaaa". Adjacent deletions leave two gaps at the
    same position, so the second is negated to distinguish it from the first.
    """
    first = F.col("first")
    last = F.col("last")
    length = F.length("text")

    def explode_positions(column: str, *extra_positions: Column) -> Column:
        return F.explode(
            F.array_union(F.coalesce(column, F.array()), F.array(*extra_positions))
        )

    def slice_text(start: Column, end: Column) -> Column:
        return F.substring("text", start + 1, end - start)

    variant = F.concat(
        slice_text(F.lit(0), first),
        slice_text(first + 1, last),
        slice_text(last + 1, length),
    )
    last_gap = (
        F.when(first < 0, last).when(last == first + 1, -last).otherwise(last - 1)
    )
    gaps = F.array_compact(
        F.array(F.when(first >= 0, first), F.when(last < length, last_gap))
    )
    return (
        names.withColumn("first", explode_positions("firsts", F.lit(-1)))
        .withColumn("last", explode_positions("lasts", first + 1, length))
        .filter((first < last) & (last <= length))
        .select(
            "text",
            "suggestion",
            F.unhex(F.md5(variant)).alias("remains"),
            gaps.alias("gaps"),
        )
    )
