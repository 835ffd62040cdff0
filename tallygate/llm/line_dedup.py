"""Remove duplicate and near-duplicate lines using an exact set-similarity join.

The join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
With each line's tokens sorted by ascending frequency, two similar lines must share one of their
first few tokens (prefix filter), have similar sizes (length filter) and have enough tokens
remaining after the shared one (positional filter). A parity bitmap, based on Sandes et al. (2020),
prunes most false positives. None of the filters produces false negatives, and the remaining
candidates are verified against the actual tokens.

One earlier match is enough to mark a line as a duplicate, which avoids all-pairs comparisons in
large groups of similar lines. Each line is first compared with its nearest predecessors, and only
unresolved lines probe the full index. Everything runs in built-in Spark functions.
"""

import math
import zlib
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from operator import or_

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygate.llm.bulky_rows import BucketedRowStore
from tallygate.llm.columns import prefix_columns, unique_column_name
from tallygate.operators.joins import SALTS, lookup
from tallygate.session import overridden
from tallygate.storage import Workspace, materialize

# Tokens are counted per hash slot, which caps the frequency table at this many bytes.
RARITY_SLOTS = 2**20
_SLOTS_PER_ROW = 8
# Number of leading hash bits that select a page of the frequency table. Spark prints a single
# binary literal as hex in every plan description, but does not do so for an array of them.
_PAGE_BITS = 4
# Each task shuffles one count per slot it sees, so partial aggregation needs large tasks to pay off.
_LINES_PER_COUNTING_TASK = 500_000
_LEVELS_PER_DOUBLING = 3
_NEIGHBOURS = 8
_NEIGHBOURHOOD_LINES = 1024
# Tokens that occur in more than this fraction of lines are salted across tasks to reduce skew.
_COMMON_SHARE = 1 / 256
# For tokens that occur in roughly this many lines or more, the join key includes the size class.
_FREQUENT_TOKEN_LINES = 256
_TOKEN_BITS = 32
# Each frequency level is encoded as the byte whose CRC-32 starts with that level. Spark's other
# byte-to-integer conversions go through a string and are several times slower.
_LEVEL_CODES = bytes(sorted(range(256), key=lambda code: zlib.crc32(bytes([code]))))
# Lines with more tokens than this would saturate a 64-bit bitmap, so they use 128 bits.
_SHORT_LINE = 80
# Maximum number of line ids to broadcast; larger sets use a shuffle join.
_MOST_BROADCAST_LINES = 1_000_000
# The index is larger than the texts, so above this line count it is written to disk in two passes.
_MOST_LINES_IN_ONE_PASS = 1_000_000

# Composite key of a line. ``place`` packs the text variant followed by the line number.
_LINE = ["document", "place"]
_OTHER_LINE = [f"other_{name}" for name in _LINE]
_BITMAP = ["bits", "upper_bits"]
_PROBES, _INDEXED = 1, 2
_OTHER_SPACES = "\t\v\f\r"


def dedup_lines(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove lines whose Jaccard similarity to any earlier line is at least ``threshold``.

    Lines are split on line feeds and ordered by ``doc_id`` and line number. Each line is compared
    as a set of lowercased tokens, split on ASCII whitespace. Earlier lines count as matches even
    if they are removed themselves. Every row is returned with its other columns, the remaining
    ``text``, ``n_lines`` and ``n_removed``; the last two overwrite columns of the same name.

    Blank lines are always kept. A null text stays null and has zero lines; a text with all lines
    removed becomes empty. Long lines are never truncated. Rows with a null id sort last, and
    different texts with the same id are ordered by hash. Rows with identical id and text are
    treated as one document and get the same result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be in (0, 1]")
    jaccard = _JaccardFilters(
        *Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    variant_key = _text_variant_key(documents)
    with Workspace(documents.sparkSession, "line-dedup") as work:
        lines = work.store(
            _get_first_occurrences(documents, variant_key), dictionary=False
        )
        line_count = lines.count()
        hashed = _hash_tokens(lines).persist(StorageLevel.DISK_ONLY)
        try:
            levels = _compute_frequency_levels(hashed, line_count)
            summaries = work.store(
                _summaries(hashed, levels, jaccard), dictionary=False
            )
        finally:
            hashed.unpersist(blocking=True)

        neighbour_pairs = _neighbour_candidates(summaries, jaccard)
        known_duplicates = work.store(_confirmed(neighbour_pairs, lines, jaccard, work))
        probe = partial(
            _find_prefix_candidates, summaries, known_duplicates, jaccard, line_count
        )
        if line_count <= _MOST_LINES_IN_ONE_PASS:
            candidates = probe(F.lit(True))
        else:
            token_filters = (
                F.col("token").bitwiseAND(1) == parity for parity in (0, 1)
            )
            candidates = reduce(
                DataFrame.union,
                (work.store(_deduplicate_candidates(probe(f))) for f in token_filters),
            )
        duplicates = known_duplicates.union(
            _confirmed(candidates, lines, jaccard, work)
        )
        kept_bitmaps = materialize(_build_kept_line_bitmaps(lines, duplicates))
    return _rebuild_documents(documents, variant_key, kept_bitmaps)


def drop_repeated_lines(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Run ``dedup_lines``, keeping only the input columns and dropping documents it makes blank."""
    row_col = unique_column_name(documents, "row")
    without_text = F.struct("*").withField("text", F.lit(""))
    rows = documents.select("doc_id", "text", without_text.alias(row_col))
    deduplicated = dedup_lines(rows, threshold)
    should_keep = (F.col("n_removed") == 0) | _has_tokens(F.col("text"))
    row = F.col(row_col).withField("text", F.col("text"))
    # A plain filter would be pushed down, duplicating the rebuild expression per column reference.
    return deduplicated.select(F.inline(F.when(should_keep, F.array(row))))


@dataclass(frozen=True)
class _JaccardFilters:
    """Candidate filters for a Jaccard threshold of ``shared / whole``, in integer arithmetic."""

    shared: int
    whole: int

    def reached_by(self, overlap: Column) -> Column:
        """Check whether ``overlap`` meets the threshold for lines of ``size`` and ``other_size``."""
        total_size = F.col("size").cast("bigint") + F.col("other_size")
        return (
            overlap.cast("bigint") * (self.whole + self.shared)
            >= total_size * self.shared
        )

    def prefix_length(self) -> Column:
        max_unmatched = F.expr(
            f"bigint(size) * {self.whole - self.shared} DIV {self.whole}"
        )
        return max_unmatched.cast("int") + 1

    def least_size(self) -> Column:
        """Return the minimum size of a matching line."""
        return F.col("size") - self.prefix_length() + 1

    def reach(self) -> Column:
        """Return the maximum size of a line that can match using only tokens from ``position`` on."""
        if not self.shared:
            return F.lit(2**31 - 1)
        return F.expr(
            f"(size - position) * {self.whole + self.shared}L DIV {self.shared} - size"
        )

    def in_short_prefix(self) -> Column:
        """Check whether a token can be the first one shared with a match of equal or larger size."""
        return F.expr("reach >= size")

    def length_filter(self) -> Column:
        return self.reached_by(F.least("size", "other_size"))

    def positional_filter(self) -> Column:
        """Check that both lines have enough tokens from the shared one on, implying similar sizes.

        This rejects nearly all pairs, so both bounds are tested in one branchless sign check.
        """
        return F.expr("(reach - other_size) | (other_reach - size) >= 0")

    def bitmap_filter(self) -> Column:
        return self.reached_by(
            F.shiftright(F.expr("size + other_size") - _bitmap_distance(), 1)
        )


def _distinct_tokens(line_col: str) -> Column:
    """Return the distinct tokens of a normalised line, excluding empty ones from extra spaces."""
    return F.array_except(F.split(line_col, " "), F.lit([""]))


def _has_tokens(text: Column) -> Column:
    return text.rlike(r"\S")


def _doc_sort_key() -> Column:
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1))


def _text_variant_key(documents: DataFrame) -> Column:
    """Return a key to distinguish texts with the same id: their hash, or 0 if all ids are unique."""
    duplicate_ids = documents.groupBy(_doc_sort_key()).count().filter("count > 1")
    return F.lit(0) if duplicate_ids.isEmpty() else F.hash("text")


def _broadcast_if_small(line_ids: DataFrame) -> DataFrame:
    return (
        F.broadcast(line_ids) if line_ids.count() <= _MOST_BROADCAST_LINES else line_ids
    )


def _has_min_frequency(line_count: float) -> Column:
    """Check whether a prefix token's frequency level corresponds to at least ``line_count`` lines."""
    min_level = math.ceil(math.log2(line_count) * _LEVELS_PER_DOUBLING)
    return F.col("token") >= min_level << _TOKEN_BITS


def _bitmap_distance() -> Column:
    """Return a lower bound on the size of the symmetric difference of two lines' token sets."""
    folded_xor, upper_xor = (
        F.col(name).bitwiseXOR(F.col(f"other_{name}")) for name in _BITMAP
    )
    distance_128 = F.bit_count(upper_xor) + F.bit_count(
        folded_xor.bitwiseXOR(upper_xor)
    )
    return F.coalesce(distance_128, F.bit_count(folded_xor))


def _get_first_occurrences(documents: DataFrame, variant_key: Column) -> DataFrame:
    """Return the first occurrence of each normalised line. Later ones are exact duplicates."""
    # A byte search is several times cheaper than running the regex.
    text_bytes = F.col("text").cast("string").cast("binary")
    has_other_spaces = reduce(
        or_, (F.contains(text_bytes, F.lit(space.encode())) for space in _OTHER_SPACES)
    )
    normalised = F.when(
        has_other_spaces, F.regexp_replace("text", f"[{_OTHER_SPACES}]", " ")
    )
    texts = documents.select(
        _doc_sort_key().alias("document"),
        F.shiftleft(variant_key.cast("bigint"), 32).alias("start"),
        F.lower(F.coalesce(normalised, "text")).alias("text"),
    )
    lines = texts.select(
        "*", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    line_key = F.struct("document", F.expr("start + number").alias("place"))
    first_occurrences = (
        lines.filter("trim(line) != ''")
        .groupBy("line")
        .agg(F.min(line_key).alias("at"))
    )
    return first_occurrences.select("at.*", "line")


def _hash_tokens(lines: DataFrame) -> DataFrame:
    """Hash each distinct token of a line. Tokens with colliding hashes still count separately."""
    return lines.select(
        *_LINE,
        F.transform(_distinct_tokens("line"), lambda t: F.hash(t)).alias("hashes"),
    )


def _compute_frequency_levels(hashed: DataFrame, line_count: int) -> list[bytes]:
    """Compute log-scaled token frequencies over all distinct lines, by page and hash slot.

    Slot collisions overestimate frequencies. This affects performance but not correctness,
    since the filters hold for any token ordering that is consistent across lines.
    """
    num_slots = min(
        RARITY_SLOTS, _SLOTS_PER_ROW << max(line_count.bit_length(), _PAGE_BITS)
    )
    slots_per_page = num_slots >> _PAGE_BITS
    parallelism = hashed.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * math.ceil(
        (line_count + 1) / (parallelism * _LINES_PER_COUNTING_TASK)
    )
    tokens = hashed.coalesce(num_partitions).select(F.explode("hashes").alias("hash"))
    slot = _page_index(F.col("hash")) * slots_per_page + F.col("hash").bitwiseAND(
        slots_per_page - 1
    )
    counts = tokens.groupBy(slot.alias("slot")).count()
    level_sql = f"least(floor(log2(count + 1) * {_LEVELS_PER_DOUBLING}), 127)"
    packed = F.expr(
        f"bit_or(shiftleft({level_sql}, slot % {_SLOTS_PER_ROW} * 8)) AS levels"
    )
    # Size Spark's fast aggregation hash map to fit every slot.
    hash_map_conf = {
        "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(
            num_slots.bit_length() - 1
        )
    }
    with overridden(hashed.sparkSession, hash_map_conf if num_slots > 2**16 else {}):
        rows = (
            counts.groupBy(F.expr(f"slot DIV {_SLOTS_PER_ROW} AS number"))
            .agg(packed)
            .toArrow()
        )
    table = np.zeros(num_slots // _SLOTS_PER_ROW, "<i8")
    table[rows["number"].to_numpy()] = rows["levels"].to_numpy()
    return [page.tobytes() for page in np.split(table, 2**_PAGE_BITS)]


def _page_index(token_hash: Column) -> Column:
    return F.shiftrightunsigned(token_hash, _TOKEN_BITS - _PAGE_BITS)


def _summaries(
    hashed: DataFrame, levels: list[bytes], jaccard: _JaccardFilters
) -> DataFrame:
    """Compute each line's size, bitmap and prefix. Prefix tokens pack the level above the hash."""
    pages = F.lit([page.translate(_LEVEL_CODES) for page in levels])

    def token_sort_key(token_hash: Column) -> Column:
        # Setting the upper bits turns the hash into its slot's negative offset from the page end.
        position = token_hash.bitwiseOR(-len(levels[0]))
        level_code = F.substring(F.get(pages, _page_index(token_hash)), position, 1)
        high_bits = F.shiftleft(F.crc32(level_code), _TOKEN_BITS - 24)
        return high_bits.bitwiseXOR(token_hash.bitwiseAND(2**_TOKEN_BITS - 1))

    def parity_bitmap(bit_sql: str) -> Column:
        # shiftleft uses only the lowest six bits of the hash as the shift amount.
        return F.expr(
            f"aggregate(hashes, 0L, (bits, h) -> bits ^ shiftleft({bit_sql}, h))"
        )

    sorted_tokens = F.sort_array(F.transform("hashes", token_sort_key))
    return hashed.withColumn("size", F.size("hashes")).select(
        *_LINE,
        "size",
        parity_bitmap("1L").alias("bits"),
        F.when(F.col("size") > _SHORT_LINE, parity_bitmap("IF(h < 0, 1L, 0L)")).alias(
            "upper_bits"
        ),
        F.slice(sorted_tokens, 1, jaccard.prefix_length()).alias("prefix"),
    )


def _neighbour_candidates(summaries: DataFrame, jaccard: _JaccardFilters) -> DataFrame:
    """Pair each line with its nearest predecessors that have the same blocking key.

    The key is the first token at the prefix's highest frequency level. Tokens shared by a group
    of similar lines have the same level, so the key does not depend on how many rarer tokens a
    line has. Heavily edited lines are thus paired with the lightly edited ones they can match.

    The token's level bounds how many lines can share it, which sets the number of salted windows.
    """
    columns = [*_LINE, "size", *_BITMAP]
    other = F.struct(*(F.col(name).alias(f"other_{name}") for name in columns)).alias(
        "other"
    )
    last_level = F.element_at("prefix", -1).bitwiseAND(-(2**_TOKEN_BITS))
    blocking_key = F.filter("prefix", lambda token: token >= last_level)[0]
    lines = summaries.select(*columns, blocking_key.alias("token"))
    max_lines = F.pow(2.0, F.shiftright("token", _TOKEN_BITS) / _LEVELS_PER_DOUBLING)
    salt = F.pmod(F.xxhash64(*_LINE), F.ceil(max_lines / _NEIGHBOURHOOD_LINES))
    window = Window.partitionBy("neighbourhood").orderBy(*_LINE)
    predecessors = F.array(
        *(F.lag("other", offset + 1).over(window) for offset in range(_NEIGHBOURS))
    )
    salted = lines.select(*columns, (F.col("token") + salt).alias("neighbourhood"))
    pairs = (
        salted.repartition("neighbourhood")
        .select("*", other)
        .withColumn("before", predecessors)
    )
    pairs = pairs.select(*columns, F.inline("before"))
    pairs = pairs.filter(jaccard.length_filter() & jaccard.bitmap_filter())
    return pairs.select(*_LINE, *_OTHER_LINE, _bitmap_distance().alias("distance"))


def _find_prefix_candidates(
    summaries: DataFrame,
    settled: DataFrame,
    jaccard: _JaccardFilters,
    line_count: int,
    tokens: Column,
) -> DataFrame:
    """Pair each unresolved line with all earlier lines that pass the filters.

    Lines are joined only on prefix tokens that satisfy the ``tokens`` predicate.

    A pair of unresolved lines is found when the larger one probes, so they are indexed on about
    half their prefix. Known duplicates (``settled``) never probe and are indexed on all of it.

    Skewed tokens are salted: a line is indexed under one salt and probes all of them. Other tokens
    have a single salt, so most entries serve both sides of the join and are shuffled only once.

    For frequent tokens, a pair is joined in the size class of the smaller line. Each line is
    therefore replicated to the lower classes that could contain a match, and skips the rest.
    """
    is_skewed = _has_min_frequency(SALTS + line_count * _COMMON_SHARE)
    is_frequent = _has_min_frequency(_FREQUENT_TOKEN_LINES)
    own_class, min_class = (
        F.floor(F.log2(size)) for size in ("size", jaccard.least_size())
    )
    partition_columns = {
        "own_salt": F.pmod(F.hash(*_LINE), SALTS),
        "own_class": own_class,
        "classes": F.sequence(min_class, own_class),
    }
    salts = F.expr(f"IF(settled, array(own_salt), sequence(0, {SALTS - 1}))")
    join_key = f"token % {2**_TOKEN_BITS} + coalesce(salt, 0) + coalesce(size_class, 0) * {SALTS}"
    is_replica = "salt != own_salt OR size_class != own_class"
    entries = (
        summaries.join(
            _broadcast_if_small(settled.withColumn("settled", F.lit(True))),
            _LINE,
            "left",
        )
        .withColumns(partition_columns)
        .select("*", F.posexplode("prefix").alias("position", "token"))
        .filter(tokens)
        .withColumn(
            "size_class", F.explode_outer(F.when(is_frequent, F.col("classes")))
        )
        .withColumn("salt", F.explode_outer(F.when(is_skewed, salts)))
        .select(
            *_LINE,
            *_BITMAP,
            "size",
            jaccard.reach().alias("reach"),
            F.when(is_skewed, F.expr("get(prefix, position - 1)")).alias(
                "previous_token"
            ),
            F.expr(f"{join_key} AS token"),
            F.expr(
                f"IF(settled, {_INDEXED}, IF({is_replica}, {_PROBES}, NULL)) AS only_role"
            ),
        )
        .repartition("token")
    )
    # Block predicate pushdown, which would give each side of the join its own shuffle.
    entries = entries.withColumn("only_role", F.explode(F.array("only_role")))
    probes = entries.filter(f"only_role IS DISTINCT FROM {_INDEXED}")
    index = entries.filter(
        F.coalesce(F.col("only_role") == _INDEXED, jaccard.in_short_prefix())
    )
    line_key = F.struct(*_LINE)
    other_key = F.struct(*(F.col(f"other_{n}").alias(n) for n in _LINE))
    use_line_order = F.expr(f"other_only_role <=> {_INDEXED} OR other_size = size")
    pairs = probes.join(
        prefix_columns(index, "other_").hint("merge"),
        [
            F.col("token") == F.col("other_token"),
            jaccard.positional_filter(),
            jaccard.bitmap_filter(),
            F.when(use_line_order, other_key < line_key).otherwise(
                F.expr("other_size < size")
            ),
            # Skip pairs already generated by a shared previous token.
            F.expr("(previous_token = other_previous_token) IS NOT TRUE"),
        ],
    )
    return pairs.select(
        *(F.greatest(line_key, other_key)[name].alias(name) for name in _LINE),
        *(F.least(line_key, other_key)[name].alias(f"other_{name}") for name in _LINE),
        _bitmap_distance().alias("distance"),
    )


def _deduplicate_candidates(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy(*_LINE, *_OTHER_LINE).agg(
        F.min("distance").alias("distance")
    )


def _confirmed(
    candidates: DataFrame, lines: DataFrame, jaccard: _JaccardFilters, work: Workspace
) -> DataFrame:
    """Return the keys of lines with a verified match, checking the closest candidate first."""
    pairs = work.store(_deduplicate_candidates(candidates))
    key_hashes = F.explode(F.array(F.xxhash64(*_LINE), F.xxhash64(*_OTHER_LINE)))
    candidate_ids = _broadcast_if_small(
        work.store(pairs.select(key_hashes.alias("involved")).distinct())
    )
    texts = work.store(
        lines.join(candidate_ids, F.xxhash64(*_LINE) == F.col("involved"), "left_semi")
    )

    def verify_pairs(pairs_with_text: DataFrame) -> DataFrame:
        joined = lookup(
            pairs_with_text, prefix_columns(texts, "other_"), _OTHER_LINE, "inner"
        )
        token_sets = joined.withColumns(
            {"own": _distinct_tokens("line"), "other": _distinct_tokens("other_line")}
        )
        token_sets = token_sets.withColumns(
            {"size": F.size("own"), "other_size": F.size("other")}
        )
        is_match = jaccard.reached_by(F.size(F.array_intersect("own", "other")))
        return token_sets.select(*_LINE, is_match.alias("matches"))

    closest = pairs.groupBy(_LINE).agg(
        F.min(F.struct("distance", *_OTHER_LINE)).alias("best")
    )
    first_pass = work.store(
        verify_pairs(closest.select(*_LINE, "best.*").join(texts, _LINE))
    )
    first_pass_matches = first_pass.filter("matches").select(_LINE)
    remaining_pairs = lookup(
        pairs.join(first_pass_matches, _LINE, "left_anti"), texts, _LINE, "inner"
    )
    second_pass = (
        verify_pairs(remaining_pairs)
        .groupBy(_LINE)
        .agg(F.bool_or("matches").alias("matches"))
    )
    return first_pass_matches.union(second_pass.filter("matches").select(_LINE))


def _build_kept_line_bitmaps(lines: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Encode each text's kept line numbers as 64-bit ``blocks``, each starting at line ``first``."""
    block_start = F.col("place").bitwiseAND(2**32 - 64).cast("int").alias("first")
    block_key = [
        "document",
        F.shiftright("place", 32).cast("int").alias("variant"),
        block_start,
    ]
    line_mask = F.expr("shiftleft(1L, int(place & 63))")
    line_flags = lines.select(*block_key, line_mask.alias("present")).unionByName(
        duplicates.select(*block_key, line_mask.alias("removed")),
        allowMissingColumns=True,
    )
    text_key = ["document", "variant"]
    kept_bitmap = F.expr("bit_or(present) & ~coalesce(bit_or(removed), 0) AS kept")
    blocks = (
        line_flags.repartition(*text_key).groupBy(*text_key, "first").agg(kept_bitmap)
    )
    return blocks.groupBy(text_key).agg(
        F.collect_list(F.struct("first", "kept")).alias("blocks")
    )


def _rebuild_documents(
    documents: DataFrame, variant_key: Column, kept: DataFrame
) -> DataFrame:
    blocks_col, lines_col, indices_col = (
        unique_column_name(documents, n) for n in ("found", "lines", "numbers")
    )
    row_store = BucketedRowStore(documents, unique_column_name(documents, "row_key"))
    text_keys = row_store.rows.select(
        row_store.key, _doc_sort_key().alias("document"), variant_key.alias("variant")
    )
    blocks = text_keys.join(kept, ["document", "variant"], "left")
    rows = row_store.with_results(
        blocks.select(row_store.key, F.col("blocks").alias(blocks_col))
    )

    def decode_block(block: Column) -> Column:
        indices = F.sequence(
            block["first"], F.least(block["first"] + 63, F.array_size(lines_col) - 1)
        )
        return F.filter(
            indices, lambda i: F.getbit(block["kept"], i.bitwiseAND(63)) == 1
        )

    kept_indices = F.coalesce(
        F.flatten(F.transform(blocks_col, decode_block)), F.array()
    )
    other_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size(lines_col) - 1), kept_indices
    )
    blank_indices = F.filter(other_indices, lambda i: ~_has_tokens(F.get(lines_col, i)))
    output_indices = F.sort_array(F.concat(kept_indices, blank_indices))
    rows = rows.withColumn(lines_col, F.split("text", "\n")).withColumn(
        indices_col, output_indices
    )
    output_columns = {
        "text": F.array_join(
            F.transform(indices_col, lambda i: F.get(lines_col, i)), "\n"
        ),
        "n_lines": F.zeroifnull(F.array_size(lines_col)).cast("bigint"),
        "n_removed": F.zeroifnull(
            F.array_size(lines_col) - F.array_size(indices_col)
        ).cast("bigint"),
    }
    return rows.withColumns(output_columns).drop(blocks_col, lines_col, indices_col)
