"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

The join is size-aware, following Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical
Guarantees" (2018). With tokens ordered from rare to frequent, two similar sets must share a token
in their *prefixes* (prefix filtering). A large set scans the inverted lists of its prefix tokens.
A small set instead enumerates the fixed-size subsets of a slightly longer prefix, and is paired
only with sets that share a subset. The size boundary between the two minimises the total cost.

Broadly similar sets that have the same longest inverted list are grouped into a *family*. Each
family is partitioned into *blocks* of bounded size, so thousands of near duplicates take only a few
entries in a list, while a text that shares only some boilerplate gets its own block. Inverted lists
and subsets generate candidate block pairs, length and positional filters prune them (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008), and the rest are verified exactly.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvefold.functions.columns import named
from curvefold.llm.components import (
    STAR_EDGES_SCHEMA,
    connected_components,
    to_star_edges,
)
from curvefold.llm.frames import deduplicate_by_id, with_lookup, exclude_ids
from curvefold.llm.overlaps import overlap_sizes
from curvefold.llm.shingles import (
    frequency_level,
    find_shared_tokens,
    summarise_shingle_sets,
)
from curvefold.plans.skew import JoinSide, skew_join, repartition_small_scan
from curvefold.plans.workspace import checkpointed

_PAIRS_SCHEMA = "left_id BIGINT, right_id BIGINT, n_common BIGINT, jaccard DOUBLE"

# A set's weight is its token count, with this minimum to bound the number of sets per block.
_MIN_WEIGHT = 256
_SIZE_CLASSES_PER_DOUBLING = 4
_EARLY_DEALS = 2

# A variant combines k MinHash values, so sets with similarity s share one with probability s ** k.
# A family is not split if at least this fraction of its pairs do, meaning a similarity above 0.6.
_VARIANT_HASHES, _MIN_AGREEMENT = 3, 0.22


@dataclass(frozen=True)
class _Corpus:
    """The shingled documents, grouped into classes of identical sets.

    ``members`` has each document's id, size and class_id (the smallest id with an identical set).
    ``sets`` has the id, size, tokens and variant of each class with enough shared tokens to match.
    """

    members: DataFrame
    sets: DataFrame


@dataclass(frozen=True)
class _SimilarPairs:
    """The similar pairs found by one task, as indices into ``ids``."""

    ids: np.ndarray
    left: np.ndarray
    right: np.ndarray
    n_common: np.ndarray
    n_union: np.ndarray

    def as_stars(self) -> pa.Table:
        return to_star_edges(self.ids, self.left, self.right)

    def as_pairs(self) -> pa.Table:
        left_ids, right_ids = np.sort(
            [self.ids[self.left], self.ids[self.right]], axis=0
        )
        columns = [left_ids, right_ids, self.n_common, self.n_common / self.n_union]
        return pa.table(columns, ["left_id", "right_id", "n_common", "jaccard"])


def _weight() -> Column:
    return F.greatest(F.size("tokens"), F.lit(_MIN_WEIGHT))


def _variant_hash() -> Column:
    hash_exprs = (
        f"transform(tokens, token -> xxhash64(token, {seed}))"
        for seed in range(_VARIANT_HASHES)
    )
    return F.xxhash64(*(F.array_min(F.expr(expr)) for expr in hash_exprs)).alias(
        "variant"
    )


@dataclass(frozen=True)
class JaccardJoin:
    """A Jaccard similarity join that returns components, similar pairs or deduplicated rows.

    Text is split into words on ASCII whitespace, with A to Z lowercased. Each document is
    represented by its set of shingles, which are compared by hash. A document with fewer than
    ``width`` words has a single shingle containing all of them. A null, empty or blank text has no
    shingles and matches nothing.

    Texts are never truncated. Ids must be integers. Rows with a null id are dropped, and rows with
    the same id are deduplicated, keeping the greatest text. Empty input gives empty results. Other
    columns are never read, regardless of their names.

    Attributes:
        threshold: The minimum similarity for two documents to match, compared exactly.
        width: The number of words per shingle.
        subset_size: The number of tokens in each subset that a small set enumerates.
        boundary: The maximum size of a small set; by default it is chosen by estimated cost.
        block_tokens: The approximate number of tokens per block.

    Only ``threshold`` and ``width`` affect the result.
    """

    threshold: float = 0.75
    width: int = 5
    subset_size: int = 2
    boundary: int | None = None
    block_tokens: int = 1 << 18

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    def components(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each document's id, n_shingles and component_id (its component's smallest id).

        Sets already known to be connected are not compared again, so a very large cluster of near
        duplicates costs about as much as the same number of unrelated documents.
        """
        corpus = self._read(documents, id_column, text_column)
        blocks, known_edges = self._connect_crowds(corpus.sets)
        new_edges = self._compare(
            self._meetings(blocks), _SimilarPairs.as_stars, STAR_EDGES_SCHEMA
        )
        roots = connected_components(new_edges.unionByName(known_edges)).toDF(
            "key", "value"
        )
        return with_lookup(
            corpus.members, F.col("class_id"), roots, "root", "id"
        ).select(
            F.col("id").alias(id_column),
            F.col("size").alias("n_shingles"),
            F.coalesce("root", "class_id").alias("component_id"),
        )

    def pairs(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs of classes, and each document's id and class_id.

        A class is a group of documents with identical shingle sets. Each pair has the class ids
        left_id and right_id, with left_id < right_id, plus n_common and jaccard.
        """
        corpus = self._read(documents, id_column, text_column)
        families = self._families(corpus.sets)
        blocks = self._deal(families, self._crowded(families))
        similar_pairs = self._compare(
            self._meetings(blocks), _SimilarPairs.as_pairs, _PAIRS_SCHEMA
        )
        return similar_pairs, corpus.members.select(
            F.col("id").alias(id_column), "class_id"
        )

    def deduplicate(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Keep the row with the smallest id in each component, with all of its columns."""
        labelled = self.components(documents, id_column, text_column).toDF(
            "id", "size", "component_id"
        )
        duplicate_ids = checkpointed(labelled.filter("id != component_id").select("id"))
        return exclude_ids(
            deduplicate_by_id(documents, id_column, text_column),
            id_column,
            duplicate_ids,
        )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def _least_overlap(self) -> Column:
        """The minimum number of tokens that a set shares with any similar set."""
        numerator, denominator = self._ratio.as_integer_ratio()
        return F.expr(f"(size * {numerator} + {denominator - 1}) DIV {denominator}")

    @property
    def _is_strong(self) -> Column:
        """Whether a set has enough shared tokens to be the smaller set in a similar pair.

        Two sets that both fail this check (*weak* sets) can never match each other.
        """
        numerator, denominator = self._ratio.as_integer_ratio()
        return (
            F.size("tokens").cast("bigint") * (numerator + denominator)
            >= F.col("size") * 2 * numerator
        )

    def _prefix_length(self, n_common: int) -> Column:
        return (F.size("tokens") - self._least_overlap + n_common).cast("int")

    def _prefix(self, n_common: int) -> Column:
        """Return the prefix containing the first ``n_common`` tokens shared with any match."""
        return F.slice("tokens", 1, self._prefix_length(n_common))

    def _anchor(self, offset: int) -> Column:
        """Return the first token at the prefix's top frequency level, or ``offset`` tokens later.

        Near duplicates usually get the same anchor, because it depends on neither their rare edits
        nor common boilerplate.
        """
        level = frequency_level(F.element_at("tokens", self._prefix_length(1)))
        frequent_tokens = F.filter(
            "tokens", lambda token: frequency_level(token) >= level
        )
        return F.array_max(F.slice(frequent_tokens, 1, offset + 1))

    def _read(self, documents: DataFrame, id_column: str, text_column: str) -> _Corpus:
        texts = documents.select(
            named(id_column).cast("bigint"), named(text_column)
        ).toDF("id", "text")
        texts = repartition_small_scan(deduplicate_by_id(texts, "id", "text"), ["id"])
        summaries = checkpointed(summarise_shingle_sets(texts, self.width))
        classes = (
            summaries.filter("size > 0")
            .groupBy("digest")
            .agg(F.min("id"), F.count("*"))
        )
        duplicate_classes = checkpointed(
            classes.toDF("key", "value", "n").filter("n > 1").drop("n")
        )
        members = checkpointed(
            with_lookup(
                summaries, F.col("digest"), duplicate_classes, "first_id", "id"
            ).select("id", "size", F.coalesce("first_id", "id").alias("class_id"))
        )
        representatives = members.filter("id = class_id")
        duplicates = members.filter("id != class_id")
        n_texts, n_postings = representatives.agg(F.count("*"), F.sum("size")).first()
        distinct_texts = exclude_ids(texts, "id", duplicates.select("id"))
        sets = find_shared_tokens(
            distinct_texts, self.width, n_texts, n_postings or 0
        ).join(members, "id")
        candidates = sets.filter(F.size("tokens") >= self._least_overlap)
        return _Corpus(
            members,
            checkpointed(candidates.select("id", "size", "tokens", _variant_hash())),
        )

    def _families(self, sets: DataFrame) -> DataFrame:
        """Group sets into families by anchor token, splitting low-similarity groups by variant."""
        anchored = sets.withColumn("family", self._anchor(0))
        n_agreeing = F.sum(F.col("count") * (F.col("count") - 1.0))
        n = F.sum("count").cast("double")
        by_family = anchored.groupBy("family", "variant").count().groupBy("family")
        split_flags = by_family.agg(n_agreeing < _MIN_AGREEMENT * n * (n - 1)).toDF(
            "key", "value"
        )
        families_to_split = checkpointed(split_flags.filter("value"))
        family = F.when(F.col("loose"), F.xxhash64("family", "variant")).otherwise(
            F.col("family")
        )
        flagged = with_lookup(
            anchored, F.col("family"), families_to_split, "loose", "id"
        )
        return flagged.withColumns({"family": family, "settled": F.lit(False)}).drop(
            "loose"
        )

    def _crowded(self, families: DataFrame) -> DataFrame:
        """Return a lookup table of block counts for families that need more than one block."""
        n_parts = F.ceil(F.sum(_weight()) / self.block_tokens)
        block_counts = families.groupBy("family").agg(n_parts).toDF("key", "value")
        return checkpointed(block_counts.filter("value > 1"))

    def _deal(
        self, families: DataFrame, block_counts: DataFrame, seed: int = 0
    ) -> DataFrame:
        """Hash-partition each family into blocks, adding ``n_parts`` and each set's ``part``."""
        joined = with_lookup(families, F.col("family"), block_counts, "n_parts", "id")
        n_parts = F.coalesce("n_parts", F.lit(1))
        return joined.withColumns(
            {"n_parts": n_parts, "part": F.pmod(F.xxhash64(F.lit(seed), "id"), n_parts)}
        )

    def _connect_crowds(self, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Pre-cluster oversized families, and return the resulting blocks and the edges found.

        Oversized families are partitioned a few times with different seeds and compared only within
        blocks. This connects most of a near-duplicate cluster at linear cost. Each large component
        then becomes a ``settled`` family, which needs no further internal comparison. The remaining
        weak sets of an oversized family, such as texts that share only one long passage, also form
        a settled family.
        """
        families = self._families(sets)
        block_counts = self._crowded(families)
        blocks = self._deal(families, block_counts)
        if block_counts.isEmpty():
            return blocks, sets.select("id", "id").toDF("node", "root").limit(0)

        group_keys = [
            F.xxhash64(
                self._anchor(seed), F.pmod(F.xxhash64(F.lit(seed), "id"), "n_parts")
            )
            for seed in range(_EARLY_DEALS)
        ]
        groups = blocks.filter("n_parts > 1").withColumn(
            "meeting", F.explode(F.array(*group_keys))
        )
        groups = groups.withColumns({"is_host": F.lit(True), "is_guest": F.lit(True)})
        known_edges = connected_components(
            self._compare(groups, _SimilarPairs.as_stars, STAR_EDGES_SCHEMA)
        )
        labelled = checkpointed(
            blocks.join(known_edges.toDF("id", "root"), "id", "left")
        )
        large_components = self._crowded(
            labelled.dropna(subset="root").withColumn("family", F.col("root"))
        )
        in_large_component = F.col("component_parts").isNotNull()
        is_weak = (F.col("n_parts") > 1) & ~self._is_strong
        family = F.when(in_large_component, F.xxhash64("root")).otherwise(
            F.xxhash64("family", is_weak)
        )
        flagged = with_lookup(
            labelled, F.col("root"), large_components, "component_parts", "id"
        )
        regrouped = flagged.withColumns(
            {"family": family, "settled": in_large_component | is_weak}
        )
        families = regrouped.select(*families.columns)
        return self._deal(families, self._crowded(families)), known_edges

    def _cheapest_boundary(self, blocks: DataFrame) -> int:
        """Return the size cutoff at which subset enumeration saves the most over list scans."""
        size_class = F.ceil(F.log2("size") * _SIZE_CLASSES_PER_DOUBLING).alias(
            "size_class"
        )
        prefix_length = F.size(self._prefix(self.subset_size)).cast("double")
        n_subsets = math.prod(
            (prefix_length - i) / (i + 1) for i in range(self.subset_size)
        )
        subset_costs = blocks.select(size_class, (-n_subsets).alias("saving"))

        postings = blocks.select(
            size_class, "family", F.explode(self._prefix(1)).alias("token")
        )
        posting_counts = postings.distinct().groupBy("token", "size_class").count()
        list_length = F.sum("count").over(Window.partitionBy("token")).cast("double")
        scan_costs = posting_counts.select(
            "size_class", (F.col("count") * list_length).alias("saving")
        )

        savings = sorted(
            scan_costs.union(subset_costs).groupBy("size_class").sum("saving").collect()
        )
        sizes = [0] + [
            int(2 ** (class_index / _SIZE_CLASSES_PER_DOUBLING))
            for class_index, _ in savings
        ]
        return sizes[
            np.argmax(list(accumulate((saving for _, saving in savings), initial=0)))
        ]

    def _reach(self, n_common: Column) -> Column:
        """Return the maximum size of a set that can match this one given ``n_common`` tokens."""
        numerator, denominator = self._ratio.as_integer_ratio()
        max_size_sum = F.call_function(
            "div", n_common.cast("bigint") * (numerator + denominator), F.lit(numerator)
        )
        return (max_size_sum - F.col("size")).alias("reach")

    def _signatures(self, blocks: DataFrame) -> DataFrame:
        """Return each set's index signatures, and whether it ``probes`` each or is only indexed.

        An entry's ``reach`` is valid for candidates that share no earlier token with the set.
        """
        boundary = (
            self._cheapest_boundary(blocks) if self.boundary is None else self.boundary
        )
        is_small = (F.col("size") <= boundary) & (
            self._least_overlap >= self.subset_size
        )
        blocks = blocks.withColumn("n_left", F.size("tokens"))
        base_columns = ["family", "part", "size"]

        subsets = blocks.filter(is_small).withColumns(
            {"signature": F.lit(0), "rest": self._prefix(self.subset_size)}
        )
        for _ in range(self.subset_size):
            subsets = subsets.select("*", F.posexplode("rest")).select(
                *base_columns,
                F.xxhash64("signature", "col").alias("signature"),
                F.slice("rest", F.col("pos") + 2, F.size("rest")).alias("rest"),
                F.expr("n_left - pos - 1 AS n_left"),
            )
        max_match_size = self._reach(F.col("n_left") + self.subset_size)
        subsets = subsets.select(
            *base_columns, "signature", max_match_size, F.lit(True).alias("probes")
        )

        # Sets too short to form a subset scan the inverted lists, as large sets do. A small set is
        # added to those lists only if its size allows a match with a short or a large set.
        max_short_size = math.floor((self.subset_size - 1) / self._ratio)
        needs_indexing = ~F.col("size").between(
            math.floor(max_short_size / self._ratio) + 1,
            math.floor(boundary * self._ratio),
        )
        tokens = F.posexplode(self._prefix(1)).alias("pos", "signature")
        postings = blocks.filter(needs_indexing).select(*base_columns, "n_left", tokens)
        max_match_size = self._reach(F.col("n_left") - F.col("pos"))
        return postings.select(
            *base_columns, "signature", max_match_size, (~is_small).alias("probes")
        ).union(subsets)

    def _block_pairs(self, blocks: DataFrame) -> DataFrame:
        """Return the candidate block pairs (``one``, ``other``) that may contain a match.

        The smaller set in a similar pair has a reach of at least its own size, so only such entries
        (``leads``) go on the left side of the join. Inverted lists too long for one task are salted.
        """
        posting = F.struct(
            "family",
            F.sort_array(F.collect_set("part")).alias("parts"),
            F.max("probes").alias("probes"),
            F.max(F.col("reach") >= F.col("size")).alias("leads"),
            F.max("reach").alias("reach"),
            F.min("size").alias("least"),
        )
        postings = self._signatures(blocks).groupBy("signature", "family").agg(posting)
        postings = checkpointed(postings.drop("family"))
        left_side = JoinSide(postings.toDF("signature", "a").filter("a.leads"), ["a"])
        cross_family = (
            skew_join(
                left_side,
                JoinSide(postings.toDF("signature", "b"), ["b"]),
                ["signature"],
            )
            .filter("a.family != b.family AND (a.probes OR b.probes)")
            .filter("a.reach >= b.least AND b.reach >= a.least")
            .select("a.family", "a.parts", "b.family", "b.parts")
            .toDF("a", "a_parts", "b", "b_parts")
            .distinct()
        )
        all_parts = F.sequence(F.lit(0).cast("bigint"), F.col("n_parts") - 1)
        unsettled = (
            blocks.filter(~F.col("settled")).select("family", "n_parts").distinct()
        )
        same_family = unsettled.select("family", all_parts, "family", all_parts)
        return (
            cross_family.union(same_family)
            .withColumn("a_part", F.explode("a_parts"))
            .withColumn("b_part", F.explode("b_parts"))
            .selectExpr("xxhash64(a, a_part) AS one", "xxhash64(b, b_part) AS other")
        )

    def _meetings(self, blocks: DataFrame) -> DataFrame:
        """Replicate each set to every comparison group (``meeting``) that includes its block.

        A group pairs one block (the host) with about ``block_tokens`` worth of smaller blocks (the
        guests). A large block is therefore copied once per batch of small blocks, not once for each.
        """
        members = blocks.withColumn("block", F.xxhash64("family", "part"))
        weights = members.groupBy("block").agg(F.sum(_weight()).alias("weight"))
        weighted_blocks = weights.select("block", F.struct("weight", "block"))
        ordered_pairs = (
            self._block_pairs(blocks)
            .join(weighted_blocks.toDF("one", "a"), "one")
            .join(weighted_blocks.toDF("other", "b"), "other")
            .selectExpr("greatest(a, b).block AS host", "least(a, b) AS guest")
            .distinct()
        )
        running_weight = F.sum("guest.weight").over(
            Window.partitionBy("host").orderBy("guest")
        )
        group_key = F.xxhash64(
            "host",
            F.floor((running_weight - F.col("guest.weight")) / self.block_tokens),
        )
        assignments = (
            ordered_pairs.withColumn("meeting", group_key)
            .selectExpr(
                "meeting", "stack(2, host, true, guest.block, false) AS (block, hosts)"
            )
            .groupBy("meeting", "block")
            .agg(
                F.max("hosts").alias("is_host"),
                F.max(~F.col("hosts")).alias("is_guest"),
            )
        )
        return members.join(assignments, "block")

    def _compare(
        self, groups: DataFrame, to_table: Callable[[_SimilarPairs], pa.Table], ddl: str
    ) -> DataFrame:
        """Compare every host set with every guest set in its comparison group, once per pair."""
        numerator, denominator = self._ratio.as_integer_ratio()

        def compare_group(sets: pa.Table) -> pa.Table:
            sizes = sets["size"].to_numpy()
            is_host = sets["is_host"].to_numpy()
            host_idx = np.flatnonzero(is_host)
            guest_idx = np.flatnonzero(sets["is_guest"].to_numpy())
            n_common = overlap_sizes(
                sets["tokens"].take(host_idx), sets["tokens"].take(guest_idx)
            )
            n_union = sizes[host_idx, None] + sizes[guest_idx] - n_common
            is_unique_pair = ~is_host[guest_idx] | (host_idx[:, None] < guest_idx)
            matches = np.nonzero(
                (denominator * n_common >= numerator * n_union) & is_unique_pair
            )
            pair_idx = host_idx[matches[0]], guest_idx[matches[1]]
            return to_table(
                _SimilarPairs(
                    sets["id"].to_numpy(),
                    *pair_idx,
                    n_common[matches],
                    n_union[matches],
                )
            )

        projected = groups.select(
            "meeting", "id", "size", "tokens", "is_host", "is_guest"
        )
        return projected.groupBy("meeting").applyInArrow(compare_group, ddl)
