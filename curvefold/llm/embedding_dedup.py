"""Near-duplicate detection for embeddings: cross-polytope LSH with exact cosine verification.

A large cluster of near duplicates would need an all-pairs comparison. However, any two vectors
within half the threshold angle of a common centroid are guaranteed to match. Each hot bucket
therefore gets a *ball* of that radius, and pairs inside a ball are counted without being compared.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curvefold.functions.arrays import from_matrix, to_matrix
from curvefold.functions.columns import named
from curvefold.llm.components import connected_components, min_reachable_ids
from curvefold.llm.cross_polytope import CrossPolytopes, probes_hit_bucket
from curvefold.llm.frames import deduplicate_by_id, with_lookup
from curvefold.llm.ragged import bounded_slices, list_lengths
from curvefold.llm.vectors import split_by_dimension, is_valid_vector, normalise_vectors
from curvefold.plans.skew import lookup_join
from curvefold.plans.workspace import checkpointed, ship_package

_HASH_BATCH_SIZE = 1 << 16
_LINKS_SCHEMA = "id BIGINT, n_links BIGINT, root BIGINT"

# Only the largest hot buckets get a ball. The rest are compared pairwise, with the same result.
_MAX_BALLS = 1024
_NO_BALL = -1
_ROUNDING_MARGIN = 1e-9


def _with_vector_column(
    df: DataFrame, ddl: str, compute: Callable[[pa.RecordBatch, np.ndarray], pa.Array]
) -> DataFrame:
    """Add a column computed from batches of same-dimension rows and their normalised vectors."""
    [field] = StructType.fromDDL(ddl)

    def add_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in bounded_slices(
                list_lengths(batch["vector"]), _HASH_BATCH_SIZE
            ):
                for group in split_by_dimension(batch[chunk], "vector"):
                    yield group.append_column(
                        field.name, compute(group, normalise_vectors(group["vector"]))
                    )

    ship_package(df.sparkSession)
    return checkpointed(df.mapInArrow(add_column, StructType([*df.schema, field])))


def _with_probes(distinct_vectors: DataFrame, lsh: CrossPolytopes) -> DataFrame:
    def compute_probes(_: pa.RecordBatch, unit_vectors: np.ndarray) -> pa.Array:
        return from_matrix(lsh.probes(unit_vectors).reshape(len(unit_vectors), -1))

    return _with_vector_column(distinct_vectors, "probes ARRAY<BIGINT>", compute_probes)


def _with_balls(hashed: DataFrame, threshold: float, max_bucket_rows: int) -> DataFrame:
    """Add the first ``ball`` containing each vector. Balls are centred on hot bucket centroids."""
    bucketed = hashed.select("scope", F.col("probes")[0].alias("home"), "vector")
    bucket_sizes = (
        bucketed.groupBy("scope", "home")
        .count()
        .filter(F.col("count") > max_bucket_rows)
    )
    hot_buckets = F.broadcast(bucket_sizes.orderBy(F.desc("count")).limit(_MAX_BALLS))
    means = (
        bucketed.join(hot_buckets, ["scope", "home"])
        .select(
            F.struct("count", "scope", "home").alias("crowd"), F.posexplode("vector")
        )
        .groupBy("crowd", "pos")
        .agg(F.struct("pos", F.avg("col").alias("mean")).alias("entry"))
        .groupBy("crowd")
        .agg(F.sort_array(F.collect_list("entry"))["mean"].alias("mean"))
    )
    largest_first = sorted(
        means.filter(is_valid_vector(F.col("mean"))).collect(), reverse=True
    )
    centroids = [
        (bucket.scope, normalise_vectors(pa.array([mean]))[0])
        for bucket, mean in largest_first
    ]
    min_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN

    def assign_balls(batch: pa.RecordBatch, unit_vectors: np.ndarray) -> pa.Array:
        scopes = batch["scope"].to_numpy()
        balls = np.full(len(unit_vectors), _NO_BALL, np.int32)
        for ball, (scope, centroid) in enumerate(centroids):
            if len(
                unassigned := np.flatnonzero((scopes == scope) & (balls == _NO_BALL))
            ):
                balls[unassigned[unit_vectors[unassigned] @ centroid >= min_cosine]] = (
                    ball
                )
        return pa.array(balls)

    if not centroids:
        return hashed.withColumn("ball", F.lit(_NO_BALL))
    return _with_vector_column(hashed, "ball INT", assign_balls)


def _links_within_balls(hashed: DataFrame) -> DataFrame:
    members = hashed.filter(F.col("ball") != _NO_BALL)
    balls = members.groupBy("ball").agg(
        F.sum("n_copies").alias("size"), F.min("id").alias("root")
    )
    joined = members.join(F.broadcast(balls), "ball")
    return joined.selectExpr("id", "size - n_copies AS n_links", "root")


def _assign_tiles(hashed: DataFrame, lsh: CrossPolytopes, tile_rows: int) -> DataFrame:
    """Replicate each vector to every bucket it probes and assign it to comparison tiles.

    A hot bucket is split into partitions, separately for each ball. Any two partitions that are
    not from the same ball form a tile, so no task holds more than about twice ``tile_rows`` rows.
    """
    probe_rows = hashed.select("*", F.posexplode("probes")).withColumns(
        {
            "table": F.expr(f"pos DIV {lsh.n_probes}"),
            "at_home": F.col("pos") % lsh.n_probes == 0,
        }
    )
    probe_rows = probe_rows.withColumn("bucket", F.xxhash64("scope", "table", "col"))

    n_parts = F.ceil(F.col("count") / tile_rows)
    bucket_window = Window.partitionBy("bucket")
    layout = F.struct(
        (F.sum(n_parts).over(bucket_window.orderBy("ball")) - n_parts).alias("first"),
        n_parts.alias("own"),
        F.when(F.col("ball") == _NO_BALL, 0).otherwise(n_parts).alias("skipped"),
        F.sum(n_parts).over(bucket_window).alias("all"),
    )
    layout_key = F.struct("bucket", "ball")
    bucket_size = F.sum("count").over(bucket_window)
    layouts = (
        probe_rows.groupBy("bucket", "ball")
        .count()
        .select(layout_key, layout, bucket_size)
    )
    hot_layouts = (
        layouts.toDF("key", "value", "size")
        .filter(F.col("size") > tile_rows)
        .drop("size")
    )

    n_partners = F.expr("coalesce(parts.all - parts.skipped, 1)")
    partitioned = (
        with_lookup(probe_rows, layout_key, checkpointed(hot_layouts), "parts", "id")
        .withColumn(
            "part", F.expr("coalesce(parts.first + pmod(xxhash64(id), parts.own), 0)")
        )
        .withColumn(
            "turn",
            F.explode(F.when(n_partners > 0, F.sequence(F.lit(0), n_partners - 1))),
        )
        .withColumn(
            "partner", F.expr("if(turn >= parts.first, turn + parts.skipped, turn)")
        )
    )
    tile = F.xxhash64(
        "bucket", F.least("part", "partner"), F.greatest("part", "partner")
    )
    columns = [
        "id",
        "n_copies",
        "vector",
        "probes",
        "ball",
        "table",
        "at_home",
        "part",
        "partner",
    ]
    return partitioned.select("scope", tile.alias("tile"), *columns)


def _verify_candidate_pairs(
    tile: pa.Table, lsh: CrossPolytopes, threshold: float
) -> pa.Table:
    """Compare all vectors in a tile with those for which its bucket is the primary one.

    A pair is counted only at its first collision, so counts can be summed across tiles. Pairs are
    aggregated within the task: each matched vector is returned with its link count and the
    smallest id reachable from it in this tile.
    """
    ids, n_copies, balls, parts, partners, is_primary = (
        tile[name].to_numpy()
        for name in ("id", "n_copies", "ball", "part", "partner", "at_home")
    )
    unit_vectors = normalise_vectors(tile["vector"])
    primary_idx = np.flatnonzero(is_primary)
    is_match = unit_vectors @ unit_vectors[primary_idx].T >= threshold
    is_match &= (partners[:, None] == parts[primary_idx]) & (
        ids[:, None] != ids[primary_idx]
    )
    is_match &= (balls[:, None] != balls[primary_idx]) | (
        balls[primary_idx] == _NO_BALL
    )
    if is_match.any():
        probes = to_matrix(tile["probes"]).reshape(len(ids), lsh.n_tables, -1)
        current_table = tile["table"][0].as_py()
        for table in range(current_table + 1):
            left_probes = probes[:, None, table]
            right_probes = probes[None, primary_idx, table]
            reverse_hit = probes_hit_bucket(right_probes, left_probes[..., 0])
            if table < current_table:
                is_match &= ~(
                    reverse_hit | probes_hit_bucket(left_probes, right_probes[..., 0])
                )
            else:
                is_match &= ~reverse_hit | (ids[:, None] < ids[primary_idx])

    left, right = np.nonzero(is_match)
    right = primary_idx[right]
    n_links = np.bincount(left, n_copies[right], len(ids))
    n_links += np.bincount(right, n_copies[left], len(ids))
    roots = min_reachable_ids(ids, left, right)
    links = pa.table({"id": ids, "n_links": n_links.astype(np.int64), "root": roots})
    return links.filter(n_links > 0)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    within: str | Column | None = None,
    threshold: float = 0.93,
    miss_rate: float = 1e-4,
    tile_rows: int = 512,
    seed: int = 1,
) -> DataFrame:
    """Link vectors whose cosine similarity, in double precision, is at least ``threshold``.

    Returns one row per id with n_links (the number of other vectors it directly matches),
    component_id (the smallest id in its connected component) and kept (whether it has that id).

    A vector that is null, empty or zero, or has a null or non-finite element, matches nothing,
    and vectors of different dimensions are not compared. Identical vectors always match and are
    hashed only once. Ids must be integers. Rows with a null id are dropped, and rows with the same
    id are deduplicated, keeping the greatest vector. Empty input gives an empty result. Other
    columns are never read, regardless of their names.

    Args:
        within: Blocking key. Only vectors with the same non-null value are compared.
        miss_rate: The false negative rate for a pair exactly at the threshold; it is lower for
            closer pairs. Larger inputs get more buckets, and enough hash tables to keep this rate.
        tile_rows: The approximate number of vectors that can probe a bucket before it is split
            across tasks.
    """
    blocking_key = F.lit(0) if within is None else named(within)
    vectors = embeddings.select(
        named(id_column).cast("bigint"), named(vector_column), blocking_key
    )
    vectors = deduplicate_by_id(vectors.toDF("id", "vector", "label"), "id", "vector")
    is_eligible = is_valid_vector(F.col("vector")) & F.col("label").isNotNull()
    scope = F.xxhash64("label", F.size("vector"))
    digest = F.struct(
        *(F.xxhash64(F.lit(salt), scope, "vector").alias(salt) for salt in "ab")
    )
    vectors = vectors.withColumns(
        {"scope": scope, "digest": F.when(is_eligible, digest)}
    )

    distinct_vectors = checkpointed(
        vectors.filter(is_eligible)
        .groupBy("digest", "scope")
        .agg(F.min("id").alias("id"), F.count("*").alias("n_copies"), F.first("vector"))
        .toDF("digest", "scope", "id", "n_copies", "vector")
    )
    scope_sizes = distinct_vectors.groupBy("scope").agg(F.count("*").alias("size"))
    max_scope_size = scope_sizes.agg(F.max("size")).first()[0] or 0
    lsh = CrossPolytopes.planned(
        8 * max_scope_size / tile_rows, threshold, miss_rate, seed
    )
    hashed = _with_balls(
        _with_probes(distinct_vectors.drop("digest"), lsh), threshold, tile_rows
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_candidate_pairs(tile, lsh, threshold)

    tiles = _assign_tiles(hashed, lsh, tile_rows).groupBy("scope", "tile")
    links = checkpointed(
        tiles.applyInArrow(verify_tile, _LINKS_SCHEMA).union(
            _links_within_balls(hashed)
        )
    )
    roots = connected_components(links.select("id", "root")).withColumnRenamed(
        "node", "id"
    )
    results = (
        distinct_vectors.join(
            links.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id", "left"
        )
        .join(roots, "id", "left")
        .select(
            "digest",
            (F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1).alias("n_links"),
            F.coalesce("root", "id").alias("root"),
        )
    )
    component_id = F.coalesce("root", "id")
    return lookup_join(
        vectors.select("id", "digest"), results, ["digest"], ["id"], "left"
    ).select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("id")).alias("kept"),
    )
