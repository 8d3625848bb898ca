"""Approximate nearest-neighbour search by cosine similarity, with a robust-pruned graph per shard."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curvefold.functions.arrays import from_matrix, group_indices_by_label, to_matrix
from curvefold.functions.columns import named
from curvefold.llm import ragged
from curvefold.llm.frames import deduplicate_by_id
from curvefold.llm.pruned_graph import NO_NODE, VISITED_SLOTS, PrunedGraph, build_graph
from curvefold.llm.vectors import is_valid_vector, normalise_vectors
from curvefold.plans import limits
from curvefold.plans.workspace import ship_package
from curvefold.sources.folders import Folder

_CELLS_PER_BATCH = 1 << 22

# The default beam width is tuned for the default shard size. On weakly clustered vectors, keeping
# the same recall in larger shards needs a beam that scales roughly as shard size ** _BEAM_GROWTH.
_BEAM, _SHARD_ROWS, _BEAM_GROWTH = 64, 4096, 0.6

# Returns the candidate nodes to score exactly, with one row per unit-length query vector.
type _Proposer = Callable[[PrunedGraph, np.ndarray], np.ndarray]


def _points(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    points = df.select(named(id_column).cast("bigint"), named(vector_column)).toDF(
        "id", "vector"
    )
    valid_df = deduplicate_by_id(points, "id", "vector").filter(
        is_valid_vector(F.col("vector"))
    )
    return valid_df.withColumn("length", F.size("vector"))


def _extent(points: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their total number of components."""
    n_rows, n_values = points.agg(F.count("*"), F.sum("length")).first()
    return n_rows, n_values or 0


def _build_shard(rows: pa.Table, degree: int, width: int, alpha: float) -> pa.Table:
    """Build a shard's graph, with one row per distinct unit vector and its ids in ascending order."""
    rows = rows.sort_by("id")
    ids = rows["id"].to_numpy()
    all_unit_vectors = normalise_vectors(rows["vector"])
    unit_vectors, first_indices, inverse, n_ids = np.unique(
        all_unit_vectors,
        axis=0,
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    order = np.argsort(ragged.mix64(ids[first_indices].view(np.uint64)))
    graph = build_graph(unit_vectors[order], degree, width, alpha)
    id_lists = ragged.to_list_array(
        ids[np.argsort(inverse, kind="stable")], ragged.lengths_to_offsets(n_ids)
    )
    nodes = rows.select(["shard", "length", "vector"]).take(first_indices[order])
    for name, column in {
        "node": pa.array(np.arange(len(unit_vectors), dtype=np.int32)),
        "ids": id_lists.take(order),
        "neighbours": from_matrix(graph.edges),
        "is_entry": pa.array(np.isin(np.arange(len(unit_vectors)), graph.entries)),
    }.items():
        nodes = nodes.append_column(name, column)
    return nodes


def _search_shard(
    nodes: pa.Table,
    queries: pa.Table,
    k: int,
    get_candidates: _Proposer,
    cells_per_query: int,
) -> Iterator[dict[str, np.ndarray]]:
    """Yield each query's top ``k`` ids among the candidate nodes, by exact cosine similarity."""
    nodes = nodes.sort_by("node")
    entry_points = np.flatnonzero(nodes["is_entry"].to_numpy())
    graph = PrunedGraph(
        normalise_vectors(nodes["vector"]), to_matrix(nodes["neighbours"]), entry_points
    )
    all_ids = nodes["ids"].combine_chunks().flatten()
    n_ids = ragged.list_lengths(nodes["ids"])
    id_offsets = ragged.lengths_to_offsets(n_ids)
    max_fanout = max(len(entry_points), graph.edges.shape[1])
    query_costs = np.full(
        len(queries), cells_per_query + max_fanout * graph.units.shape[1]
    )
    for batch in ragged.bounded_slices(query_costs, _CELLS_PER_BATCH):
        query_ids, query_vectors = queries["id"][batch].to_numpy(), normalise_vectors(
            queries["vector"][batch]
        )
        candidates = get_candidates(graph, query_vectors)
        cosines = np.column_stack(
            [(graph.units[node] * query_vectors).sum(axis=1) for node in candidates.T]
        )
        query_idx, candidate_idx = np.nonzero(candidates != NO_NODE)

        # A node's ids all tie, so only the k smallest can rank. Take one extra for a self-match.
        node = candidates[query_idx, candidate_idx]
        n_taken = np.minimum(n_ids[node], k + 1)
        ids = all_ids.to_numpy()[ragged.concat_ranges(id_offsets[node], n_taken)]
        query_idx, scores = np.repeat(query_idx, n_taken), np.repeat(
            cosines[query_idx, candidate_idx], n_taken
        )
        order = np.lexsort((ids, -scores, query_idx))
        order = order[ids[order] != query_ids[query_idx[order]]]
        top_k = order[ragged.segment_positions(np.bincount(query_idx[order])) < k]
        yield {
            "query_id": query_ids[query_idx[top_k]],
            "id": ids[top_k],
            "score": scores[top_k],
        }


@dataclass(frozen=True)
class GraphIndex:
    """A vector index, hash-partitioned into shards of bounded size with one graph per shard.

    Vectors that are null, empty or zero, or have a null or non-finite component, are skipped when
    indexing and querying. A query is compared only with vectors of the same dimension. Ids must be
    integers. Rows with a null id are dropped, and duplicate ids keep their greatest vector. An
    empty index or query table gives an empty result. Other columns are never read.

    Attributes:
        n_rows: The number of indexed vectors.
        n_values: The approximate total number of vector components and graph edges.
        task_values: The approximate number of index values, and of query components, processed by
            one task. This affects only the execution plan.
    """

    nodes: DataFrame
    n_shards: int
    n_rows: int
    n_values: int
    task_values: int = 1 << 22

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        folder: Folder,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        shard_rows: int = _SHARD_ROWS,
        degree: int = 32,
        width: int = 48,
        alpha: float = 1.2,
    ) -> "GraphIndex":
        """Build an index over all rows and write it to an empty folder.

        Args:
            shard_rows: The target number of vectors per shard. Every query searches every shard,
                but larger shards need wider beams, so they help only if the vectors have structure.
            degree: The number of edges a node keeps after pruning.
            width: The beam width of the greedy searches that find candidate neighbours.
            alpha: The pruning relaxation factor; 1 keeps the fewest edges.
        """
        spark = embeddings.sparkSession
        points = _points(embeddings, id_column, vector_column)
        ship_package(spark)
        n_rows, n_values = _extent(points)
        n_shards = max(1, math.ceil(n_rows / shard_rows))
        sharded_df = points.withColumn(
            "shard", F.pmod(F.xxhash64("id"), F.lit(n_shards))
        )

        def build_shard(rows: pa.Table) -> pa.Table:
            return _build_shard(rows, degree, width, alpha)

        ddl = (
            f"shard BIGINT, length INT, vector {points.schema['vector'].dataType.simpleString()}, "
            "node INT, ids ARRAY<BIGINT>, neighbours ARRAY<INT>, is_entry BOOLEAN"
        )
        # Shards are small but expensive to build, so repartition to stop AQE from coalescing them.
        partitioned_df = sharded_df.repartition(
            min(4 * n_shards, 4 * limits.get_max_tasks(spark)), "shard", "length"
        )
        folder.write_table(
            "nodes",
            partitioned_df.groupBy("shard", "length").applyInArrow(build_shard, ddl),
        )
        metadata = {
            "n_shards": n_shards,
            "n_rows": n_rows,
            "n_values": n_values + degree * n_rows,
        }
        folder.write_json("index.json", metadata)
        return cls.load(folder)

    @classmethod
    def load(cls, folder: Folder) -> "GraphIndex":
        """Load an index written by ``build``."""
        return cls(folder.read_table("nodes"), **folder.read_json("index.json"))

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        width: int | None = None,
    ) -> DataFrame:
        """Find each query's approximate ``k`` nearest neighbours by beam search over all shards.

        Returns query_id, rank (1-based, ties broken by smaller id), id and score, the exact cosine
        similarity in double precision. The vector with the query's own id is excluded. By default
        the beam ``width`` grows with the shard size to maintain recall.
        """
        beam_scale = max(1, self._shard_rows / _SHARD_ROWS) ** _BEAM_GROWTH
        beam_width = max(width or math.ceil(_BEAM * beam_scale), k + 1)

        def beam_search(graph: PrunedGraph, query_vectors: np.ndarray) -> np.ndarray:
            return graph.search(query_vectors, beam_width)[0]

        return self._nearest(
            _points(queries, id_column, vector_column),
            k,
            beam_search,
            VISITED_SLOTS + beam_width,
        )

    def scan(
        self,
        queries: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Find exact neighbours by brute force, in the schema of ``search``, to measure ``recall``."""

        def brute_force_search(
            graph: PrunedGraph, query_vectors: np.ndarray
        ) -> np.ndarray:
            cosines = query_vectors @ graph.units.T
            order = np.argsort(-cosines, axis=1)
            cosines = np.take_along_axis(cosines, order, axis=1)
            is_candidate = (
                cosines >= cosines[:, : k + 1].min(axis=1, keepdims=True) - 1e-12
            )
            return order[:, : is_candidate.sum(axis=1).max()]

        return self._nearest(
            _points(queries, id_column, vector_column),
            k,
            brute_force_search,
            self._shard_rows,
        )

    @property
    def _shard_rows(self) -> int:
        return math.ceil(self.n_rows / self.n_shards)

    def _nearest(
        self,
        queries: DataFrame,
        k: int,
        get_candidates: _Proposer,
        cells_per_query: int,
    ) -> DataFrame:
        """Cogroup every query block with every *bundle* of shards and merge the per-shard top ``k``.

        Each query is therefore shuffled once per bundle rather than once per shard. Bundles are as
        large as a task can hold, unless that would leave cores idle.
        """
        spark = queries.sparkSession
        ship_package(spark)
        n_blocks = max(1, math.ceil(_extent(queries)[1] / self.task_values))
        bundles_for_parallelism = math.ceil(
            2 * spark.sparkContext.defaultParallelism / n_blocks
        )
        bundles_for_memory = math.ceil(self.n_values / self.task_values)
        n_bundles = min(self.n_shards, max(bundles_for_parallelism, bundles_for_memory))
        replicated_queries = queries.withColumns(
            {
                "block": F.pmod(F.xxhash64("id"), F.lit(n_blocks)),
                "bundle": F.explode(F.expr(f"sequence(0L, {n_bundles - 1}L)")),
            }
        )
        replicated_nodes = self.nodes.withColumns(
            {
                "block": F.explode(F.expr(f"sequence(0L, {n_blocks - 1}L)")),
                "bundle": F.col("shard") % n_bundles,
            }
        )
        schema = pa.schema(
            {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
        )

        def search_bundle(bundle: pa.Table, block: pa.Table) -> pa.Table:
            if not len(bundle) or not len(block):
                return schema.empty_table()
            batches = (
                pa.record_batch(top_k)
                for _, row_indices in group_indices_by_label(bundle["shard"].to_numpy())
                for top_k in _search_shard(
                    bundle.take(row_indices), block, k, get_candidates, cells_per_query
                )
            )
            return pa.Table.from_batches(batches, schema)

        keys = ["bundle", "length", "block"]
        n_tasks = min(2 * n_bundles * n_blocks, 4 * limits.get_max_tasks(spark))
        bundles, blocks = (
            df.repartition(n_tasks, *keys).groupBy(*keys)
            for df in (replicated_nodes, replicated_queries)
        )
        matches_df = bundles.cogroup(blocks).applyInArrow(
            search_bundle, "query_id LONG, id LONG, score DOUBLE"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        )
        return matches_df.select("query_id", rank.alias("rank"), "id", "score").filter(
            F.col("rank") <= k
        )


def recall(results_df: DataFrame, ground_truth_df: DataFrame) -> float:
    """Return the fraction of true neighbours found by a search, or 1 if there are none."""
    hits_df = results_df.select("query_id", "id", F.lit(1.0).alias("hit"))
    recall_df = ground_truth_df.join(hits_df, ["query_id", "id"], "left").agg(
        F.avg(F.coalesce("hit", F.lit(0.0)))
    )
    return 1.0 if (value := recall_df.first()[0]) is None else value
