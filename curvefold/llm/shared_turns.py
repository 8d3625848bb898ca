"""Deduplicate shared conversation prefixes and reconstruct the original conversations.

Each trie node is owned by its smallest conv_id, which is also the smallest in every deeper node on
that conversation's path. The nodes a conversation owns therefore form a contiguous *branch*
attached to another owner's branch, and every conversation is a sequence of *spans*, each a prefix
of a branch. Spans are resolved by pointer doubling on ids only, in O(log n) iterations, where n is
the maximum number of branches on a path. Texts are joined once, at the end.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvefold.llm.prefix_trie import PrefixTrie
from curvefold.plans.skew import lookup_join, measure_table_bytes
from curvefold.plans.workspace import checkpointed
from curvefold.sources.folders import Folder


def _follow_jump_pointers(
    df: DataFrame, pointers_df: DataFrame, n_bytes: int
) -> DataFrame:
    """Replace each row's ``owner`` and ``last`` with the target of that owner's jump pointer."""
    sources_df = df.select("conv_id", F.col("owner").alias("start"))
    targets_df = pointers_df.withColumnRenamed("conv_id", "start")
    return lookup_join(
        sources_df, targets_df, ["start"], ["conv_id"], "inner", n_bytes
    ).drop("start")


@dataclass(frozen=True)
class SharedTurns:
    """Prefix-deduplicated conversations, which can be restored without the original turns.

    Attributes:
        turns: One row per non-root node, with owner, depth, parent_owner, role and text.
        ends: One row per conv_id, with the owner and depth (``last``) of its terminal node.
    """

    turns: DataFrame
    ends: DataFrame

    @classmethod
    def write(cls, trie: PrefixTrie, folder: Folder) -> "SharedTurns":
        """Commit both tables as a new version. The token count drops by the root's saved_tokens."""
        turns_df = trie.with_texts().selectExpr(
            "conv_id AS owner",
            "depth",
            "parent_conv_id AS parent_owner",
            "role",
            "text",
        )
        nodes_df = checkpointed(
            trie.nodes.selectExpr("node_id", "conv_id AS owner", "depth AS last")
        )
        n_bytes = measure_table_bytes(nodes_df)
        ends_df = lookup_join(
            trie.ends, nodes_df, ["node_id"], ["conv_id"], "inner", n_bytes
        )
        with folder.new_version() as version:
            version.write_table("turns", turns_df)
            version.write_table("ends", ends_df.select("conv_id", "owner", "last"))
        return cls.read(folder)

    @classmethod
    def read(cls, folder: Folder) -> "SharedTurns":
        """Read the latest committed version from a folder."""
        return cls(*map(folder.latest_version().read_table, ("turns", "ends")))

    def _spans(self, ends_df: DataFrame) -> DataFrame:
        """Return the owners on each conv_id's path and the last depth used from each branch."""
        pointers_df = self.turns.filter(
            "owner != parent_owner AND depth > 1"
        ).selectExpr("owner AS conv_id", "parent_owner AS owner", "depth - 1 AS last")
        spans_df = ends_df.filter("last > 0")
        while not (pointers_df := checkpointed(pointers_df)).isEmpty():
            n_bytes = measure_table_bytes(pointers_df)
            spans_df = checkpointed(
                spans_df.unionByName(
                    _follow_jump_pointers(spans_df, pointers_df, n_bytes)
                ).hint("rebalance")
            )
            pointers_df = _follow_jump_pointers(pointers_df, pointers_df, n_bytes)
        return spans_df

    def restore(self, conv_ids: DataFrame | None = None) -> DataFrame:
        """Reconstruct the trie's input, with grafts applied: conv_id, turn (1-based), role, text.

        Texts are never truncated. Null roles and texts are returned as empty strings, tied turns
        follow the trie's order, and duplicate rows are returned as separate turns. Conversations
        with no turns produce no rows, and an empty trie gives an empty DataFrame. A prefix shared
        by all conversations is supported.

        Args:
            conv_ids: Restore only the conversations listed in this DataFrame's first column.
                Duplicate, null and unknown ids are ignored, as are all other columns, regardless
                of their names.
        """
        ends_df = self.ends
        if conv_ids is not None:
            ends_df = ends_df.join(
                conv_ids.select(conv_ids[0].alias("conv_id")), "conv_id", "left_semi"
            )
        min_depths_df = checkpointed(
            self.turns.groupBy("owner").agg(F.min("depth").alias("first"))
        )
        n_bytes = measure_table_bytes(min_depths_df)
        spans_df = lookup_join(
            self._spans(ends_df),
            min_depths_df,
            ["owner"],
            ["conv_id"],
            "inner",
            n_bytes,
        )
        turn_keys_df = spans_df.selectExpr(
            "conv_id", "owner", "explode(sequence(first, last)) AS depth"
        )
        restored_df = lookup_join(
            checkpointed(turn_keys_df), self.turns, ["owner", "depth"], ["conv_id"]
        )
        return restored_df.selectExpr("conv_id", "depth AS turn", "role", "text")
