"""Build a trie of shared conversation prefixes and compute the savings from deduplicating them.

A conversation may be *grafted*: its first turns are replaced by the *head* of a base conversation,
and the rest are its own *suffix*. Grafted conversations are never materialised. Cumulative
fingerprints are computed once for heads and suffixes, and the monoid combines them into the
fingerprint of every prefix. Prefixes with the same fingerprint form a node.

A prefix stores only a reference to its last turn. The members of a node are equal if their last
turns are equal, because their parent fingerprints then match too, and so on up to the root. This is
verified against the stored texts. On a collision, the trie is rebuilt with longer fingerprints.

Each node is assigned to the member with the smallest conv_id, its *owner*, which is also a member
of all its ancestors. A subtree sum is therefore a running sum per conversation followed by a sum
over the node's members, so the number of steps does not depend on the depth of the trie.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvefold.functions.columns import named
from curvefold.llm.fingerprints import FingerprintMonoid
from curvefold.llm.frames import with_lookup, with_running_sums
from curvefold.plans import limits
from curvefold.plans.skew import (
    lookup_join,
    measure_table_bytes,
    number_rows,
    with_group_totals,
)
from curvefold.plans.workspace import checkpointed


@dataclass(frozen=True)
class TurnColumns:
    """Column mapping for a table of conversation turns. IDs must be integers.

    ``n_tokens`` is a turn's token count, by default its length in code points; null counts as 0.
    """

    conv_id: str = "conv_id"
    turn: str = "turn"
    role: str = "role"
    text: str = "text"
    n_tokens: str | Column | None = None

    def read(self, turns: DataFrame) -> DataFrame:
        """Select the mapped columns under their standard names. Only ``turn`` can remain null."""
        role, text = (
            F.coalesce(named(name), F.lit("")) for name in (self.role, self.text)
        )
        n_tokens = F.length(text) if self.n_tokens is None else named(self.n_tokens)
        renamed = turns.select(
            named(self.conv_id).cast("bigint").alias("conv_id"),
            named(self.turn).alias("turn"),
            role.alias("role"),
            text.alias("text"),
            F.coalesce(n_tokens.cast("bigint"), F.lit(0)).alias("n_tokens"),
        )
        return renamed.filter("conv_id IS NOT NULL")


def _with_references(turns: DataFrame, max_ties: int) -> DataFrame:
    """Add a unique ``reference`` key. Only texts with a duplicate (conv_id, turn) are shuffled."""
    numbered = turns.withColumn("tie", F.lit(1).cast("bigint"))
    if max_ties > 1:
        turn_key = F.struct("conv_id", "turn")
        ties = checkpointed(
            turns.groupBy(turn_key).count().toDF("key", "value").filter("value > 1")
        )
        flagged = with_lookup(turns, turn_key, ties, "tie", "text")
        tied = flagged.filter("tie IS NOT NULL").drop("tie")
        order_by = ["role", "text", "n_tokens"]
        tied = number_rows(tied, ["conv_id", "turn"], order_by, "tie", at_most=max_ties)
        numbered = (
            flagged.filter("tie IS NULL")
            .fillna({"tie": 1})
            .unionByName(checkpointed(tied))
        )
    return numbered.withColumn("reference", F.struct("conv_id", "turn", "tie"))


def _join_texts(df: DataFrame, turns: DataFrame) -> DataFrame:
    """Join role and text on ``reference``. A small ``df`` is broadcast to avoid shuffling turns."""
    if measure_table_bytes(df) <= limits.broadcast_bytes(df.sparkSession):
        df = F.broadcast(df)
    return turns.select("reference", "role", "text").hint("merge").join(df, "reference")


@dataclass(frozen=True)
class _Conversations:
    """The stored ``turns`` and the metadata needed to reconstruct each conversation.

    Each row of ``recipes`` holds the number of the conversation's own turns to skip, the number
    inherited from its base, the total after reconstruction, and the number others inherit from it.
    """

    turns: DataFrame
    recipes: DataFrame
    count: int
    longest: int

    @classmethod
    def of(cls, turns: DataFrame, grafts: DataFrame | None) -> "_Conversations":
        turn_counts = turns.groupBy("conv_id", "turn").count().groupBy("conv_id")
        sizes = turn_counts.agg(F.sum("count"), F.max("count")).toDF(
            "conv_id", "n_own", "tied"
        )
        sizes = checkpointed(sizes)
        n_convs, max_turns, max_ties = (
            value or 0
            for value in sizes.agg(F.count("*"), F.max("n_own"), F.max("tied")).first()
        )
        raw_grafts = (
            sizes.selectExpr("conv_id", "NULL", "0") if grafts is None else grafts
        )
        graft_sql = (
            "struct(greatest(bigint(n_head), 0) AS n_skipped, bigint(base) AS base_id)"
        )
        unique_grafts = (
            raw_grafts.toDF("id", "base", "n_head")
            .groupBy(F.col("id").cast("bigint").alias("conv_id"))
            .agg(F.expr(f"max({graft_sql}) AS graft"))
        )
        grafted = sizes.join(unique_grafts, "conv_id", "left").select(
            "conv_id", "n_own", "graft.*"
        )
        bases = sizes.selectExpr("conv_id AS base_id", "n_own AS n_base")
        with_base = lookup_join(
            grafted, bases, ["base_id"], ["conv_id"], "left", at_most=n_convs
        )
        metadata = with_base.fillna({"n_skipped": 0, "n_base": 0}).selectExpr(
            "conv_id",
            "base_id",
            "n_skipped",
            "least(n_skipped, n_base) AS n_inherited",
            "least(n_skipped, n_base) + greatest(n_own - n_skipped, 0) AS n_turns",
        )
        head_sizes = (
            metadata.groupBy("base_id")
            .agg(F.max("n_inherited"))
            .toDF("conv_id", "n_lent")
        )
        metadata = checkpointed(metadata.join(head_sizes, "conv_id", "left"))
        return cls(_with_references(turns, max_ties), metadata, n_convs, max_turns)

    def _by_conversation(self, df: DataFrame, lookup: DataFrame) -> DataFrame:
        return lookup_join(df, lookup, ["conv_id"], ["reference"], at_most=self.longest)

    def _products(self, monoid: FingerprintMonoid) -> DataFrame:
        """Compute the cumulative fingerprint ``product`` of each inherited head and each suffix."""
        hashed = self.turns.withColumn("last", monoid.of("role", "text")).drop(
            "role", "text"
        )
        numbered = number_rows(
            hashed, ["conv_id"], ["turn", "tie"], "place", at_most=self.longest
        )
        segments = self._by_conversation(numbered, self.recipes).selectExpr(
            "conv_id",
            "reference",
            "n_tokens",
            "last",
            "stack(2, true, if(place <= n_lent, place, 0), false, place - n_skipped) "
            "AS (is_head, depth)",
        )
        keys = ["conv_id", "is_head"]
        return monoid.with_products(
            segments.filter("depth > 0"), keys, "depth", "last", self.longest
        )

    def prefixes(self, monoid: FingerprintMonoid) -> DataFrame:
        """Return a row per rebuilt conversation and depth (from 0), with fingerprint ``node``."""
        products = checkpointed(self._products(monoid))
        heads = products.filter("is_head").withColumnRenamed("conv_id", "base_id")
        depths = self.recipes.withColumn(
            "depth", F.explode(F.expr("sequence(0L, n_inherited)"))
        )
        join_keys = ["base_id", "depth"]
        inherited = lookup_join(
            depths, heads, join_keys, ["conv_id"], "left", at_most=self.count
        )
        inherited = inherited.withColumn("node", F.coalesce("product", monoid.identity))
        full_heads = inherited.filter("depth = n_inherited").select(
            "conv_id", "n_turns", "node"
        )
        suffixes = self._by_conversation(products.filter("NOT is_head"), full_heads)
        suffixes = suffixes.withColumn("node", monoid.combine("node", "product"))
        n_left = F.expr("n_turns - node.length AS n_left")
        output_columns = ["conv_id", "node", "reference", "n_tokens", "last", n_left]
        return inherited.select(output_columns).union(suffixes.select(output_columns))

    def paths(self, monoid: FingerprintMonoid) -> DataFrame:
        """Return checkpointed prefixes, with n_convs and is_leaf set on each node's owner row."""
        prefixes = checkpointed(self.prefixes(monoid))
        nodes = prefixes.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            (F.max("n_left") == 0).alias("is_leaf"),
        )
        return checkpointed(prefixes.join(nodes, ["conv_id", "node"], "left"))

    def has_collision(self, paths: DataFrame) -> bool:
        """Return whether the members of any node differ in their last turn.

        Members that all reference the same stored turn are equal, so their text is not fetched.
        """
        shared = paths.filter("node.length > 0 AND n_convs IS DISTINCT FROM 1")
        references = shared.select("node", "reference").distinct()
        with_counts = with_group_totals(
            references, ["node"], {"n": F.count("*")}, self.count
        )
        texts = _join_texts(
            checkpointed(with_counts.filter("n > 1").drop("n")), self.turns
        )
        distinct_counts = (
            texts.select("node", "role", "text").distinct().groupBy("node").count()
        )
        return not distinct_counts.filter("count > 1").isEmpty()


def _node_id_column() -> Column:
    return F.col("node").cast("string").alias("node_id")


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct conversation prefix, a sequence of (role, text) pairs.

    Attributes:
        nodes: One row per node: an opaque node_id; conv_id, the smallest member; depth, 0 for the
            root, which has no text; parent_conv_id; n_convs, the member count; n_children; n_leaves
            and saved_tokens, summed over the node and its descendants; and the reference to its
            last turn. Each node saves (n_convs - 1) times the token count of its last turn.
        ends: The terminal node_id for each conv_id.
        turns: The role and text for each reference.
    """

    nodes: DataFrame
    ends: DataFrame
    turns: DataFrame

    @classmethod
    def build(
        cls,
        turns: DataFrame,
        grafts: DataFrame | None = None,
        columns: TurnColumns = TurnColumns(),
        monoid: FingerprintMonoid = FingerprintMonoid(),
    ) -> "PrefixTrie":
        """Build the trie of all conversations. The result is exact for any initial ``monoid``.

        Turns are sorted ascending, nulls first, with ties broken by role and then text. Duplicate
        rows count as separate turns. A null role or text is treated as empty, texts of any length
        are compared in full, and rows with a null conv_id are dropped. Empty input produces no
        nodes, not even the root. Other columns are neither read nor returned, regardless of their
        names. The input may be heavily skewed towards one conversation, base or node.

        Args:
            grafts: Three integer columns: conversation ID, base ID and head length h. The
                conversation is rebuilt from up to the first h original turns of the base, followed
                by its own turns after the first h. A missing or null base has no turns, and a null
                or negative h is treated as 0. If a conversation has several grafts, the one with
                the largest h, then the largest base ID, is used.
        """
        conversations = _Conversations.of(columns.read(turns), grafts)
        while conversations.has_collision(paths := conversations.paths(monoid)):
            monoid = replace(monoid, n_lanes=2 * monoid.n_lanes)

        metrics = {
            "n_leaves": F.expr("if(is_leaf, 1L, 0L)"),
            "saved_tokens": F.expr("coalesce((n_convs - 1) * n_tokens, 0L)"),
        }
        max_path_length = 2 * conversations.longest + 1
        suffix_sums = with_running_sums(
            paths, ["conv_id"], "n_left", metrics, max_path_length
        )
        subtrees = suffix_sums.groupBy("node").agg(
            *(F.sum(name).alias(name) for name in metrics)
        )

        parent = F.when(F.col("node.length") > 0, monoid.without_end("node", "last"))
        owners = paths.filter("n_convs IS NOT NULL").withColumn("parent", parent)
        child_counts = owners.groupBy("parent").count().toDF("node", "n_children")
        parents = owners.select("node", "conv_id").toDF("parent", "parent_conv_id")
        with_parent = lookup_join(
            owners,
            parents,
            ["parent"],
            ["conv_id"],
            "left",
            at_most=conversations.count,
        )
        nodes = (
            with_parent.join(subtrees, "node")
            .join(child_counts, "node", "left")
            .select(
                _node_id_column(),
                "conv_id",
                F.col("node.length").alias("depth"),
                "parent_conv_id",
                "n_convs",
                F.coalesce("n_children", F.lit(0)).alias("n_children"),
                *metrics,
                "reference",
            )
        )
        terminal_nodes = paths.filter("n_left = 0").select("conv_id", _node_id_column())
        return cls(
            nodes,
            terminal_nodes,
            conversations.turns.select("reference", "role", "text"),
        )

    def with_texts(self) -> DataFrame:
        """Return one row per non-root node, with the role and text of its last turn."""
        return _join_texts(checkpointed(self.nodes.filter("depth > 0")), self.turns)
