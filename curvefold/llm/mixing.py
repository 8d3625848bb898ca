"""Mix sources to target weights using hierarchical token budgets, without Python workers.

The levels of the tree are, for example, domain, language and source. Each node splits its budget
among its children by weight. A child with too few tokens contributes all of them, and the shortfall
is redistributed to its siblings. Only what they cannot cover passes to the parent's siblings.

Each leaf's documents are reordered pseudorandomly per epoch to form an unbounded sequence. The
sample is the prefix that fills the leaf's budget, so increasing the budget only adds documents.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvefold.functions.columns import named, unique_column_name
from curvefold.llm.frames import with_lookup
from curvefold.plans.workspace import checkpointed

_SAMPLING_KEY_BITS = 63


def count_words(text: str | Column) -> Column:
    """Count words delimited by ASCII whitespace, as a proxy for the token count."""
    return F.regexp_count(named(text), F.lit(r"\S+"))


def estimate_tokens(text: str | Column, bytes_per_token: float = 2.5) -> Column:
    """Estimate the token count from the UTF-8 byte length, returning 0 for blank text.

    Subword tokens have a similar byte length in most scripts, while words do not: in a script
    written without spaces, an entire text counts as one word.
    """
    n_tokens = F.ceil(F.octet_length(named(text)) / bytes_per_token)
    return F.when(named(text).rlike(r"\S"), n_tokens).otherwise(0)


def map_column_values(
    column: str | Column, values: Mapping[str, object], default: object
) -> Column:
    """Look up each value of a column in a small mapping, falling back to ``default``."""
    if not values:
        return F.lit(default)
    mapping = F.create_map(*map(F.lit, chain.from_iterable(values.items())))
    return F.coalesce(
        F.try_element_at(mapping, named(column).cast("string")), F.lit(default)
    )


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture tree. Weights are relative to the siblings present in the data.

    Attributes:
        name: The column name for this level in the budgets table.
        weights: Weight per value. A path key like 'web/en' applies only under those ancestors and
            takes precedence.
        default: The weight of any other value, including null. A weight of 0 excludes a branch.
        value: The expression that assigns a document to a branch. Defaults to the column ``name``.
    """

    name: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0
    value: Column | None = None

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in (*self.weights.values(), self.default)
        ):
            raise ValueError(
                f"The weights of {self.name} must be finite and not negative"
            )

    @property
    def column(self) -> Column:
        """A document's value at this level, cast to string."""
        return (named(self.name) if self.value is None else self.value).cast("string")


@dataclass(frozen=True)
class Mixture:
    """A data mixture configuration: the tree levels, total token budget and repetition limit.

    Null is treated as a regular value at each level. Documents with a null or non-positive token
    count are never sampled. Documents are never truncated: the one that crosses its leaf's budget
    is the last one included. Rows with the same id, including null, share a sampling key and are
    sampled together. Empty input gives empty output. Other columns are preserved, but an existing
    column with the name given by ``epoch`` is overwritten.

    Attributes:
        total_tokens: The root budget. Defaults to ``corpus_share`` of all tokens.
            If the corpus cannot fill the budget, every leaf contributes its full capacity.
        max_epochs: Caps each leaf's budget at this multiple of its token count.
    """

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 1

    def __post_init__(self) -> None:
        if not self.levels:
            raise ValueError("A mixture needs at least one level")
        limits = self.total_tokens or 0, self.corpus_share, self.max_epochs
        if not all(0 <= limit < float("inf") for limit in limits):
            raise ValueError(
                "The budget and the epochs must be finite and not negative"
            )

    def budgets(self, documents: DataFrame, tokens: str | Column) -> DataFrame:
        """Return one row per leaf with its value at each level, n_documents, n_tokens and budget."""
        level_columns = (
            F.col("leaf")[depth].alias(level.name)
            for depth, level in enumerate(self.levels)
        )
        leaf_budgets = self._allot(self._ledger(documents, tokens, F.lit(0)))
        return leaf_budgets.select(*level_columns, "n_documents", "n_tokens", "budget")

    def sample(
        self,
        documents: DataFrame,
        tokens: str | Column,
        id_column: str = "doc_id",
        epoch: str = "epoch",
    ) -> DataFrame:
        """Return the sampled documents, one row for each zero-based ``epoch`` they are sampled in.

        Only leaf keys, token counts and hashes are shuffled to compute each leaf's cutoff. The
        documents are then filtered without a shuffle, unless there are too many leaves to broadcast.
        """
        id_hash = F.xxhash64(F.lit(self.seed), named(id_column))
        token_counts = checkpointed(self._ledger(documents, tokens, id_hash))
        cutoffs = checkpointed(
            self._prefix_ends(token_counts, self._allot(token_counts))
        )

        cutoff_column = unique_column_name(documents, "_end")
        cutoff = F.col(cutoff_column)
        in_last_epoch = F.coalesce(
            _sampling_key(id_hash, cutoff["epoch"]) <= cutoff["draw"], F.lit(False)
        )
        n_epochs = cutoff["epoch"] + in_last_epoch.cast("int")
        epochs = F.when(
            (n_epochs > 0) & (named(tokens) > 0), F.sequence(F.lit(0), n_epochs - 1)
        )
        with_cutoffs = with_lookup(
            documents, self._leaf, cutoffs, cutoff_column, id_column
        )
        return with_cutoffs.withColumn(epoch, F.explode(epochs)).drop(cutoff_column)

    @property
    def _leaf(self) -> Column:
        return F.array(*(level.column for level in self.levels))

    def _ledger(
        self, documents: DataFrame, tokens: str | Column, id_hash: Column
    ) -> DataFrame:
        n_tokens = F.greatest(named(tokens).cast("bigint"), F.lit(0))
        return documents.select(self._leaf, id_hash, n_tokens).toDF(
            "leaf", "identity", "n_tokens"
        )

    def _weight(self, path: Column, depth: int) -> Column:
        level = self.levels[depth]
        weights = {key: float(weight) for key, weight in level.weights.items()}
        path_weight = map_column_values(
            F.array_join(F.slice(path, 1, depth + 1), "/", ""), weights, None
        )
        return F.coalesce(
            path_weight, map_column_values(path[depth], weights, float(level.default))
        )

    def _allot(self, token_counts: DataFrame) -> DataFrame:
        """Compute leaf budgets by aggregating capacities bottom-up and allocating top-down."""
        depths = range(len(self.levels))
        is_included = (
            F.array_min(F.array(*(self._weight(F.col("leaf"), i) for i in depths))) > 0
        )
        capacity = F.when(
            is_included, F.floor(F.col("n_tokens") * self.max_epochs)
        ).otherwise(0)
        leaves = checkpointed(
            token_counts.groupBy("leaf")
            .agg(F.count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens"))
            .withColumn("capacity", capacity)
        )
        total_budget = F.floor(F.sum("n_tokens") * self.corpus_share)
        if self.total_tokens is not None:
            total_budget = F.max(F.lit(self.total_tokens).cast("bigint"))
        budgets = leaves.groupBy(F.slice("leaf", 1, 0)).agg(total_budget)
        for depth in depths:
            children = (
                leaves.groupBy(F.slice("leaf", 1, depth + 1).alias("node"))
                .agg(F.sum("capacity").alias("capacity"))
                .filter("capacity > 0")
                .withColumn("weight", self._weight(F.col("node"), depth))
                .withColumn("parent", F.slice("node", 1, depth))
            )
            budgets = _allocate_budget(
                children.join(budgets.toDF("parent", "available"), "parent")
            )
        return leaves.join(budgets.toDF("leaf", "budget"), "leaf", "left").fillna(
            {"budget": 0}
        )

    def _prefix_ends(
        self, token_counts: DataFrame, leaf_budgets: DataFrame
    ) -> DataFrame:
        """Return each leaf's cutoff: its final ``epoch`` and the last sampling key (``draw``) in it.

        For a leaf with n documents, token counts are summed in about sqrt(n) buckets by sampling key
        range, and only the bucket where the budget runs out is sorted. This avoids putting an entire
        large leaf in one window partition.
        """
        plan = F.struct(
            F.expr("int(budget DIV n_tokens)").alias("epoch"),
            (F.col("budget") % F.col("n_tokens")).alias("rest"),
            (_SAMPLING_KEY_BITS - F.ceil(F.log2("n_documents") / 2))
            .cast("int")
            .alias("shift"),
        )
        plans = checkpointed(
            leaf_budgets.filter("budget > 0").select("leaf", plan).toDF("key", "value")
        )
        bucketed = (
            with_lookup(token_counts, F.col("leaf"), plans, "plan", "identity")
            .filter("plan.rest > 0")
            .withColumn("draw", _sampling_key(F.col("identity"), F.col("plan.epoch")))
            .withColumn(
                "cell", F.expr("struct(leaf, shiftright(draw, plan.shift) AS range)")
            )
        )

        buckets = bucketed.groupBy("cell", "plan.rest").agg(
            F.sum("n_tokens").alias("n_tokens")
        )
        running_total = F.sum("n_tokens").over(
            Window.partitionBy("cell.leaf").orderBy("cell.range")
        )
        remaining = buckets.withColumn(
            "lacking", F.col("rest") - running_total + F.col("n_tokens")
        )
        cutoff_buckets = remaining.filter("lacking BETWEEN 1 AND n_tokens").select(
            "cell", "lacking"
        )
        cutoff_buckets = checkpointed(cutoff_buckets.toDF("key", "value"))

        running_total = F.sum("n_tokens").over(
            Window.partitionBy("leaf").orderBy("draw")
        )
        cutoff_keys = (
            with_lookup(bucketed, F.col("cell"), cutoff_buckets, "lacking", "identity")
            .filter("lacking IS NOT NULL")
            .withColumn("through", running_total)
            .filter("through >= lacking")
            .groupBy(F.col("leaf").alias("key"))
            .agg(F.min("draw").alias("draw"))
        )
        cutoffs = plans.join(cutoff_keys, "key", "left")
        return cutoffs.select("key", F.struct("value.epoch", "draw").alias("value"))


def _sampling_key(id_hash: Column, epoch: Column) -> Column:
    """Return a document's deterministic pseudorandom sort key for the given epoch."""
    return F.shiftrightunsigned(F.xxhash64(id_hash, epoch), 64 - _SAMPLING_KEY_BITS)


def _allocate_budget(children: DataFrame) -> DataFrame:
    """Split each parent's ``available`` budget into integer shares for its children by water-filling.

    Siblings reach capacity in ascending order of capacity / weight. If the first k are saturated,
    the others split the remainder by weight. The correct k is the one that maximizes the water level.
    """
    sibling_window = Window.partitionBy("parent")
    asc_window = sibling_window.orderBy(F.try_divide("capacity", "weight"), "node")
    desc_window = sibling_window.orderBy(
        F.try_divide("capacity", "weight").desc(), F.desc("node")
    )
    remaining = (
        F.col("available") - F.sum("capacity").over(asc_window) + F.col("capacity")
    )
    share = F.least("capacity", F.max("level").over(sibling_window) * F.col("weight"))
    rounded_share = F.col("through") - F.lag("through", default=0).over(asc_window)
    return (
        children.withColumn("level", remaining / F.sum("weight").over(desc_window))
        .withColumn("share", share)
        .withColumn("through", F.round(F.sum("share").over(asc_window)).cast("bigint"))
        .select("node", F.least("capacity", rounded_share).alias("budget"))
    )
