"""Filter URLs by explicit rules, falling back to an empirical-Bayes host reputation.

The model is hierarchical: a host's good-page rate has a beta prior centred on the rate of its
registered domain, the domain's on that of its suffix, and the suffix's on the global rate. The
prior strength is estimated from the data at each level. A host with few labelled pages is shrunk
towards the prior, one with many is scored mostly on its own data, and an unseen one gets the prior.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvefold.functions.arrays import to_matrix
from curvefold.functions.columns import named, unique_column_name
from curvefold.llm.beta import beta_quantiles
from curvefold.llm.frames import with_computed_columns, with_lookup
from curvefold.llm.urls import (
    ALLOW,
    BLOCK,
    COMPOUND_SUFFIXES,
    UrlRule,
    match_longest_rule,
    extract_host,
    extract_path,
    extract_domain_and_suffix,
    normalise_host,
)
from curvefold.plans.workspace import checkpointed

LEVELS = ("suffix", "domain", "site")

# Bounds on the prior strength, as a pseudo-count of pages. The default applies without enough data.
_MIN_STRENGTH = 1.0
_DEFAULT_STRENGTH = 10.0
_MAX_STRENGTH = 1000.0

_SITES_PER_CHUNK = 256


def _with_domain_and_suffix(sites: DataFrame, suffixes: Collection[str]) -> DataFrame:
    domain, suffix = extract_domain_and_suffix(F.col("site"), suffixes)
    return sites.withColumns({"domain": domain, "suffix": suffix})


def _estimate_prior_strength(nodes: DataFrame) -> float:
    """Estimate the beta prior's a + b from the within-parent variance of (parent, n, k) rows.

    Uses the method of moments: the chi-squared statistic of sibling nodes exceeds its degrees of
    freedom in proportion to the intraclass correlation 1 / (a + b + 1) between pages of one node.
    """
    parent_stats = nodes.groupBy("parent").agg(
        F.expr("count(*) - 1 AS freedom"),
        F.expr("sum(k) / sum(n) AS share"),
        F.expr("sum(k * k / n) - sum(k) * sum(k) / sum(n) AS squares"),
        F.expr("sum(n) - sum(n * n) / sum(n) AS reach"),
    )
    excess, scale = (
        parent_stats.filter("share > 0 AND share < 1")
        .selectExpr(
            "sum(squares / (share * (1 - share)) - freedom)", "sum(reach - freedom)"
        )
        .first()
    )
    if scale is None or scale < 1:
        return _DEFAULT_STRENGTH
    return max(_MIN_STRENGTH, scale / max(excess, scale / (_MAX_STRENGTH + 1)) - 1)


@dataclass(frozen=True)
class HostReputation:
    """Counts of labelled pages (n) and good pages (k) at each level, and the fitted priors."""

    counts: Mapping[str, DataFrame]
    strengths: Mapping[str, float]
    n_pages: float
    n_good: float
    suffixes: Collection[str]

    @classmethod
    def fit(
        cls,
        outcomes: DataFrame,
        url: str = "url",
        good: str | Column = "good",
        suffixes: Collection[str] = COMPOUND_SUFFIXES,
    ) -> "HostReputation":
        """Fit the model on all labelled pages. Map-side aggregation avoids skew from large hosts.

        Rows with a null outcome are ignored, and duplicate rows are each counted. URLs without a
        host are grouped under the empty host. With empty input, every host has a prior mean of 0.5.
        """
        labelled = outcomes.select(
            normalise_host(extract_host(named(url))), named(good).cast("boolean")
        )
        sites = (
            labelled.toDF("site", "good")
            .groupBy("site")
            .agg(
                F.expr("double(count(good)) AS n"),
                F.expr("double(count_if(good)) AS k"),
            )
            .filter("n > 0")
        )
        sites = checkpointed(_with_domain_and_suffix(sites, suffixes))
        counts, strengths = {}, {}
        for parent, level in zip((F.lit(""), *map(F.col, LEVELS)), LEVELS):
            by_node = sites.groupBy(F.col(level).alias("key"), parent.alias("parent"))
            nodes = checkpointed(
                by_node.agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
            )
            counts[level] = nodes.select("key", F.struct("n", "k").alias("value"))
            strengths[level] = _estimate_prior_strength(nodes)
        n_pages, n_good = sites.agg(F.sum("n"), F.sum("k")).first()
        return cls(counts, strengths, n_pages or 0.0, n_good or 0.0, suffixes)

    def posteriors(self, sites: DataFrame) -> DataFrame:
        """Return the posterior ``mean`` and ``deviation`` of the good-page rate per ``site``.

        Sites must be distinct. Each level excludes the next level's pages to avoid double counting.
        """
        df = _with_domain_and_suffix(sites, self.suffixes)
        n, k = [F.lit(self.n_pages)], [F.lit(self.n_good)]
        for level in LEVELS:
            df = with_lookup(
                df, F.col(level), self.counts[level], f"in_{level}", "site"
            )
            n.append(F.coalesce(f"in_{level}.n", F.lit(0.0)))
            k.append(F.coalesce(f"in_{level}.k", F.lit(0.0)))
        n.append(F.lit(0.0))
        k.append(F.lit(0.0))

        # The root has a uniform prior. Uncertainty in a parent weakens the prior of its children.
        mean, strength = F.lit(0.5), F.lit(2.0)
        for depth, level in enumerate((*LEVELS, None)):
            weight = strength + n[depth] - n[depth + 1]
            posterior_mean = (strength * mean + k[depth] - k[depth + 1]) / weight
            df = df.withColumns({"mean": posterior_mean, "weight": weight})
            mean = F.col("mean")
            level_strength = self.strengths.get(level, 0.0)
            strength = (
                F.col("weight")
                * level_strength
                / (F.col("weight") + level_strength + 1)
            )
        stddev = F.sqrt(mean * (1 - mean) / (F.col("weight") + 1))
        return df.select("site", "mean", stddev.alias("deviation"))


def _with_quantile(posteriors: DataFrame, quantile: float) -> DataFrame:
    """Add ``bound``, the given quantile of each site's beta posterior."""

    def compute_bounds(moments: pa.Array) -> list[np.ndarray]:
        means, stddevs = to_matrix(moments).T
        bounds, has_variance = means.copy(), stddevs > 0
        mean = means[has_variance]
        strength = mean * (1 - mean) / stddevs[has_variance] ** 2 - 1
        bounds[has_variance] = beta_quantiles(
            mean * strength, (1 - mean) * strength, quantile
        )
        return [bounds]

    def iter_slices(moments: pa.Array) -> Iterator[slice]:
        return (
            slice(i, i + _SITES_PER_CHUNK)
            for i in range(0, len(moments), _SITES_PER_CHUNK)
        )

    return with_computed_columns(
        posteriors,
        F.array("mean", "deviation"),
        compute_bounds,
        "bound DOUBLE",
        iter_slices,
    )


def classify_urls(
    pages: DataFrame,
    reputation: HostReputation,
    rules: Sequence[UrlRule] = (),
    min_good_rate: float = 0.5,
    n_stddevs: float = 1.645,
    url: str = "url",
    credibility: float | None = None,
) -> DataFrame:
    """Add host, path, rule, reputation (the posterior mean), bound and verdict columns.

    The longest matching rule takes precedence. If none matches, a page is allowed when its host's
    bound, ``n_stddevs`` standard deviations below the posterior mean, is at least
    ``min_good_rate``. A negative ``n_stddevs`` gives an upper bound, favouring uncertain hosts.

    If ``credibility`` is set, the bound is instead the rate that the host exceeds with that
    posterior probability. The two methods agree for large hosts. A host with few pages has a skewed
    posterior, so the normal approximation can overestimate its bound by more than 0.1.

    A URL that is null or has no '://' gets an empty host and path, and is classified as that host.
    URLs are never truncated. Duplicate rows get the same verdict, and empty input gives empty
    output. Pages are shuffled, with salting, only if there are too many hosts to broadcast.
    Existing columns are preserved unless they share a name with an output column.
    """
    if credibility is not None and not 0 < credibility < 1:
        raise ValueError("The credibility must lie between 0 and 1")
    host = extract_host(named(url))
    path = extract_path(named(url))
    sites = checkpointed(pages.select(normalise_host(host).alias("site")).distinct())
    posteriors = reputation.posteriors(sites)
    if credibility is None:
        bound = F.col("mean") - n_stddevs * F.col("deviation")
    else:
        posteriors = _with_quantile(posteriors, 1 - credibility)
        bound = F.col("bound")
    score = F.struct(
        "mean", F.least(F.greatest(bound, F.lit(0.0)), F.lit(1.0)).alias("bound")
    )
    site_scores = posteriors.select("site", score).toDF("key", "value")

    score_column = unique_column_name(pages, "_standing")
    scored = with_lookup(
        pages, normalise_host(host), checkpointed(site_scores), score_column, url
    )
    rule = match_longest_rule(rules, host, path)
    bound = F.col(score_column)["bound"]
    reputation_verdict = F.when(bound >= min_good_rate, ALLOW).otherwise(BLOCK)
    new_columns = {
        "host": host,
        "path": path,
        "rule": rule["pattern"],
        "reputation": F.col(score_column)["mean"],
        "bound": bound,
        "verdict": F.coalesce(rule["verdict"], reputation_verdict),
    }
    return scored.withColumns(new_columns).drop(score_column)
