"""Filter URLs by host reputation, using only DataFrame operations.

Bad-page rates follow a hierarchical beta-binomial model: a host's prior is centered on the rate of
its registered domain, a domain's on that of its suffix, and a suffix's on that of the corpus. At
each level, the method of moments estimates the variance between siblings, and hence the prior
strength in pages. A host with few labelled pages is shrunk towards its prior, while one with many
is scored mostly on its own pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    sqrt,
    struct,
    when,
)

from trug.llm import urls
from trug.llm.joins import broadcast_or_salted_join
from trug.llm.urls import ALLOW, BLOCK, UrlRule
from trug.operators.relational import unique_column_name
from trug.sources.scratch import materialize

# The (level, parent level) pairs of the hierarchy, from the bottom up.
LEVELS = (("site", "domain"), ("domain", "suffix"), ("suffix", "corpus"))

# Prior strength as a pseudo-count of pages. The default applies when no two siblings have labels.
MIN_STRENGTH = 2.0
MAX_STRENGTH = 1000.0
DEFAULT_STRENGTH = 10.0

# URL keywords that indicate gambling, pharma spam, pornography or click farming.
SPAM_WORDS = (
    "adult",
    "ads",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

# Five consecutive words that each end in two symbols, or that are separated by pipes.
JUNK_PATTERN = r"[#*$%&!]{2}(?: [^ ]{0,40}[#*$%&!]{2}){4}|\|(?: [^ ]{1,40} \|){4}"


@dataclass(frozen=True)
class Tolerance:
    """Blocks a host if its bad-page rate minus ``deviations`` std devs exceeds ``max_bad_rate``."""

    max_bad_rate: float = 0.5
    deviations: float = 1.645


def heuristic_spam_label(url: Column, html: Column) -> Column:
    """Return a cheap label for unlabelled pages: true for a spam URL keyword or junk in the body.

    The label is null, and does not count as evidence, if ``html`` is null and no keyword matches.
    """
    has_spam_word = url.rlike(f"(?i)(?<![a-z])({'|'.join(SPAM_WORDS)})(?![a-z])")
    return coalesce(has_spam_word, lit(False)) | html.rlike(JUNK_PATTERN)


def filter_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    threshold: Tolerance = Tolerance(),
    public_suffixes: Sequence[str] = (),
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate``, ``bad_bound``.

    ``is_bad`` is the page's label, or null if it is unlabelled. The longest matching rule takes
    precedence. If no rule matches, a page is blocked when the lower posterior bound of its host's
    bad-page rate is strictly above the threshold. URLs that are null or lack ``://`` are grouped
    under the empty host. Every row, including duplicates, counts as evidence and gets a verdict.
    If there are no labels, nothing is blocked by reputation. Existing columns with the same names
    as the output columns are overwritten.
    """
    host = urls.extract_host(col("url"))
    path = urls.extract_path(col("url"))
    labels = pages.select(urls.normalize_host(host).alias("site"), is_bad.alias("bad"))
    site_col, weight_col, rates_col = (
        unique_column_name(pages, name) for name in ("site", "pages", "rates")
    )
    reputations = host_reputations(
        labels, threshold.deviations, public_suffixes
    ).select(
        col("site").alias(site_col),
        col("pages").alias(weight_col),
        struct("bad_rate", "bad_bound").alias(rates_col),
    )

    parsed = pages.withColumns(
        {"host": host, "path": path, site_col: urls.normalize_host(host)}
    )
    scored = broadcast_or_salted_join(
        parsed, materialize(reputations), site_col, weight_col, col("url")
    )
    rule = urls.longest_matching_rule(col("host"), col("path"), rules)
    reputation_verdict = when(
        col(rates_col)["bad_bound"] > threshold.max_bad_rate, BLOCK
    )
    verdict_cols = {
        "rule": rule["name"],
        "verdict": coalesce(rule["verdict"], reputation_verdict, lit(ALLOW)),
        "bad_rate": col(rates_col)["bad_rate"],
        "bad_bound": col(rates_col)["bad_bound"],
    }
    return scored.withColumns(verdict_cols).drop(site_col, weight_col, rates_col)


def host_reputations(
    labels: DataFrame, num_stddevs: float, public_suffixes: Sequence[str] = ()
) -> DataFrame:
    """Compute ``pages``, ``bad_rate`` and ``bad_bound`` per ``site`` from ``(site, bad)`` rows.

    The rate is the posterior mean, and the bound is ``num_stddevs`` standard deviations below it.
    Counts are aggregated up the hierarchy, then priors are propagated back down.
    """
    site_counts = labels.groupBy("site").agg(
        count("*").alias("pages"),
        count_if("bad").cast("double").alias("bad"),
        count("bad").cast("double").alias("labelled"),
    )
    ancestor_cols = {
        "domain": urls.extract_registered_domain(col("site"), public_suffixes),
        "suffix": urls.extract_public_suffix(col("site"), public_suffixes),
        "corpus": lit(""),
    }
    nodes = materialize(site_counts.withColumns(ancestor_cols))
    levels = []
    for level_index, (name, parent) in enumerate(LEVELS):
        level = _Level(name, parent, nodes, prior_strength(nodes, parent))
        levels.append(level)
        nodes = materialize(
            level.pooled([ancestor for _, ancestor in LEVELS[level_index:]])
        )

    root_posterior = {"alpha": col("bad") + 1, "mass": col("labelled") + 2}
    posteriors = nodes.withColumns(root_posterior)
    for level in reversed(levels):
        posteriors = level.posteriors(posteriors)

    mean = col("alpha") / col("mass")
    lower_bound = mean - num_stddevs * sqrt(mean * (1 - mean) / (col("mass") + 1))
    rate_cols = {"bad_rate": mean, "bad_bound": greatest(lower_bound, lit(0.0))}
    return posteriors.withColumns(rate_cols).select(
        "site", "domain", "suffix", "pages", *rate_cols
    )


def prior_strength(nodes: DataFrame, parent_col: str) -> float:
    """Estimate ``alpha + beta`` from the variance of sibling rates in excess of binomial noise.

    Uses the moment estimator of Kleinman (1973), pooled over all sibling groups.
    """
    bad, size = col("bad"), col("labelled")
    observed = nodes.filter(size > 0)
    sibling_stats = observed.groupBy(parent_col).agg(
        (count("*") - 1).alias("freedom"),
        (F.sum(bad * bad / size) - F.sum(bad) ** 2 / F.sum(size)).alias("scatter"),
        (F.sum(size) - F.sum(size * size) / F.sum(size)).alias("leverage"),
        (F.sum(bad) / F.sum(size)).alias("rate"),
    )
    variance = col("rate") * (1 - col("rate"))
    excess_variance, scale = sibling_stats.agg(
        F.sum(col("scatter") - variance * col("freedom")),
        F.sum(variance * (col("leverage") - col("freedom"))),
    ).first()
    if scale is None or scale < 1e-9:
        return DEFAULT_STRENGTH
    return (
        min(max(scale / excess_variance - 1, MIN_STRENGTH), MAX_STRENGTH)
        if excess_variance > 0
        else MAX_STRENGTH
    )


@dataclass(frozen=True)
class _Level:
    """One level of the hierarchy, with ``bad`` and ``labelled`` page counts for each node."""

    name: str
    parent: str
    nodes: DataFrame
    strength: float

    def pooled(self, ancestor_cols: list[str]) -> DataFrame:
        """Aggregate the nodes' effective counts by parent."""
        return self.nodes.groupBy(*ancestor_cols).agg(
            count("*").alias("children"),
            F.sum(self._passed_up("bad")).alias("bad"),
            F.sum(self._passed_up("labelled")).alias("labelled"),
        )

    def posteriors(self, parents: DataFrame) -> DataFrame:
        """Add ``alpha`` and ``mass = alpha + beta``. Each node's prior excludes its own pages."""
        parent_posteriors = parents.select(self.parent, "children", "alpha", "mass")
        parent_posteriors = materialize(
            parent_posteriors.withColumnRenamed("children", "siblings")
        )
        nodes = broadcast_or_salted_join(
            self.nodes, parent_posteriors, self.parent, "siblings", col(self.name)
        )
        leave_one_out_mass = col("mass") - self._passed_up("labelled")
        prior_mean = (col("alpha") - self._passed_up("bad")) / leave_one_out_mass
        posterior = {
            "alpha": self.strength * prior_mean + col("bad"),
            "mass": self.strength + col("labelled"),
        }
        return nodes.withColumns(posterior).drop("siblings")

    def _passed_up(self, count_col: str) -> Column:
        """Return the effective count that a node contributes to its parent.

        Pages within a node are correlated, so even a very large node's contribution is bounded.
        """
        return col(count_col) * (self.strength + 1) / (self.strength + col("labelled"))
