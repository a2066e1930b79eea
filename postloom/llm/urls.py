"""URL filtering by explicit rules, falling back to the empirical-Bayes reputation of the host.

The bad-page rate follows a three-level hierarchical beta-binomial model: a public suffix varies
around the whole crawl, a registered domain around its suffix, and a host around its domain. The
variance at each level is estimated from the labels. Hosts with few labels are shrunk towards their
prior, while hosts with many are dominated by their own data. Only Spark expressions are used.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.llm.beta import beta_cdf
from postloom.llm.corpus import ascii_lower, workspace
from postloom.llm.public_suffixes import with_suffix_and_domain
from postloom.operators.joins import lookup_join
from postloom.storage import materialize

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Minimum, default and maximum prior strength, as a pseudo-count of labelled pages.
LEAST_STRENGTH = 2.0
DEFAULT_STRENGTH = 20.0
MOST_STRENGTH = 1000.0


class UrlRule(NamedTuple):
    """Assigns `verdict` to URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host (first `://` up to `/`, `?` or `#`); empty if no `://`."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, up to `?` or `#`; empty if the URL is null or has no `://`."""
    return _extract_url_part(url, 2)


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffix_rules: DataFrame | None = None,
) -> DataFrame:
    """Allow or block each row of `pages` (`page_id`, `url`), given `outcomes` (`url`, `bad`).

    The longest matching rule applies, and blocking rules win ties. If no rule matches, a page is
    blocked when the lower posterior bound of its host's bad-page rate, at the given confidence,
    exceeds `max_bad_rate`. Returns `page_id`, `host`, `path`, `rule`, `verdict`, and the host's
    `bad_share` and `risk` from `compute_host_reputation`.

    Null or malformed URLs get an empty host, which is scored like any other. Rows are not
    deduplicated, and null outcomes are treated as unlabelled. If there are no labels at all, only
    rules can block a page.
    """
    url = F.col("url")
    parsed = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    labelled = outcomes.select(
        url_host(url).alias("host"), F.col("bad").cast("boolean")
    )
    visits = labelled.unionByName(parsed.select("host"), allowMissingColumns=True)
    reputation = compute_host_reputation(visits, max_bad_rate, suffix_rules)
    scored = lookup_join(
        parsed.withColumn("spread", F.xxhash64("page_id", "path")),
        reputation.select("host", "bad_share", "risk"),
        ["host"],
        salt_by="spread",
    ).withColumn("fitting", _longest_matching_rule(rules))
    reputation_verdict = F.when(F.col("risk") > confidence, "block").otherwise("allow")
    return scored.select(
        *parsed.columns,
        F.col("fitting")[0].alias("rule"),
        F.coalesce(F.col("fitting")[1], reputation_verdict).alias("verdict"),
        "bad_share",
        "risk",
    )


def compute_host_reputation(
    visits: DataFrame, max_bad_rate: float = 0.5, suffix_rules: DataFrame | None = None
) -> DataFrame:
    """Compute one reputation row per `host` in `visits`, where `bad` is null if unlabelled.

    Returns the host's `domain` and `suffix` according to `suffix_rules` (see `public_suffixes`),
    its `labelled` and `bad` page counts, its posterior Beta(`alpha`, `beta`) with mean `bad_share`
    and `variance`, and `risk`, the posterior probability that the rate exceeds `max_bad_rate`.
    """
    counts = visits.groupBy("host").agg(
        F.count("bad").alias("labelled"), F.count_if("bad").alias("bad")
    )
    with workspace(visits.sparkSession) as store:
        hosts = store(with_suffix_and_domain(counts, suffix_rules))
        domains = store(_aggregate_by_parent(hosts, "suffix", "domain"))
        suffixes = store(_aggregate_by_parent(domains, "suffix"))
        crawl = store(_aggregate_by_parent(suffixes))
        num_labelled, num_bad = crawl.select("labelled", "bad").fillna(0).first()
        mean = (num_bad + 1) / (num_labelled + 2)
        prior = {
            "prior": F.lit(mean),
            "prior_variance": F.lit(mean * (1 - mean) / (num_labelled + 3)),
        }
        by_suffix = _with_posterior(suffixes.withColumns(prior), crawl)
        by_domain = store(
            _with_posterior(
                _with_prior(domains, "domain", by_suffix, "suffix"), suffixes
            )
        )
        by_host = _with_posterior(
            _with_prior(hosts, "host", by_domain, "suffix", "domain"), domains
        )
        concentration = "(bad_share * (1 - bad_share) / variance - 1)"
        return materialize(
            by_host.selectExpr(
                "*",
                f"bad_share * {concentration} AS alpha",
                f"{concentration} - alpha AS beta",
            )
            .withColumn("tolerated", F.lit(float(max_bad_rate)))
            .withColumn("risk", 1 - beta_cdf("tolerated", "alpha", "beta"))
            .drop("tolerated")
        )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url.cast("string"), F.lit("")), HOST_AND_PATH_PATTERN, group
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest rule matching `host` and `path`, or null."""
    dotted_host = F.concat(F.lit("."), "host")
    path = F.col("path")
    matches = (
        F.when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.lit([rule.name, rule.verdict]),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
        )
    )
    return F.coalesce(*matches, F.lit(None).cast("array<string>"))


def _aggregate_by_parent(children: DataFrame, *parent_keys: str) -> DataFrame:
    """Aggregate counts per parent, plus the sums needed to estimate between-child variance."""
    return children.groupBy(*parent_keys).agg(
        F.sum("labelled").alias("labelled"),
        F.sum("bad").alias("bad"),
        F.count_if(F.col("labelled") > 0).alias("children"),
        F.sum(F.pow("labelled", 2)).alias("squared_sizes"),
        F.sum(F.try_divide(F.pow("bad", 2), "labelled")).alias("squared_shares"),
    )


def _estimate_prior_strength(parents: DataFrame) -> float:
    """Estimate prior strength from overdispersion among siblings, by the method of moments."""
    bernoulli_var = "bad / labelled * (1 - bad / labelled)"
    excess, scale = (
        parents.where("children > 1")
        .selectExpr(
            f"sum(squared_shares - pow(bad, 2) / labelled - {bernoulli_var} * (children - 1))",
            f"sum({bernoulli_var} * (labelled - squared_sizes / labelled - (children - 1)))",
        )
        .first()
    )
    if not scale:
        return DEFAULT_STRENGTH
    correlation = max(excess / scale, 1 / (MOST_STRENGTH + 1))
    return max(1 / correlation - 1, LEAST_STRENGTH)


def _with_prior(
    children: DataFrame, child_key: str, parents: DataFrame, *parent_keys: str
) -> DataFrame:
    priors = parents.selectExpr(
        *parent_keys, "bad_share AS prior", "variance AS prior_variance"
    )
    return lookup_join(children, priors, parent_keys, salt_by=child_key)


def _with_posterior(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Add the posterior mean and variance. The variance includes uncertainty in the prior."""
    strength = _estimate_prior_strength(parents)
    concentration = strength + F.col("labelled")
    mean = (strength * F.col("prior") + F.col("bad")) / concentration
    propagated_var = F.pow(strength / concentration, 2) * F.col("prior_variance")
    variance = (mean * (1 - mean) - propagated_var) / (
        concentration + 1
    ) + propagated_var
    posterior = {"bad_share": mean, "variance": variance}
    return children.withColumns(posterior).drop("prior", "prior_variance")
