import math
import random
from collections import defaultdict

import numpy as np
import pytest

from postloom.llm.beta import beta_cdf
from postloom.llm.public_suffixes import read_suffix_rules
from postloom.llm.queries import URL_RULES, url_verdicts
from postloom.llm.urls import compute_host_reputation, classify_urls
from tests.llm.support import has_python_operator, with_conflicting_columns
from tests.support.events import recorded

# All URLs are synthetic test data.
URL_RULE_CASES = [
    ("http://a.com/x", "a.com", "/x", "com/", "allow"),
    ("http://a.com", "a.com", "", None, "allow"),
    (
        "https://EXAMPLE.com/en/A?q=/fr/#x",
        "example.com",
        "/en/A",
        "example.com/en/",
        "block",
    ),
    ("https://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    (
        "x://a.www.example.com/en/1",
        "a.www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://net/es/", "net", "/es/", "net/es/", "block"),
    ("http://É.net/fr/a\nb", "É.net", "/fr/a\nb", "net/fr/", "block"),
    ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
    ("http://a.net?next=http://b.net/fr/", "a.net", "", None, "allow"),
    ("http://a.net/" + "x" * 100_000, "a.net", "/" + "x" * 100_000, None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "page_id long, url string")
    )


def create_outcomes_df(spark, counts):
    rows = [
        (f"http://{host}/", page < bad_count)
        for host, bad_count, total in counts
        for page in range(total)
    ]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "url string, bad boolean")
    )


def numerical_beta_cdf(x: float, a: float, b: float) -> float:
    """Approximate the Beta CDF by trapezoidal integration in log-odds space."""
    spread = math.sqrt(1 / a + 1 / b + 1 / a**2 + 1 / b**2)
    low, high = (math.log(a / b) + sign * 25 * spread for sign in (-1, 1))
    log_odds = np.linspace(low, np.clip(math.log(x / (1 - x)), low, high), 100_001)
    log_norm = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    return np.trapezoid(
        np.exp(log_norm + a * log_odds - (a + b) * np.logaddexp(0, log_odds)), log_odds
    )


def compute_expected_posteriors(
    counts: dict[str, tuple[int, int]],
) -> dict[tuple, tuple[float, float]]:
    """Return the global, suffix, domain and host posteriors as (mean, variance), keyed by reversed DNS labels."""
    totals = defaultdict(lambda: np.zeros(2))
    for host, count in counts.items():
        for depth in range(4):
            totals[tuple(host.split(".")[::-1][:depth])] += count
    mean = (totals[()][0] + 1) / (totals[()][1] + 2)
    posteriors = {(): (mean, mean * (1 - mean) / (totals[()][1] + 3))}
    for depth in (1, 2, 3):
        nodes, excess_variance, scale = (
            [node for node in totals if len(node) == depth],
            0,
            0,
        )
        for parent in {node[:-1] for node in nodes}:
            bad_count, n = np.array(
                [totals[c] for c in nodes if c[:-1] == parent and totals[c][1]]
            ).T
            rate = bad_count.sum() / n.sum()
            excess_variance += n @ (bad_count / n - rate) ** 2 - rate * (1 - rate) * (
                len(n) - 1
            )
            scale += rate * (1 - rate) * (n.sum() - n @ n / n.sum() - (len(n) - 1))
        prior_strength = (
            min(max(scale / excess_variance - 1, 2), 1000)
            if excess_variance > 0
            else 1000
        )
        for node in nodes:
            (bad_count, n), (prior_mean, prior_variance) = (
                totals[node],
                posteriors[node[:-1]],
            )
            mean = (prior_strength * prior_mean + bad_count) / (prior_strength + n)
            inherited_variance = prior_variance / (1 + n / prior_strength) ** 2
            local_variance = (mean - mean**2 - inherited_variance) / (
                prior_strength + n + 1
            )
            posteriors[node] = mean, local_variance + inherited_variance
    return posteriors


def test_beta_cdf_matches_numerical_integration(spark):
    shapes = [0.05, 0.5, 1.0, 1.6, 5.4, 80.0, 3e4, 1e7]
    rows = [
        (x, a, b) for a in shapes for b in shapes for x in (0.01, 0.5, 0.9, a / (a + b))
    ]
    df = spark.createDataFrame([*rows, (0.0, 1.0, 1.0), (1.0, 2.0, 2.0)], list("xab"))
    actual = [probability for (probability,) in df.select(beta_cdf(*"xab")).collect()]
    assert actual == pytest.approx(
        [*(numerical_beta_cdf(*row) for row in rows), 0, 1], abs=1e-5
    )


def test_url_verdicts_match_reference_hierarchical_posterior(spark, tmp_path):
    rng = random.Random(2)
    counts = {"five.d0.org": (5, 5), "unseen.d1.biz": (0, 0)}
    for suffix, suffix_rate in {"org": 0.1, "info": 0.3, "biz": 0.7}.items():
        for domain in range(6):
            domain_rate = rng.betavariate(8 * suffix_rate, 8 * (1 - suffix_rate))
            for host, n in enumerate(rng.choices(range(1, 40), k=5)):
                host_rate = rng.betavariate(6 * domain_rate, 6 * (1 - domain_rate))
                counts[f"h{host}.d{domain}.{suffix}"] = (
                    rng.binomialvariate(n, host_rate),
                    n,
                )
    outcomes = [
        (host, page < bad_count)
        for host, (bad_count, n) in counts.items()
        for page in range(n)
    ]
    urls = [f"http://{host}/{n}" for n, (host, _) in enumerate(outcomes)] + [
        "http://unseen.d1.biz/"
    ]
    create_pages_df(spark, enumerate(urls)).write.parquet(f"{tmp_path}/pages.parquet")
    labels = [(n, 1, int(is_bad)) for n, (_, is_bad) in enumerate(outcomes)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    verdicts = url_verdicts(spark, str(tmp_path)).dropDuplicates(["host"]).collect()
    posteriors = compute_expected_posteriors(counts)
    for row in verdicts:
        mean, variance = posteriors[tuple(row.host.split(".")[::-1])]
        concentration = mean * (1 - mean) / variance - 1
        risk = 1 - numerical_beta_cdf(
            0.5, mean * concentration, (1 - mean) * concentration
        )
        assert (row.bad_share, row.risk) == pytest.approx((mean, risk), abs=1e-5)
        assert row.verdict == ("block" if risk > 0.95 else "allow")
    assert (
        len(verdicts) == len(counts)
        and 10 < sum(row.verdict == "block" for row in verdicts) < 40
    )


def test_longest_matching_rule_takes_precedence(spark):
    ids = [None, 1, 1, *range(2, len(URL_RULE_CASES) - 1)]
    rows = [
        (page_id, case[0]) for page_id, case in zip(ids, URL_RULE_CASES, strict=True)
    ] * 2
    verdicts = classify_urls(
        create_pages_df(spark, rows), create_outcomes_df(spark, []), URL_RULES
    ).collect()
    expected = [(page_id, *case[1:]) for page_id, case in zip(ids, URL_RULE_CASES)] * 2
    assert sorted((row[:5] for row in verdicts), key=repr) == sorted(expected, key=repr)


def test_hosts_shrink_toward_domain_prior_until_sufficiently_labelled(spark, at_scale):
    counts = [
        *(
            (f"h{host}.fine{domain}.org", host % 2, 30)
            for domain in range(8)
            for host in range(3)
        ),
        *((f"h{host}.spam.org", 28, 30) for host in range(4)),
        ("unlucky.fine0.org", 1, 1),
        ("hacked.fine1.org", 190, 200),
    ]
    expected = {
        "h0.fine0.org": "allow",
        "unlucky.fine0.org": "allow",
        "hacked.fine1.org": "block",
        "h0.fine1.org": "allow",
        "h0.spam.org": "block",
        "unseen.spam.org": "block",
        "unseen.elsewhere.io": "allow",
    }
    pages_df = create_pages_df(spark, enumerate(f"http://{host}/" for host in expected))
    verdicts_df = classify_urls(pages_df, create_outcomes_df(spark, counts))
    assert {row.host: row.verdict for row in verdicts_df.collect()} == expected


def test_shrinkage_estimates_have_lower_error_than_raw_rates(spark):
    rng = random.Random(1)
    true_rates = {
        f"h{host}.d{host % 5}.org": rng.betavariate(4, 16) for host in range(400)
    }
    rows = [
        (host, rng.random() < rate)
        for host, rate in true_rates.items()
        for _ in range(12)
    ]
    hosts = compute_host_reputation(
        spark.createDataFrame(rows, "host string, bad boolean")
    ).collect()
    shrinkage_error = sum((row.bad_share - true_rates[row.host]) ** 2 for row in hosts)
    raw_error = sum(
        (row.bad / row.labelled - true_rates[row.host]) ** 2 for row in hosts
    )
    assert shrinkage_error < raw_error / 2
    above_lower_bound = (
        numerical_beta_cdf(true_rates[row.host], row.alpha, row.beta) >= 0.05
        for row in hosts
    )
    assert sum(above_lower_bound) > 0.9 * len(hosts)


def test_extracts_registered_domain_and_suffix(spark):
    expected = {
        "a.b.shop.co.uk": ("shop.co.uk", "co.uk"),
        "me@www.a.org.:8080": ("a.org", "org"),
        "192.0.2.1:80": ("192.0.2.1", ""),
        "localhost": ("localhost", "localhost"),
        "": ("", ""),
    }
    outcomes_df = spark.createDataFrame(
        [(host, None) for host in expected], "host string, bad boolean"
    )
    actual = compute_host_reputation(outcomes_df).collect()
    assert {row.host: (row.domain, row.suffix) for row in actual} == expected


@pytest.mark.usefixtures("at_scale")
def test_suffix_rules_support_wildcards_and_exceptions(spark, tmp_path):
    (tmp_path / "list").write_text(
        "// made up\n\njp\n*.kobe.jp note\n!city.kobe.jp\nPages.Dev\n"
    )
    expected = {
        "a.b.c.kobe.jp": "b.c.kobe.jp",
        "c.kobe.jp": "c.kobe.jp",
        "www.city.kobe.jp": "city.kobe.jp",
        "city.kobe.jp": "city.kobe.jp",
        "www.shop.jp": "shop.jp",
        "x.me.pages.dev": "me.pages.dev",
        "a.shop.co.uk": "co.uk",
    }
    outcomes_df = spark.createDataFrame(
        [(host, None) for host in expected], "host string, bad boolean"
    )
    reputation_df = compute_host_reputation(
        outcomes_df, suffix_rules=read_suffix_rules(spark, str(tmp_path / "list"))
    )
    assert dict(reputation_df.select("host", "domain").collect()) == expected


def test_handles_empty_input(spark):
    assert (
        classify_urls(
            create_pages_df(spark, []), create_outcomes_df(spark, [])
        ).collect()
        == []
    )


def test_classifies_all_sample_pages_without_python_udfs(spark, sample_dir, tmp_path):
    with recorded(spark, tmp_path) as log:
        rows = url_verdicts(spark, sample_dir).collect()
    assert len(rows) == spark.read.parquet(f"{sample_dir}/pages.parquet").count()
    assert sum(row.bad_share for row in rows) / len(rows) == pytest.approx(0.2, abs=0.1)
    assert not has_python_operator(log)
