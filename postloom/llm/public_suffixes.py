"""Extract registered domains using a table of rules in Public Suffix List syntax.

A normal rule such as `co.uk` defines a suffix, a wildcard such as `*.ck` makes every direct
subdomain of `ck` a suffix, and an exception such as `!www.ck` excludes one of them. Exceptions take
precedence; otherwise the longest matching rule applies. Every top-level domain is also a suffix.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.llm.corpus import ascii_lower
from postloom.operators.joins import lookup_join
from postloom.operators.partitioning import coalesce_if_small

# Widely used suffixes, the default for callers without a copy of the Public Suffix List.
COMMON_RULES = (
    *(
        f"{sld}.{tld}"
        for sld in ("ac", "co", "gov", "org")
        for tld in ("in", "uk", "za")
    ),
    *(f"{sld}.{tld}" for sld in ("com", "edu", "gov") for tld in ("au", "br", "cn")),
    *("ac.jp", "co.jp", "ac.nz", "co.nz", "govt.nz", "*.ck", "!www.ck"),
    *("blogspot.com", "github.io"),
)


def read_suffix_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read a Public Suffix List file into a `rule` column, skipping comments and blank lines."""
    rule = F.regexp_extract("value", r"\A(?!//)\S+", 0).alias("rule")
    return spark.read.text(path).select(rule).where("rule != ''")


def with_suffix_and_domain(
    hosts: DataFrame, rules: DataFrame | None = None
) -> DataFrame:
    """Add the public `suffix` and registered `domain` to a table with one row per `host`.

    Credentials, ports and trailing dots are ignored. For an IP address, the domain is the address
    and the suffix is empty. A host that is itself a suffix is also used as its own domain.
    """
    if rules is None:
        default_rules = F.explode(F.lit(list(COMMON_RULES))).alias("rule")
        rules = hosts.sparkSession.range(1, numPartitions=1).select(default_rules)
    rules = coalesce_if_small(
        rules.select(ascii_lower(F.col("rule")).alias("rule")).dropna()
    ).selectExpr(
        r"regexp_replace(rule, r'\A(!|\*\.)', '') AS ancestor",
        "CASE left(rule, 1) WHEN '!' THEN -1 WHEN '*' THEN 1 ELSE 0 END AS reach",
    )
    max_labels = rules.selectExpr("max(size(split(ancestor, '[.]')))").first()[0] or 1
    hostname = F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(:\d*)?\z", "")
    candidate_suffixes = (
        hosts.withColumn("name", hostname)
        .selectExpr(
            "*",
            f"explode(sequence(1, least(size(split(name, '[.]')), {max_labels}))) AS n",
        )
        .withColumn("ancestor", F.expr("substring_index(name, '.', -n)"))
    )
    label_count_sql = (
        "coalesce(max(IF(reach < 0, n + reach, NULL)), max(n + reach), 1) AS labels"
    )
    is_ip_address = r"name RLIKE r'\A([\d.]*|\[.*)\z'"
    return (
        lookup_join(candidate_suffixes, rules, ["ancestor"], salt_by="host")
        .groupBy(*hosts.columns, "name")
        .agg(F.expr(label_count_sql))
        .selectExpr(
            *hosts.columns,
            f"IF({is_ip_address}, '', substring_index(name, '.', -labels)) AS suffix",
            f"IF({is_ip_address}, name, substring_index(name, '.', -labels - 1)) AS domain",
        )
    )
