"""Detect invoices that are anomalous for their customer, to prioritise them for review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.functions.amounts import total, totals
from postloom.operators.heavy_keys import KeySample
from postloom.operators.joins import lookup_join
from postloom.operators.ordering import with_rank
from postloom.operators.partitioning import measured
from postloom.operators.postings import ledger
from postloom.rules import DEFAULT_RULES, PostingRules
from postloom.sources.tables import InputTables
from postloom.storage import materialize

INVOICE_KEY = ("snapshot", "feed", "invoice_no", "customer_no")
# Peer groups for comparison. They are split by feed and separate credit notes from charges.
PEER_GROUP_KEYS = {
    "own": ("feed", "is_credit", "customer_no"),
    "all": ("feed", "is_credit"),
}
# Weight of the all-customer prior as a pseudo-count of invoices. It matters for customers with
# little history: barely for the baseline, more for the spread.
BASELINE_PRIOR_WEIGHT = 0.001
SPREAD_PRIOR_WEIGHT = 2.0
# Lower bound on a customer's spread, for both amount and account mix.
MIN_SPREAD = 0.02
# Measures are summed as decimals so that the ranking does not depend on row order.
EXACT_DECIMAL_TYPE = "decimal(18,12)"


def invoice_anomaly_ranking(
    spark: SparkSession, input_dir: str, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """Rank all invoices in the ledger by how far they deviate from their customer's history.

    Each invoice is compared with the customer's other invoices in its peer group. `amount_score`
    measures how far its net is from `usual_net` on a log scale. `mix_score` measures how much of
    its amount is posted to different accounts than usual, with `unusual_account` having the largest
    excess. Both are multiples of the customer's typical deviation, and `score` combines them.
    """
    invoices = materialize(
        _build_invoice_features(ledger(InputTables(spark, input_dir).books(), rules))
    )
    scored = _compute_anomaly_scores(materialize(_compute_deviations(invoices)))
    ranked = with_rank(
        scored, "anomaly_rank", [], [F.desc("score"), "feed", "invoice_no"]
    )
    return ranked.select("anomaly_rank", *scored.columns)


def _build_invoice_features(postings: DataFrame) -> DataFrame:
    """Return one row per invoice with its `net`, log-scaled `size` and account `mix`.

    The mix has at most one entry for each account in the chart of accounts.
    """
    share_sql = "coalesce(try_divide(double(a.turnover), double(turnover)), 0)"
    return (
        postings.withColumn("customer_no", F.col("first_customer"))
        .groupBy(*INVOICE_KEY, "account")
        .agg(*totals("net"), total(F.abs("net")).alias("turnover"))
        .groupBy(*INVOICE_KEY)
        .agg(
            *totals("net", "turnover"),
            F.expr("collect_list(struct(account, turnover)) AS mix"),
        )
        .selectExpr(
            *INVOICE_KEY,
            "net",
            "net < 0 AS is_credit",
            "1 AS invoices",
            "log1p(abs(net)) AS size",
            f"transform(mix, a -> struct(a.account AS account, {share_sql} AS share)) AS mix",
        )
    )


def _compute_deviations(invoices: DataFrame) -> DataFrame:
    """Compute each invoice's deviation from its baseline size and account mix."""
    account_shares = invoices.selectExpr("*", "inline(mix)")
    with_baseline = _with_peer_sums(
        invoices, invoices, ["invoices", "size"]
    ).selectExpr(
        "*",
        f"{_leave_one_out_mean('size', BASELINE_PRIOR_WEIGHT)} AS usual_size",
        "inline(mix)",
    )
    surplus_sql = f"CAST(greatest(share - {_leave_one_out_mean('share', BASELINE_PRIOR_WEIGHT)}, 0) AS {EXACT_DECIMAL_TYPE})"
    return (
        _with_peer_sums(with_baseline, account_shares, ["share"], "account")
        .withColumn("surplus", F.expr(surplus_sql))
        .groupBy(
            *INVOICE_KEY,
            "net",
            "is_credit",
            "size",
            "usual_size",
            "own_invoices",
            "all_invoices",
        )
        .agg(
            F.expr("abs(size - usual_size) AS amount_gap"),
            F.expr("double(sum(surplus)) AS mix_gap"),
            F.expr(
                "max_by(IF(surplus > 0, account, NULL), (surplus, account)) AS unusual_account"
            ),
        )
    )


def _compute_anomaly_scores(deviations: DataFrame) -> DataFrame:
    """Scale each deviation by the mean deviation of the customer's other invoices."""

    def score_sql(gap_col: str) -> str:
        return f"{gap_col} / greatest({_leave_one_out_mean(gap_col, SPREAD_PRIOR_WEIGHT)}, {MIN_SPREAD}D)"

    return _with_peer_sums(
        deviations, deviations, ["amount_gap", "mix_gap"]
    ).selectExpr(
        *INVOICE_KEY,
        "net",
        "IF(is_credit, -1, 1) * expm1(usual_size) AS usual_net",
        "unusual_account",
        f"{score_sql('amount_gap')} AS amount_score",
        f"{score_sql('mix_gap')} AS mix_score",
        "hypot(amount_score, mix_score) AS score",
    )


def _with_peer_sums(
    rows: DataFrame, source: DataFrame, measures: Sequence[str], *extra_keys: str
) -> DataFrame:
    """Add `own_<measure>` and `all_<measure>`, summed over `source` by `PEER_GROUP_KEYS`.

    Both inputs have the same keys, so hot keys are sampled from the materialized `source` to avoid
    running any join twice.
    """
    key_sample = KeySample(source, "invoice_no")
    for level, peer_keys in PEER_GROUP_KEYS.items():
        sums = [
            F.expr(f"double(sum(CAST({m} AS {EXACT_DECIMAL_TYPE}))) AS {level}_{m}")
            for m in measures
        ]
        keys = [*peer_keys, *extra_keys]
        rows = lookup_join(
            rows, measured(source.groupBy(*keys).agg(*sums)), keys, salt_by=key_sample
        )
    return rows


def _leave_one_out_mean(measure: str, prior: float) -> str:
    """Build SQL for the customer's leave-one-out mean, shrunk towards the overall mean by `prior`."""
    smoothed_sum = (
        f"own_{measure} - {measure} + {prior}D * all_{measure} / all_invoices"
    )
    return f"(({smoothed_sum}) / (own_invoices - 1 + {prior}D))"
