"""Test account keys, invoice blocks and line outcomes against simple reference implementations."""

import random
from bisect import bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from postloom.feeds import FEEDS
from postloom.operators.accounts import (
    TARGET_COLUMNS,
    attach_accounts,
    charge_code_key,
    aggregate_code_usage,
    line_order_with_account_key,
    line_count_aggregates,
    with_account_keys,
)
from postloom.operators.charges import (
    sum_charges_by_account,
    enrich_lines,
    get_rejected_lines,
    summarize_lines,
)
from postloom.operators.heavy_keys import KeySample
from postloom.operators.invoice_blocks import (
    InvoiceBlocks,
    invoice_sort_key,
    line_order,
)
from postloom.operators.numbering import number_lines
from postloom.operators.outcomes import compute_line_outcomes, split_outcomes
from postloom.operators.partitioning import MAX_ROWS_PER_KEY_SETTING
from postloom.operators.postings import with_net
from postloom.sources.tables import InputTables
from postloom.storage import materialize
from tests.support.results import to_multiset, configured

MAPPING_SCHEMA = (
    "site_id long, feed string, charge_code string, charge_desc string, account long, "
    "account_name string, process long, process_name string, account_text string"
)


@pytest.fixture(scope="module")
def charges(spark, awkward_dir):
    return materialize(
        with_net(sum_charges_by_account(InputTables(spark, awkward_dir).books()))
    )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_account_keys_sort_and_group_like_account_columns(spark, feed):
    rng = random.Random(1)
    strings = ["", "a", "a ", "B", "ø", "￿", "🚗"]
    numbers = [-1, 9, 10]
    targets = [
        (rng.choice(strings) if feed.name == "pass_on" else None,)
        + tuple(
            rng.choice(values)
            for values in (numbers, strings, numbers, strings, strings)
        )
        for _ in range(150)
    ]
    rows = [(n % 2, feed.name, str(n), *rng.choice(targets)) for n in range(600)]
    mapping = spark.createDataFrame(rows, MAPPING_SCHEMA)
    extra_columns = {
        name: F.hash("charge_code", F.lit(name)) % 2 for name in feed.line_order
    }
    extra_columns = {
        name: value
        for name, value in extra_columns.items()
        if name not in TARGET_COLUMNS
    }
    lines = with_account_keys(mapping).withColumns(extra_columns)

    sort_exprs = [
        f"struct({', '.join(terms)})"
        for terms in (feed.line_order, line_order_with_account_key(feed))
    ]
    for site in (0, 1):
        pairs = set(lines.where(f"site_id = {site}").selectExpr(*sort_exprs).collect())
        sort_keys = [sort_key for _, sort_key in sorted(pairs)]
        assert sort_keys == sorted(set(sort_keys)) and len(dict(pairs)) == len(pairs)
    restored = attach_accounts(lines.drop(*TARGET_COLUMNS), mapping)
    assert to_multiset(restored.select(mapping.columns)) == to_multiset(rows)


@pytest.mark.parametrize("one_in", [1, 7])
@pytest.mark.parametrize("latest_only", [False, True])
def test_line_numbers_are_independent_of_block_boundaries(charges, one_in, latest_only):
    keys = [
        name
        for name in invoice_sort_key(charges)
        if not (latest_only and name == "snapshot")
    ]
    keyed_df = charges.withColumn("cut", line_order())
    sampled_df = keyed_df.where(
        f"hash(cut) % {one_in} = 0 AND hash(invoice_no) % 3 != 0"
    )
    boundaries_df = materialize(
        sampled_df.groupBy(keys).agg(F.sort_array(F.collect_set("cut")).alias("cuts"))
    )
    boundaries_by_invoice = defaultdict(
        list, {row[:-1]: row.cuts for row in boundaries_df.collect()}
    )
    blocks = InvoiceBlocks(
        keys, boundaries_df, max(map(len, boundaries_by_invoice.values()))
    )

    for *invoice_key, sort_key, block in (
        blocks.assign(keyed_df).select(*keys, "cut", "block").collect()
    ):
        boundaries = boundaries_by_invoice[tuple(invoice_key)]
        assert block == (bisect_right(boundaries, sort_key) if boundaries else None)
    assert to_multiset(number_lines(charges, blocks)) == to_multiset(
        number_lines(charges, InvoiceBlocks(keys))
    )


def test_key_sample_detects_hot_keys_in_each_column(spark):
    df = spark.range(90_000).selectExpr(
        "id", "IF(id % 3 = 0, NULL, id) AS a", "IF(id < 20000, id % 2, id) AS b"
    )
    with configured(spark, {MAX_ROWS_PER_KEY_SETTING: 5_000}):
        sample = KeySample(df, "id", ["a", "b"], probes_per_key=200)
        hot_keys_a, hot_keys_b = (
            dict(sample.heavy_keys([key]).collect()) for key in "ab"
        )

    assert hot_keys_a == pytest.approx({None: 30_000}, rel=0.15)
    assert hot_keys_b == pytest.approx({0: 10_000, 1: 10_000}, rel=0.15)
    assert sample.probes.count() == pytest.approx(90_000 / 25, rel=0.1)


def test_single_pass_returns_same_sample_and_exact_code_usage(spark, awkward_dir):
    lines = InputTables(spark, awkward_dir).all_lines()
    with configured(spark, {MAX_ROWS_PER_KEY_SETTING: 1_000}):
        baseline = summarize_lines(lines)
        sample, counts = baseline.while_grouping(
            charge_code_key(lines), *line_count_aggregates(lines)
        )

    assert (
        to_multiset(sample.probes) == to_multiset(baseline.probes)
        and "billed_net" not in sample.probes.columns
    )
    assert (
        to_multiset(aggregate_code_usage(counts))
        == to_multiset(aggregate_code_usage(lines))
        and counts.count() < lines.count() / 2
    )


def test_outcomes_split_into_charges_and_rejected_lines(spark, awkward_dir, charges):
    books = InputTables(spark, awkward_dir).books()
    enriched_df = enrich_lines(books)
    aggregated_df, rejected_df = split_outcomes(
        materialize(compute_line_outcomes(enriched_df, books.mapping))
    )

    expected = get_rejected_lines(enriched_df, books.mapping)
    assert to_multiset(rejected_df.select(expected.columns)) == to_multiset(expected)
    assert to_multiset(with_net(aggregated_df).select(charges.columns)) == to_multiset(
        charges
    )
