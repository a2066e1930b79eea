"""Test job results and shuffle volume when the cost-centre map is too large to broadcast."""

from dataclasses import replace

import pytest
from pyspark.sql import DataFrame

from postloom.feeds import LEASE
from postloom.operators.charges import enrich_lines
from postloom.operators.joins import SALT_BUCKET_COLUMN
from postloom.operators.partitioning import MAX_ROWS_PER_KEY_SETTING
from postloom.operators.postings import REPORT_COLUMNS, ledger, post
from postloom.plans.audit.invoices import invoice_reconciliation, rejected_lines
from postloom.plans.ledger.quarantine import quarantine_replay
from postloom.plans.ledger.reclassification import mapping_change_reclassification
from postloom.plans.statements import with_common_views, load_query
from postloom.sinks.keyed_table import PartialSumTable
from postloom.sources.tables import StreamingInputTables, InputTables
from postloom.streaming.invoices import maintain_postings
from tests.support import june
from tests.support.awkward import generate_edge_case_tables
from tests.support.events import recorded
from tests.support.results import to_multiset, configured, run_sql
from tests.support.tables import append_rows, sheet, write_tables

LINE_COUNT = 48_000
# In these tests the account mappings fit under the broadcast threshold; the cost-centre maps do not.
LARGE_MAP_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "48k",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
}
HOT_KEY_CONF = {MAX_ROWS_PER_KEY_SETTING: 10}


@pytest.fixture(autouse=True)
def large_map(spark):
    with configured(spark, LARGE_MAP_CONF):
        yield


@pytest.fixture(scope="module")
def fleet_dir(tmp_path_factory) -> str:
    """Write input where each charge has two lines for each of two codes, with one file per code."""
    voucher = sheet(
        "voucher_sheet", june.SNAPSHOT, [(n % 2_000, n) for n in range(20_000)]
    )
    values = [
        (n // 10, plate, n // 10, code, june.JUNE, n, n, n, 2, n % 10)
        for code in ("Rente", "Avskrivning")
        for n in range(LINE_COUNT // 4)
        for plate in ("V1", "V2")
    ]
    line_without_unit = (-1, *values[0][1:])
    lines = sheet("lease_sheet", june.SNAPSHOT, [*values, line_without_unit])
    tables = june.build_tables(
        voucher_sheet=voucher, lease_sheet=lines[: LINE_COUNT // 2]
    )
    input_dir = write_tables(tmp_path_factory.mktemp("fleet"), **tables)
    append_rows(input_dir, "lease_sheet", lines[LINE_COUNT // 2 :])
    return input_dir


@pytest.fixture(scope="module")
def padded_dir(tmp_path_factory) -> str:
    """Write the edge-case tables with a padded voucher and lease lines split across two files."""
    tables = generate_edge_case_tables()
    lines = tables.pop("lease_sheet")
    input_dir = write_tables(
        tmp_path_factory.mktemp("padded"), **tables, lease_sheet=lines[::2]
    )
    append_rows(input_dir, "lease_sheet", lines[1::2])
    padding = sheet("voucher_sheet", "unbilled", [(n, n) for n in range(20_000)])
    append_rows(input_dir, "voucher_sheet", padding)
    return input_dir


def stream_postings(spark, input_dir: str, output_dir: str) -> DataFrame:
    stream_df = StreamingInputTables(spark, input_dir, files_per_batch=1).lines(LEASE)
    return maintain_postings(
        replace(InputTables(spark, input_dir).books([LEASE]), lines=stream_df),
        output_dir,
    )


def test_shuffle_join_matches_broadcast_join(spark, padded_dir):
    books = InputTables(spark, padded_dir).books()
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        expected = to_multiset(enrich_lines(books))
    with configured(spark, HOT_KEY_CONF):
        salted_df = enrich_lines(books, in_lots=True)
        assert SALT_BUCKET_COLUMN in salted_df.columns
        assert (
            to_multiset(salted_df.drop(SALT_BUCKET_COLUMN))
            == to_multiset(enrich_lines(books))
            == expected
        )


def test_partial_sums_are_idempotent_and_aggregated_on_compaction(spark, out):
    def sum_by_snapshot(df: DataFrame) -> DataFrame:
        return df.groupBy("snapshot").sum("net").toDF("snapshot", "net")

    schema = "snapshot string, net bigint"
    table = PartialSumTable(
        spark, out, schema, ["snapshot"], merge_after=2, add_up=sum_by_snapshot
    )
    for net in (1, 2, 2, 4, 8):
        table.upsert(spark.createDataFrame([("s", net)], schema), f"LOAD_{net}")
    assert to_multiset(table.read()) == to_multiset([("s", 7), ("s", 8)])


def test_rejected_lines_avoids_shuffling_valid_lines(
    spark, fleet_dir, padded_dir, tmp_path
):
    with recorded(spark, tmp_path) as event_log:
        rejected_lines(spark, fleet_dir).collect()
    assert event_log.rows_shuffled() < LINE_COUNT / 4

    with configured(spark, HOT_KEY_CONF):
        actual = to_multiset(rejected_lines(spark, padded_dir))
    assert actual == to_multiset(
        run_sql(load_query("audit/rejected_lines"), padded_dir)
    )


def test_reclassification_aggregates_once_per_mapping(
    spark, fleet_dir, padded_dir, tmp_path
):
    with recorded(spark, tmp_path) as event_log:
        mapping_change_reclassification(spark, fleet_dir).collect()
    assert event_log.rows_shuffled() < 2 * LINE_COUNT

    with configured(spark, HOT_KEY_CONF):
        actual = to_multiset(mapping_change_reclassification(spark, padded_dir))
    assert actual == to_multiset(
        run_sql(load_query("ledger/mapping_change_reclassification"), padded_dir)
    )


def test_reconciliation_aggregates_within_salt_buckets(
    spark, fleet_dir, padded_dir, tmp_path
):
    with recorded(spark, tmp_path) as event_log:
        invoice_reconciliation(spark, fleet_dir).collect()
    assert event_log.rows_shuffled() < 1.5 * LINE_COUNT

    with configured(spark, HOT_KEY_CONF):
        actual = to_multiset(invoice_reconciliation(spark, padded_dir))
    assert actual == to_multiset(
        run_sql(load_query("audit/invoice_reconciliation"), padded_dir)
    )


def test_quarantine_replay_shuffles_only_affected_invoices(
    spark, fleet_dir, padded_dir, tmp_path
):
    with recorded(spark, tmp_path) as event_log:
        quarantine_replay(spark, fleet_dir).collect()
    assert event_log.rows_shuffled() < LINE_COUNT

    with configured(spark, HOT_KEY_CONF):
        actual = to_multiset(quarantine_replay(spark, padded_dir))
    assert actual == to_multiset(
        run_sql(load_query("ledger/quarantine_replay"), padded_dir)
    )


@pytest.mark.parametrize("posting", [post, ledger])
def test_charge_aggregation_needs_no_extra_shuffle(spark, fleet_dir, tmp_path, posting):
    with recorded(spark, tmp_path) as event_log:
        posting(InputTables(spark, fleet_dir).books()).collect()
    assert event_log.rows_shuffled() < 1.4 * LINE_COUNT


@pytest.mark.parametrize(
    "settings", [{}, HOT_KEY_CONF], ids=["whole invoices", "in blocks"]
)
def test_postings_from_salted_aggregation_match_reference_sql(
    spark, padded_dir, settings
):
    books = InputTables(spark, padded_dir).books()
    with configured(spark, settings):
        postings = to_multiset(post(books))
        latest = to_multiset(ledger(books).drop(*REPORT_COLUMNS))
    assert postings == to_multiset(
        run_sql(with_common_views("FROM postings"), padded_dir)
    )
    assert latest == to_multiset(
        run_sql(load_query("ledger/postings_upsert"), padded_dir)
    )
