"""Compare reports with hand-calculated results. A dash in an expected table means null."""

from collections import Counter
from decimal import Decimal

import pytest

from postloom.cli import jobs
from postloom.plans.audit.invoices import rejected_lines
from postloom.plans.audit.lines import monetary_unit_sample
from postloom.plans.ledger.quarantine import quarantine_replay
from postloom.plans.ledger.units import cost_center_history
from postloom.plans.statements import with_common_views, load_query
from tests.support import june, spring
from tests.support.results import to_multiset, run_sql, read_current_table
from tests.support.tables import write_tables

# Expected output keyed by "job", or by "job: filter" when only some rows are checked.
JUNE_EXPECTED = {
    "lease_by_charge": """
        invoice_no unit_no charge_code prepaid vat_code customer_no billed_net vat   billed_gross
        5001       410100  Avskrivning False   2        99389       1000.01    250   1250.01
        5001       410100  Rente       False   2        99389       200.02     50.01 250.03
        5001       410100  Forsikring  True    0        99389       300        0     300
        5001       410200  Ferge       False   4        12345       83.3       10    93.3
        5002       410200  Rente       False   2        12345       400        0     400
        5003       410200  Rente       False   2        12345       500        100   600""",
    "pass_on_by_charge": """
        invoice_no unit_no customer_no charge_code vat_code billed_net vat
        7001       410100  99389       3           2        160.01     40
        7001       410200  12345       1           0        45         0
        7001       410200  12345       2           0        5          0
        7002       410100  99389       1           4        -50        -6""",
    "pass_on_by_vehicle": """
        invoice_no unit_no charge_code vehicle billed_net vat
        7001       410100  3           V1      100.01     25
        7001       410200  1           V3      45         0
        7001       410200  2           V3      5          0
        7002       410100  1           V1      -50        -6""",
    "lease_by_account: invoice_no = 5001": """
        line_no account prepaid billed_net vat
        1       704000  True    300        0
        2       644000  False   1200.03    300.01
        3       709000  False   83.3       10""",
    "pass_on_by_account: invoice_no = 7001": """
        line_no charge_desc billed_net
        1       Bomgebyr    5
        2       Bompenger   45
        3       Diesel      160.01""",
    "posting_sheet_layout: invoice_no = 7002": """
        line_no Text61 AccountCode CostCenterCode NetSum TaxSum GrossSumComp TaxCode Text69
        1       000726 709000      410100         -50    -6     -56          13      -
        2       000726 779000      410100         0      0      0            0       -""",
    "invoice_residuals": """
        invoice_no billed_net posted_net  residual
        5001       1583.33    1583.373333 -0.043333
        5002       400        0           400
        5003       500        400         100
        7001       210.01     210         0.01
        7002       -50        -50         0""",
    "large_residuals": """
        feed  invoice_no segment unit_no charge_rows billed_net posted_net residual
        lease 5002       000020  410200  1           400        0          400""",
    "posting_lineage: invoice_no IN (5001, 7001)": """
        feed    row_no line_no times
        lease   1      2       1
        lease   2      2       1
        lease   3      1       1
        lease   4      3       1
        pass_on 1      3       1
        pass_on 2      3       1
        pass_on 3      2       1
        pass_on 4      1       1""",
    "mixed_segment_invoices": """
        invoice_no segment customer_count charge_rows misplaced_rows misplaced_net misplaced_vat
        5001       000726  2              3           1              83.333333     10
        7001       000020  2              3           1              160           40""",
    "voucher_conflicts": """
        cost_center_key voucher_rows distinct_units unit_no majority_unit billed_net
        10              2            2              410100  410100        1610.04
        30              2            2              -       410300        500""",
    "line_amount_mismatches": """
        feed  row_no test expected found difference
        lease 6      vat  100      0     -100
        lease 7      vat  125      100   -25""",
}
SPRING_EXPECTED = {
    "snapshot_manifest": """
        snapshot lease_lines pass_on_lines chosen
        03       4           0             False
        04       5           1             False
        06       5           4             True""",
    "lines_with_units: snapshot = '04' AND row_no > 2": """
        row_no unit_no billing_month prepaid
        3      10      2023-04-01    False
        4      -       2023-04-01    False
        5      10      2023-05-01    True""",
    "pass_on_mapping_check": """
        snapshot charge_code line_count first_row_no
        06       77          1          4""",
    "mapping_audit: charge_code IN ('Rente', 'Ferge', '3')": """
        charge_code mapping_rows incomplete_rows line_count billed_net last_snapshot
        Rente       1            0               14         684        06
        Ferge       1            0               0          0          -
        3           1            0               4          532        06""",
    "invoice_number_collisions": """
        invoice_no lease_lines pass_on_lines lease_net pass_on_net shared_snapshots shared_customer
        4          4           1             300       40          1                True""",
    "unmatched_cost_centers": """
        snapshot cost_center_key reason         lease_lines pass_on_lines invoice_count billed_net
        04       3               not_in_voucher 1           0             1             30
        06       3               blank_unit     1           0             1             -5""",
    "missing_unit_recovery": """
        snapshot row_no billed_net proposed_unit source_snapshot
        04       4      30         30            03
        06       4      -5         30            03""",
    "duplicate_lease_charges": """
        vehicle period billed_net line_count invoice_count first_snapshot first_row_no excess_net
        B       202306 50         2          2             06             1            50""",
    "credit_line_matching": """
        snapshot row_no billed_net charge_snapshot charge_row_no charge_invoice_no
        06       3      -50        06              1             5
        06       4      -5         -               -             -""",
    "pass_on_outliers": """
        snapshot row_no vehicle billed_net median_net median_deviation
        06       3      B       400        44         4""",
    "resent_invoice_diff": """
        invoice_no snapshot previous_snapshot unchanged_lines added_lines removed_lines net_change
        3          04       03                0               1           1             10""",
    "correction_postings": """
        invoice_no snapshot account unit_no previous_snapshot net_change vat_change
        3          04       644000  10      03                10         0""",
    "unit_reorganisation_groups": """
        unit_no group_id group_units group_cost_centers
        10      10       2           2
        20      10       2           2
        30      30       1           1""",
    "ledger_rollup: depth <= 1": """
        depth run_month  net  vat gross posting_rows invoice_count
        0     -          1121 133 1254  22           9
        1     2023-03-01 180  0   180   5            2
        1     2023-04-01 390  10  400   7            3
        1     2023-06-01 551  123 674   10           4""",
    "vat_summary": """
        run_month  tax_code tax_base vat invoice_count vat_year_to_date
        2023-03-01 0        180      0   2             0
        2023-04-01 0        350      0   3             0
        2023-04-01 1        40       10  1             10
        2023-06-01 0        59       0   4             0
        2023-06-01 1        492      123 1             133""",
    "prepaid_rollforward: unit_no = 10 AND account = '644000'": """
        ledger_month posted_net deferred_net released_net expense_net
        2023-03-01   100        0            0            100
        2023-04-01   350        110          0            240
        2023-05-01   0          0            110          110
        2023-06-01   9          0            0            9""",
    "period_cutoff": """
        run_month  billing_month months_late timing  line_count invoice_count billed_net
        2023-03-01 2023-03-01    0           on_time 3          2             180
        2023-04-01 2023-02-01    2           late    1          1             80
        2023-04-01 2023-04-01    0           on_time 3          1             190
        2023-04-01 2023-05-01    -1          prepaid 1          1             110
        2023-06-01 2023-06-01    0           on_time 5          4             54""",
    "lease_billing_gaps": """
        vehicle gap_start  gap_end    missing_months previous_net
        B       2023-05-01 2023-05-01 1              50""",
    "lease_price_changes": """
        vehicle billing_month previous_price price change_ratio
        A       2023-03-01    80             100   1.25
        A       2023-04-01    100            110   1.1""",
    "pass_on_without_lease": """
        vehicle run_month  line_count billed_net last_leased_month next_leased_month
        A       2023-06-01 2          92         2023-05-01        -""",
    "vehicle_monthly_cost: vehicle IN ('A', 'B')": """
        vehicle cost_month lease_net pass_on_net trailing_net running_net
        A       2023-02-01 80        0           80           80
        A       2023-03-01 100       0           180          180
        A       2023-04-01 110       40          330          330
        A       2023-05-01 110       0           360          440
        A       2023-06-01 0         92          352          532
        B       2023-03-01 50        0           50           50
        B       2023-04-01 50        0           100          100
        B       2023-06-01 50        400         500          550""",
    "top_vehicles_per_unit": """
        unit_no cost_rank vehicle billed_net unit_net unit_vehicles
        10      1         A       532        582      2
        10      2         B       50         582      2
        20      1         B       500        500      1
        30      1         C       30         30       1""",
    "plate_variants": """
        vehicle usual_spelling line_count billed_net
        c       C              1          -5""",
    "lease_cost_bridge: unit_no = 10": """
        billing_month previous_net added_net ended_net moved_in_net changed_net no_vehicle_net net
        2023-02-01    0            80        0         0            0           0              80
        2023-03-01    80           0         0         0            20          0              100
        2023-04-01    100          0         0         50           10          0              160
        2023-05-01    160          0         -50       0            0           0              110
        2023-06-01    110          0         -110      0            0           9              9
        2023-07-01    9            0         0         0            0           -9             0""",
    "lease_cost_bridge: unit_no != 10": """
        unit_no billing_month previous_net added_net ended_net moved_out_net net
        20      2023-03-01    0            50        0         0             50
        20      2023-04-01    50           0         0         -50           0
        20      2023-06-01    0            50        0         0             50
        20      2023-07-01    50           0         -50       0             0
        30      2023-03-01    0            30        0         0             30
        30      2023-04-01    30           0         -30       0             0""",
}


@pytest.fixture(scope="module")
def june_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("june"), **june.build_tables())


@pytest.fixture(scope="module")
def spring_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("spring"), **spring.tables())


def assert_matches_table(df, expected_table: str) -> None:
    def format_value(value: object) -> str:
        if isinstance(value, Decimal):
            return f"{value.normalize():f}"
        return "-" if value is None else str(value)

    columns, *expected = map(str.split, expected_table.strip().splitlines())
    assert to_multiset(
        map(format_value, row) for row in df.select(columns).collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize("case", JUNE_EXPECTED | SPRING_EXPECTED)
def test_job_matches_expected_output(spark, june_dir, spring_dir, case):
    name, _, condition = case.partition(": ")
    df = jobs()[name](spark, june_dir if case in JUNE_EXPECTED else spring_dir)
    assert_matches_table(
        df.where(condition or "true"), (JUNE_EXPECTED | SPRING_EXPECTED)[case]
    )


def test_monetary_unit_sample_selects_lines_crossing_interval_boundaries(
    spark, spring_dir
):
    expected = """
        snapshot feed    row_no billed_net cumulative_net hits
        04       lease   4      30         520            1
        06       pass_on 3      400        1326           1"""
    assert_matches_table(
        monetary_unit_sample(spark, spring_dir, interval=500), expected
    )


def test_cost_center_history_has_one_version_per_unit_assignment(
    spark, spring_dir, out
):
    cost_center_history(spark, spring_dir, out)
    expected = """
        cost_center_key version unit_no valid_from valid_to snapshot_count
        1               1       10      03         -        3
        2               1       20      03         04       1
        2               2       10      04         06       1
        2               3       20      06         -        1
        3               1       30      03         -        1"""
    assert_matches_table(read_current_table(spark, out, "history"), expected)


def test_rejected_lines_table_preserves_source_columns(spark, june_dir, out):
    rejected_lines(spark, june_dir, out)
    expected = """
        row_no vehicle billed_code period            billed_net vat billed_gross customer_no reason
        5      V4      Rente       20230601-20230630 500        125 625          99389       no_unit
        8      V7      Rente       20230601-20230630 80         20  100          12345       no_unit
    """
    assert_matches_table(read_current_table(spark, out, "rejected"), expected)


def test_quarantine_replay_is_idempotent(spark, spring_dir, out):
    for _ in range(2):
        quarantine_replay(spark, spring_dir, out)
    expected = """
        snapshot invoice_no line_no account unit_no net
        04       4          4       644000  30      30
        04       4          5       779000  30      0
        06       8          1       644000  30      -5
        06       8          2       779000  30      0"""
    assert_matches_table(read_current_table(spark, out, "supplements"), expected)
    assert_matches_table(
        read_current_table(spark, out, "released"),
        "snapshot source_snapshot \n 04 03 \n 06 03",
    )
    assert_matches_table(
        read_current_table(spark, out, "quarantined"),
        "charge_code reason \n 77 unmapped_code",
    )


def test_supplements_keep_invoice_segment_and_continue_line_numbers(
    spark, sample_dir, out
):
    supplements = quarantine_replay(spark, sample_dir, out).collect()
    query = "SELECT snapshot, feed, invoice_no, segment, charge_rows + 1 FROM invoices"
    posted_invoices = {
        row[:3]: row[3:]
        for row in to_multiset(run_sql(with_common_views(query), sample_dir))
    }

    supplement_counts = Counter()
    for row in sorted(supplements, key=lambda row: row.line_no):
        supplement_counts[row[:3]] += 1
        segment, posted_row_count = posted_invoices.get(row[:3], (row.segment, 0))
        assert (row.segment, row.line_no) == (
            segment,
            posted_row_count + supplement_counts[row[:3]],
        )
    key_columns = ["snapshot", "feed", "row_no"]
    released, quarantined = (
        to_multiset(read_current_table(spark, out, t).select(key_columns))
        for t in ("released", "quarantined")
    )
    rejected = run_sql(load_query("audit/rejected_lines"), sample_dir)
    assert (
        supplement_counts.keys() & posted_invoices.keys()
        and released + quarantined == to_multiset(rejected.select(key_columns))
    )
