"""Validate approximate aggregates against exact results and models against held-out data."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from postloom.operators.classifier import classify
from postloom.plans.fleet.estimates import approx_charge_quantiles, approx_fleet_size
from postloom.plans.models.anomalies import invoice_anomaly_ranking
from postloom.plans.models.coding import account_suggestions, vat_code_prediction
from postloom.plans.models.forecast import unit_cost_forecast
from postloom.plans.models.profiles import vehicle_cost_profiles
from postloom.plans.statements import with_common_views
from tests.support import june
from tests.support.results import to_multiset, configured, run_sql, read_current_table
from tests.support.tables import build_snapshot_file_row, sheet, write_tables

ALTERNATE_PARTITIONING_CONF = {
    "spark.sql.shuffle.partitions": 7,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}
MONTHS = [f"2023-{month:02d}" for month in range(1, 9)]


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def input_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_query(query: str, folder: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(with_common_views(query), folder).to_pylist()
    ]


def write_monthly_pass_on_lines(
    folder, lines: list[dict], months: list[str] = MONTHS
) -> str:
    """Write pass-on lines as monthly snapshots that map cost centre n to unit n."""
    defaults = {"kostsenter": 1, "kundnr": 1, "picd": 1, "pivt": 0}
    voucher = [(key, key) for key in range(1, 5)]
    tables = june.build_tables(
        snapshot_files=[
            build_snapshot_file_row(month, f"{month}-15") for month in months
        ],
        voucher_sheet=[
            row for month in months for row in sheet("voucher_sheet", month, voucher)
        ],
        pass_on_sheet=[
            {**defaults, "row_no": n, "piiv": n, **line} for n, line in enumerate(lines)
        ],
    )
    return write_tables(folder, **tables)


def test_approx_fleet_size_is_close_to_exact_count(spark, input_dir):
    query = """
        SELECT snapshot, customer_no, count(*), count(DISTINCT vehicle) FROM sheet_lines
        WHERE vehicle IS NOT NULL AND customer_no IS NOT NULL GROUP BY CUBE (snapshot, customer_no)
    """
    expected = {row[:3]: row[3] for row in run_reference_query(query, input_dir)}
    actual = {row[:3]: row[3] for row in approx_fleet_size(spark, input_dir).collect()}

    assert actual.keys() == expected.keys()
    assert all(
        actual[key] == pytest.approx(size, rel=0.05, abs=2)
        for key, size in expected.items()
    )
    assert min(actual.values()) >= 1


def test_approx_quantiles_are_billed_amounts_within_rank_tolerance(spark, input_dir):
    query = """
        SELECT feed, charge_code, list(billed_net ORDER BY billed_net) FROM sheet_lines
        WHERE charge_code IS NOT NULL AND billed_net > 0 GROUP BY ALL
    """
    amounts_by_code = {row[:2]: row[2] for row in run_reference_query(query, input_dir)}
    actual = approx_charge_quantiles(spark, input_dir).collect()

    assert sorted(row[:2] for row in actual) == sorted(amounts_by_code)
    for row in actual:
        amounts = amounts_by_code[row[:2]]
        assert (row.line_count, row.min_net, row.max_net) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        assert row.p50 <= row.p90 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = 0.005 * len(amounts) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )


def test_account_suggestions_beat_majority_class_baseline(spark, sample_dir, out):
    codes = (
        account_suggestions(spark, sample_dir, out)
        .toPandas()
        .sort_values("charge_code")
    )
    labeled = codes.dropna(subset="known_account")
    training = labeled[~labeled.held_out]
    held_out = codes[codes.held_out]
    correct_count = (held_out.suggested_account == held_out.known_account).sum()

    query = "SELECT charge_code, count(*) FROM sheet_lines WHERE feed = 'lease' GROUP BY ALL"
    line_counts = {
        code: count
        for code, count in run_reference_query(query, sample_dir)
        if code is not None
    }
    assert dict(zip(codes.charge_code, codes.line_count)) == line_counts
    assert list(held_out.charge_code) == list(labeled.charge_code)[4::5]
    assert set(codes.suggested_account) <= set(training.known_account)
    assert codes.confidence.between(0, 1).all()
    assert (
        correct_count
        > 2 * (held_out.known_account == training.known_account.mode()[0]).sum()
    )
    assert read_current_table(spark, out, "accuracy").first()[:2] == (
        len(held_out),
        correct_count,
    )


def test_held_out_account_does_not_leak_into_training(spark, tmp_path):
    accounts = [
        ("", 1),
        ("a", 1),
        ("a", None),
        ("b", 1),
        ("c", 1),
        ("d", 9),
        ("e", 2),
        ("e", 3),
    ]
    folder = write_tables(
        tmp_path,
        lease_accounts=[
            {"kodeforklaring": code, "konto": account} for code, account in accounts
        ],
        lease_sheet=[{"kodeforklaring": code} for code in [" ", None, *"abcdef"]],
    )
    suggestions_df = account_suggestions(spark, folder).drop("line_count", "confidence")
    assert to_multiset(suggestions_df) == to_multiset(
        [(code, 1, False, 1) for code in ("", "a", "b", "c")]
        + [("d", 9, True, 1), ("e", None, False, 1), ("f", None, False, 1)]
    )


def test_vat_code_predictions_beat_majority_class_baseline(spark, sample_dir, out):
    predictions = vat_code_prediction(spark, sample_dir, out)
    query = "FROM sheet_lines SELECT snapshot, feed, row_no, vat_code WHERE vat_code IS NULL"
    assert to_multiset(predictions.drop("predicted_code", "confidence")) == to_multiset(
        run_reference_query(f"{query} OR row_no % 10 = 0", sample_dir)
    )

    predictions = predictions.toPandas()
    held_out = predictions.dropna(subset="vat_code")
    error_count = (held_out.predicted_code != held_out.vat_code).sum()
    assert (
        predictions.predicted_code.notna().all()
        and predictions.confidence.between(0, 1).all()
    )
    assert error_count < (held_out.vat_code != held_out.vat_code.mode()[0]).sum() / 10
    assert read_current_table(spark, out, "accuracy").first()[:2] == (
        len(held_out),
        len(held_out) - error_count,
    )


@pytest.mark.parametrize(
    ("training", "answer"), [([{"row_no": 1, "vtcd": 2}], 2), ([], None)]
)
def test_held_out_vat_code_does_not_leak_into_training(
    spark, tmp_path, training, answer
):
    extreme_amounts = {"ivam": "0.000001", "moms": "999999999999"}
    test_rows = [
        {"row_no": 10, "vtcd": 4, "ivam": 0, "moms": 1},
        {"row_no": 11, **extreme_amounts},
    ]
    folder = write_tables(tmp_path, lease_sheet=training + test_rows)
    assert to_multiset(
        vat_code_prediction(spark, folder).select("predicted_code")
    ) == to_multiset([(answer,)] * 2)


def test_forecast_beats_previous_month_baseline(spark, sample_dir):
    forecast_df = unit_cost_forecast(spark, sample_dir)
    query = """
        WITH outlays AS (
            SELECT *, max(run_month) OVER () AS last_month FROM current_lines
            WHERE feed = 'pass_on' AND unit_no IS NOT NULL AND run_month IS NOT NULL)
        SELECT unit_no, last_month,
               coalesce(sum(billed_net) FILTER (run_month + INTERVAL 1 MONTH = last_month), 0),
               coalesce(sum(billed_net) FILTER (run_month = last_month), 0)
        FROM outlays GROUP BY ALL HAVING min(run_month) < last_month
    """
    assert to_multiset(forecast_df.drop("backtest_net", "forecast_net")) == to_multiset(
        run_reference_query(query, sample_dir)
    )

    costs = forecast_df.drop("last_month").toPandas().astype(float)
    assert np.isfinite(costs).all(axis=None)
    errors = (
        costs[["backtest_net", "previous_net"]]
        .sub(costs.actual_net, axis=0)
        .abs()
        .sum()
    )
    assert errors.backtest_net < errors.previous_net


def test_last_month_does_not_leak_into_backtest(spark, tmp_path):
    def run_forecast(last_amount: int) -> pd.DataFrame:
        lines = [
            {
                "snapshot": month,
                "kostsenter": unit,
                "piam": 100 * unit + 7 * n * (n % 3),
            }
            for n, month in enumerate(MONTHS[:-2])
            for unit in (1, 2)
        ]
        lines.append({"snapshot": MONTHS[0], "kostsenter": 3, "piam": None})
        lines += [
            {"snapshot": MONTHS[-1], "kostsenter": u, "piam": last_amount}
            for u in (1, 4)
        ]
        folder = write_monthly_pass_on_lines(tmp_path / str(last_amount), lines)
        return (
            unit_cost_forecast(spark, folder)
            .toPandas()
            .set_index("unit_no")
            .sort_index()
        )

    low, high = run_forecast(0), run_forecast(90_000)
    assert list(low.index) == [1, 2, 3] and (low.previous_net == 0).all()
    assert list(low.backtest_net) == list(high.backtest_net)
    assert (
        np.isfinite(low.forecast_net).all()
        and high.forecast_net[1] > low.forecast_net[1]
    )


def run_single_forecast(spark, folder, amounts: dict[str, int]) -> tuple[float, float]:
    lines = [{"snapshot": month, "piam": amount} for month, amount in amounts.items()]
    return unit_cost_forecast(
        spark, write_monthly_pass_on_lines(folder, lines, list(amounts))
    ).first()[-2:]


def test_forecast_treats_missing_months_as_zero(spark, tmp_path):
    amounts = {MONTHS[0]: 100, MONTHS[1]: 100, MONTHS[-1]: 100}
    backtest, forecast = run_single_forecast(spark, tmp_path / "empty", amounts)
    zeros = dict.fromkeys(["2022-12", *MONTHS], 0)

    assert run_single_forecast(spark, tmp_path / "zero", zeros | amounts) == (
        backtest,
        forecast,
    )
    assert 0 < backtest < forecast < 100


def test_old_months_still_affect_forecast(spark, tmp_path):
    recent = dict.fromkeys(MONTHS, 100)
    low, high = (
        run_single_forecast(spark, tmp_path / str(n), {"2021-12": n} | recent)
        for n in (1, 9)
    )
    assert low[0] < high[0] and low[1] < high[1]


def test_classifier_does_not_truncate_vocabulary(spark):
    columns = ["array(string(id)) AS tokens", "id % 2 AS label", "1 AS weight"]
    training_df = spark.range(300_000).selectExpr(*columns)
    predictions_df = classify(training_df, training_df.where("hash(tokens) % 100 = 0"))
    assert to_multiset(
        predictions_df.selectExpr("predicted = label").distinct()
    ) == to_multiset([(True,)])


def test_vehicles_are_assigned_to_nearest_centroid(spark, input_dir):
    query = """
        WITH accounts AS (
            SELECT feed, charge_code, min(konto) AS account FROM mapping
            WHERE feed = 'pass_on' GROUP BY ALL HAVING count(DISTINCT konto) = 1)
        SELECT vehicle, account, sum(billed_net)
        FROM current_lines JOIN accounts USING (feed, charge_code)
        WHERE vehicle IS NOT NULL AND billed_net > 0 GROUP BY ALL
    """
    totals = pd.DataFrame(
        run_reference_query(query, input_dir), columns=["vehicle", "account", "net"]
    )
    costs = totals.set_index(["vehicle", "account"]).net.unstack(fill_value=Decimal(0))
    shares = costs.div(costs.sum(axis=1), axis=0).astype(float)
    profiles = (
        vehicle_cost_profiles(spark, input_dir)
        .toPandas()
        .set_index("vehicle")
        .sort_index()
    )

    assert list(profiles.index) == list(shares.index)
    assert list(profiles.billed_net) == list(costs.sum(axis=1))
    assert list(profiles.main_account) == list(shares.idxmax(axis=1))
    assert set(profiles.cluster) <= set(range(5))
    centroids = shares.groupby(profiles.cluster).mean()
    distances = pd.DataFrame(
        {
            c: ((shares - centroid) ** 2).sum(axis=1)
            for c, centroid in centroids.iterrows()
        }
    )
    assert np.allclose(profiles.distance, distances.min(axis=1))
    assert (
        profiles.distance.sum() < 0.7 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    )


def test_identical_vehicle_profiles_form_one_cluster(spark, tmp_path):
    lines = [{"snapshot": MONTHS[0], "rgno": plate, "piam": 5} for plate in "ABC"]
    profiles_df = vehicle_cost_profiles(
        spark, write_monthly_pass_on_lines(tmp_path, lines)
    )
    assert to_multiset(profiles_df.select("cluster", "distance")) == to_multiset(
        [(0, 0)] * 3
    )


def test_amount_outlier_and_unusual_account_rank_as_top_anomalies(spark, tmp_path):
    lines = [
        {
            "snapshot": month,
            "kundnr": customer,
            "picd": code,
            "piam": amount + n * amount // 50,
        }
        for customer, code, amount in ((1, 1, 100), (2, 3, 50_000), (3, 1, 900))
        for n, month in enumerate(MONTHS)
    ]
    lines.append(
        {"snapshot": MONTHS[3], "piiv": 901, "kundnr": 1, "picd": 1, "piam": 10_000}
    )
    lines.append(
        {"snapshot": MONTHS[5], "piiv": 902, "kundnr": 3, "picd": 3, "piam": 950}
    )
    lines.append(
        {"snapshot": MONTHS[5], "piiv": 903, "kundnr": 4, "picd": 1, "piam": 1500}
    )
    lines += [
        {"snapshot": MONTHS[6], "kundnr": customer, "piam": -40} for customer in (1, 2)
    ]

    ranked = sorted(
        invoice_anomaly_ranking(
            spark, write_monthly_pass_on_lines(tmp_path, lines)
        ).collect()
    )
    amount_outlier, account_outlier = sorted(ranked[:2], key=lambda row: row.invoice_no)

    assert [row.anomaly_rank for row in ranked] == list(range(1, len(lines) + 1))
    assert (amount_outlier.invoice_no, account_outlier.invoice_no) == (901, 902)
    assert amount_outlier.usual_net == pytest.approx(107, rel=0.02)
    assert amount_outlier.amount_score > 5 > amount_outlier.mix_score
    assert account_outlier.mix_score > 5 > account_outlier.amount_score
    assert account_outlier.unusual_account == "700000"
    assert [row.usual_net for row in ranked if row.net < 0] == pytest.approx([-40, -40])


@pytest.mark.parametrize(
    "job",
    [
        account_suggestions,
        vat_code_prediction,
        unit_cost_forecast,
        vehicle_cost_profiles,
        invoice_anomaly_ranking,
    ],
)
def test_results_do_not_depend_on_partitioning(spark, awkward_dir, job):
    baseline = to_multiset(job(spark, awkward_dir))
    with configured(spark, ALTERNATE_PARTITIONING_CONF):
        assert baseline and to_multiset(job(spark, awkward_dir)) == baseline
