"""Cluster vehicles into peer groups with similar cost profiles."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.feeds import PASS_ON
from postloom.functions.amounts import totals
from postloom.operators.accounts import find_single_account_codes
from postloom.operators.joins import lookup_join
from postloom.operators.partitioning import measured
from postloom.operators.snapshots import filter_current_lines
from postloom.sources.tables import InputTables
from postloom.storage import materialize

VEHICLE_COLUMNS = ("vehicle", "billed_net", "main_account")
SEED = 7
MAX_ITERATIONS = 200
# Shares lie between 0 and 1, so a centroid shift smaller than this reassigns hardly any vehicles.
TOLERANCE = 1e-4
VEHICLES_PER_TASK = 200_000
MIN_TASKS = 8


def vehicle_cost_profiles(
    spark: SparkSession, input_dir: str, clusters: int = 5
) -> DataFrame:
    """Cluster vehicles with k-means on each account's share of their pass-on costs.

    `distance` is the squared distance from a vehicle's profile to its cluster centroid, so a large
    value marks an outlier even among its nearest peers.
    """
    tables = InputTables(spark, input_dir)
    code_accounts = find_single_account_codes(tables.mapping(PASS_ON))
    # Each account in the manually maintained mapping is one dimension of the profile vector.
    accounts = sorted(
        row.account for row in code_accounts.select("account").distinct().collect()
    )

    lines = filter_current_lines(tables.lines(PASS_ON)).where(
        "vehicle IS NOT NULL AND billed_net > 0"
    )
    costs = lookup_join(lines, code_accounts, ["feed", "charge_code"], "inner")
    vehicles = materialize(_build_vehicle_profiles(costs, accounts))
    count = vehicles.count()
    if count == 0:
        return vehicles.selectExpr(*VEHICLE_COLUMNS, "0 AS cluster", "0D AS distance")
    return _with_centroid_distance(
        _with_cluster(vehicles, count, clusters), len(accounts)
    )


def _build_vehicle_profiles(costs: DataFrame, accounts: Sequence[int]) -> DataFrame:
    """Return one row per vehicle, with each account's share of its costs in `profile`."""
    share_sql = "double(coalesce(try_element_at(spent, a), 0)) / double(billed_net)"
    return (
        costs.groupBy("vehicle", "account")
        .agg(*totals("billed_net"))
        .groupBy("vehicle")
        .agg(
            *totals("billed_net"),
            F.expr("min_by(account, struct(-billed_net, account)) AS main_account"),
            F.expr(
                "map_from_entries(collect_list(struct(account, billed_net))) AS spent"
            ),
        )
        .withColumn("accounts", F.lit(list(accounts)).cast("array<bigint>"))
        .selectExpr(
            *VEHICLE_COLUMNS, f"transform(accounts, a -> {share_sql}) AS profile"
        )
    )


def _with_cluster(vehicles: DataFrame, count: int, clusters: int) -> DataFrame:
    """Fit k-means and assign a `cluster` to each of the `count` vehicles.

    Initial centroids are sampled per partition, so rows are partitioned and sorted
    deterministically. This makes the result independent of the number of executors.
    """
    features = vehicles.withColumn("features", array_to_vector("profile"))
    num_partitions = max(math.ceil(count / VEHICLES_PER_TASK), MIN_TASKS)
    partitioned = features.repartition(num_partitions, "vehicle").sortWithinPartitions(
        "vehicle"
    )
    kmeans = KMeans(
        k=clusters,
        seed=SEED,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        predictionCol="cluster",
    )
    return kmeans.fit(partitioned).transform(features).drop("features")


def _with_centroid_distance(vehicles: DataFrame, dimensions: int) -> DataFrame:
    """Replace each profile with its squared `distance` from the cluster centroid."""
    # Average as decimals so that the centroids do not depend on summation order.
    mean_exprs = [
        f"double(avg(CAST(profile[{i}] AS decimal(18,17))))" for i in range(dimensions)
    ]
    centroid = F.array(*map(F.expr, mean_exprs)).alias("center")
    centroids = measured(vehicles.groupBy("cluster").agg(centroid))
    distance_sql = "aggregate(zip_with(profile, center, (p, c) -> pow(p - c, 2)), 0D, (a, b) -> a + b)"
    return lookup_join(vehicles, centroids, ["cluster"]).selectExpr(
        *VEHICLE_COLUMNS, "cluster", f"{distance_sql} AS distance"
    )
