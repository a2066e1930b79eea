"""Track the assignment of cost centres to ledger units over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postloom.operators.components import find_connected_components
from postloom.operators.joins import lookup_join
from postloom.operators.projections import all_not_null
from postloom.sinks.editions import new_edition
from postloom.sources.tables import InputTables
from postloom.storage import materialize, resolve_output_folder


def cost_center_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 table of cost centres' unit assignments and publish it as `history`."""
    snapshot_window = Window.partitionBy("cost_center_key").orderBy("snapshot")
    unit_changed = ~F.col("unit_no").eqNullSafe(F.lag("unit_no").over(snapshot_window))
    next_start = F.lead("valid_from").over(
        Window.partitionBy("cost_center_key").orderBy("version")
    )
    version_keys = ["cost_center_key", "version", "unit_no"]
    history = (
        _get_unit_assignments(InputTables(spark, input_dir))
        .withColumn("moved", unit_changed)
        .withColumn("version", F.count_if("moved").over(snapshot_window).cast("int"))
        .groupBy(*version_keys)
        .agg(
            F.min("snapshot").alias("valid_from"), F.count("*").alias("snapshot_count")
        )
        .select(
            *version_keys, "valid_from", next_start.alias("valid_to"), "snapshot_count"
        )
    )
    with new_edition(
        spark, resolve_output_folder(spark, output_dir, "cost_center_history")
    ) as edition:
        return edition.write("history", history)


def unit_reorganisation_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group units that are connected, directly or transitively, by cost centre transfers.

    No cost centre ever leaves such a group, so its costs can be compared across reorganisations.
    """
    assignments = (
        _get_unit_assignments(InputTables(spark, input_dir))
        .select("cost_center_key", "unit_no")
        .distinct()
    )
    # Link each of a cost centre's units to its lowest-numbered one to avoid generating all pairs.
    edges = materialize(
        assignments.withColumn(
            "lowest", F.min("unit_no").over(Window.partitionBy("cost_center_key"))
        )
        .groupBy("unit_no", "lowest")
        .agg(F.expr("count_if(unit_no = lowest) AS cost_centers"))
    )
    components = find_connected_components(edges.select("unit_no", "lowest")).toDF(
        "unit_no", "root"
    )
    units = (
        edges.groupBy("unit_no")
        .agg(F.sum("cost_centers").alias("cost_centers"))
        .join(components, "unit_no", "left")
        .withColumn("group_id", F.coalesce("root", "unit_no"))
    )
    groups = units.groupBy("group_id").agg(
        F.count("*").alias("group_units"),
        F.sum("cost_centers").alias("group_cost_centers"),
    )
    return lookup_join(
        units.select("unit_no", "group_id"), groups, ["group_id"], salt_by="unit_no"
    )


def _get_unit_assignments(tables: InputTables) -> DataFrame:
    """Return the non-null unit assignments, at most one row per cost centre key and snapshot."""
    return tables.cost_centers().where(all_not_null(["cost_center_key", "unit_no"]))
