"""Repair each site's account mappings using the most common mapping across all sites."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postloom.feeds import FEEDS, Feed, in_feed
from postloom.operators.accounts import TARGET_COLUMNS, is_complete_mapping
from postloom.operators.joins import lookup_join
from postloom.operators.projections import (
    normalize_lines,
    normalize_mapping,
    union_feeds,
)
from postloom.schemas import MAPPING_FOLDER
from postloom.sinks.editions import new_edition
from postloom.sinks.files import write_files
from postloom.sinks.formats import workbook_format
from postloom.sources import workbooks
from postloom.sources.folders import site_files
from postloom.storage import (
    Location,
    materialize,
    resolve_output_folder,
    run_concurrently,
)

log = logging.getLogger(__name__)

CHARGE_CODE_KEY = ("feed", "charge_code")
SITE_CODE_KEY = ("site_id", *CHARGE_CODE_KEY)
REPAIRED_STATUSES = ("added", "replaced")
REVIEW_STATUSES = (*REPAIRED_STATUSES, "deviates", "unresolved")


def site_mapping_completion(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a master mapping from all sites and use it to repair their missing and invalid codes.

    Publishes `master_mapping`, the returned `site_codes`, and `review`, which holds the codes with
    any status other than `agrees`. Unreadable input is skipped and listed in `unusable_sheets` and
    `quarantined_rows`. The same commit writes each site's two completed workbooks to
    `<output_dir>/<site>/mapping`, as drop-in replacements for the originals.
    """
    folder = resolve_output_folder(spark, output_dir, "site_mappings")
    if Location(spark, folder).uri == Location(spark, input_dir).uri:
        raise ValueError(
            "the completed mappings need another folder than the originals"
        )
    files = site_files(spark, input_dir)
    files_to_scan = workbooks.filter_delivered_files(files).unionByName(
        workbooks.mapping_files(files)
    )
    with new_edition(spark, folder) as edition:
        scan = workbooks.scan_workbooks(files_to_scan, [feed.sheet for feed in FEEDS])
        scan = materialize(scan.sortWithinPartitions("table"))
        lines = union_feeds(
            normalize_lines(workbooks.get_valid_sheet_rows(scan, f.sheet), f)
            for f in FEEDS
        )
        votes = materialize(compute_site_votes(workbooks.mapping_rows(scan), lines))
        stored_tables = edition.write_all(
            master_mapping=master_mapping(votes), **workbooks.build_error_tables(scan)
        )
        status_counts = {
            status: F.count_if(F.col("status") == status) for status in REVIEW_STATUSES
        }
        codes = complete(votes, stored_tables["master_mapping"])
        codes = edition.write("site_codes", codes, totals=status_counts)

        sites = files.select("site_id").distinct()
        staging = edition.staging
        _, *file_parts = run_concurrently(
            spark,
            partial(
                edition.write,
                "review",
                codes.where(F.col("status").isin(*REVIEW_STATUSES)),
            ),
            *(
                partial(_write_workbooks, staging, feed, sites, scan, codes)
                for feed in FEEDS
            ),
        )
        file_parts = reduce(DataFrame.union, file_parts)
        edition.hand_over(
            file_parts, replaced=file_parts.where("part = 0").select("path")
        )
    log.info(
        "codes to review: %s; see %s",
        edition.totals("site_codes"),
        edition.path("review"),
    )
    return codes


def compute_site_votes(mapping: DataFrame, lines: DataFrame) -> DataFrame:
    """Return `line_count`, `mapping_rows` and `vote` for each code a site maps or is billed for.

    `vote` is the site's mapping target. It is null unless the code has exactly one mapping row and
    that row is complete.
    """
    target = F.when(is_complete_mapping(), F.struct(*TARGET_COLUMNS))
    mapped_codes = mapping.select(
        *SITE_CODE_KEY, target.alias("vote"), F.lit(1).alias("mapping_rows")
    )
    billed_codes = lines.groupBy(*SITE_CODE_KEY).agg(F.count("*").alias("line_count"))
    return (
        mapped_codes.unionByName(billed_codes, allowMissingColumns=True)
        .where("charge_code IS NOT NULL")
        .groupBy(*SITE_CODE_KEY)
        .agg(
            F.expr("coalesce(sum(line_count), 0) AS line_count"),
            F.count("mapping_rows").alias("mapping_rows"),
            F.expr("IF(count(mapping_rows) = 1, max(vote), NULL) AS vote"),
        )
    )


def master_mapping(votes: DataFrame) -> DataFrame:
    """Return the target with the most `master_votes` per code, breaking ties by lowest site ID."""
    top_target = F.min_by(
        F.struct("master_votes", "vote.*"), F.struct(-F.col("master_votes"), "site")
    )
    return (
        votes.where("vote IS NOT NULL")
        .groupBy(*CHARGE_CODE_KEY, "vote")
        .agg(F.count("*").alias("master_votes"), F.min("site_id").alias("site"))
        .groupBy(*CHARGE_CODE_KEY)
        .agg(top_target.alias("winner"))
        .select(*CHARGE_CODE_KEY, "winner.*")
    )


def complete(votes: DataFrame, master: DataFrame) -> DataFrame:
    """Assign each site's code a `status` and a target, falling back to the master mapping.

    A site's own vote always takes precedence, and either `agrees` with the master or `deviates`
    from it. A code without a vote is `unresolved` if it has no master target, `added` if it is
    missing from the site's mapping, and otherwise `replaced`.
    """
    status_expr = """CASE WHEN vote = master THEN 'agrees' WHEN vote IS NOT NULL THEN 'deviates'
        WHEN master IS NULL THEN 'unresolved' WHEN mapping_rows = 0 THEN 'added'
        ELSE 'replaced' END AS status"""
    master_targets = master.select(
        *CHARGE_CODE_KEY, "master_votes", F.struct(*TARGET_COLUMNS).alias("master")
    )
    return lookup_join(
        votes, master_targets, CHARGE_CODE_KEY, salt_by="site_id"
    ).selectExpr(
        *SITE_CODE_KEY,
        status_expr,
        "line_count",
        "coalesce(master_votes, 0) AS master_votes",
        *(f"coalesce(vote, master).{name} AS {name}" for name in TARGET_COLUMNS),
    )


def _write_workbooks(
    folder: Location, feed: Feed, sites: DataFrame, scan: DataFrame, codes: DataFrame
) -> DataFrame:
    """Stage each site's mapping workbook for a feed: its original rows, then the added codes.

    For a replaced code, the first row gets the master target and any duplicates are dropped.
    """
    site_mapping = workbooks.get_valid_sheet_rows(scan, feed.mapping)
    code_type = dict(site_mapping.dtypes)["charge_code"]
    site_mapping = union_feeds(
        [
            normalize_mapping(
                site_mapping.withColumn("spelling", F.col("charge_code")), feed
            )
        ]
    )
    repaired_codes = codes.where(
        in_feed(feed) & F.col("status").isin(*REPAIRED_STATUSES)
    )
    repaired_codes = repaired_codes.select(
        *SITE_CODE_KEY, F.struct(*TARGET_COLUMNS).alias("mended")
    )
    # A mapping is a single worksheet, so a site's rows fit in one window partition.
    site_window = Window.partitionBy("site_id").orderBy(
        F.asc_nulls_last("row_no"), "charge_code"
    )
    duplicate_rank = F.row_number().over(
        Window.partitionBy("site_id", "charge_code").orderBy("row_no")
    )
    # Write an empty code as a space: an empty cell reads back as null, but a space is trimmed to "".
    code_cell_value = F.expr("IF(charge_code = '', ' ', charge_code)").cast(code_type)
    rows = (
        sites.join(
            site_mapping.join(repaired_codes, list(SITE_CODE_KEY), "full"),
            "site_id",
            "left",
        )
        .repartition("site_id")
        .withColumn("copy", duplicate_rank)
        .where("mended IS NULL OR copy = 1")
        .withColumn("position", F.row_number().over(site_window))
        .withColumns(
            {name: F.coalesce(f"mended.{name}", name) for name in TARGET_COLUMNS}
        )
        .withColumn("charge_code", F.coalesce("spelling", code_cell_value))
    )
    columns_by_header = dict(zip(feed.mapping.headers, feed.mapping.names))
    path = F.concat_ws("/", "site_id", F.lit(MAPPING_FOLDER), F.lit(feed.mapping_file))
    file_format = workbook_format(columns_by_header, rows, "position")
    return write_files(folder, rows, path, "position", file_format)
