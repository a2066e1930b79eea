"""Helpers for small test runs that publish a table and files at fixed paths."""

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import functions as F

from postloom.sinks.editions import new_edition
from postloom.sinks.files import write_files
from postloom.sinks.fixed_paths import SUPERSEDED_FOLDER
from postloom.sinks.formats import text_format
from tests.support.results import compute_file_digests

FILES_BY_RUN = {
    "old": ["lease/1", "lease/2", "pass_on/1"],
    "new": ["lease/2", "lease/3", "lease/4"],
    "next": ["pass_on/5"],
}


def run(spark, output_dir: str, run_name: str, paths: Sequence[str] = ()) -> None:
    """Publish a table and a set of files, each containing the run name."""
    df = spark.range(1).select(
        F.explode(F.lit(paths or FILES_BY_RUN[run_name])).alias("file")
    )
    df = df.withColumns({"run": F.lit(run_name), "position": F.lit(1)})
    with new_edition(spark, output_dir) as edition:
        edition.write("runs", df)
        file_format = text_format(F.col("run"), part_rows=2)
        parts = write_files(edition.staging, df, F.col("file"), "position", file_format)
        edition.hand_over(parts, ["lease", "pass_on"])


def read_file_origins(folder: Path | str) -> dict[str, str]:
    """Map each fixed-path file to the name of the run that wrote it."""
    paths = (
        path
        for path in compute_file_digests(folder)
        if path.startswith(("lease/", "pass_on/"))
    )
    return {path: Path(folder, path).read_text().strip() for path in paths}


def expected_file_origins(run_name: str) -> dict[str, str]:
    return dict.fromkeys(FILES_BY_RUN[run_name], run_name)


def read_archived_origins(output_dir: str) -> list[dict[str, str]]:
    return [
        read_file_origins(archive)
        for archive in sorted(Path(output_dir + SUPERSEDED_FOLDER).iterdir())
    ]
