"""Replace a job's tables and import files in a single commit.

Each run writes a new edition, a numbered subdirectory of the output directory, and finishes by
writing its commit record there. The latest edition with a `_PUBLISHED` record is the job's output.
A run that fails or is interrupted before writing its record has no effect. Published editions are
never modified or deleted; retention is up to the owner of the directory.

A run that also delivers files to fixed paths first writes the same record as `_COMMITTED`. After
that it can only roll forward, and the next run completes it if it is interrupted:

1. the previous files are archived, while readers still see the previous tables;
2. the record is published, and readers see the new tables;
3. the new files are moved into place, and the edition is marked `_DELIVERED`.

Every file at a replaced path therefore always belongs to the run whose tables are current.

Concurrency control is optimistic: the run with the highest edition wins. A run creates its
directory before resolving its base edition, and checks for a higher edition after writing its
record. Either the later run builds on the earlier one, or the earlier one detects the conflict.
This needs neither a lock, which a killed run would leave behind, nor atomic filesystem operations.
"""

import json
import logging
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postloom.sinks.fixed_paths import (
    MANIFEST_SCHEMA,
    SUPERSEDED_FOLDER,
    FILE_STATE_SCHEMA,
    Handover,
    build_manifest,
)
from postloom.sinks.merging import PartWeights, plan_compaction, get_part_weight
from postloom.storage import (
    Location,
    ManagedFolder,
    materialized,
    empty_dataframe,
    observe_totals,
    read_parts,
    scratch_scope,
    run_concurrently,
)

log = logging.getLogger(__name__)

COMMITTED = "_COMMITTED"
PUBLISHED = "_PUBLISHED"
DELIVERED = "_DELIVERED"
MANIFEST = "manifest"
UNACCOUNTED = "unaccounted_files"
MERGED = "merged"
EDITION_NAME_PATTERN = re.compile(r"edition-([0-9]{8})-\w+")
# Ancestor editions listed per commit record, so that a long lineage takes few reads to traverse.
EARLIER_PER_RECORD = 256
# Maximum number of directories a table can span, regardless of how many runs append to it.
MOST_PARTS = 32
# The version of an output directory with no published edition.
NO_VERSION = ""

Totals = Mapping[str, Column]


class RunOvertaken(RuntimeError):
    """A concurrent run on the same output directory superseded this one. It is safe to retry."""


@dataclass(frozen=True)
class Edition:
    """One run's output directory, with a subdirectory for each table or file set."""

    folder: Location

    @property
    def name(self) -> str:
        return self.folder.name

    @cached_property
    def record(self) -> dict:
        """The commit record: table `totals`, `routed` table locations and the `staging` directory.

        `earlier` lists the most recent ancestor editions, newest first. `appended` holds the parts
        of append-only tables, and `needs` lists the editions that contain each table's rows.
        """
        marker = next((name for name in (PUBLISHED, COMMITTED) if self.has(name)), None)
        text = marker and (self.folder / marker).read_text()
        return {"totals": {}, "routed": {}, "appended": {}, "needs": {}} | json.loads(
            text or "{}"
        )

    def path(self, name: str) -> str:
        """Return the URI of a table or file set."""
        return f"{self.folder.uri}/{name}"

    def has(self, name: str) -> bool:
        return (self.folder / name).exists()

    def totals(self, table: str) -> dict:
        """Return the metrics observed while writing a table. Amounts are returned as strings."""
        return self.record["totals"].get(table, {})

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table, using the schema it was written with unless one is given."""
        spark = self.folder.spark
        if route := self.record["routed"].get(table):
            parts = [self.path(route["path"])] if self.has(route["path"]) else []
            return read_parts(
                spark, schema or StructType.fromJson(route["schema"]), parts
            )
        return (spark.read.schema(schema) if schema else spark.read).parquet(
            self.path(table)
        )

    def parts(self, table: str) -> PartWeights:
        """Return an append-only table's recorded parts, or else one per edition in the lineage."""
        recorded = self.record["appended"].get(table)
        return recorded or {
            f"{name}/{table}": 0 for name in sorted(_iter_lineage(self))
        }


@dataclass(frozen=True)
class DraftEdition(Edition):
    """An uncommitted edition built on `base`. Its files will be delivered to `files_dir`."""

    files_dir: Location
    undo: ExitStack
    base: Edition | None

    def must_follow(self, expected_version: str) -> None:
        """Raise if the base differs from the version `get_current_version` gave during planning."""
        if expected_version != _get_version(self.base):
            raise RunOvertaken(
                f"{self.folder.parent.uri} has changed since this run read it"
            )

    def write(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        totals: Totals | None = None,
    ) -> DataFrame:
        """Write rows as a Parquet table and return a DataFrame that reads it back.

        The aggregates in `totals` are observed during the write, so they need no extra Spark job.
        """
        observed_df, observation = (
            observe_totals(rows, **totals) if totals else (rows, None)
        )
        observed_df.write.parquet(
            self.path(table), partitionBy=list(partition_by) or None
        )
        if observation is not None:
            self.record["totals"][table] = json.loads(
                json.dumps(observation.get, default=str)
            )
        written_df = self.read(table, rows.schema)
        return written_df.selectExpr(*rows.columns) if partition_by else written_df

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables as concurrent Spark jobs."""
        writes = (partial(self.write, *table) for table in tables.items())
        return dict(zip(tables, run_concurrently(self.folder.spark, *writes)))

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows to a table read by `read_appended`, compacting its newest parts as needed.

        Compaction is part of this edition, so it takes effect in the same commit or not at all.
        """
        self.write(table, rows)
        table_exists = table in self.record["appended"] or (
            self.base and self.base.has(table)
        )
        parts = (self.base.parts(table) if table_exists else {}) | self.as_part(table)
        parts, to_compact = plan_compaction(parts, MOST_PARTS)
        if to_compact:
            self.write(
                f"{MERGED}/{table}",
                _read_relative_parts(self.folder.parent, to_compact, rows.schema),
            )
            parts |= self.as_part(f"{MERGED}/{table}")
        self.record["appended"][table] = parts
        self.rely_on(table, parts)

    def append_all(self, **tables: DataFrame) -> None:
        """Append to independent tables concurrently."""
        run_concurrently(
            self.folder.spark,
            *(partial(self.append, *table) for table in tables.items()),
        )

    def as_part(self, table: str, shared_by: int = 1) -> PartWeights:
        """Describe a table as a part of a larger one, with its weight divided by `shared_by`."""
        return {
            f"{self.name}/{table}": get_part_weight(self.folder / table)
            // max(shared_by, 1)
        }

    def rely_on(self, table: str, parts: Iterable[str]) -> None:
        """Record all editions holding a table's parts, so `list_obsolete_editions` skips them."""
        self.record["needs"][table] = sorted({path.partition("/")[0] for path in parts})

    def write_routed(
        self,
        name: str,
        rows: DataFrame,
        route_col: str,
        tables: Mapping[str, Sequence[str]],
        totals: Totals | None = None,
    ) -> DataFrame:
        """Write several tables in one partitioned write and return all written rows.

        `route_col` holds each row's target table, and `tables` maps each table to its columns. A
        table is stored in `<name>/<route_col>=<table>`; `read` resolves it by name, even if empty.
        """
        written_df = self.write(name, rows, [route_col], totals)
        for table, columns in tables.items():
            schema = StructType(
                [written_df.schema[column] for column in columns]
            ).jsonValue()
            self.record["routed"][table] = {
                "path": f"{name}/{route_col}={table}",
                "schema": schema,
            }
        return written_df

    @cached_property
    def staging(self) -> ManagedFolder:
        """The staging directory for `hand_over`. Files go under their final relative paths."""
        target_dir = self.files_dir
        folder = ManagedFolder(
            target_dir.spark, target_dir.parent.uri, f"{target_dir.name}.staging"
        )
        self.undo.callback(folder.discard)
        return folder

    def hand_over(
        self, parts_df: DataFrame, replaced: DataFrame | Sequence[str]
    ) -> DataFrame:
        """Register staged files to replace everything at the `replaced` paths on commit.

        `parts_df` lists the files as `write_files` does, and is returned as stored in the manifest.
        Each file must be at or under a replaced path; a directory with no new files is left empty.
        """
        manifest_df = self.write(
            MANIFEST, build_manifest(parts_df, replaced), totals={"paths": F.count("*")}
        )
        self.record["staging"] = self.staging.name
        return manifest_df.dropna(subset="part")


@contextmanager
def new_edition(
    spark: SparkSession,
    output_dir: str,
    stamp: str | None = None,
    files_dir: str | None = None,
) -> Iterator[DraftEdition]:
    """Open the next edition and commit it if the block exits without an error.

    `stamp` is an idempotency key that lets `is_already_published` detect a rerun. Files are
    delivered to `files_dir`, which defaults to the output directory. Scratch tables created inside
    the block are released on exit.

    Raises `RunOvertaken` if a later run has started in the meantime. This run is then rolled
    back, unless it has just written its record, in which case it takes effect fully or not at all.
    """
    edition_numbers = [
        int(match[1]) for match in _match_edition_names(Location(spark, output_dir))
    ]
    with ExitStack() as rollback:
        folder = ManagedFolder(
            spark, output_dir, f"edition-{max(edition_numbers, default=0) + 1:08d}"
        )
        rollback.callback(folder.discard)
        base = roll_forward(spark, output_dir, files_dir)
        draft = DraftEdition(
            folder, Location(spark, files_dir or output_dir), rollback, base
        )
        record = draft.record
        ancestors = [base.name, *base.record.get("earlier", ())] if base else []
        record["earlier"] = ancestors[:EARLIER_PER_RECORD]
        if base is not None:
            record |= {key: dict(base.record[key]) for key in ("appended", "needs")}
        with scratch_scope():
            yield draft
        if stamp is not None:
            (folder / f"_{stamp}").touch()
        _require_latest_edition(folder)
        if has_files := "staging" in record:
            # A superseded run may have committed since. Finish it so its files cannot move later.
            roll_forward(spark, output_dir, files_dir)
        (folder / (COMMITTED if has_files else PUBLISHED)).write_whole(
            json.dumps(record)
        )
        rollback.pop_all()
    _require_latest_edition(folder)
    if has_files:
        _finalize_edition(draft, draft.files_dir)
        draft.staging.discard()
    log.info("published %s", folder.uri)


def roll_forward(
    spark: SparkSession, output_dir: str, files_dir: str | None = None
) -> Edition | None:
    """Return the latest edition with a commit record, completing any pending file delivery."""
    committed = (
        e
        for e in _iter_editions(spark, output_dir)
        if e.has(PUBLISHED) or e.has(COMMITTED)
    )
    latest = next(committed, None)
    if latest is not None and latest.has(COMMITTED) and not latest.has(DELIVERED):
        log.warning("finishing the stopped run %s", latest.folder.uri)
        _finalize_edition(latest, Location(spark, files_dir or output_dir))
    return latest


def get_delivery_state(
    spark: SparkSession, output_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Return `Handover.whereabouts` for the current edition, or no rows if it has no files."""
    edition = get_current_edition(spark, output_dir)
    if edition is None or not edition.has(COMMITTED):
        return empty_dataframe(spark, FILE_STATE_SCHEMA)
    return _build_handover(
        edition, Location(spark, files_dir or output_dir)
    ).whereabouts()


def iter_published_editions(spark: SparkSession, output_dir: str) -> Iterator[Edition]:
    """Iterate over published editions, newest first."""
    return (
        edition
        for edition in _iter_editions(spark, output_dir)
        if edition.has(PUBLISHED)
    )


def get_current_edition(spark: SparkSession, output_dir: str) -> Edition | None:
    """Return the latest published edition, or None if nothing has been published yet."""
    return next(iter_published_editions(spark, output_dir), None)


def get_current_version(spark: SparkSession, output_dir: str) -> str:
    """Return the output's current version identifier. Call this before reading the output."""
    return _get_version(get_current_edition(spark, output_dir))


def is_already_published(spark: SparkSession, output_dir: str, stamp: str) -> bool:
    """Return whether the current edition was published with the idempotency key `stamp`."""
    edition = get_current_edition(spark, output_dir)
    return edition is not None and edition.has(f"_{stamp}")


def read_appended(
    spark: SparkSession, output_dir: str, table: str, schema: StructType | str
) -> DataFrame:
    """Read all rows appended to a table by the current edition and its ancestors.

    Fails if a part has been deleted, rather than returning incomplete data.
    """
    edition = get_current_edition(spark, output_dir)
    return _read_relative_parts(
        Location(spark, output_dir), edition.parts(table) if edition else (), schema
    )


def list_obsolete_editions(spark: SparkSession, output_dir: str) -> list[str]:
    """List older editions that are not referenced by any keyed or append-only table.

    Their rows were compacted into later editions, or their run was interrupted. They can be deleted
    once no query is reading them. Returns an empty list if the output has no such tables.
    """
    edition = get_current_edition(spark, output_dir)
    if edition is None or not edition.record["needs"]:
        return []
    root = edition.folder.parent
    referenced = set().union(*edition.record["needs"].values())
    older_names = (
        match[0] for match in _match_edition_names(root) if match[0] < edition.name
    )
    return [f"{root.uri}/{name}" for name in older_names if name not in referenced]


def _read_relative_parts(
    root: Location, parts: Iterable[str], schema: StructType | str
) -> DataFrame:
    return read_parts(root.spark, schema, [f"{root.uri}/{path}" for path in parts])


def _iter_lineage(edition: Edition) -> Iterator[str]:
    """Yield the names of an edition and all its ancestors, newest first.

    If a commit record has no `earlier` key, all older published editions count as ancestors.
    """
    root = edition.folder.parent
    yield edition.name
    while ancestors := edition.record.get("earlier"):
        yield from ancestors
        edition = Edition(root / ancestors[-1])
    if ancestors is None:
        published = iter_published_editions(root.spark, root.uri)
        yield from (other.name for other in published if other.name < edition.name)


def _get_version(edition: Edition | None) -> str:
    return edition.name if edition else NO_VERSION


def _require_latest_edition(folder: Location) -> None:
    if (latest_name := _match_edition_names(folder.parent)[-1][0]) != folder.name:
        raise RunOvertaken(f"{folder.uri} gives way to the later run {latest_name}")


def _write_marker(marker: Location, text: str = "") -> None:
    """Write a marker file, unless another run finalizing the same edition already has."""
    try:
        if not marker.exists():
            marker.write_whole(text)
    except OSError:
        if not marker.exists():
            raise


def _finalize_edition(edition: Edition, files_dir: Location) -> None:
    """Run the remaining archive, publish and delivery steps for a committed edition."""
    handover = _build_handover(edition, files_dir)
    if not edition.has(PUBLISHED):
        previous = get_current_edition(files_dir.spark, edition.folder.parent.uri)
        previous_handover = (
            _build_handover(previous, files_dir)
            if previous and previous.has(COMMITTED)
            else None
        )
        handover.retire(fence=edition.path(PUBLISHED), earlier=previous_handover)
        _write_marker(edition.folder / PUBLISHED, json.dumps(edition.record))
    if not edition.has(DELIVERED):
        resumed = not isinstance(edition, DraftEdition)
        handover.place(resumed=resumed)
        if resumed:
            _report_missing_files(edition, handover)
        _write_marker(edition.folder / DELIVERED)


def _report_missing_files(edition: Edition, handover: Handover) -> None:
    """Record a resumed run's missing files. Only the importer knows whether it consumed them."""
    with materialized(
        handover.whereabouts().where("state = 'gone'").drop("state")
    ) as missing_df:
        if missing_count := missing_df.count():
            report_path = edition.path(UNACCOUNTED)
            missing_df.write.parquet(report_path, mode="append")
            log.warning(
                "%d file(s) were imported or lost since the stop; see %s",
                missing_count,
                report_path,
            )


def _build_handover(edition: Edition, files_dir: Location) -> Handover:
    return Handover(
        manifest=edition.read(MANIFEST, MANIFEST_SCHEMA),
        size=edition.totals(MANIFEST)["paths"],
        staging=f"{files_dir.parent.uri}/{edition.record['staging']}",
        output=files_dir.uri,
        archive=f"{files_dir.uri}{SUPERSEDED_FOLDER}/{edition.name}",
    )


def _iter_editions(spark: SparkSession, output_dir: str) -> Iterator[Edition]:
    root = Location(spark, output_dir)
    return (Edition(root / match[0]) for match in reversed(_match_edition_names(root)))


def _match_edition_names(root: Location) -> list[re.Match]:
    return [
        match for match in map(EDITION_NAME_PATTERN.fullmatch, root.entries()) if match
    ]
