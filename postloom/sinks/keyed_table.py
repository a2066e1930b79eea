"""Keyed tables where each load either replaces all rows for its keys or appends to them."""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postloom.operators.joins import lookup_join
from postloom.operators.partitioning import fits_broadcast, measured
from postloom.operators.sieve import bloom_semi_join
from postloom.sinks.editions import (
    DraftEdition,
    Edition,
    get_current_edition,
    get_current_version,
    is_already_published,
    new_edition,
)
from postloom.sinks.merging import PartWeights, plan_compaction
from postloom.storage import empty_dataframe

CHANGED_ROWS = "changed_rows"
COMPACTED_ROWS = "merged_rows"
TABLE_METADATA_FILE = "_contents.json"
# Name of the single partition in a table that is not keyed by snapshot.
WHOLE_TABLE = ""


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that stores each load as an edition containing only the changed rows.

    Reads take each key's rows from the latest load containing that key, so upserts are idempotent.
    If `snapshot` is a key column, each snapshot is a logical partition, and the latest edition
    lists the loads in each. When a partition has more than `merge_after` loads, the most recent are
    compacted into one (see `merging`) without reading or rewriting large older loads or other
    partitions. For skewed keys, set `salt_by` to a column whose values vary within a key.
    """

    spark: SparkSession
    folder: str
    schema: StructType | str
    keys: Sequence[str]
    salt_by: str | None = None
    merge_after: int = 8

    def read(self, where: Column | str = "true") -> DataFrame:
        """Read the current rows of the table.

        `where` is pushed down to the file scan of every load. It must not exclude a key's latest
        load while matching an older one. Filters on key columns are always safe.
        """
        loads = self._contents()["loads"]
        return self._newest(loads, loads, where)

    def read_snapshots(self, snapshots: Iterable[str]) -> DataFrame:
        """Read the given snapshot partitions, skipping loads that did not write to them."""
        return self._newest(self._contents()["loads"], snapshots)

    def sources(self) -> set[str]:
        """Return the `sources` of all loads so far, including fully superseded loads."""
        return set(self._contents()["sources"])

    def version(self) -> str:
        """Return the current table version, which changes with every load."""
        return get_current_version(self.spark, self.folder)

    def upsert(
        self,
        df: DataFrame,
        idempotency_key: str | None = None,
        sources: Iterable[str] = (),
        read_at: str | None = None,
    ) -> DataFrame:
        """Write `df` as a new load, record its `sources`, and return the stored rows.

        Rows derived from the table itself must not be applied twice, so pass an `idempotency_key`
        for them. If the last load has the same key, the write is skipped and that load's rows are
        returned. Such rows must not overwrite a concurrent load either. Pass the `version` they
        were read from as `read_at` to raise `RunOvertaken` if the table has since changed.
        """
        if idempotency_key is not None and is_already_published(
            self.spark, self.folder, idempotency_key
        ):
            return get_current_edition(self.spark, self.folder).read(
                CHANGED_ROWS, self.schema
            )
        with new_edition(self.spark, self.folder, idempotency_key) as edition:
            if read_at is not None:
                edition.must_follow(read_at)
            metadata = _read_table_metadata(edition.base)
            loads, metadata["sources"] = metadata["loads"], sorted(
                {*metadata["sources"], *sources}
            )
            metrics = (
                {"sections": F.collect_set("snapshot")} if self._has_sections else {}
            )
            stored_df = edition.write(CHANGED_ROWS, df, totals=metrics)
            partitions = sorted(
                edition.totals(CHANGED_ROWS).get("sections", [WHOLE_TABLE])
            )
            new_load = edition.as_part(CHANGED_ROWS, len(partitions))
            loads |= self._merged(
                edition, {name: loads.get(name, {}) | new_load for name in partitions}
            )
            edition.rely_on(
                CHANGED_ROWS, (path for parts in loads.values() for path in parts)
            )
            (edition.folder / TABLE_METADATA_FILE).write_text(json.dumps(metadata))
        return stored_df

    @property
    def _has_sections(self) -> bool:
        return "snapshot" in self.keys

    def _contents(self) -> dict:
        return _read_table_metadata(get_current_edition(self.spark, self.folder))

    def _merged(
        self, edition: DraftEdition, loads: Mapping[str, PartWeights]
    ) -> dict[str, PartWeights]:
        """Run any required compactions in a single write and return each partition's loads."""
        retained, to_compact = {}, {}
        for partition, parts in loads.items():
            retained[partition], to_compact[partition] = plan_compaction(
                parts, self.merge_after
            )
        if not (
            partitions := [partition for partition in loads if to_compact[partition]]
        ):
            return retained
        compacted_df = self._compacted(self._newest(to_compact, partitions))
        edition.write(COMPACTED_ROWS, compacted_df.sortWithinPartitions(*self.keys))
        compacted_part = edition.as_part(COMPACTED_ROWS, len(partitions))
        return retained | {
            partition: retained[partition] | compacted_part for partition in partitions
        }

    def _newest(
        self,
        loads: Mapping[str, Iterable[str]],
        partitions: Iterable[str],
        where: Column | str = "true",
    ) -> DataFrame:
        """Read the given partitions, excluding rows superseded by a later load."""
        partitions_by_path = defaultdict(list)
        for partition in partitions:
            for path in loads.get(partition, []):
                partitions_by_path[path].append(partition)

        def read_load(load_index: int, path: str) -> DataFrame:
            load_df = self.spark.read.schema(self.schema).parquet(
                f"{self.folder}/{path}"
            )
            if self._has_sections:
                load_df = load_df.where(
                    F.col("snapshot").isin(partitions_by_path[path])
                )
            return load_df.where(where).withColumn("load", F.lit(load_index))

        if not partitions_by_path:
            return empty_dataframe(self.spark, self.schema)
        df = reduce(
            DataFrame.union,
            (read_load(*entry) for entry in enumerate(sorted(partitions_by_path))),
        )
        return (df if len(partitions_by_path) == 1 else self._in_force(df)).drop("load")

    def _in_force(self, df: DataFrame) -> DataFrame:
        """Keep each key's rows from its latest `load`. For hot keys, only the keys are shuffled."""
        join_keys = [*self.keys, "load"]
        latest_load = F.max("load").over(Window.partitionBy(*self.keys))
        versions_df = df.select(*join_keys).distinct().withColumn("newest", latest_load)
        superseded_df = measured(versions_df.where("load < newest"))
        if self.salt_by is None or fits_broadcast(superseded_df):
            return lookup_join(df, superseded_df, join_keys, "left_anti")
        return bloom_semi_join(
            df, measured(versions_df.where("load = newest")), join_keys, self.salt_by
        )

    def _compacted(self, df: DataFrame) -> DataFrame:
        return df


@dataclass(frozen=True)
class PartialSumTable(KeyedTable):
    """A table of partial sums, where each load appends rows instead of replacing them.

    Loads never need to repeat earlier rows, but they always need an `idempotency_key` to prevent
    double counting. Compaction applies `add_up` to limit the number of partial sums per key.
    """

    add_up: Callable[[DataFrame], DataFrame] = field(kw_only=True)

    def _in_force(self, df: DataFrame) -> DataFrame:
        return df

    def _compacted(self, df: DataFrame) -> DataFrame:
        return self.add_up(df)


def _read_table_metadata(edition: Edition | None) -> dict:
    """Read a table's `loads` and `sources`. Loads listed without a weight default to zero."""
    if edition is None:
        return {"loads": {}, "sources": []}
    metadata = json.loads((edition.folder / TABLE_METADATA_FILE).read_text())
    for partition, parts in metadata["loads"].items():
        if isinstance(parts, list):
            metadata["loads"][partition] = dict.fromkeys(parts, 0)
    return metadata
