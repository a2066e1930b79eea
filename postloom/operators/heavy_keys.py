"""Detect hot keys, which have too many rows for one task, in a single scan of a table.

The counts are estimates. They only affect how work is partitioned, never the results.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.operators.partitioning import coalesce_if_small, max_rows_per_key
from postloom.storage import materialize

# Only this many of the most frequent keys are listed. Any other has a negligible share of the rows.
MAX_HOT_KEYS = 10_000


@dataclass(frozen=True)
class KeySample:
    """A fixed-rate sample of `rows`, selected by hashing the `salt_by` column.

    That column must vary within a key. A key at the hot-key threshold is sampled about
    `probes_per_key` times. If `kept_columns` is set, those columns of the sample are materialized
    on first use, so further queries on any keys among them do not rescan `rows`. Otherwise, the
    sample is computed within each query, which suits one-off use.
    """

    rows: DataFrame
    salt_by: str
    kept_columns: Sequence[str] = ()
    probes_per_key: int = 1_000
    stored_probes: DataFrame | None = None

    @cached_property
    def limit(self) -> int:
        """The row count above which a key is hot."""
        return max_rows_per_key(self.rows)

    @cached_property
    def weight(self) -> int:
        """The number of input rows that each sampled row represents."""
        return max(self.limit // self.probes_per_key, 1)

    @cached_property
    def probes(self) -> DataFrame:
        if self.stored_probes is not None:
            return self.stored_probes
        sample = self.rows.where(self._is_probe())
        if not self.kept_columns:
            return sample
        return coalesce_if_small(
            materialize(sample.selectExpr(self.salt_by, *self.kept_columns))
        )

    def while_grouping(
        self, keys: Sequence[str], *aggs: Column
    ) -> tuple[Self, DataFrame]:
        """Materialize the sample and aggregate all rows by low-cardinality keys in one scan.

        Each sampled row forms its own group, so the aggregates are partial and need a final
        aggregation.
        """
        sample_struct = F.when(
            self._is_probe(), F.struct(self.salt_by, *self.kept_columns)
        ).alias("probe")
        aggregated = coalesce_if_small(
            materialize(self.rows.groupBy(*keys, sample_struct).agg(*aggs))
        )
        sample = aggregated.where("probe IS NOT NULL").select("probe.*")
        return replace(self, stored_probes=sample), aggregated.drop("probe")

    def heavy_keys(self, keys: Sequence[str]) -> DataFrame:
        """Return up to `MAX_HOT_KEYS` of the hottest keys, with estimated counts in `key_rows`."""
        return (
            self.probes.groupBy(*keys)
            .agg(F.expr(f"count(*) * {self.weight} AS key_rows"))
            .where(f"key_rows > {self.limit}")
            .orderBy(F.desc("key_rows"), *keys)
            .limit(MAX_HOT_KEYS)
        )

    def thinned(self, factor: int) -> DataFrame:
        """Downsample to about one in `factor` of the sampled rows."""
        return self.probes.where(F.xxhash64(self.salt_by) % factor == 0)

    def _is_probe(self) -> Column:
        return F.hash(self.salt_by) % self.weight == 0
