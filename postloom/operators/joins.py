"""Join a large DataFrame to a lookup table, such as units or totals per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.operators.heavy_keys import KeySample
from postloom.operators.partitioning import fits_broadcast

MAX_SALTS = 100_000
# Struct column of the join keys and salt, identifying the rows that a salted join co-locates.
SALT_BUCKET_COLUMN = "lot"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    salt_by: KeySample | str | None = None,
    in_lots: bool = False,
) -> DataFrame:
    """Perform a null-safe equi-join, keeping one copy of the join keys.

    Spark broadcasts `lookup_df` if it is under the session's broadcast threshold, and shuffles both
    sides otherwise. Null-safe keys force a separate shuffle on each side, even if `lookup_df` was
    just grouped by the same keys, which lets adaptive query execution split skewed partitions.

    With `salt_by`, a shuffle join salts hot keys: their rows are distributed over a number of salts
    proportional to their row count, and only their lookup rows are replicated to each salt. Pass
    the `KeySample` of the input that `df` derives from to detect hot keys without another scan, or
    the name of a column that varies within a key to build a sample for this join only.

    With `in_lots`, a salted join also adds `SALT_BUCKET_COLUMN`. An aggregation whose grouping keys
    include this column then needs no additional shuffle.
    """
    if salt_by is None or fits_broadcast(lookup_df):
        return _null_safe_join(df, lookup_df, keys, how)
    key_sample = KeySample(df, salt_by) if isinstance(salt_by, str) else salt_by
    num_salts_sql = f"least(ceil(key_rows / {key_sample.limit}), {MAX_SALTS}) AS salts"
    hot_keys = F.broadcast(key_sample.heavy_keys(keys).selectExpr(*keys, num_salts_sql))

    def add_salt(side: DataFrame, salt_sql: str) -> DataFrame:
        with_salts = _null_safe_join(side, hot_keys, keys, "left")
        return with_salts.withColumn("salt", F.expr(salt_sql)).drop("salts")

    salted_df = add_salt(
        df, f"pmod(xxhash64({key_sample.salt_by}), coalesce(salts, 1))"
    )
    replicated_df = add_salt(lookup_df, "explode(sequence(0, coalesce(salts, 1) - 1))")
    salted_keys = [*keys, "salt"]
    if not in_lots:
        return _null_safe_join(salted_df, replicated_df, salted_keys, how).drop("salt")
    left, right = (
        side.withColumn(SALT_BUCKET_COLUMN, F.struct(*salted_keys)).drop(*salted_keys)
        for side in (salted_df, replicated_df)
    )
    return (
        left.join(right, SALT_BUCKET_COLUMN, how)
        .select("*", f"{SALT_BUCKET_COLUMN}.*")
        .drop("salt")
    )


def _null_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_matched_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
