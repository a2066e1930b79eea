"""Helpers for reading and comparing job results."""

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from postloom.sinks.editions import get_current_edition
from tests.support.tables import TABLE_SCHEMAS, build_arrow_table


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset of tuples, ignoring order but preserving duplicate counts."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(map(tuple, rows))


def run_sql(query: str, source: str | Mapping[str, list[dict]]) -> pa.Table:
    """Run a DuckDB query against an input directory or in-memory tables given as rows."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            if isinstance(source, str):
                table_path = Path(source) / f"{name}.parquet"
                file_pattern = (
                    table_path / "*.parquet" if table_path.is_dir() else table_path
                )
                conn.read_parquet(str(file_pattern)).create_view(name)
            else:
                conn.register(name, build_arrow_table(name, source.get(name, [])))
        return pa.table(conn.sql(query))


def get_current_edition_dir(spark: SparkSession, output_dir: str) -> Path:
    return Path(output_dir) / get_current_edition(spark, output_dir).name


def read_current_table(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """Read a table from the current edition."""
    return get_current_edition(spark, output_dir).read(table)


def compute_file_digests(directory: Path | str) -> dict[str, str]:
    """Return the SHA-256 digest of every file under a directory, keyed by relative path."""
    return {
        str(file.relative_to(directory)): hashlib.sha256(file.read_bytes()).hexdigest()
        for file in Path(directory).rglob("*")
        if file.is_file()
    }


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle exchange in the query plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
