from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths on small inputs: disable broadcast joins and salt hot keys."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.postloom.maxRowsPerKey": "8",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
