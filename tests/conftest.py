import os
from collections.abc import Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from settlekit import build_session
from settlekit.operators.skew import HOT_KEY_ROWS_SETTING
from settlekit.session import temporary_settings
from tests.awkward import generate_edge_case_sources
from tests.builders import write_sources

# Test jobs finish before the JVM's optimizing JIT compiler pays off, and Hadoop spawns a process
# for each local file that it writes.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    " -Djdk.lang.Process.launchMechanism=vfork"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a SparkSession in a time zone far from UTC to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark) -> Iterator:
    """Override session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(
            temporary_settings(spark, overrides)
        )


@pytest.fixture
def eager_for_hot_keys(settings) -> None:
    """Treat every key with an eighth of the rows as a hot key, even in tiny datasets."""
    settings({HOT_KEY_ROWS_SETTING: 2})


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_sources(seed=7)
    )


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")
