"""Shared fixtures. Set ``TEST_DATA_DIR`` to the directory containing the sample tables."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from funnelworks.session import build_session
from tests.tables import column_types, create_tables, write_rows
from tests.untidy import DirtyDataGenerator


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def without_broadcast(spark: SparkSession) -> SparkSession:
    """Return a session with automatic broadcast joins disabled and a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def untidy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return create_tables(
        tmp_path_factory.mktemp("untidy"), **DirtyDataGenerator(seed=1).tables()
    )


@pytest.fixture
def tables(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that creates a data directory from rows keyed by table name."""
    return lambda **rows_by_table: create_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def frame(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., DataFrame]:
    """Return a factory that creates a DataFrame from a schema and tuples. Dates may be ISO strings."""

    def create_df(schema: str, *rows: tuple) -> DataFrame:
        folder = tmp_path_factory.mktemp("frame")
        write_rows(
            folder,
            schema,
            (dict(zip(column_types(schema), row, strict=True)) for row in rows),
        )
        return spark.read.schema(schema).parquet(str(folder))

    return create_df


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")
