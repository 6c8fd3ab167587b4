"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from datetime import date
from pathlib import Path

import pytest

from bondsieve import schemas
from bondsieve.session import build_session
from tests.builders import table
from tests.rough_data import write_fuzzed_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a large, fractional-hour UTC offset to catch results that depend on the time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(small_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("rough")
    write_fuzzed_tables(Path(small_dir), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def holidays(spark):
    """Holiday table with Thursday 4 July 2013 (duplicated) and the following Saturday."""
    days = [date(2013, 7, 4), date(2013, 7, 4), date(2013, 7, 6)]
    return table(spark, schemas.HOLIDAYS, [{"holiday_dt": day} for day in days])
