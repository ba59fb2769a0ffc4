from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from filmfold.plans import inputs
from filmfold.scale.limits import BROADCAST_BYTES, ROWS_PER_TASK
from filmfold.session import build_session
from tests import samples
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.log.level": "OFF",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.shuffle.partitions": "4",
        # Use a time zone with DST to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[4]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory) -> str:
    """Input tables containing only the small movie and rating samples."""
    input_dir = tmp_path_factory.mktemp("small")
    return write_inputs(
        input_dir, movie_lines=samples.MOVIE_LINES, rating_lines=samples.RATING_LINES
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Input tables covering edge cases: ties, hot keys, nulls, duplicates and boundary values."""
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **samples.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def catalog(spark, small_dir) -> DataFrame:
    return inputs.load_prepared_catalog(spark, small_dir)


@pytest.fixture(params=["awkward", "sample"])
def either_dir(request, awkward_dir, data_root) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.01")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    """Force small inputs through the large-input code paths: shuffle joins and hot-key splitting."""
    settings = {
        BROADCAST_BYTES: 0,
        ROWS_PER_TASK: 50,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_layout(request) -> None:
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcast")
