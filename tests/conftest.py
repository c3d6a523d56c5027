import os
from pathlib import Path

import pytest

from refrain.plans import joins, ranking
from refrain.plans.materialize import temporary_scratch
from refrain.session import build_session, settings
from tests.support import write_tables
from tests.tables import sparse_tables, edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.default.parallelism": "4",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            # On tables this small, whole-stage code generation takes longer than running the stage.
            "spark.sql.codegen.wholeStage": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    with temporary_scratch(session):
        yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def bare_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("bare"), **sparse_tables())


@pytest.fixture
def no_broadcast(spark, monkeypatch):
    """Force small tables through the large-table code paths, including whole-stage code generation."""
    monkeypatch.setattr(joins, "MIN_SLICE_ROWS", 1)
    monkeypatch.setattr(ranking, "SHORT_LIST", 5)
    monkeypatch.setattr(ranking, "SMALL_INPUT_BYTES", -1)
    no_broadcast_conf = {
        joins.BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, no_broadcast_conf | {"spark.sql.codegen.wholeStage": "true"}):
        yield
