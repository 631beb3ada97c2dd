from __future__ import annotations

import os

import pytest

from staylens.operators.skew import HOT_KEY_SETTING
from staylens.plans.market import Market
from staylens.session import build_session
from tests.support.markets import make_edge_case_tables, write_market


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny queries that finish before the optimising JIT compiler pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def crowded_spark(spark):
    """Return a session that simulates large tables by disabling broadcast joins and lowering the hot key threshold.

    It also uses a different time zone and ANSI mode, neither of which should affect results.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(HOT_KEY_SETTING, "8")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    session.conf.set("spark.sql.ansi.enabled", "false")
    return session


@pytest.fixture(params=["spark", "crowded_spark"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_market(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_market(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_market(spark, tmp_path_factory):
    """Return a factory that builds a market from lists of rows."""
    return lambda **tables: Market(
        spark, write_market(tmp_path_factory.mktemp("market"), **tables)
    )


@pytest.fixture
def written(spark, monkeypatch):
    """Capture the DataFrames written during a test."""
    written_dfs, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: written_dfs.append(df) or get_writer(df))
    )
    return written_dfs
