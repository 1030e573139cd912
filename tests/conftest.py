import itertools
import os
from contextlib import contextmanager

import pytest

from oddwood.session import build_session
from oddwood.sources.folders import Folder
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            # Allow two attempts per task, so that tests can make the first one fail.
            "spark.master": "local[8,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset to expose results that depend on the time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session options for one test and restore them afterwards."""
    original_conf = {}

    def set_options(options):
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def crash_before_commit(monkeypatch):
    """Simulate a crash between writing data and committing it, after a given number of commits."""

    @contextmanager
    def simulate_crash(successful_commits):
        add_marker = Folder.add_marker
        attempts = itertools.count()

        def failing_add_marker(folder, name):
            if next(attempts) >= successful_commits:
                raise OSError("staged crash")
            add_marker(folder, name)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="staged crash"
        ):
            patch.setattr(Folder, "add_marker", failing_add_marker)
            yield

    return simulate_crash


@pytest.fixture(scope="session")
def tables():
    """Return the directory containing the sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory, tables):
    """Create a directory of small edge-case tables alongside the sample forests."""
    data_dir = tmp_path_factory.mktemp("odd tables")
    odd_tables.write(data_dir, tables)
    return str(data_dir)


@pytest.fixture(params=["tables", "odd_folder"])
def any_folder(request):
    """Parametrize a test over the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)
