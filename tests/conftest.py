import os
import re

import pytest

from waypost.session import build_session
from waypost.storage import StoragePath


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "waypost-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Avoid writing a checksum file for each of the many small files.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            # Tune for thousands of tiny tasks: small memory pages and C1-only JIT compilation.
            "spark.driver.memory": "3g",
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the sample tables at several scales."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a runner that fails a job after an edition is written but before it is committed.

    ``pattern`` is a regex searched for in the commit marker's path, e.g.
    ``details/edition=00000002``.
    """

    def run(pattern, job, *args, **kwargs):
        original_touch = StoragePath.touch

        def failing_touch(marker):
            if "_FINISHED" in marker.path and re.search(pattern, marker.path):
                raise RuntimeError("stopped by the test")
            original_touch(marker)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(StoragePath, "touch", failing_touch)
            job(*args, **kwargs)

    return run
