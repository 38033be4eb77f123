import os
from pathlib import Path

import pytest

from tests.support.tables import SampleDataset
from tests.support.town import build_town
from zonewise.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny stages, for which the optimizing JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Without the native Hadoop library, writing any local file or directory spawns a subprocess.
        "spark.driver.defaultJavaOptions": "-Djdk.lang.Process.launchMechanism=VFORK",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # A time zone with daylight saving time exposes accidental use of timezone-aware timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Allow one retry per task, since a cluster would also retry failed tasks.
    return build_session("local[*,2]", spark_conf)


@pytest.fixture(scope="session")
def city():
    """Medium-sized sample dataset (scale factor 0.01)."""
    return SampleDataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def town(tmp_path_factory):
    """Small handwritten dataset with a few rows per table, mostly edge cases."""
    return build_town(tmp_path_factory.mktemp("town"))
