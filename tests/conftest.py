from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from nightmiles.session import build_local_session
from tests import awkward_data
from tests.support import add_rows, utc_timestamp


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with a 30-minute DST shift to catch zone-dependent results."""
    settings = {
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
        "spark.sql.shuffle.partitions": "4",
    }
    session = build_local_session(8, settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory of edge cases and malformed rows."""
    data_dir: Path = tmp_path_factory.mktemp("awkward")
    awkward_data.write(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def hub_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write synthetic readings around a night cutoff for a 100-wheel hub and two one-wheel devices."""
    data_dir: Path = tmp_path_factory.mktemp("hub")
    rows = [
        awkward_data.make_raw_reading(
            device_id,
            f"2024-03-01T{hour}:{minute:02d}:{wheel % 7:02d}Z",
            1 + (minute + wheel) % 12,
            utc_timestamp(f"2024-03-01 {hour}:00"),
        )
        for wheel, device_id in enumerate([awkward_data.HUB_ID] * 100 + [2, 3])
        for hour in (15, 16)
        for minute in range(60)
    ]
    for batch in (rows[::2], rows[1::2]):
        add_rows(data_dir, "readings", batch)
    return str(data_dir)
