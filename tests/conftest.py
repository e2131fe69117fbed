import pytest
from pyspark.sql import SparkSession

from nudgeworks import schemas
from nudgeworks.operators.shapes import create_small_dataframe
from nudgeworks.session import RECOMMENDED_SETTINGS, overridden
from tests import awkward_shop
from tests.support import LARGE_DATA_SETTINGS, patch_hot_key_thresholds, write_data_dir


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a zone with daylight saving to catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    """Treat small tables like large ones: shuffle joins, many partitions and a few hot keys."""
    with patch_hot_key_thresholds(), overridden(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from dicts using the named table's schema."""
    return lambda name, rows: create_small_dataframe(spark, rows, schemas.TABLES[name])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("awkward"), **awkward_shop.tables())
