import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    # spark.checkpoint.dir is left to the environment; the library takes a
    # temporary folder of its own only when it is unset.
    session = (SparkSession.builder.master("local[8]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.path.dirname(os.environ["TEST_DATA_DIR"].rstrip("/")), "odd") \
        if not os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], "odd")) \
        else os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="session")
def con(data_dir):
    from tests.helpers import duck

    return duck(data_dir)


@pytest.fixture(scope="session")
def quick_model(spark, data_dir):
    """A model of a few trees over all features, for tests of how rows are scored and not how well."""
    from loanlens.plans import model

    matrix, prep = model.training_features(spark, data_dir)
    return model.fit_bundle(matrix, prep, {"maxIter": 5, "maxDepth": 3})
