import contextlib
import io
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

LINE_SCHEMA = ("line_id bigint, source_id bigint, batch_id bigint, line_no bigint, value string, raw binary, "
               "seen_at timestamp, loaded_at timestamp")


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC").getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not (sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def plan_of():
    """The text of a DataFrame's physical plan."""
    def text(df) -> str:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
        return out.getvalue()
    return text


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def values_frame(spark, values):
    """A corpus of the given values, line_id from 1 in order, one source."""
    rows = [(i + 1, 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, source_id bigint, value string")


# Made-up password-like values for the tests; none is a real credential.
EDGE_VALUES = ["123456", "password", "abc123", "qwerty", "asdf",
               "Tr0ub4dor&3", "i love you", "love", "lovelove", "love  love",
               "", "!!!", "pass_word1", "01234", "niño",
               "a😀b", 'say"hi"', "abcdefghijklmnop", "abcdefghijklmnopq", "123456"]


@pytest.fixture()
def edge(spark):
    return values_frame(spark, EDGE_VALUES)
