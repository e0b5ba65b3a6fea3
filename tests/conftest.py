import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = [
    "fannie_acquisition", "fannie_performance", "freddie_origination", "freddie_performance",
    "applicants", "score_requests", "fannie_performance_update", "funded_applications",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[4]")
               .appName("lienspark-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "6g")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={scratch}/derby")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    path = f"{data_root()}/odd"
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the test data")
    return path


def duckdb_views(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def assert_same_rows(df, con, sql, digits: int = 9):
    """Order-insensitive comparison of a Spark result with a SQL statement's rows."""
    import pandas as pd

    a = df.toPandas()
    b = con.execute(sql).df()
    assert list(a.columns) == list(b.columns)
    for c in a.columns:
        if b[c].dtype.kind == "M" and a[c].dtype.kind == "O":  # dates
            a[c] = pd.to_datetime(a[c]).astype(b[c].dtype)
        if a[c].dtype.kind == "f" or b[c].dtype.kind == "f":
            a[c] = a[c].astype(float).round(digits)
            b[c] = b[c].astype(float).round(digits)
    def as_text(s):
        return s.astype(str)

    a = a.sort_values(list(a.columns), key=as_text).reset_index(drop=True)
    b = b[list(a.columns)].sort_values(list(a.columns), key=as_text).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_dtype=False)
