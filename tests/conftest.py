import os
import tempfile
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["positions", "amounts", "users", "messages", "message_users", "retweets", "csv_lines", "reading_arrivals"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("stockwave-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stockwave-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


def table_sets(data_root):
    """The correctness scale and, when present, the small copy with odd rows."""
    roots = [os.path.join(data_root, "sf0.01")]
    odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        roots.append(odd)
    return roots


def duck(root):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral() else value
    return value


def rows_of(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def sql_rows(con, sql):
    return Counter(tuple(norm(v) for v in r) for r in con.execute(sql).fetchall())


def frame(spark, text, schema):
    """A DataFrame from CSV-like text: one row per line, empty field = NULL."""
    from decimal import Decimal as D

    from pyspark.sql import types as T

    st = spark.createDataFrame([], schema).schema if isinstance(schema, str) else schema
    rows = []
    for line in text.strip().splitlines():
        fields = line.split(",")
        row = []
        for f, field in zip(fields, st.fields):
            if f == "":
                row.append(None)
            elif isinstance(field.dataType, (T.LongType, T.IntegerType)):
                row.append(int(f))
            elif isinstance(field.dataType, T.DecimalType):
                row.append(D(f))
            else:
                row.append(f)
        rows.append(tuple(row))
    return spark.createDataFrame(rows, st)
