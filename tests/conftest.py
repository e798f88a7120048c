import datetime as dt
import decimal
import math
import os

import pytest

from pricelab.session import build_session

STORED_TABLES = [
    "runs", "categories", "products", "prices", "legacy_prices", "product_categories",
    "search_responses", "sitemap_docs",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "pricelab-tests", {"spark.sql.shuffle.partitions": "8"})
    yield session
    session.stop()


def duck_over(scale: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in STORED_TABLES:
        path = os.path.join(tables_dir(scale), f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck():
    return duck_over("sf0.01")


@pytest.fixture(scope="session")
def duck_odd():
    return duck_over("odd")


def normalize(value):
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, float):
        return None if math.isnan(value) else float(f"{value:.10g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def rows_of_spark(df):
    return sorted((tuple(normalize(v) for v in row) for row in df.collect()), key=repr)


def rows_of_duck(con, sql):
    return sorted((tuple(normalize(v) for v in row) for row in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(got, expected):
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    mismatched = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not mismatched, f"{len(mismatched)} rows differ, first: {mismatched[:3]}"
