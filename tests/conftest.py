"""Shared fixtures: one local Spark session, the table folders, DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from fanlens.session import build_session
from fanlens.sources.tables import SCHEMAS
from fanlens.sources.vocabulary import READ_VOCABULARY_SQL, Value, Vocabulary

DATA_DIR = os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="fanlens-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fanlens-test-ck-"))
    yield session
    session.stop()


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table of ``base_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def assert_same_rows(actual, expected, digits: int = 9, rel: float = 1e-9):
    """Multiset equality of two row lists, floats compared with a tolerance."""
    a = sorted((tuple(_norm(v, 6) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v, 6) for v in r) for r in expected), key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    full_a = sorted((tuple(r) for r in actual), key=lambda r: _key(tuple(_norm(v, 6) for v in r)))
    full_e = sorted((tuple(r) for r in expected), key=lambda r: _key(tuple(_norm(v, 6) for v in r)))
    for ra, re_ in zip(full_a, full_e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            _assert_close(x, y, rel, ra, re_)


def _assert_close(x, y, rel, ra, re_):
    if isinstance(x, (list, tuple)) and isinstance(y, (list, tuple)):
        assert len(x) == len(y), (ra, re_)
        for xi, yi in zip(x, y):
            _assert_close(xi, yi, rel, ra, re_)
        return
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            assert x is None and y is None, (ra, re_)
            return
        assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), (ra, re_)
        return
    assert x == y, (ra, re_)


def table_vocabulary() -> Vocabulary:
    """The vocabulary of the ``vocab_lines`` table."""
    rows = duck(folder("sf0.001")).execute(
        f"SELECT ord, feat_idx, feat, val, feat_label, val_label FROM ({READ_VOCABULARY_SQL})")
    return Vocabulary([Value(*row) for row in rows.fetchall()])
