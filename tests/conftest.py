"""Shared fixtures: one local session per test run, with its checkpoint folder
in a fresh temporary directory, and the folder of test tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

# Python workers import the library from the checkout too
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [
    os.path.dirname(os.path.dirname(os.path.abspath(__file__))), os.environ.get("PYTHONPATH")]))

from kelp.session import local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="kelp-tests-")
    session = local_session(cores=4, shuffle_partitions=4,
                            checkpoint_dir=os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (``TEST_DATA_DIR``)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="kelp-run-")


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(df, digits=6):
    """Rows of a Spark DataFrame as sorted tuples (floats rounded)."""
    out = [tuple(_norm(v, digits) for v in r) for r in df.collect()]
    return sorted(out, key=repr)


def assert_same_rows(actual, expected, digits=6):
    a = sorted([tuple(_norm(v, digits) for v in r) for r in actual], key=repr)
    e = sorted([tuple(_norm(v, digits) for v in r) for r in expected], key=repr)
    assert len(a) == len(e), f"{len(a)} rows != {len(e)} rows"
    for x, y in zip(a, e):
        assert x == y, f"{x} != {y}"
