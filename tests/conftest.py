from __future__ import annotations

import os

import pytest

from layerhouse.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session(master="local[4]", app_name="layerhouse-tests", shuffle_partitions=8,
                      extra={"spark.driver.memory": "4g"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR names no test data folder")
    return root


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)
