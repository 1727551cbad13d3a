import os

import pytest

from ledgerline.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="ledgerline-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return DATA_DIR


@pytest.fixture(scope="session")
def small(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_dir):
    return f"{data_dir}/odd"
