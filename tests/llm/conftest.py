import uuid

import pytest

from blotter.llm.shipping import ship_package
from blotter.session import new_work_dir


@pytest.fixture(scope="session", autouse=True)
def shipped(spark):
    ship_package(spark)


@pytest.fixture()
def work(spark):
    return new_work_dir(spark, f"test-{uuid.uuid4().hex[:6]}")
