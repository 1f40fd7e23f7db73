import pytest

from leadsmith.session import WorkTables


@pytest.fixture
def work(spark):
    return WorkTables(spark, "test")
