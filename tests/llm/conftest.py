"""Provide the shared SparkSession to all corpus operator tests."""

import pytest


@pytest.fixture(scope="module", autouse=True)
def session(spark):
    return spark
