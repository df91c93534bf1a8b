"""Shared Spark settings for the corpus operator tests."""

from __future__ import annotations

import pytest

from tests.building import setting


@pytest.fixture(autouse=True)
def few_tasks(spark):
    """Use few shuffle partitions, since per-task Python overhead dominates on small inputs."""
    with setting(spark, "spark.sql.shuffle.partitions", "3"):
        yield
