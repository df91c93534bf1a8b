"""Tests that intermediate results are cleaned up on scope exit without affecting other data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import DataFrame

from scoremill.session import materialize, run_concurrently
from scoremill.sources.files import FileStore, temporary_steps
from scoremill.streaming.jobs import REPLAY_BATCHES, StreamJob


def is_stored(step: DataFrame) -> bool:
    path = step.inputFiles()[0]
    return FileStore(step.sparkSession, path).exists(path)


def test_scope_cleans_up_only_its_own_intermediate_results(spark, tmp_path):
    materialize_df = partial(materialize, spark.range(3, numPartitions=1))
    existing_df = materialize_df()
    with temporary_steps(spark), ThreadPoolExecutor(max_workers=1) as executor:
        scoped_dfs = [
            materialize_df(),
            *run_concurrently(spark, [materialize_df, materialize_df]),
        ]
        with temporary_steps(spark):
            nested_df = materialize_df()
        assert all(map(is_stored, scoped_dfs)) and not is_stored(nested_df)
        named_df = materialize_df(str(tmp_path / "result"))
        unrelated_df = executor.submit(materialize_df).result()
    assert not any(map(is_stored, scoped_dfs))
    assert [
        df.count() for df in (existing_df, named_df, unrelated_df, materialize_df())
    ] == [3] * 4


def test_scope_cleans_up_intermediate_results_on_failure(spark):
    with pytest.raises(OSError, match="made-up outage"), temporary_steps(spark):
        intermediate_df = materialize(spark.range(3, numPartitions=1))
        raise OSError("made-up outage")
    assert not is_stored(intermediate_df)


def test_stream_cleans_up_intermediate_results_of_completed_batches(spark, warehouse):
    intermediate_dfs = []

    class MaterializingJob(StreamJob):
        name = "storing"

        def prepare(self, stream):
            return stream

        def absorb(self, df, batch):
            intermediate_dfs.append(materialize(df))

        def result(self):
            return spark.range(0)

    MaterializingJob(warehouse).replay(spark.range(REPLAY_BATCHES, numPartitions=1))
    assert list(map(is_stored, intermediate_dfs)) == [False] * REPLAY_BATCHES
