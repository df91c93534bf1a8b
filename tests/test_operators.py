"""Test skew-resistant operators against brute-force results on synthetic data with one hot key."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from scoremill.functions.parsing import strict_date
from scoremill.operators.components import connected_components
from scoremill.operators.frames import add_pushdown_barrier, repeat_rows
from scoremill.operators.running import allocate_credits_fifo
from scoremill.operators.sieve import split_by_bloom_filter
from scoremill.operators.skew import salt_join_inputs, salted_join, with_group_totals
from scoremill.operators.temporal import asof_join, compute_trailing_totals
from scoremill.quality.redeliveries import build_correction_log
from scoremill.schemas import APPLICATIONS
from scoremill.sources.inputs import StagingTables
from tests.building import DAY, get_physical_plan, setting, table
from tests.comparing import assert_matches_definition, assert_rows_equal


def generate_skewed_keys(rng: random.Random, count: int) -> list[str | None]:
    return [
        rng.choice(["hot"] * 15 + [None] + [f"k{n}" for n in range(29)])
        for _ in range(count)
    ]


def test_salting_splits_hot_key_into_bounded_buckets(spark):
    keys = generate_skewed_keys(random.Random(1), 6000)
    skewed_df = table(spark, "id long, key string", enumerate(keys))
    lookup_df = table(
        spark, "key string, n int", [("hot", 1), ("k1", 2), ("k1", 3), (None, 4)]
    )

    salted_df, _ = salt_join_inputs(skewed_df, lookup_df, "key")
    max_bucket_size = (
        salted_df.groupBy("key", "_salt").count().agg(F.max("count")).first()[0]
    )
    assert keys.count("hot") > 1900 and max_bucket_size < 300
    assert_rows_equal(
        salted_join(skewed_df, lookup_df, "key"),
        skewed_df.join(lookup_df, "key").collect(),
    )


def test_salted_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        salted_join(
            table(spark, "key int", [(1,)]), table(spark, "key long", [(1,)]), "key"
        )


def test_asof_join_returns_latest_state_even_if_null(spark):
    rng = random.Random(2)
    events = [
        (i, k, rng.choice([None, *range(20)]))
        for i, k in enumerate(generate_skewed_keys(rng, 900))
    ]
    states = {
        (key, rng.randrange(20)): rng.choice([None, 1, 2])
        for key in generate_skewed_keys(rng, 60)
    }

    expected = []
    for event_id, key, event_time in events:
        state_times = [
            t
            for k, t in states
            if key and k == key and event_time is not None and t <= event_time
        ]
        if state_times:
            expected.append(
                (
                    event_id,
                    key,
                    event_time,
                    max(state_times),
                    states[key, max(state_times)],
                )
            )
    states_df = table(
        spark, "key string, since int, v int", [(*k, v) for k, v in states.items()]
    )
    events_df = table(spark, "id int, key string, at int", events)
    assert_rows_equal(asof_join(events_df, states_df, "key", "at", "since"), expected)


@pytest.mark.parametrize("days_back", [0, 3, None])
def test_trailing_totals(spark, days_back):
    rng = random.Random(3)
    days = [DAY + timedelta(n) for n in range(12)]
    events = [
        (k, rng.choice([None, *days]), rng.randrange(9))
        for k in generate_skewed_keys(rng, 300)
    ]
    probes = [(key, rng.choice(days)) for key in generate_skewed_keys(rng, 60)]

    def expected_total(key, day):
        window_start = date.min if days_back is None else day - timedelta(days_back)
        values = [
            v
            for k, d, v in events
            if key and k == key and d and window_start <= d <= day
        ]
        return sum(values) if values else None

    totals_df = compute_trailing_totals(
        table(spark, "key string, day date", probes),
        table(spark, "key string, day date, value long", events),
        "key",
        "day",
        ["value"],
        days_back,
    )
    assert_rows_equal(totals_df, [(*probe, expected_total(*probe)) for probe in probes])


def test_fifo_allocation_across_partitions_of_hot_key(spark):
    rng = random.Random(4)
    debits = [
        (k, n, rng.randint(1, 4))
        for n, k in enumerate(generate_skewed_keys(rng, 900))
        if k
    ]
    credits = [
        (k, rng.randrange(30), rng.randint(1, 12))
        for k in generate_skewed_keys(rng, 280)
        if k
    ]

    expected, cumulative_debits = [], Counter()
    for key, number, amount in debits:
        cumulative_debits[key] += amount
        key_credits = [(ts, value) for k, ts, value in credits if k == key]
        covered_times = [
            t
            for t, _ in key_credits
            if sum(v for ts, v in key_credits if ts <= t) >= cumulative_debits[key]
        ]
        total_credit = sum(value for _, value in key_credits)
        expected.append(
            (
                key,
                number,
                amount,
                cumulative_debits[key],
                total_credit,
                min(covered_times, default=None),
            )
        )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        allocated_df = allocate_credits_fifo(
            table(spark, "key string, number int, amount long", debits),
            table(spark, "key string, at int, amount long", credits),
            key="key",
            order=["number"],
            time="at",
        )
    assert_rows_equal(allocated_df, expected)


def test_correction_log_matches_reference_across_partitions(spark, odd_book):
    staged_df = StagingTables(spark, odd_book)[APPLICATIONS]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        log_df = build_correction_log(staged_df, APPLICATIONS)
    assert_matches_definition(log_df, "application_correction_log", odd_book)


@pytest.mark.parametrize("edges_per_task", [0, 20, 10_000])
def test_connected_components_on_chain_star_and_small_graphs(spark, edges_per_task):
    chain = random.Random(5).sample(range(60), 60)
    edges = [*pairwise(chain), *[(100, n) for n in range(101, 140)]]
    edges += [(200, 201), (201, 200), (200, 201), (300, 300), (400, None)]

    components_df = connected_components(
        table(spark, "a long, b long", edges), edges_per_task
    )
    members = defaultdict(list)
    for node, component in components_df.collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == [
        [*range(60)],
        [*range(100, 140)],
        [200, 201],
    ]


def test_repeat_rows_across_block_boundaries(spark):
    repeat_counts = [(1,), (4096,), (4097,), (10_000,)]
    repeated_df = repeat_rows(table(spark, "n long", repeat_counts), F.col("n"))
    assert_rows_equal(
        repeated_df.groupBy("n").count(), [(n, n) for (n,) in repeat_counts]
    )


def test_pushdown_barrier_prevents_reparsing_in_filter(spark):
    dates_df = spark.range(3).select(
        strict_date(F.col("id").cast("string")).alias("day")
    )
    assert (
        get_physical_plan(
            add_pushdown_barrier(dates_df).where("day > '2024-01-01'")
        ).count("RLIKE")
        == 1
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).select(F.nullif("id", F.lit(5)).alias("key"))
    keys_df = table(
        spark, "key int", [(None,), *[(number,) for number in range(0, 20_000, 2)]]
    )
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df)
    assert unmatched_df.intersect(keys_df).isEmpty()
    assert 10_001 <= candidates_df.count() == 100_000 - unmatched_df.count() < 10_020


def test_group_totals_are_added_to_all_rows_including_null_keys(spark):
    rows = [
        (key, number)
        for number, key in enumerate(generate_skewed_keys(random.Random(21), 500))
    ]
    totals = Counter()
    for key, number in rows:
        totals[key] += number
    df = table(spark, "key string, number long", rows)
    assert None in totals
    assert_rows_equal(
        with_group_totals(df, ["key"], total=F.sum("number")),
        [(key, number, totals[key]) for key, number in rows],
    )
