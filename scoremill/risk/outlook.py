"""Markov chain projections of delinquency and credit loss from each scorecard's roll rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.accounts.balances import amount_owed, get_spend_and_payment_totals
from scoremill.functions.collections import array_sum
from scoremill.functions.ratios import money_total, zero_if_null
from scoremill.operators.frames import join_null_safe
from scoremill.risk.arrears import STATES, arrears_state, count_monthly_transitions
from scoremill.schemas import DELINQUENCY, INTEGER, DOUBLE, FeedTables
from scoremill.warehouse.clean import read_source_tables
from scoremill.warehouse.current import current
from scoremill.warehouse.outcomes import booked_accounts


def build_markov_chains(transitions: DataFrame) -> DataFrame:
    """Build a Markov chain for each scorecard version with observed transitions.

    ``book`` holds the closing account counts and ``chances`` the transition matrix, both as arrays
    in ``STATES`` order. A state with no observed outgoing transitions is treated as absorbing.
    """

    def count_accounts(from_state: str, to_state: str | None) -> Column:
        is_match = (F.col("from_state") == from_state) & F.col("to_state").eqNullSafe(
            to_state
        )
        return zero_if_null(F.sum(F.when(is_match, F.col("accounts")))).cast(DOUBLE)

    def normalize_row(counts: Column, from_index: Column) -> Column:
        return F.transform(
            counts,
            lambda count, to_index: F.coalesce(
                F.try_divide(count, array_sum(counts)),
                (from_index == to_index).cast(DOUBLE),
            ),
        )

    count_matrix = F.array(
        *[F.array(*[count_accounts(a, b) for b in STATES]) for a in STATES]
    )
    closing_counts = F.array(*[count_accounts(state, None) for state in STATES])
    return (
        transitions.groupBy("scorecard_version")
        .agg(
            count_matrix.alias("moves"),
            closing_counts.alias("book"),
            F.count("to_state").alias("observed"),
        )
        .where(F.col("observed") > 0)
        .select(
            "scorecard_version",
            "book",
            F.transform("moves", normalize_row).alias("chances"),
        )
    )


def project_portfolio(chains: DataFrame, months: int = 12) -> DataFrame:
    """Project the expected account count per state for each month from 0 to ``months``."""

    def append_next_month(acc: Column, _month: Column) -> Column:
        state_counts = F.element_at(acc, -1)

        def compute_next_count(_count: Column, to_index: Column) -> Column:
            return array_sum(
                F.zip_with(
                    state_counts, "chances", lambda count, row: count * row[to_index]
                )
            )

        return F.concat(acc, F.array(F.transform(state_counts, compute_next_count)))

    initial = F.array("book").cast("array<array<double>>")
    projections = F.aggregate(
        F.array_repeat(F.lit(0), months), initial, append_next_month
    )
    return chains.select(
        "scorecard_version", F.posexplode(projections).alias("step", "book")
    ).select(
        "scorecard_version",
        F.col("step").cast(INTEGER).alias("months_ahead"),
        _explode_by_state(F.col("book"), "expected_accounts"),
    )


def compute_default_probabilities(chains: DataFrame, months: int = 12) -> DataFrame:
    """Compute each state's probability of being in default at any point within ``months``."""
    default_indicator = F.lit([float(state == "default") for state in STATES]).cast(
        "array<double>"
    )

    def step_backward(next_probs: Column, _month: Column) -> Column:
        def compute_state_probability(row: Column, is_default: Column) -> Column:
            return F.greatest(
                is_default, array_sum(F.zip_with(row, next_probs, lambda a, b: a * b))
            )

        return F.zip_with("chances", default_indicator, compute_state_probability)

    default_probs = F.aggregate(
        F.array_repeat(F.lit(0), months), default_indicator, step_backward
    )
    return chains.select(
        "scorecard_version", _explode_by_state(default_probs, "default_probability")
    )


def expected_loss(
    source_tables: FeedTables, loss_given_default: float, months: int = 12
) -> DataFrame:
    """Compute exposure and expected loss per scorecard version and latest arrears state.

    All booked accounts are included; those without a snapshot are treated as current. Accounts in
    credit have zero exposure. The loss is null for versions with no observed transitions.
    """
    exposures = (
        booked_accounts(source_tables, ["scorecard_version"])
        .join(current(source_tables[DELINQUENCY], DELINQUENCY), "account_id", "left")
        .join(get_spend_and_payment_totals(source_tables), "account_id", "left")
        .groupBy("scorecard_version", arrears_state().alias("state"))
        .agg(
            F.count("*").alias("accounts"),
            money_total(F.sum(amount_owed())).alias("exposure"),
        )
    )
    default_probs = compute_default_probabilities(
        build_markov_chains(count_monthly_transitions(source_tables)), months
    )
    loss = F.col("exposure") * F.col("default_probability") * loss_given_default
    joined_df = join_null_safe(
        exposures, default_probs, ["scorecard_version", "state"], "left"
    )
    return joined_df.withColumn("expected_loss", loss)


def _explode_by_state(values: Column, value_col: str) -> Column:
    return F.explode(F.map_from_arrays(F.lit(STATES), values)).alias("state", value_col)


def delinquency_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each scorecard's account counts per arrears state for the next twelve months."""
    return project_portfolio(
        build_markov_chains(
            count_monthly_transitions(read_source_tables(spark, data_dir))
        )
    )


def expected_credit_loss(
    spark: SparkSession, data_dir: str, loss_given_default: float = 0.8
) -> DataFrame:
    """Report the twelve-month expected credit loss on current balances, per scorecard and state.

    ``loss_given_default`` is an assumption; ``realised_losses`` reports the observed value.
    """
    return expected_loss(read_source_tables(spark, data_dir), loss_given_default)
