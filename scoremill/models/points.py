"""Points scorecard: binned characteristics, integer points per bin, a cutoff and decline reasons.

Follows the standard method (Siddiqi, Credit Risk Scorecards, 2006): coarse classing, weight of
evidence (WoE), selection by information value, logistic regression, and scaling by points to double
the odds. Aggregation runs in Spark; only small per-bin results are collected to the driver.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, field, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.functions.scores import MAX_SCORE, MIN_SCORE
from scoremill.models.training import aggregate_training_rows, with_splits
from scoremill.risk.calibration import fit_isotonic_regression
from scoremill.risk.characteristics import unpivot_bins, evidence
from scoremill.schemas import CODES, INTEGER
from scoremill.sources.files import FileStore
from scoremill.warehouse.clean import read_source_tables
from scoremill.warehouse.outcomes import build_application_outcomes
from scoremill.warehouse.store import Warehouse

# 600 points correspond to good:bad odds of 20:1, with 40 points to double the odds (PDO).
POINTS_PER_LOG_ODDS = 40 / math.log(2)
POINTS_AT_EVEN_ODDS = 600 - POINTS_PER_LOG_ODDS * math.log(20)

_MODEL_DIR = "models/points_scorecard"
_OTHER_BIN = "other or missing"


@dataclass(frozen=True)
class Characteristic:
    """A feature binned by ``lower_bounds`` or by categorical ``codes``, with points per bin."""

    name: str
    lower_bounds: list[int] = field(default_factory=list)
    codes: list[str] = field(default_factory=list)
    information_value: float = 0.0
    points: dict[str, int] = field(default_factory=dict)

    def bin(self) -> Column:
        value = F.col(self.name)
        upper_bounds = [bound - 1 for bound in self.lower_bounds[1:]] + [MAX_SCORE]
        bins = [
            F.when(value.between(low, high), f"{low}-{high}")
            for low, high in zip(self.lower_bounds, upper_bounds)
        ]
        bins += [F.when(value == code, code) for code in self.codes]
        return F.coalesce(*bins, F.lit(_OTHER_BIN))

    def value_of_bin(self, bin_values: dict[str, float]) -> Column:
        """Look up each row's bin in ``bin_values``. Sparse bins with no entry get a neutral 0."""
        lookup = F.map_from_arrays(
            F.lit(list(bin_values)), F.lit(list(bin_values.values()))
        )
        return F.coalesce(lookup[self.bin()], F.lit(0))


@dataclass(frozen=True)
class Scorecard:
    """A model that scores an application as ``base_points`` plus the points of its bins.

    Applications with at least ``cutoff`` points are accepted unless their bureau score is below
    ``score_floor``. Few were booked in that range, so the lowest bin would understate their risk.
    """

    base_points: int
    characteristics: list[Characteristic]
    cutoff: int = 0
    score_floor: int = MIN_SCORE

    def is_below_floor(self) -> Column:
        return (F.col("score") < self.score_floor).eqNullSafe(True)

    def points(self) -> Column:
        bin_points = [
            feature.value_of_bin(feature.points) for feature in self.characteristics
        ]
        return sum(bin_points, F.lit(self.base_points)).cast(INTEGER)

    def apply(self, applications_df: DataFrame) -> DataFrame:
        """Add ``points``, ``default_probability``, ``accepted`` and ``decline_reasons``.

        Decline reasons list each characteristic scoring below its maximum, largest shortfall first.
        """
        shortfalls = [
            F.struct(
                (
                    feature.value_of_bin(feature.points) - max(feature.points.values())
                ).alias("lost"),
                F.concat(F.lit(f"{feature.name} is "), feature.bin()).alias("finding"),
            )
            for feature in self.characteristics
        ]
        ranked = F.sort_array(
            F.array(*shortfalls).cast("array<struct<lost int, finding string>>")
        )
        reasons = F.transform(
            F.filter(ranked, lambda entry: entry["lost"] < 0),
            lambda entry: F.format_string(
                "%s (%d points)", entry["finding"], entry["lost"]
            ),
        )
        points = F.col("points")
        is_accepted = (points >= self.cutoff) & ~self.is_below_floor()
        floor_reason = F.when(
            self.is_below_floor(), f"score is below {self.score_floor}"
        )
        good_odds = F.exp((points - POINTS_AT_EVEN_ODDS) / POINTS_PER_LOG_ODDS)
        return applications_df.withColumn("points", self.points()).withColumns(
            {
                "default_probability": 1 / (1 + good_odds),
                "accepted": is_accepted,
                "decline_reasons": F.when(
                    ~is_accepted, F.concat_ws("; ", floor_reason, reasons)
                ),
            }
        )

    def save(self, warehouse: Warehouse) -> None:
        """Save a new model version as a JSON file that a decision system can use without Spark."""
        path = warehouse.new_edition(_MODEL_DIR) + ".json"
        FileStore(warehouse.spark, path).write_text(
            path, json.dumps(asdict(self), indent=2)
        )

    @classmethod
    def load(cls, warehouse: Warehouse) -> Scorecard:
        path = warehouse.latest_edition(_MODEL_DIR)
        payload = json.loads(FileStore(warehouse.spark, path).read_text(path))
        characteristics = [
            Characteristic(**entry) for entry in payload.pop("characteristics")
        ]
        return cls(characteristics=characteristics, **payload)


def fit_scorecard(
    train_df: DataFrame, min_bin_share: float = 0.05, min_iv: float = 0.02
) -> Scorecard:
    """Fit bins and points on booked application outcomes. Use ``with_cutoff`` to set the cutoff.

    A characteristic is selected if its information value is at least ``min_iv`` and higher WoE
    still gives more points in the multivariate fit. If none qualify, all rows get base points.
    The bin for other and missing values needs at least ``min_bin_share`` of the rows to get points.
    """
    weighted_df = aggregate_training_rows(train_df)
    if weighted_df is None:
        return _fit_baseline_scorecard(train_df)
    weighted_df = weighted_df.withColumns(
        {
            "bads": (F.col("weight") * F.col("label")).cast(INTEGER),
            "goods": (F.col("weight") * (1 - F.col("label"))).cast(INTEGER),
        }
    )
    candidates = [
        _fit_score_bins(weighted_df, min_bin_share),
        *_fit_categorical_bins(weighted_df, min_bin_share),
    ]
    counts_df = _count_bins(
        weighted_df, {feature.name: feature.bin() for feature in candidates}
    )
    is_reliable = (F.col("bin") != _OTHER_BIN) | _meets_min_share(
        weighted_df, min_bin_share
    )
    bin_stats = evidence(counts_df.where(is_reliable)).collect()
    iv = {row.characteristic: row.information_value for row in bin_stats}
    woe = {
        name: {r.bin: r.woe for r in bin_stats if r.characteristic == name}
        for name in iv
    }

    selected = [feature for feature in candidates if iv[feature.name] >= min_iv]
    while selected:
        woe_vector = array_to_vector(
            F.array(*[feature.value_of_bin(woe[feature.name]) for feature in selected])
        )
        regression = LogisticRegression(weightCol="weight", regParam=1e-4)
        model = regression.fit(weighted_df.withColumn("features", woe_vector))
        coefficients = model.coefficients.toArray()
        if coefficients.max() >= 0:
            del selected[coefficients.argmax()]
            continue
        scaled = [
            replace(
                feature,
                information_value=iv[feature.name],
                points={
                    bin: _log_odds_to_points(coef * w)
                    for bin, w in sorted(woe[feature.name].items())
                },
            )
            for feature, coef in zip(selected, coefficients)
        ]
        return Scorecard(
            round(POINTS_AT_EVEN_ODDS) + _log_odds_to_points(model.intercept), scaled
        )
    return _fit_baseline_scorecard(train_df)


def with_cutoff(scorecard: Scorecard, outcomes_df: DataFrame) -> Scorecard:
    """Set the floor to the 1st percentile of booked scores, then choose the highest cutoff that
    accepts at least as many applications as were approved, or all that meet the floor.
    """
    (floor,) = (
        outcomes_df.where("activated").agg(F.floor(F.percentile("score", 0.01))).first()
    )
    scorecard = replace(scorecard, score_floor=floor or MIN_SCORE)
    eligible_count = F.count_if(~scorecard.is_below_floor())
    histogram = (
        outcomes_df.groupBy(scorecard.points().alias("points"))
        .agg(eligible_count.alias("eligible"), F.count_if("approved").alias("approved"))
        .collect()
    )
    remaining_approvals = sum(row.approved for row in histogram)
    for row in sorted(histogram, reverse=True):
        remaining_approvals -= row.eligible
        if remaining_approvals <= 0:
            return replace(scorecard, cutoff=row.points)
    return scorecard


def _log_odds_to_points(log_odds_of_default: float) -> int:
    return round(-POINTS_PER_LOG_ODDS * log_odds_of_default)


def _fit_baseline_scorecard(train_df: DataFrame) -> Scorecard:
    row_count, bad_count = train_df.agg(F.count("*"), F.count_if("defaulted")).first()
    log_odds = math.log((bad_count + 0.5) / (row_count - bad_count + 0.5))
    return Scorecard(round(POINTS_AT_EVEN_ODDS) + _log_odds_to_points(log_odds), [])


def _outcome_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("goods", "bads")]


def _meets_min_share(weighted_df: DataFrame, min_share: float) -> Column:
    return (
        F.col("goods") + F.col("bads")
        >= min_share * weighted_df.agg(F.sum("weight")).scalar()
    )


def _count_bins(weighted_df: DataFrame, bins: dict[str, Column]) -> DataFrame:
    return (
        unpivot_bins(weighted_df, bins)
        .groupBy("characteristic", "bin")
        .agg(*_outcome_sums())
    )


def _fit_score_bins(weighted_df: DataFrame, min_share: float) -> Characteristic:
    """Merge isotonic steps into bins that meet ``min_share``, with decreasing default rates."""
    histogram_df = weighted_df.groupBy(F.lit("score").alias("name"), "score").agg(
        *_outcome_sums()
    )
    step_groups = fit_isotonic_regression(histogram_df.dropna(), "name").groupBy(
        "default_probability"
    )
    steps = sorted(
        row[1:] for row in step_groups.agg(F.min("score"), F.sum("booked")).collect()
    )
    remaining = sum(row_count for _, row_count in steps)
    min_bin_size = min_share * remaining
    bin_size = 0
    lower_bounds = [MIN_SCORE]
    for score, row_count in steps:
        if min(bin_size, remaining) >= min_bin_size:
            lower_bounds.append(score)
            bin_size = 0
        bin_size = bin_size + row_count
        remaining = remaining - row_count
    return Characteristic("score", lower_bounds=lower_bounds)


def _fit_categorical_bins(
    weighted_df: DataFrame, min_share: float
) -> list[Characteristic]:
    """Create a bin per code with at least ``min_share`` of the rows (at most 1 / ``min_share``)."""
    counts_df = _count_bins(weighted_df, {name: F.col(name) for name in CODES})
    frequent = counts_df.where(
        F.col("bin").isNotNull() & _meets_min_share(weighted_df, min_share)
    ).collect()
    return [
        Characteristic(
            name, codes=sorted(r.bin for r in frequent if r.characteristic == name)
        )
        for name in CODES
    ]


def points_scorecard_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a scorecard; return each application's points, decision and decline reasons."""
    outcomes_df = with_splits(
        build_application_outcomes(read_source_tables(spark, data_dir))
    )
    scorecard = fit_scorecard(outcomes_df.where(F.col("split") == "train"))
    scorecard = with_cutoff(scorecard, outcomes_df)
    scorecard.save(Warehouse(spark, out_dir))
    return scorecard.apply(outcomes_df).select(
        "application_id",
        "split",
        "defaulted",
        "points",
        "default_probability",
        "accepted",
        "decline_reasons",
    )
