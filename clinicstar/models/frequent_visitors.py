"""Predict which patients will be frequent visitors in the coming months.

The model is trained on a snapshot taken one horizon before the cutoff, with features as of that
date and labels from the period up to the cutoff. No data on or after the cutoff is used.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    col,
    count_if,
    least,
    lit,
    log1p,
    try_divide,
    when,
)

from clinicstar.functions.clock import month_index, timestamp_ntz_literal
from clinicstar.operators.frames import sum_or_zero
from clinicstar.plans.star import VISIT_THRESHOLD
from clinicstar.sources.scratch import stage

HORIZON_MONTHS = 6

# Features look back at most a year, so that they are consistent between training and scoring.
_LOOKBACK_MONTHS = (1, 3, 6, 12)


def build_visit_histories(
    visits: DataFrame,
    cutoff: date,
    horizon: int = HORIZON_MONTHS,
    threshold: int = VISIT_THRESHOLD,
) -> DataFrame:
    """Return one row per patient with a visit before the month of ``cutoff``.

    ``features`` and ``prior_visits`` cover the period before that month. The ``became_frequent``
    label covers the ``horizon`` months starting with it.
    """
    month_offset = month_index(lit(cutoff)) - month_index(col("start_time"))
    monthly_counts = visits.groupBy(
        "patient_id", month_offset.alias("months_ago")
    ).count()
    lag = col("months_ago")
    count = col("count")
    max_lag = max(_LOOKBACK_MONTHS)
    recent_counts = [
        sum_or_zero(when(lag.between(1, span), count)) for span in _LOOKBACK_MONTHS
    ]
    tenure_months = least(F.max(lag), lit(max_lag))
    features = [
        *recent_counts,
        try_divide(recent_counts[-1], tenure_months),
        F.max(when(lag.between(1, max_lag), count).otherwise(0)),
        count_if(lag.between(1, max_lag) & (count > threshold)),
        least(F.min(when(lag >= 1, lag)), lit(max_lag)),
    ]
    histories = monthly_counts.groupBy("patient_id").agg(
        F.sum(when(lag >= 1, count)).alias("prior_visits"),
        bool_or(lag.between(1 - horizon, 0) & (count > threshold)).alias(
            "became_frequent"
        ),
        array([log1p(feature) for feature in features]).alias("features"),
    )
    return histories.filter("prior_visits > 0")


@dataclass(frozen=True)
class FrequentVisitorModel:
    """A logistic regression on the features from ``build_visit_histories``."""

    regression: LogisticRegressionModel

    @classmethod
    def fit(
        cls,
        visits: DataFrame,
        cutoff: date,
        horizon: int = HORIZON_MONTHS,
        threshold: int = VISIT_THRESHOLD,
    ) -> "FrequentVisitorModel":
        year, month = divmod(cutoff.year * 12 + cutoff.month - 1 - horizon, 12)
        past_visits = visits.filter(col("start_time") < timestamp_ntz_literal(cutoff))
        snapshot = build_visit_histories(
            past_visits, date(year, month + 1, 1), horizon, threshold
        )
        examples = snapshot.select(col("became_frequent").cast("double"), "features")
        # One neutral example per class keeps the fit well defined if either class is missing.
        neutral = array_repeat(lit(1.0), len(_LOOKBACK_MONTHS) + 4)
        prior = visits.sparkSession.range(0, 2, numPartitions=1).select("id", neutral)
        training = stage(examples.union(prior)).withColumn(
            "features", array_to_vector("features")
        )
        estimator = LogisticRegression(
            labelCol="became_frequent", regParam=0.001, tol=1e-4
        )
        return cls(estimator.fit(training))

    @classmethod
    def load(cls, path: str) -> "FrequentVisitorModel":
        return cls(LogisticRegressionModel.load(path))

    def save(self, path: str) -> None:
        self.regression.write().overwrite().save(path)

    def score(self, histories: DataFrame) -> DataFrame:
        """Replace ``features`` with ``risk_score``, the predicted frequent-visitor probability."""
        vectors = histories.withColumn("features", array_to_vector("features"))
        risk = vector_to_array("probability")[1].alias("risk_score")
        return self.regression.transform(vectors).select(
            *histories.drop("features").columns, risk
        )
