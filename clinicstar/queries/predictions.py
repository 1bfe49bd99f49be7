"""Train the models on earlier feed data and score the remaining data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clinicstar.functions.clock import timestamp_ntz_literal
from clinicstar.models.cost import CostModel
from clinicstar.models.demand import backtest, daily_demand
from clinicstar.models.frequent_visitors import (
    FrequentVisitorModel,
    build_visit_histories,
)
from clinicstar.models.linkage import link_patients
from clinicstar.models.segments import patient_usage, segment_patients
from clinicstar.operators.frames import cast_decimals_to_double
from clinicstar.queries import MID_2025, clean_feeds, open_lake
from clinicstar.schema import TREATMENTS
from clinicstar.sources.scratch import stage


def treatment_cost_model(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    cutoff: date = MID_2025,
) -> DataFrame:
    """Train a cost model on visits before ``cutoff``, save it and score later treatments."""
    treatments_with_visit = clean_feeds(spark, data_dir).treatments_with_visit
    treatments = stage(treatments_with_visit.select(*TREATMENTS.columns, "start_time"))
    is_train = col("start_time") < timestamp_ntz_literal(cutoff)
    model_path = open_lake(spark, output_root).model("treatment_cost")
    CostModel.fit(treatments.filter(is_train)).save(model_path)
    scored = CostModel.load(spark, model_path).score(treatments.filter(~is_train))
    return cast_decimals_to_double(
        scored.select("treatment_id", "treatment_type", "cost", "predicted_cost")
    )


def frequent_visitor_model(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    cutoff: date = MID_2025,
) -> DataFrame:
    """Score each patient's risk of frequent visits after ``cutoff``, with the actual outcome."""
    visits = stage(
        clean_feeds(spark, data_dir).visits.select("patient_id", "start_time")
    )
    model = FrequentVisitorModel.fit(visits, cutoff)
    model.save(open_lake(spark, output_root).model("frequent_visitors"))
    return model.score(build_visit_histories(visits, cutoff))


def patient_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster patients into segments by utilisation, spending and age."""
    usage = patient_usage(clean_feeds(spark, data_dir))
    return cast_decimals_to_double(segment_patients(usage, segments))


def treatment_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 12, 1),
    days: int = 28,
) -> DataFrame:
    """Forecast daily demand per treatment type from ``first_day``, alongside the actual counts."""
    treatments = clean_feeds(spark, data_dir).treatments_with_visit
    return backtest(daily_demand(treatments), first_day, days)


def probabilistic_patient_linkage(
    spark: SparkSession, data_dir: str, min_probability: float = 0.0
) -> DataFrame:
    """Rank pairs of patient records by predicted match probability.

    All scored pairs are returned by default. Raise ``min_probability`` for fewer pairs to review.
    """
    return link_patients(clean_feeds(spark, data_dir).patients, min_probability)
