"""The arrival-delay risk model job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import risk as RK
from skyledger.plans.model import FlightModel

TEST_FROM = "2026-05-01"


def arrival_delay_risk_model(spark: SparkSession, folder: str, test_from: str = TEST_FROM) -> DataFrame:
    """Fit on legs scheduled before ``test_from`` and score the legs from it on."""
    features = RK.schedule_features(FlightModel(spark, folder).report_input())
    train, test = RK.split_by_date(features.checkpoint(eager=True), test_from)
    return RK.fit_risk_model(train).score(test)
