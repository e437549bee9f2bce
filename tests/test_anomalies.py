"""Tests for outlier detection on synthetic claims."""

from itertools import count

import pytest
from pyspark.sql.functions import expr, lit

from tallyward.operators.claims import anomalies
from tallyward.plans.sql_reports import report_texts
from tallyward.sources.scratch import materialize
from tests import samples
from tests.comparing import values


@pytest.mark.parametrize("amount", ["100.01", "19.99", "0.07", "1234.57"])
def test_equal_amounts_are_not_outliers_regardless_of_partitioning(spark, amount):
    template_df = samples.claims(
        spark,
        {
            "billed_amount": amount,
            "allowed_amount": "0",
            "medicare_benchmark_amount": "0",
        },
    )
    # Merging partitions of this size causes a floating-point error in the mean, giving a nonzero standard deviation.
    partition_size = next(
        num_rows
        for num_rows in count(5000)
        if float(amount) / num_rows * num_rows != float(amount)
    )
    literal_columns = [
        lit(value).alias(name)
        for name, value in template_df.drop("claim_id").first().asDict().items()
    ]
    claims_df = materialize(
        spark.range(0, 4 * partition_size, 1, 4).select(
            expr("string(id) AS claim_id"), *literal_columns
        )
    )
    claims_df.createOrReplaceTempView("claims_clean")
    assert anomalies.with_z_score(claims_df, "billed_amount").select(
        "z_score"
    ).distinct().collect() == [(0,)]
    assert anomalies.find_high_billed_claims(claims_df).isEmpty()
    assert anomalies.find_threshold_candidates(claims_df).isEmpty()
    assert spark.sql(report_texts()["anomaly_threshold_candidates"]).isEmpty()


def test_each_threshold_flags_expected_anomaly_type(spark):
    # A single outlier among n otherwise equal values has a z-score of sqrt(n - 1): 5 for 26 claims, 3 for 10 months.
    baseline_rows = [
        {"service_date": f"2025-{month:02d}-01"} for month in range(1, 11)
    ] * 2
    rows = [
        *baseline_rows,
        {"claim_id": "large", "billed_amount": "9000"},
        *({"provider_id": "denied", "denial_flag": int(i == 0)} for i in range(4)),
        {
            "provider_id": "dear",
            "provider_name": None,
            "medicare_benchmark_amount": "80",
        },
    ]
    candidates_df = anomalies.find_threshold_candidates(samples.claims(spark, *rows))
    assert values(
        candidates_df, "entity_id", "anomaly_type", "metric_value", "round(z_score, 9)"
    ) == {
        "large": ("High billed claim", 9000, 5),
        "denied": ("Provider financial risk", 0, None),
        "dear": ("Provider financial risk", 0.25, None),
        "2025-01-01": ("Monthly PMPM spike", 0.56, 3),
    }
