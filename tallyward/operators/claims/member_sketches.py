"""Approximate distinct member counts for any rollup of month and payer.

Distinct counts are not additive, so an exact rollup has to rescan the claims. HyperLogLog sketches can
be merged instead.
"""

from pyspark.sql import DataFrame

from tallyward.functions.expressions import named_columns

# 2^14 registers: at most 16 KB per sketch, and a standard error of about 0.8%.
_HLL_PRECISION = 14


def member_sketches(claims: DataFrame) -> DataFrame:
    """Build a claim count and member sketch per month and payer. IDs are hashed because sketches skip ''."""
    aggregates = named_columns(
        total_claims="count(*)",
        members=f"hll_sketch_agg(xxhash64(member_id), {_HLL_PRECISION})",
    )
    return claims.groupBy("service_month", "payer").agg(*aggregates)


def rollup_member_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up claim counts and estimated distinct members by month and payer, by month, by payer and overall."""
    measures = named_columns(
        rollup_level="array('month_payer', 'month', 'payer', 'all')[grouping_id()]",
        total_claims="sum(total_claims)",
        approx_unique_members="hll_sketch_estimate(hll_union_agg(members))",
    )
    cube_df = sketches.cube("service_month", "payer").agg(*measures)
    return cube_df.select(
        "rollup_level",
        "service_month",
        "payer",
        "total_claims",
        "approx_unique_members",
    )
