"""Equal-width histograms."""

from pyspark.sql import DataFrame

from tallyward.functions.expressions import double_literal, named_columns
from tallyward.functions.money import difference
from tallyward.operators.relational import broadcast_if_small, union_all
from tallyward.sources.scratch import materialize

# Floating-point tolerance, in bin widths. A value this close to a bin edge is treated as lying on it.
_EDGE_TOLERANCE = 1e-10


def build_histograms(df: DataFrame, bin_count: str) -> DataFrame:
    """Bin the ``value`` column of each ``series``, returning one row per bin, including empty bins.

    ``bin_count`` is a number or an aggregate expression over the series. Bins are half-open, ``[start, end)``,
    except the last, which includes its end. A constant series uses the range ``[value - 0.5, value + 0.5]``.
    """
    df = materialize(df.select("series", "value").dropna())
    padding = "if(min(value) = max(value), 0.5D, 0D)"
    ranges = df.groupBy("series").agg(
        *named_columns(
            low=f"min(value) - {padding}",
            high=f"max(value) + {padding}",
            bins=f"int({bin_count})",
        )
    )
    ranges = broadcast_if_small(ranges)
    offset = f"{difference('value', 'low')} * bins / {difference('high', 'low')}"
    bin_number = (
        f"least(int(floor({offset} + {double_literal(_EDGE_TOLERANCE)})) + 1, bins)"
    )
    binned = df.join(ranges, "series").select(
        *ranges.columns, *named_columns(bin_number=bin_number, hits="1")
    )
    all_bins = ranges.select(
        "*", *named_columns(bin_number="explode(sequence(1, bins))", hits="0")
    )
    counts = (
        union_all([binned, all_bins])
        .groupBy(*ranges.columns, "bin_number")
        .agg(*named_columns(value_count="sum(hits)"))
    )
    edges = named_columns(
        bin_start="low + (high - low) * (bin_number - 1) / bins",
        bin_end="if(bin_number = bins, high, low + (high - low) * bin_number / bins)",
    )
    return counts.select("series", "bin_number", *edges, "value_count")
