"""Run metrics: control totals, long-format (``section``, ``name``, ``value``) tables and single-row documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyward.functions.expressions import named_columns, quoted, named_struct, rows
from tallyward.functions.money import exact_sum
from tallyward.operators.relational import union_all


def compute_control_totals(
    tables: Mapping[str, DataFrame], amount_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute each table's ``row_count`` and ``control_total``, the sum of the first of ``amount_columns`` it has."""

    def select_amounts(name: str, table: DataFrame) -> DataFrame:
        amount = next(
            (column for column in amount_columns if column in table.columns),
            "double(NULL)",
        )
        return table.select(
            *named_columns(table_name=quoted(name), row="1", amount=amount)
        )

    spark = next(iter(tables.values())).sparkSession
    table_names = spark.sql(
        f"SELECT explode(array({', '.join(map(quoted, tables))})) AS table_name"
    )
    unioned = union_all(
        [table_names, *(select_amounts(name, table) for name, table in tables.items())]
    )
    return unioned.groupBy("table_name").agg(
        *named_columns(row_count="count(row)", control_total=exact_sum("amount"))
    )


def aggregate_section(
    df: DataFrame, section: str, name_expr: str, value_expr: str = "count(*)"
) -> DataFrame:
    """Aggregate into a metrics section with one row per distinct value of ``name_expr``."""
    return df.groupBy(*named_columns(section=quoted(section), name=name_expr)).agg(
        *named_columns(value=value_expr)
    )


def unpivot_metrics(wide_metrics: DataFrame, section: str) -> DataFrame:
    """Unpivot a single-row DataFrame into a metrics section with one row per column."""
    entries = (
        named_struct(section=quoted(section), name=quoted(column), value=column)
        for column in wide_metrics.columns
    )
    return wide_metrics.selectExpr(rows(entries))


def nest_records(summary: DataFrame, field_name: str) -> DataFrame:
    """Collect summary rows (one per check, table or claim type) into a sorted array field of a single-row document."""
    return summary.agg(
        *named_columns(**{field_name: "array_sort(collect_list(struct(*)))"})
    )


def nest_sections(
    metrics: DataFrame, sections: Sequence[str], **aggregates: str
) -> DataFrame:
    """Pivot long-format metrics into a single-row document with one field per section and per additional aggregate."""
    entries_template = (
        "array_sort(collect_list(struct(name, value)) FILTER (WHERE section = {}))"
    )
    return metrics.agg(
        *named_columns(
            **{
                section: entries_template.format(quoted(section))
                for section in sections
            },
            **aggregates,
        )
    )
