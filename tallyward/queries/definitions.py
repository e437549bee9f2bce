"""DuckDB SQL reference implementations of the queries, used to validate the Spark plans.

Each statement references raw tables and the results of other statements by name.
"""

import re
from collections.abc import Mapping
from functools import cache
from importlib.resources import files

_ALL_DELIVERIES_OVERRIDE = {"curated_resources": "delivered_resources"}
# These jobs run the same query logic on different inputs. Each entry maps a statement to its replacement.
_INPUT_OVERRIDES = {
    "fhir_bronze_silver_run": _ALL_DELIVERIES_OVERRIDE,
    "fhir_gold_run": _ALL_DELIVERIES_OVERRIDE,
    "fhir_analytics_run": dict.fromkeys(
        ("claims_clean", "claims_benchmarked"), "repriced_fhir_claims"
    ),
}


@cache
def statements() -> Mapping[str, str]:
    """Load every statement in the ``sql`` directory, keyed by result name."""
    sql_files = sorted(
        files(__package__).joinpath("sql").iterdir(), key=lambda file: file.name
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def _resolve_dependencies(name: str, sql_by_name: Mapping[str, str]) -> dict[str, str]:
    """Return the named statement and its transitive dependencies in topological order."""
    dependencies: dict[str, str] = {}
    for source in dict.fromkeys(
        re.findall(r"\b(?:FROM|JOIN) (\w+)", sql_by_name[name])
    ):
        if source in sql_by_name and source not in dependencies:
            dependencies |= _resolve_dependencies(source, sql_by_name)
    return dependencies | {name: sql_by_name[name]}


def build_standalone_sql(
    name: str, extra_statements: Mapping[str, str] | None = None
) -> str:
    """Build SQL for a bundled or extra statement, with its dependencies as CTEs so it needs only the raw tables."""
    sql_by_name = {**statements(), **(extra_statements or {})}
    sql_by_name |= {
        original: sql_by_name[override]
        for original, override in _INPUT_OVERRIDES.get(name, {}).items()
    }
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name, sql_by_name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
