"""Build the twelve Gold tables."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame

from tallyward.operators.fhir import (
    membership,
    population,
    quality,
    reimbursement,
    silver,
)
from tallyward.session import run_concurrently, memoize


class GoldTableBuilder:
    """Builds Gold tables from materialized resources, each at most once.

    If a ``store`` callback is given, it is called with each table, and downstream tables read its return value.
    """

    def __init__(
        self,
        resources: DataFrame,
        high_cost_threshold: float = population.HIGH_COST_THRESHOLD,
        store: Callable[[str, DataFrame], DataFrame] | None = None,
    ) -> None:
        self._resources = resources
        self._high_cost_threshold = high_cost_threshold
        self._store = store
        builders = {
            "gold_spending_concentration": self._spending_concentration,
            "gold_provider_population": self._provider_population,
            "gold_financial_components": self._financial_components,
            "gold_high_cost_claims": self._high_cost_claims,
            "gold_pmpm": self._pmpm,
            "gold_claim_type_summary": reimbursement.claim_type_summary,
            "gold_service_cost": reimbursement.service_cost,
            "gold_provider_reimbursement": reimbursement.provider_reimbursement,
            "gold_member_months": membership.member_months,
            "gold_quality_summary": quality.completeness,
            "gold_monthly_reimbursement": reimbursement.monthly_reimbursement,
            "gold_patient_utilization": reimbursement.patient_utilization,
        }
        self._tables = {
            name: memoize(partial(self._build, name, builder))
            for name, builder in builders.items()
        }

    def table(self, name: str) -> DataFrame:
        """Return the named table, building it on first access."""
        return self._tables[name]()

    def tables(self, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
        """Build the named tables concurrently, defaulting to all twelve."""
        selected_builders = (
            self._tables
            if names is None
            else {name: self._tables[name] for name in names}
        )
        return run_concurrently(self._resources.sparkSession, selected_builders)

    def _build(self, name: str, builder: Callable[[DataFrame], DataFrame]) -> DataFrame:
        table = builder(self._resources)
        return self._store(name, table) if self._store else table

    def _spending_concentration(self, resources: DataFrame) -> DataFrame:
        spending = population.aggregate_patient_spending(
            population.compute_claim_costs(resources)
        )
        utilization = self.table("gold_patient_utilization")
        return population.compute_spending_concentration(
            spending, utilization, membership.active_months(resources)
        )

    def _provider_population(self, resources: DataFrame) -> DataFrame:
        return population.with_provider_percentiles(
            population.aggregate_provider_activity(resources)
        )

    def _financial_components(self, resources: DataFrame) -> DataFrame:
        return reimbursement.summarize_financial_components(
            silver.extract_claim_line_financials(resources)
        )

    def _high_cost_claims(self, resources: DataFrame) -> DataFrame:
        return population.flag_high_cost_claims(
            population.compute_claim_costs(resources), self._high_cost_threshold
        )

    def _pmpm(self, resources: DataFrame) -> DataFrame:
        return membership.pmpm(
            self.table("gold_monthly_reimbursement"),
            membership.compute_monthly_enrolment(resources),
        )
