"""The shared stages of every analysis, built lazily from the input tables.

``Stages(spark, base_dir)`` exposes the registry, the eligible contracts, the
matched rows and the per-tax-id match weights as DataFrames.  Each property
returns a plan, not data: Catalyst prunes columns and pushes filters through
whatever a query selects from it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from supplyshare.operators.contracts import eligible_rows
from supplyshare.operators.matching import match_rows, match_totals, match_weights
from supplyshare.operators.registry import ACTIVE_STATUS, build_registry, registry_counts
from supplyshare.session import configure
from supplyshare.tables import Inputs

REGISTRY_INPUTS = ("tax_regime", "companies", "establishments")
LATER = "_later"
LATER_REGISTRY_INPUTS = tuple(name + LATER for name in REGISTRY_INPUTS)
MATCH_INPUTS = ("contracts", *REGISTRY_INPUTS, "activities")

# Registry columns a matched supplier can carry, besides its tax id and activity.
SUPPLIER_COLUMNS = ("state", "municipality", "legal_name")


class Stages:
    """``release`` is the suffix of the registry tables to use: none, or :data:`LATER` for the next release.

    ``tables`` are used instead of the stored ones of the same names.
    """

    def __init__(self, spark: SparkSession, base_dir: str, release: str = "", tables: dict[str, DataFrame] | None = None):
        self.spark = configure(spark)
        self.inputs = Inputs(spark, base_dir, tables)
        self.release = release

    def require(self, *names: str) -> Stages:
        self.inputs.require(*names)
        return self

    def _registry_tables(self) -> list[DataFrame]:
        return [self.inputs.table(name + self.release) for name in REGISTRY_INPUTS]

    @cached_property
    def registry(self) -> DataFrame:
        return build_registry(*self._registry_tables())

    @cached_property
    def eligible(self) -> DataFrame:
        """Eligible rows, with ``buyer_state`` and ``sphere`` alongside the eligible columns."""
        return eligible_rows(self.inputs.contracts)

    @cached_property
    def matched(self) -> DataFrame:
        """Matched rows, with every eligible column (including ``buyer_state``)."""
        return match_rows(self.eligible, self.registry, self.inputs.activities)

    def registry_counts(self, branch_columns, name_columns=(), active_status=ACTIVE_STATUS) -> DataFrame:
        """Registry rows counted per base id and columns (see :func:`registry_counts`)."""
        return registry_counts(*self._registry_tables(), branch_columns, name_columns, active_status)

    def totals(self, keys: dict[str, Column] | None = None, supplier: Sequence[str] = SUPPLIER_COLUMNS) -> DataFrame:
        """Matched contracts in totals form, reduced per supplier and the given contract keys first.

        ``supplier`` names the registry columns that are needed.  The registry is
        counted per combination of them, so each one left out saves reading,
        shuffling and grouping by it.
        """
        branch = [c for c in supplier if c != "legal_name"]
        names = [c for c in supplier if c == "legal_name"]
        counts = self.registry_counts(("branch_no", "check_digits", "activity_code", *branch), names)
        return match_totals(self.eligible, counts, self.inputs.activities, keys)

    @cached_property
    def weights(self) -> DataFrame:
        counts = self.registry_counts(("branch_no", "check_digits", "activity_code"))
        return match_weights(counts, self.inputs.activities)
