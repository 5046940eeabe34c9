"""Parameters of the debt panel: the headline series, the counterpart kept,
the year range, the relevance terms, the measure-type rules and thresholds.

Every job takes a :class:`PanelConfig`; the defaults describe the standard
external-debt export and its 2022 reporting year.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Series code of total external debt stock, the headline indicator.
HEADLINE_CODE = "DT.DOD.DECT.CD"

# Counterpart-area code of the all-creditor (world) total.
WORLD_CODE = "WLD"

# Unit text a relevant series name must contain (compared lower-cased).
UNIT_TERM = "current us$"

# Terms of which a relevant series name must contain at least one (lower-cased).
DEBT_TERMS = (
    "debt",
    "principal",
    "interest payments",
    "disbursements",
    "commitments",
    "imf credit",
    "public and publicly guaranteed",
    "private nonguaranteed",
    "official creditors",
    "bilateral creditors",
    "multilateral creditors",
    "commercial banks",
    "bonds",
    "suppliers",
)

# Label of the headline series, which wins over every name rule.
HEADLINE_LABEL = "total_external_debt_stock"

# Measure-type rules in priority order: (label, substrings of the lower-cased
# series name). The first rule with a matching substring wins.
MEASURE_RULES = (
    ("debt_service", ("debt service",)),
    ("debt_stock", ("external debt stocks", "debt stock")),
    ("principal_repayment", ("principal repayments",)),
    ("interest_payment", ("interest payments",)),
    ("disbursement", ("disbursements",)),
    ("commitment", ("commitments",)),
    ("net_flow", ("net flows", "net transfers")),
    ("imf_credit", ("imf credit",)),
    ("debt_relief", ("debt forgiveness", "debt reduction")),
)

# Label of a series that matches no rule.
FALLBACK_LABEL = "other_debt_monetary"

# Names of the six identifying columns of the wide export, snake-cased.
ID_COLUMNS = (
    "country_name",
    "country_code",
    "counterpart_area_name",
    "counterpart_area_code",
    "series_name",
    "series_code",
)

# Country-metadata columns kept in the panel, in panel order.
COUNTRY_ATTRIBUTES = ("region", "income_group", "lending_category", "currency_unit", "short_name")

# Series-metadata columns kept in the panel, in panel order.
SERIES_ATTRIBUTES = ("topic", "source", "short_definition")


@dataclass(frozen=True)
class PanelConfig:
    """All tunable parameters of the cleaning, star and reporting jobs."""

    headline_code: str = HEADLINE_CODE
    counterpart_code: str = WORLD_CODE
    start_year: int = 2010
    end_year: int = 2022
    main_year: int = 2022
    unit_term: str = UNIT_TERM
    debt_terms: tuple[str, ...] = DEBT_TERMS
    headline_label: str = HEADLINE_LABEL
    measure_rules: tuple[tuple[str, tuple[str, ...]], ...] = MEASURE_RULES
    fallback_label: str = FALLBACK_LABEL
    # Amount thresholds of the analytical queries, in US dollars.
    records_threshold: int = 1_000_000_000
    high_debt: int = 100_000_000_000
    medium_debt: int = 10_000_000_000
    share_threshold: float = 0.05

    def with_years(self, start_year: int, end_year: int) -> "PanelConfig":
        return replace(self, start_year=start_year, end_year=end_year)

    def with_every_series(self) -> "PanelConfig":
        """Keep all series in US dollars, such as income and exports, not only those on debt."""
        return replace(self, debt_terms=(self.unit_term,))


DEFAULT_CONFIG = PanelConfig()
