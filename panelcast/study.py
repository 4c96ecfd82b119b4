"""Study configuration: date ranges, special-case locations, thresholds and code lists."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from typing import Any

from panelcast import codebook
from panelcast.functions.periods import Months

WEIGHT_SCHEMES = ("sequential", "proportional")
# Feed line columns that are not part of the base sale key.
LINE_DETAIL_COLUMNS = ("price", "volume", "atc4", "packcode", "feed", "landed_at")

_Members = Mapping[str, Sequence[str]]
_Labels = Mapping[str, str]


@dataclass(frozen=True)
class Codes:
    """Code lists that a study can override. See `codebook` for their defaults and structure."""

    retired_facilities: Mapping[str, str] = field(
        default_factory=codebook.RETIRED_FACILITIES.copy
    )
    renumbered_products: Mapping[str, str] = field(
        default_factory=codebook.PRODUCT_ID_REMAP.copy
    )
    pack_recodes: Sequence[tuple[str, Sequence[str] | None, str]] = (
        codebook.PACK_RECODE_RULES
    )
    award_cities: Mapping[str, str] = field(default_factory=codebook.AWARD_CITIES.copy)
    market_split: Mapping[str, Mapping[str, float]] = field(
        default_factory=codebook.MARKET_SPLIT.copy
    )
    class2_by_atc3: Mapping[str, _Members] = field(
        default_factory=codebook.CLASS2_BY_ATC3.copy
    )
    class3_by_atc3: _Members = field(default_factory=codebook.CLASS3_BY_ATC3.copy)
    class3_by_atc4: _Members = field(default_factory=codebook.CLASS3_BY_ATC4.copy)

    form_routes: Mapping[str, _Members] = field(
        default_factory=codebook.FORM_ROUTES.copy
    )
    diabetes_category: str = codebook.DIABETES_CATEGORY
    category1_labels: _Labels = field(default_factory=codebook.CATEGORY1_LABELS.copy)
    category2_labels: _Labels = field(default_factory=codebook.CATEGORY2_LABELS.copy)
    venous_category2: Mapping[str, _Labels] = field(
        default_factory=codebook.VENOUS_CATEGORY2.copy
    )
    tender_labels: _Labels = field(default_factory=codebook.TENDER_LABELS.copy)
    national_tender_labels: _Labels = field(
        default_factory=codebook.NATIONAL_TENDER_LABELS.copy
    )
    tenders_by_route: Mapping[str, _Labels] = field(
        default_factory=codebook.TENDERS_BY_ROUTE.copy
    )


@dataclass(frozen=True)
class Study:
    """All the configuration a job needs besides its input tables and the `codebook`."""

    # Date ranges: the months the panel should cover, and the months reported to the client.
    history: Months = Months("201701", "202009")
    reporting: Months = Months("201801", "202009")
    # Deliveries include every reporting quarter unless this sets a later start.
    first_delivered_quarter: str | None = None

    # The capital is both a province and a city. It has the service stations, and its growth
    # rates are used to impute the stopped province.
    capital: str = "玄京"
    report_cities: tuple[str, ...] = (
        codebook.CAPITAL_TOKEN,
        codebook.STOPPED_PROVINCE_TOKEN,
        "霁州",
        "樾宁",
    )

    # The province (also a city) that supplied the coded feed and then stopped reporting. Its
    # projected sales are known to be overestimated and are scaled down.
    stopped_province: str = "沧浦"
    stopped_after: str = "201803"
    stopped_scale: float = 0.5

    # The province where some facilities paused reporting, and whose city has a separate feed.
    # If no paused facilities are listed, they are inferred from their missing rows.
    paused_province: str = "炎岭"
    paused_city: str = "焰州"
    pause: Months = Months("201910", "202006")
    paused_facilities: tuple[str, ...] = ()

    # The province whose data is missing an entire market.
    partial_province: str = "碧屿"
    missing_market: str = "Venous Disease"

    # The province that backtests hold out, as if it had stopped reporting.
    backtest_province: str = "樾原"

    # Feeds. Additional deduplication key columns for each feed type.
    dedupe_columns: _Members = field(default_factory=codebook.DEDUPE_COLUMNS.copy)
    # The city placeholder resolves to the capital or, if this is set, to the line's own province.
    placeholder_follows_province: bool = False
    # Maximum edit distance between a misspelled name and a registered one. Preparation drops
    # sales with misspelled names unless `recover_names` is set.
    name_edits: int = 2
    recover_names: bool = False
    # Units count as erroneous if their price is too high or too low by more than this factor.
    # Reports use the panel as is unless `repair_units` is set.
    unit_error_factor: float = 5.0
    repair_units: bool = False

    # Donors. Exact search takes superlinear time; with tens of millions of panel facilities,
    # approximate search may be the only feasible option.
    donor_count: int = 3
    exact_donors: bool = True
    weight_scheme: str = "sequential"

    # Decimal places at which amounts are compared to identify the same sale. Needed for a panel
    # built by summing lines, since floating-point sums depend on order.
    amount_decimals: int | None = None

    # Growth.
    growth_cap: float = 3.0
    central_quantiles: tuple[float, float] = (0.25, 0.75)
    outlier_quantile: float = 0.9
    jitter_width: float = 0.05
    jitter_seed: int = 1

    # Projection: a pool with this share of its facilities sampled counts as fully observed.
    full_coverage: float = 0.8
    slope_quantile: float = 0.9
    # Calibration: a tier is undersampled if another tier in its province has more than this many
    # times its sample size.
    thin_tier_ratio: int = 10
    # Number of facility groups for the delete-a-group jackknife used to estimate standard errors.
    jackknife_folds: int = 20

    # Compatibility flags that distort figures but are needed to reproduce manually built reports:
    # sampled districts with the same name share their ratios regardless of location, and a pack's
    # report row is duplicated for each tender it won in the city.
    pool_namesakes: bool = False
    row_per_award: bool = False

    codes: Codes = Codes()

    def __post_init__(self) -> None:
        if self.weight_scheme not in WEIGHT_SCHEMES:
            raise ValueError(f"weight_scheme must be one of {WEIGHT_SCHEMES}")
        if not set(self.reporting.labels) <= set(self.history.labels):
            raise ValueError("the reporting period must lie within the history")
        if self.donor_count < 1:
            raise ValueError("donor_count must be at least 1")
        if not 2 <= self.jackknife_folds <= 63:
            raise ValueError("jackknife_folds must be from 2 to 63")
        for feed_type, columns in self.dedupe_columns.items():
            if feed_type not in codebook.DEDUPE_COLUMNS or not set(columns) <= set(
                LINE_DETAIL_COLUMNS
            ):
                feed_types = tuple(codebook.DEDUPE_COLUMNS)
                raise ValueError(
                    f"dedupe_columns must give some of {LINE_DETAIL_COLUMNS} for {feed_types}"
                )

    def place(self, name: str) -> str:
        """Resolve a placeholder token to its configured location; return other names unchanged."""
        if name == codebook.CAPITAL_TOKEN:
            return self.capital
        return (
            self.stopped_province if name == codebook.STOPPED_PROVINCE_TOKEN else name
        )

    @property
    def stopped_history(self) -> Months:
        """The months in which the stopped province still reported."""
        return Months(self.history.first, self.stopped_after)

    @property
    def before_pause(self) -> Months:
        """The reporting months that precede the pause."""
        return Months(self.reporting.first, self.pause.shifted(-1).first)

    @property
    def backtest_year(self) -> int:
        """The calendar year before the latest reporting year, for which sales data is complete."""
        return self.reporting.years[-1] - 1

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> Study:
        """Build a study from parsed JSON, where month ranges are [first, last] pairs."""
        defaults = {setting.name: setting.default for setting in fields(cls)}
        unknown_code_lists = settings.get("codes", {}).keys() - {
            code_field.name for code_field in fields(Codes)
        }
        if unknown_keys := sorted(
            settings.keys() - defaults.keys() | unknown_code_lists
        ):
            raise ValueError(f"unknown study settings: {', '.join(unknown_keys)}")

        def parse_setting(name: str, value: Any) -> Any:
            if isinstance(defaults[name], Months):
                return Months(*value)
            if isinstance(defaults[name], Codes):
                return Codes(**value)
            return tuple(value) if isinstance(value, list) else value

        return cls(
            **{name: parse_setting(name, value) for name, value in settings.items()}
        )


STUDY = Study()
