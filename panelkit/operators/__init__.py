"""DataFrame building blocks: panel operations, series windows and data quality."""

from panelkit.operators.panel import (
    filter_areas,
    filter_cohort,
    filter_countries,
    filter_entity,
    group_max,
    group_sum,
    sort_ascending,
    sort_descending,
    threshold_dates,
    top_k,
)
from panelkit.operators.quality import (
    coerce_numerics,
    deduplicate_latest,
    normalize_dates,
    standardize_locations,
)
from panelkit.operators.series import (
    cut_series,
    daily_running_totals,
    first_crossing,
    peak_row,
)

__all__ = [
    "cut_series",
    "coerce_numerics",
    "daily_running_totals",
    "deduplicate_latest",
    "filter_areas",
    "filter_cohort",
    "filter_countries",
    "filter_entity",
    "first_crossing",
    "group_max",
    "group_sum",
    "normalize_dates",
    "peak_row",
    "sort_ascending",
    "sort_descending",
    "standardize_locations",
    "threshold_dates",
    "top_k",
]
