"""Reusable analytic operators over any DataFrame."""

from sparkfolio.operators.distributions import (
    discrete_percentile,
    exact_quantiles,
    histogram,
    within_percentiles,
)
from sparkfolio.operators.metrics import (
    active_entities,
    cohort_activity,
    distinct_numbers,
    net_amount,
    new_entities,
    per_capita,
    period_growth,
    period_profit,
    retention,
    value_per_entity,
)
from sparkfolio.operators.quality import (
    completeness,
    key_violations,
    missing_matches,
    one_sided_keys,
    repeated_rows,
)
from sparkfolio.operators.rankings import (
    dropped_entries,
    leaderboard,
    restrict_to_top,
    share_of_total,
    shared_entries,
    top_per_group,
)
from sparkfolio.operators.segments import keyword_segment, not_in
from sparkfolio.operators.sketches import heavy_hitters
from sparkfolio.operators.stats import correlation, linear_fit

__all__ = [
    "discrete_percentile", "exact_quantiles", "histogram",
    "within_percentiles", "net_amount", "per_capita", "missing_matches", "active_entities", "cohort_activity",
    "distinct_numbers",
    "new_entities", "period_growth", "period_profit", "retention",
    "value_per_entity", "completeness", "key_violations", "one_sided_keys",
    "repeated_rows", "dropped_entries", "leaderboard",
    "restrict_to_top", "share_of_total", "shared_entries", "top_per_group",
    "keyword_segment", "not_in", "heavy_hitters", "correlation", "linear_fit",
]
