"""Native column expressions: rates, rounding, cleaning predicates and the
manufacturer and reporting-period rules."""

from fleetlens.functions.columns import (
    afr, afr_delta, blank_as_null, exact_mean, exact_sum, failures_sum,
    failures_sum_or_zero, fleet_share, has_model, is_failure, iso_date,
    round4, strip_cr, to_terabytes, valid_capacity,
)
from fleetlens.functions.rules import (
    DEFAULT_PERIODS, DEFAULT_RULES, manufacturer, period_label,
    periods_from_table, rules_from_table,
)
