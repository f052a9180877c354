"""Column expressions (scalar functions) used across the library."""

from tradelens.functions.expressions import (
    MISSING_TOKENS,
    NUMBER_PATTERN,
    canonical_flow,
    capped,
    div0,
    elastic_response,
    exp_decay,
    finite,
    great_circle_km,
    growth_ratio,
    is_hs6,
    is_missing,
    log_distance,
    parse_number,
    parse_year,
    percent_change,
    ratio_or_numerator,
)
