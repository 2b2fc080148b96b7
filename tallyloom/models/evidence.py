"""SQL builders for outlier-robust estimates, regularized by shrinkage rather than by a fixed cap."""

# Typical random deviation of one month from its series' level, on a log scale.
NOISE = 0.3


def median_bounds_sql(value: str) -> str:
    """Return aggregate SQL for the lower and upper medians, using bounded memory regardless of group size."""
    return f"percentile_approx({value}, array(0.5, 0.500001))"


def shrinkage_estimate_sql(
    prior: str, medians: str, n_values: str, prior_weight: float
) -> str:
    """Return SQL that shrinks a group's `median_bounds_sql` toward a prior worth `prior_weight` observations.

    The group's median is the prior clamped between the two bounds, so one outlier among two values does not
    dominate. The prior is downweighted when several observations agree on a value far from it.
    """
    group_median = f"greatest({medians}[0], least({medians}[1], {prior}))"
    weight = f"{prior_weight} / (1 + ({n_values} - 1) * pow(({group_median} - {prior}) / {NOISE}, 2))"
    return (
        f"{prior} + ({group_median} - {prior}) * {n_values} / ({n_values} + {weight})"
    )


def array_median_sql(values: str) -> str:
    """Return SQL for the median of a non-empty array without nulls."""
    median = "(ordered[(size(ordered) - 1) DIV 2] + ordered[size(ordered) DIV 2]) / 2"
    return f"transform(array(sort_array({values})), ordered -> {median})[0]"
