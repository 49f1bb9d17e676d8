"""Hypothesis strategies for testing operators against Python reference implementations."""

import math

from hypothesis import HealthCheck, settings
from hypothesis import strategies as st

# Each example runs Spark jobs, so use a small, deterministic set of examples.
few_examples = settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
)

numbers = st.one_of(st.integers(-3, 3).map(float), st.floats(allow_nan=False))
numbers_with_missing = st.one_of(
    numbers, numbers, st.sampled_from([None, math.nan, -0.0])
)


def is_number(value: float | None) -> bool:
    """Return True if the value is neither None nor NaN."""
    return value is not None and not math.isnan(value)
