"""The Erlang C queueing model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Search range in standard deviations around the load. Below this range, the recurrence terms are
# negligible at double precision; above it, so is the probability of waiting.
_SEARCH_STDDEVS = 10
_SEARCH_MARGIN_OPERATORS = 20


def required_operators(
    load: Column, mean_handle: Column, target_level: float, target_seconds: float
) -> Column:
    """Return a struct of the minimum ``operators`` meeting the target at ``load`` erlangs and their ``service_level``.

    Uses the inverse Erlang B recurrence, which avoids factorials and takes a number of iterations
    proportional to the square root of the load.
    """
    if not 0 < target_level < 1:
        raise ValueError("target_level must lie strictly between 0 and 1")

    def build_state(
        operators: Column, inverse_blocking: Column, service_level: Column
    ) -> Column:
        return F.struct(
            operators.alias("operators"),
            inverse_blocking.alias("inverse"),
            service_level.alias("service_level"),
        )

    def add_operator(acc: Column, operators: Column) -> Column:
        inverse_blocking = 1 + acc["inverse"] * operators / load
        spare_capacity = operators - load
        wait_probability = operators / (inverse_blocking * spare_capacity + load)
        service_level = F.when(
            spare_capacity > 0,
            1
            - wait_probability * F.exp(-spare_capacity * target_seconds / mean_handle),
        ).otherwise(0.0)
        is_target_met = acc["service_level"] >= target_level
        return F.when(is_target_met, acc).otherwise(
            build_state(operators, inverse_blocking, service_level)
        )

    margin = _SEARCH_STDDEVS * F.sqrt(load)
    candidates = F.sequence(
        F.greatest(F.floor(load - margin), F.lit(1)),
        F.ceil(load + margin) + _SEARCH_MARGIN_OPERATORS,
    )
    initial_state = build_state(F.lit(0).cast("long"), F.lit(1.0), F.lit(0.0))
    return F.aggregate(candidates, initial_state, add_operator).dropFields("inverse")
