"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rillwork.plans import (
    feed,
    index,
    logs,
    movement,
    pairs,
    sensors,
    sessions,
    text,
    ticks,
    topic,
)

Plan = Callable[..., DataFrame]


def get_all_plans() -> dict[str, Plan]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in (
            text,
            pairs,
            ticks,
            feed,
            logs,
            topic,
            index,
            sensors,
            sessions,
            movement,
        )
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }


def describe_plans() -> str:
    """Return one line per plan with its name and the first line of its docstring."""
    plans = get_all_plans()
    width = max(map(len, plans))
    return "\n".join(
        f"{name:{width}}  {plan.__doc__.splitlines()[0]}"
        for name, plan in plans.items()
    )
