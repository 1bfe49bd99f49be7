"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from clinicstar.queries import (
    analytics,
    changes,
    insights,
    predictions,
    quality,
    star,
    warehouse,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (star, analytics, quality, insights, warehouse, changes, predictions)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
