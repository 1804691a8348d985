"""Registry of all queries, for lookup by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from ledger_risk.plans import feeds, ledger, models, network, reports, scores, upkeep


def collect_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = collect_queries(scores, reports, ledger, feeds, upkeep, network, models)
