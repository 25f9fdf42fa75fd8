"""Discovery of the named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.plans.decoding import queries as decoding
from fleetgauge.plans.fleet import queries as fleet
from fleetgauge.plans.ingest import queries as ingest
from fleetgauge.plans.learning import queries as learning
from fleetgauge.plans.live import queries as live
from fleetgauge.plans.operations import queries as operations
from fleetgauge.plans.services import queries as services
from fleetgauge.plans.upkeep import queries as upkeep

NamedQuery = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, NamedQuery]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            fleet,
            ingest,
            decoding,
            upkeep,
            operations,
            services,
            live,
            learning,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
