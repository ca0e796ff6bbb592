"""Every job and report as a function of `(spark, data_dir)`, over a directory of input tables.

Additional arguments are optional. Queries that write output take an `out_dir`, which defaults to a
new directory under `spark.checkpoint.dir`. Queries that can be expressed in plain SQL have an
equivalent DuckDB query next to them, which the tests use as a reference implementation.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

TOPICS = (
    "intake",
    "runs",
    "star",
    "activity",
    "anomalies",
    "patients",
    "catalogue",
    "overview",
    "learning",
    "streams",
)


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions keyed by name, in topic order."""
    return {
        name: member
        for module in (import_module(f"{__name__}.{topic}") for topic in TOPICS)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
