"""Registry of built-in queries, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rarecast.plans import (
    evaluation,
    explanation,
    ingest,
    preparation,
    profiling,
    research,
    sampling,
    scoring,
    streams,
    training,
    tuning,
    upkeep,
)

# Query modules, in pipeline order.
TOPICS = (
    ingest,
    preparation,
    profiling,
    research,
    sampling,
    training,
    tuning,
    evaluation,
    scoring,
    explanation,
    streams,
    upkeep,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in TOPICS
    for name, member in vars(module).items()
    if getattr(member, "__module__", None) == module.__name__
    and not name.startswith("_")
}
