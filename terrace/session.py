"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Spark re-renders the plan after every stage; verbose output costs 10% of a small job's runtime.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every batch runs the same plans; the default of 100 entries forces their code to be recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, applying ``overrides`` on top of the default configuration."""
    builder = SparkSession.builder.appName("terrace").config(
        map={**DEFAULT_SPARK_CONF, **(overrides or {})}
    )
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
