"""Deduplicate redelivered rows in a stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions.names import quote_all


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task. An aggregation combines
    them before the shuffle, but re-emits the row whenever a duplicate arrives. In a stream,
    ``current_timestamp`` is the micro-batch timestamp, so a row is new if all its occurrences so
    far have the same timestamp.

    Duplicates can arrive arbitrarily late, so there is no watermark and state is never evicted.
    """
    return (
        stream.withColumn("_arrived", F.current_timestamp())
        .groupBy(*quote_all(stream.columns))
        .agg(F.expr("min(_arrived) = max(_arrived) AS _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
