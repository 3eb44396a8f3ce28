"""Route late-arriving rows in a stream of numbered batches to a separate table.

Spark's built-in watermark would drop late rows, and it advances per micro-batch, so it depends on
micro-batch boundaries. This watermark advances with the batch number in the data and is persisted.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrace.lake import steps
from terrace.lake.table import Table
from terrace.lake.versions import Positions
from terrace.operators.skew import adaptive_left_join
from terrace.sources.scratch import temporary_scratch
from terrace.streaming.runner import MICRO_BATCH, process_available_input


def route_late_rows(
    stream: DataFrame,
    watermark_table: Table,
    on_time_table: Table,
    late_table: Table,
    allowed_lateness: timedelta,
) -> None:
    """Write late rows, with their ``cutoff``, to ``late_table`` and the rest to ``on_time_table``.

    A batch's cutoff is the maximum event time of all lower-numbered batches minus
    ``allowed_lateness``. Those batches must arrive no later than the batch itself.

    ``watermark_table`` stores the maximum event times: it is keyed by the stream's batch column
    and sequenced by event time. ``late_table`` is a sequenced table keyed by row identity, so it
    deduplicates redelivered rows. ``on_time_table`` has no keys: it receives nearly all rows, and
    they are appended without a shuffle or a read of existing data.
    """
    (batch_column,), (event_time_column,) = (
        watermark_table.keys,
        watermark_table.sequence_by,
    )
    # This window only processes one row per batch.
    preceding_batches = Window.orderBy(batch_column).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cutoff = (
        F.max(event_time_column).over(preceding_batches) - F.lit(allowed_lateness)
    ).alias("cutoff")
    is_late = (F.col(event_time_column) < F.col("cutoff")).eqNullSafe(True)

    def commit(batch_df: DataFrame, positions: Positions) -> None:
        # The watermark merge is idempotent; the other two tables each record the stream position.
        steps.load(
            watermark_table,
            batch_df.groupBy(batch_column).agg(
                F.max(event_time_column).alias(event_time_column)
            ),
        )
        with temporary_scratch(late_table.spark):
            with_cutoff_df = adaptive_left_join(
                batch_df,
                watermark_table.read().select(batch_column, cutoff),
                [batch_column],
            )
            if not on_time_table.has_reached(MICRO_BATCH, positions[MICRO_BATCH]):
                on_time_table.append(
                    with_cutoff_df.filter(~is_late).select(*batch_df.columns),
                    positions=positions,
                )
            steps.load(late_table, with_cutoff_df.filter(is_late), positions=positions)

    process_available_input(stream, late_table, commit)
