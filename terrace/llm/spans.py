"""Remove or replace spans in texts. A span is the UTF-8 byte range ``[low, high)``."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from terrace.llm.documents import DOCUMENT_KEY_COLUMN, let


def preceding_spans_window(*tiebreakers: Column | str) -> WindowSpec:
    """Return a window over a document's preceding spans, ordered by start and then longest first."""
    window = Window.partitionBy(DOCUMENT_KEY_COLUMN).orderBy(
        "low", F.desc("high"), *tiebreakers
    )
    return window.rowsBetween(Window.unboundedPreceding, -1)


def reach(end_column: str, window: WindowSpec) -> Column:
    """Return the maximum of ``end_column`` over ``window``, or 0 if the window is empty."""
    return F.coalesce(F.max(end_column).over(window), F.lit(0))


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each of ``spans`` (``low``, ``high``, ``replacement``) in ``text``.

    Spans must be sorted and may overlap, but must not be nested. Null ``spans`` leave the text
    unchanged. Byte offsets are used because each character lookup would rescan from the start.
    """

    def rebuild_text(text_bytes: Column) -> Column:
        def segment_before(low: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(spans, index - 1)["high"], F.lit(0))
            return F.substring(text_bytes, prev_end + 1, low - prev_end).cast("string")

        parts = F.transform(
            spans,
            lambda span, i: F.concat(
                segment_before(span["low"], i), span["replacement"]
            ),
        )
        return F.concat(
            F.array_join(parts, ""), segment_before(F.length(text_bytes), F.size(spans))
        )

    return F.when(spans.isNull(), text).otherwise(
        let(text.cast("binary"), rebuild_text)
    )
