"""Restore CSV deliveries from an archive table of lines so that they can be re-ingested.

File names can have any length and any characters, so they are left out of the restored path. The
path is ``delivery=<id>/file=<rank>-<digest of id and name>-<part>``, all in fixed-width hex.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.hashing import hex_digits
from terrace.operators.skew import adaptive_left_join
from terrace.sources import files
from terrace.sources.scratch import computed_once

ARCHIVE_FILE_KEY = ("delivery_id", "file_name")
ARCHIVE_LINE_ORDER = (*ARCHIVE_FILE_KEY, "part", "line_no")
LINES_PER_FILE = 100_000

_SIGN_BIT = 1 << 63
_PART_KEY = [*ARCHIVE_FILE_KEY, "part"]


def restore_deliveries(
    lines: DataFrame, folder: str, lines_per_file: int = LINES_PER_FILE
) -> dict[int, str]:
    """Write archived files missing from ``folder`` as CSV and return each delivery's directory.

    Paths written by one call sort by (delivery_id, file_name by code point, line_no). Large files
    are split into parts, each with the header, so that no single task has to write all of one.
    """
    spark = lines.sparkSession
    lines_with_part_df = lines.withColumn(
        "part", _to_sortable_hex(F.expr(f"line_no DIV {lines_per_file}"))
    )
    parts_df = _parts(lines_with_part_df)
    if files.exists(spark, folder):
        files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
        existing_df = files_df.withColumns(_parse_part_path(F.col("path"))).select(
            "digest", "part"
        )
        parts_df = parts_df.join(existing_df, ["digest", "part"], "left_anti")
    part_name = F.concat_ws(
        "-", hex_digits(F.monotonically_increasing_id()), "digest", "part"
    )
    delivery = _to_sortable_hex(F.col("delivery_id")).alias("delivery")
    with computed_once(
        parts_df.orderBy(*_PART_KEY).withColumn("file", part_name), "restored"
    ) as named_parts_df:
        headers_df = named_parts_df.filter("header IS NOT NULL").withColumn(
            "line_text", F.col("header")
        )
        (
            lines_with_part_df.join(named_parts_df, _PART_KEY)
            .unionByName(headers_df, allowMissingColumns=True)
            .select(delivery, "file", "line_no", "line_text")
            .repartition("delivery", "file")
            .sortWithinPartitions("delivery", "file", "line_no")
            .drop("line_no")
            .write.mode("append")
            .option("maxRecordsPerFile", 0)
            .partitionBy("delivery", "file")
            .text(folder)
        )
    partition_dirs = [
        name for name in files.list_names(spark, folder) if name.startswith("delivery=")
    ]
    return {
        int(name.partition("=")[2], 16) - _SIGN_BIT: f"{folder}/{name}"
        for name in partition_dirs
    }


def with_archived_order(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Replace ``file_path`` with ``ARCHIVE_LINE_ORDER`` in ``rows`` restored from ``lines``.

    Unlike path order, this ordering also holds across files restored by different calls.
    """
    file_keys_df = (
        lines.select(*ARCHIVE_FILE_KEY)
        .distinct()
        .withColumn("digest", _hash_file_key())
    )
    keyed_df = rows.withColumns(_parse_part_path(F.col("file_path"))).drop("file_path")
    return adaptive_left_join(keyed_df, file_keys_df, ["digest"]).drop("digest")


def _parts(lines_with_part_df: DataFrame) -> DataFrame:
    """Return one row per output file, with the ``header`` to repeat in parts after the first."""
    # This window only processes one row per output file.
    part_window = Window.partitionBy(*ARCHIVE_FILE_KEY).orderBy("part")
    header = F.when(F.rank().over(part_window) > 1, F.first("first").over(part_window))
    return (
        lines_with_part_df.groupBy(*_PART_KEY)
        .agg(F.min_by("line_text", "line_no").alias("first"))
        .select(*_PART_KEY, header.alias("header"), _hash_file_key().alias("digest"))
    )


def _hash_file_key() -> Column:
    return F.sha2(F.concat_ws("/", *ARCHIVE_FILE_KEY), 256)


def _parse_part_path(path: Column) -> dict[str, Column]:
    segments = F.split(F.substring_index(path, "/", -2), "[-/]")
    return {"digest": F.get(segments, 1), "part": F.get(segments, 2)}


def _to_sortable_hex(number: Column) -> Column:
    return hex_digits(number.bitwiseXOR(-_SIGN_BIT))
