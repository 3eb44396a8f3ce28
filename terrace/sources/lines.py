"""Read text files as numbered lines and get their first lines without a second full scan.

Spark exposes a row index for Parquet files but not for text files. It does number rows within a
task, so this module assigns exactly one file split to each task.
"""

import itertools
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.sources.records import create_empty_df

# The lower 33 bits of monotonically_increasing_id() hold the row number within a task.
_ROWS_PER_TASK = 1 << 33


def file_path() -> Column:
    """Return the URL-decoded path of a row's source file."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )


def escape_globs(paths: Sequence[str]) -> list[str]:
    """Escape glob metacharacters so that readers treat ``paths`` literally."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]


class LineReader:
    """Reads text files, or directories of them, into DataFrames of the ``spark`` session."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        # Spark packs files into a partition until their open costs fill it. A scan uses the config
        # of the session that created it, so a cloned session avoids changing that of ``spark``.
        self._opener = spark._jsparkSession.cloneSession()
        self._opener.conf().unset("spark.sql.files.maxPartitionNum")
        max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
        self._opener.conf().set("spark.sql.files.openCostInBytes", max_partition_bytes)

    def lines(self, paths: Sequence[str]) -> DataFrame:
        """Return ``file_path``, ``line_no`` and ``line_text`` for every line.

        ``line_no`` starts at 0 in each file and is monotonically increasing but not consecutive.
        """
        reader = self._spark.read
        reader._jreader = self._opener.read()
        lines_df = reader.text(list(paths), recursiveFileLookup=True, lineSep="\n")
        raw_path = F.col("_metadata.file_path")
        # A split has fewer lines than bytes, so its line numbers never overlap the next split's.
        index_in_split = F.monotonically_increasing_id() % _ROWS_PER_TASK
        numbered_df = lines_df.select(
            F.when(raw_path.contains("%"), file_path())
            .otherwise(raw_path)
            .alias("file_path"),
            (F.col("_metadata.file_block_start") + index_in_split).alias("line_no"),
            F.expr(r"trim(TRAILING '\r' FROM value) AS line_text"),
        )
        return create_empty_df(self._spark, numbered_df.schema).union(numbered_df)

    def by_first_line(self, paths: Sequence[str]) -> dict[str, list[str]]:
        """Group non-empty files by their first line, with paths escaped for :meth:`lines`.

        Each task stops after its first few rows. The driver collects one entry per file, as it
        does for Spark's own file listing.
        """

        # Nested so that it is pickled by value and executors don't need this package.
        def take_first_line(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Requesting a second batch exhausts a short file, so the Python worker can be reused.
            for batch in list(itertools.islice(batches, 2))[:1]:
                if batch["file_path"][0] != batch["file_path"][-1]:
                    raise RuntimeError("Spark gave one task several files")
                yield batch.slice(0, 1 if batch["line_no"][0].as_py() == 0 else 0)

        lines_df = self.lines(paths)
        groups = defaultdict(list)
        for path, _, text in sorted(
            lines_df.mapInArrow(take_first_line, lines_df.schema).collect()
        ):
            groups[text] += escape_globs([path])
        return dict(groups)
