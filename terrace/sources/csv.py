"""Read CSV deliveries whose files have different headers and may contain malformed rows.

Spark's CSV reader matches columns by position and uses one header for all files, which is what
:func:`read_csv` offers for clean input. The rest of this module matches each file's columns by the
names in its own header. It works on *lines*: rows with file key columns, ``line_no`` and
``line_text``. Commas separate fields, double quotes enclose whole fields and are escaped by
doubling, and no field spans lines, so a file of any size can be split across tasks.
"""

import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType, StringType, StructType

from terrace.functions.names import quote, quote_all
from terrace.functions.numbers import is_number, parse_double, parse_long
from terrace.operators.keys import has_key
from terrace.operators.skew import adaptive_left_join
from terrace.sources.lines import LineReader
from terrace.sources.records import create_empty_df

FILE_KEY = ("file_path",)
LINE_ORDER = (*FILE_KEY, "line_no")

# Ordered from narrowest to widest: each type holds all values of the ones before it.
INFERRED_TYPES = ("int", "bigint", "double", "string")

# Matches one field and its trailing comma. Possessive quantifiers prevent backtracking, so matching
# time is linear in the field length.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?: *+"(?={_QUOTED_TEXT_PATTERN}" *+,))?+((?<="){_QUOTED_TEXT_PATTERN}|[^,]*+)(?:" *+)?,'


class NoColumnsError(ValueError):
    """Raised when no header contains a column name, leaving nothing to infer or store."""


class HeaderGroup(NamedTuple):
    """A ``header`` line, its column ``names``, and the data ``lines`` of the files sharing it."""

    header: str
    names: list[str]
    lines: DataFrame


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    sep: str = ",",
) -> DataFrame:
    """Read CSV files that share a header. Without a ``schema``, an extra pass infers the types."""
    return spark.read.csv(
        path,
        schema=schema,
        sep=sep,
        header=True,
        inferSchema=schema is None,
        escape='"',
    )


def read_header_groups(spark: SparkSession, paths: Sequence[str]) -> list[HeaderGroup]:
    """Group the CSV files at or under ``paths`` by header, assuming few distinct headers.

    Grouping reads only the start of each file. Field positions are fixed within a group, so its
    lines are read and parsed in a single pass, without a join.
    """
    reader, groups = LineReader(spark), []
    for header, files in reader.by_first_line(paths).items():
        names = [
            f.strip(" ").replace('""', '"').lower()
            for f in re.findall(_FIELD_PATTERN, f"{header},")
        ]
        lines = reader.lines(files).filter("line_no > 0 AND trim(line_text) != ''")
        groups.append(
            HeaderGroup(
                header, names, lines.withColumn("_fields", _split_fields("line_text"))
            )
        )
    return groups


def read_delivery(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read all CSV files under ``folder`` and parse them with :func:`parse_rows`."""
    return parse_rows(spark, read_header_groups(spark, [folder]), schema)


def read_with_inferred_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Read all named columns of the CSV files under ``folder``, inferring the narrowest types.

    Schema inference takes an extra pass. Repeated header lines are skipped, since they would
    widen every column to string. A column without values defaults to string.
    """
    groups = [
        group._replace(lines=group.lines.filter(F.col("line_text") != group.header))
        for group in read_header_groups(spark, [folder])
    ]
    names = [
        name
        for name in dict.fromkeys(n for group in groups for n in group.names)
        if name
    ]
    if not names:
        raise NoColumnsError(f"no file under {folder} names a column")
    type_ranks = [
        F.max(_infer_type_rank(F.trim(f"_text_{i}"))) for i in range(len(names))
    ]
    types = (
        _extract_raw_fields(spark, groups, names)
        .agg(*map(_rank_to_type_name, type_ranks))
        .first()
    )
    schema = StructType.fromDDL(
        ", ".join(f"{quote(n)} {dtype}" for n, dtype in zip(names, types))
    )
    return _extract_raw_fields(spark, groups, names).select(*_parse_columns(schema))


def parse_rows(
    spark: SparkSession, groups: Sequence[HeaderGroup], schema: StructType
) -> DataFrame:
    """Parse each data line in ``groups`` into its file path, line number and ``schema`` columns.

    Blank lines, extra fields and unknown columns are ignored. Values that are missing or cannot
    be parsed as the column's type become null.
    """
    names = [name.lower() for name in schema.names]
    return _extract_raw_fields(spark, groups, names).select(
        *LINE_ORDER, *_parse_columns(schema)
    )


def parse_and_validate_rows(
    lines: DataFrame, file_key: Sequence[str], schema: StructType, keys: Sequence[str]
) -> DataFrame:
    """Parse like :func:`parse_rows`, adding ``reason`` and ``line_text`` for malformed lines.

    The reason is the first that applies of repeated_header, field_count, bad_id (a key is missing
    or fails to parse) and bad_number (a non-key field is not empty and fails to parse).
    """
    has_parse_error = " OR ".join(
        f"({name} IS NULL AND trim(_text_{i}) != '')"
        for i, name in enumerate(quote_all(schema.names))
    )
    reason = f"""CASE
        WHEN line_text = header_text THEN 'repeated_header'
        WHEN size(_fields) != _header_count THEN 'field_count'
        WHEN NOT {has_key(keys)} THEN 'bad_id'
        WHEN {has_parse_error} THEN 'bad_number'
    END"""
    return (
        _extract_data_lines(lines, _find_headers(lines, file_key), file_key, schema)
        .select("*", *_parse_columns(schema))
        .selectExpr(
            *file_key,
            "line_no",
            *quote_all(schema.names),
            f"{reason} AS reason",
            "line_text",
        )
        .withColumn("line_text", F.when(F.isnotnull("reason"), F.col("line_text")))
    )


def infer_types(lines: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Infer the narrowest type that holds all values of each column, per file.

    A column without values defaults to string. Each task pre-aggregates to one row per field.
    """
    headers = _find_headers(lines, file_key)
    type_ranks = (
        adaptive_left_join(lines, headers.select(*file_key, "header_no"), file_key)
        .filter("line_no > header_no")
        .select(
            *file_key,
            F.posexplode(_split_fields("line_text")).alias("_index", "_field"),
        )
        .groupBy(*file_key, "_index")
        .agg(F.max(_infer_type_rank(F.trim("_field"))).alias("_width"))
    )
    return (
        headers.select(*file_key, F.posexplode("names").alias("_index", "column_name"))
        .join(type_ranks, [*file_key, "_index"], "left")
        .select(
            *file_key,
            (F.col("_index") + 1).alias("position"),
            "column_name",
            _rank_to_type_name(F.col("_width")).alias("inferred_type"),
        )
    )


def _infer_type_rank(text: Column) -> Column:
    """Return a value's 1-based type rank in ``INFERRED_TYPES``, checking common cases first."""
    long_value = parse_long(text)
    return (
        F.when(text.isNull() | (text == ""), None)
        .when(~is_number(text), 4)
        .when(text.contains(".") | long_value.isNull(), 3)
        .when(long_value.between(-(2**31), 2**31 - 1), 1)
        .otherwise(2)
    )


def _rank_to_type_name(width: Column) -> Column:
    return F.element_at(F.lit(list(INFERRED_TYPES)), F.coalesce(width, F.lit(4)))


def _split_fields(line_col: str) -> Column:
    """Split a line into fields, removing enclosing quotes but keeping spaces and escaped quotes."""
    unquoted = F.regexp_extract_all(
        F.concat(line_col, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(F.col(line_col).contains('"'), unquoted).otherwise(
        F.split(line_col, ",")
    )


def _extract_raw_fields(
    spark: SparkSession, groups: Sequence[HeaderGroup], names: Sequence[str]
) -> DataFrame:
    """Return each data line's file path, line number and field ``names[i]`` as ``_text_<i>``."""

    def select_fields(group: HeaderGroup) -> DataFrame:
        indexes = [
            group.names.index(name) if name in group.names else -1 for name in names
        ]
        return group.lines.selectExpr(
            *LINE_ORDER, *[f"get(_fields, {n})" for n in indexes]
        )

    text_columns_ddl = "".join(f", _text_{i} string" for i in range(len(names)))
    empty_df = create_empty_df(
        spark, f"file_path string, line_no bigint{text_columns_ddl}"
    )
    return reduce(DataFrame.union, map(select_fields, groups), empty_df)


def _unescape_quotes(text: Column) -> Column:
    return F.replace(text, F.lit('""'), F.lit('"'))


def _find_headers(lines: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Return the line number, text and column names of each file's first line."""
    header_text = F.min_by("line_text", "line_no").alias("header_text")
    return _add_column_names(
        lines.groupBy(*file_key).agg(F.min("line_no").alias("header_no"), header_text)
    )


def _add_column_names(headers: DataFrame) -> DataFrame:
    names = F.transform(
        _split_fields("header_text"), lambda f: F.lower(_unescape_quotes(F.trim(f)))
    )
    return headers.withColumn("names", names)


def _extract_data_lines(
    lines: DataFrame, headers: DataFrame, file_key: Sequence[str], schema: StructType
) -> DataFrame:
    """Return the data lines, with the raw field for the i-th schema column as ``_text_<i>``."""
    schema_names = F.lit([name.lower() for name in schema.names])
    indexes = F.transform(
        schema_names, lambda name: (F.array_position("names", name) - 1).cast("int")
    )
    indexed_headers = headers.withColumns(
        {"_header_count": F.size("names"), "_indexes": indexes}
    )
    text_exprs = [
        f"get(_fields, get(_indexes, {i})) AS _text_{i}" for i in range(len(schema))
    ]
    return (
        adaptive_left_join(lines, indexed_headers.drop("names"), file_key)
        .filter("line_no > header_no AND trim(line_text) != ''")
        .withColumn("_fields", _split_fields("line_text"))
        .selectExpr("*", *text_exprs)
    )


def _parse_columns(schema: StructType) -> list[Column]:
    return [
        _parse_field(F.col(f"_text_{i}"), f.dataType).alias(f.name)
        for i, f in enumerate(schema)
    ]


def _parse_field(field: Column, data_type: DataType) -> Column:
    trimmed = F.trim(field)
    if isinstance(data_type, IntegralType):
        return parse_long(trimmed).try_cast(data_type)
    if isinstance(data_type, DoubleType):
        return parse_double(trimmed)
    value = field if isinstance(data_type, StringType) else trimmed
    return F.when(trimmed != "", _unescape_quotes(value)).try_cast(data_type)
