"""Parse stored responses from a paginated API: rows with an ``http_status`` and a JSON ``body``.

Bodies are parsed as variants rather than with a schema, so a type mismatch nulls only that value
and not its item or page. The variant parser rejects some valid JSON, such as duplicate keys or
very large strings, so the few bodies it rejects fall back to a Python parser.
"""

import json
import sys
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType, StructType

from terrace.sources.scratch import computed_once

# Pickle the fallback parser by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ITEMS_FIELD = "items"


@contextmanager
def parsed_pages(
    pages: DataFrame, schema: StructType, paths: Mapping[str, Sequence[str]]
) -> Iterator[DataFrame]:
    """Parse ``pages`` and materialize the result for the duration of the context.

    The result is the input to :func:`extract_items` and :func:`get_failed_pages`. Each column of
    ``schema`` is read from the item field of the same name, unless ``paths`` maps it to a nested
    field path.
    """
    field_paths = [paths.get(name, [name]) for name in schema.names]

    def cast_items(items_df: DataFrame) -> DataFrame:
        item = F.col("item")
        values = [
            _extract_number(item, path, f.dataType).alias(f.name)
            for path, f in zip(field_paths, schema)
        ]
        return items_df.withColumn("item", F.struct(*values))

    @F.arrow_udf("reason string, items array<string>")
    def parse_in_python(bodies: pa.Array) -> pa.Array:
        results = [_extract_pruned_items(body.as_py(), field_paths) for body in bodies]
        return pa.array(
            results, pa.struct({"reason": pa.string(), "items": pa.list_(pa.string())})
        )

    with computed_once(
        cast_items(_explode_items(_parse_variants(pages))), "pages"
    ) as parsed_df:
        is_bad_json = F.col("reason").eqNullSafe("bad_json")
        reparsed_df = parsed_df.filter(is_bad_json).select(
            *pages.columns, F.inline(F.array(parse_in_python("body")))
        )
        fallback_df = cast_items(
            _explode_items(reparsed_df).withColumn("item", F.try_parse_json("item"))
        )
        yield parsed_df.filter(~is_bad_json).unionByName(fallback_df)


def get_failed_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the failed pages with their original columns and the failure ``reason``."""
    return parsed_df.filter("reason IS NOT NULL").drop("place", "item")


def extract_items(parsed_df: DataFrame, page_columns: Sequence[str]) -> DataFrame:
    """Return one row per item of each valid page: ``page_columns``, ``item_no`` and its values."""
    return parsed_df.filter("place IS NOT NULL").selectExpr(
        *page_columns, "place + 1 AS item_no", "item.*"
    )


def _parse_variants(pages: DataFrame) -> DataFrame:
    """Add each page's ``items`` as an array of variants, or a failure ``reason``."""
    # The parser ignores anything after the first JSON value. To detect trailing content, wrap the
    # body in an array that ends with the body's hash as a sentinel.
    sentinel = F.xxhash64("body").cast("string")
    is_success = F.col("http_status").eqNullSafe(200)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), "body", F.lit(","), sentinel, F.lit("]"))
    )
    document = F.col("_document")
    reason = (
        F.when(~is_success, "http_status")
        .when(
            ~(F.try_variant_get(document, "$[1]", "string") == sentinel).eqNullSafe(
                True
            ),
            "bad_json",
        )
        .when(F.isnull("items"), "no_items")
    )
    return (
        # The generator stops Spark from inlining the parse into every downstream expression.
        pages.withColumn("_document", F.explode(F.array(F.when(is_success, wrapped))))
        .withColumn(
            "items",
            F.try_variant_get(document, f"$[0].{_ITEMS_FIELD}", "array<variant>"),
        )
        .withColumn("reason", reason)
        .drop("_document")
    )


def _explode_items(pages: DataFrame) -> DataFrame:
    """Explode ``items`` into ``item`` and its index, ``place``.

    A page without items produces a single row. Only failed pages retain their body.
    """
    pruned_df = pages.withColumn("body", F.when(F.isnotnull("reason"), F.col("body")))
    return pruned_df.select(
        "*", F.posexplode_outer("items").alias("place", "item")
    ).drop("items")


def _extract_pruned_items(
    body: str | None, field_paths: Sequence[Sequence[str]]
) -> dict:
    """Return a page's ``items`` as JSON pruned to ``field_paths``, or a failure ``reason``."""
    try:
        page = json.loads(
            body or "", parse_int=_RawNumber, parse_float=_RawNumber, parse_constant=int
        )
    except (ValueError, RecursionError):
        return {"reason": "bad_json"}
    if not isinstance(page, dict) or not isinstance(page.get(_ITEMS_FIELD), list):
        return {"reason": "no_items"}
    return {
        "items": [_to_pruned_json(item, field_paths) for item in page[_ITEMS_FIELD]]
    }


class _RawNumber(str):
    """A JSON number's original text, preserved so that Spark parses it as on any other page."""


def _to_pruned_json(value: object, field_paths: Sequence[Sequence[str]]) -> str:
    if not all(field_paths):
        return value if isinstance(value, _RawNumber) else "null"
    names = {path[0] for path in field_paths} & set(
        value if isinstance(value, dict) else ()
    )
    subpaths = {
        name: [path[1:] for path in field_paths if path[0] == name] for name in names
    }
    return (
        "{"
        + ",".join(
            f"{json.dumps(n)}:{_to_pruned_json(value[n], subpaths[n])}" for n in names
        )
        + "}"
    )


def _extract_number(item: Column, path: Sequence[str], data_type: DataType) -> Column:
    """Extract the value at ``path`` if it is a JSON number. A plain cast accepts "5" and true."""
    if not isinstance(data_type, NumericType):
        raise ValueError(
            f"only numbers are read from pages, not {data_type.simpleString()}"
        )
    value = F.try_variant_get(
        item, "$" + "".join(f"['{name}']" for name in path), "variant"
    )
    type_pattern = (
        "^BIGINT" if isinstance(data_type, IntegralType) else "^(BIGINT|DECIMAL|DOUBLE)"
    )
    return F.when(
        F.schema_of_variant(value).rlike(type_pattern), value.try_cast(data_type)
    )
