"""Register a versioned table in the catalog so SQL and reporting tools can query it by name.

``layer.name`` is a view over two external Parquet tables in the ``layer_parts`` database: the
snapshot, and the backlog of later changes, partitioned by version. Readers only need Spark.
"""

import zlib

from pyspark.sql import SparkSession

from terrace.functions.names import format_identifier_list, sql_string_literal
from terrace.lake.versions import Version
from terrace.operators import feed
from terrace.operators.feed import CHANGE_TYPE, COMMIT_VERSION
from terrace.operators.keys import has_key
from terrace.sources import catalog

IS_LIVE = f"{CHANGE_TYPE} IN ('{feed.INSERT}', '{feed.POSTIMAGE}', '{feed.UNCHANGED}')"
CHANGE_FEED_PROPERTY = "terrace.enableChangeDataFeed"
_PARTS_PROPERTY = "terrace.parts"

_SNAPSHOT_ROWS_SQL = "SELECT {columns} FROM {parts}_snapshot WHERE {live}"
_KEYLESS_ROWS_SQL = """
SELECT {columns} FROM {parts}_snapshot WHERE NOT {keyed} AND {live}
UNION ALL
SELECT {columns} FROM {parts}_backlog WHERE NOT {keyed} AND {live}
"""
_KEYED_ROWS_SQL = """
SELECT {columns} FROM {parts}_snapshot ANTI JOIN {parts}_backlog USING ({keys})
WHERE {keyed} AND {live}
UNION ALL
SELECT {columns} FROM {parts}_backlog SEMI JOIN (
    SELECT {keys}, max({version}) AS {version} FROM {parts}_backlog GROUP BY {keys}
) USING ({keys}, {version}) WHERE {live}
"""


class CatalogRegistration:
    """Manages the catalog view and backing tables of one versioned table."""

    def __init__(self, spark: SparkSession, name: str, path: str):
        self._spark = spark
        self._name = name
        self._path = path
        self._namespace, self._short_name = name.split(".")
        self._published_query: str | None = None

    @property
    def is_published(self) -> bool:
        """Whether this instance has published the table to the catalog."""
        return self._published_query is not None

    def snapshot_table(self, version: Version) -> str:
        """Return the name of the external table for a version's snapshot."""
        return f"{self._parts(self._tag(version))}_snapshot"

    def check_name(self) -> None:
        """Raise if the name conflicts with a table or view not managed by Terrace."""
        exists = self._spark.catalog.tableExists(self._name)
        if exists and _PARTS_PROPERTY not in catalog.get_properties(
            self._spark, self._name
        ):
            raise FileExistsError(f"the catalog already has a table {self._name}")

    def create_namespaces(self) -> None:
        """Create the databases for the view and its backing tables if they don't exist."""
        for namespace in (self._namespace, f"{self._namespace}_parts"):
            catalog.create_namespace(
                self._spark, namespace, self._path.rpartition("/")[0]
            )

    def publish(self, version: Version) -> None:
        """Point the catalog view at ``version``. After a merge, this adds one backlog partition."""
        tag = self._tag(version)
        query = self._query(version)
        properties = self._properties(version)
        published_tag = catalog.get_properties(self._spark, self._name).get(
            _PARTS_PROPERTY
        )
        if (published_tag, self._published_query) == (tag, query):
            self._add_backlog(version)
            catalog.set_properties(self._spark, self._name, properties, kind="VIEW")
            return
        if published_tag is None:
            self.check_name()
        self._register_parts(version)
        self._add_backlog(version)
        catalog.create_or_replace_view(self._spark, self._name, query, properties)
        self._published_query = query
        if published_tag not in (None, tag):
            # These are external tables, so dropping them does not delete their files.
            for suffix in ("snapshot", "backlog"):
                self._spark.sql(
                    f"DROP TABLE IF EXISTS {self._parts(published_tag)}_{suffix}"
                )

    def _properties(self, version: Version) -> dict[str, object]:
        return {
            CHANGE_FEED_PROPERTY: "true",
            _PARTS_PROPERTY: self._tag(version),
            "terrace.location": self._path,
            "terrace.version": version.number,
            **{
                f"terrace.position.{name}": value
                for name, value in version.positions.items()
            },
        }

    def _tag(self, version: Version) -> str:
        """Tag backing tables by snapshot path and schema, so the view can switch atomically."""
        identity = f"{self._path}/{version.snapshot.name}{version.schema.json()}"
        return f"{zlib.crc32(identity.encode()):08x}"

    def _parts(self, tag: str) -> str:
        return f"{self._namespace}_parts.{self._short_name}_{tag}"

    def _query(self, version: Version) -> str:
        templates = (
            [_KEYED_ROWS_SQL, _KEYLESS_ROWS_SQL]
            if version.keys
            else [_KEYLESS_ROWS_SQL]
        )
        return (
            "UNION ALL".join(templates) if version.backlog else _SNAPSHOT_ROWS_SQL
        ).format(
            columns=format_identifier_list(
                name for name in version.schema.names if name not in version.hidden
            ),
            parts=self._parts(self._tag(version)),
            keys=format_identifier_list(version.keys),
            keyed=has_key(version.keys),
            live=IS_LIVE,
            version=COMMIT_VERSION,
        )

    def _register_parts(self, version: Version) -> None:
        spark = self._spark
        schema = version.file_schema
        snapshot = version.snapshot
        self.create_namespaces()
        layout = ""
        if snapshot.buckets:
            layout = f"CLUSTERED BY ({format_identifier_list(version.keys)}) INTO {snapshot.buckets} BUCKETS"
        snapshot_path = f"{self._path}/{snapshot.name}"
        catalog.register_table(
            spark, self.snapshot_table(version), snapshot_path, schema, layout
        )
        if version.backlog:
            backlog_table = f"{self._parts(self._tag(version))}_backlog"
            layout = f"PARTITIONED BY ({COMMIT_VERSION})"
            catalog.register_table(
                spark, backlog_table, self._path, version.feed_schema, layout
            )

    def _add_backlog(self, version: Version) -> None:
        partition_specs = " ".join(
            f"PARTITION ({COMMIT_VERSION} = {folder.version}) "
            f"LOCATION {sql_string_literal(f'{self._path}/{folder.name}')}"
            for folder in version.backlog
        )
        if partition_specs:
            backlog_table = f"{self._parts(self._tag(version))}_backlog"
            self._spark.sql(
                f"ALTER TABLE {backlog_table} ADD IF NOT EXISTS {partition_specs}"
            )
