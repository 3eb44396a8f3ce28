"""Read and write the Parquet folders of a versioned table.

Every folder stores the table's columns plus a change type. The version is encoded in the folder
path, so Spark reads it as a partition column.
"""

import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.names import quote_all
from terrace.lake.registration import IS_LIVE, CatalogRegistration
from terrace.lake.versions import DataFolder, Version
from terrace.operators import feed
from terrace.operators.feed import CHANGE_TYPE, COMMIT_VERSION
from terrace.operators.keys import distinct_keys, has_key, split_null_keys
from terrace.operators.schema import align_to_schema
from terrace.sources import files
from terrace.sources.records import create_empty_df


class TableFolders:
    """Reader and writer for the data folders under a table's ``path``."""

    def __init__(
        self, spark: SparkSession, path: str, registration: CatalogRegistration
    ):
        self._spark = spark
        self._path = path
        self._registration = registration

    def write(self, version: Version, df: DataFrame, buckets: int = 0) -> DataFolder:
        """Write a data folder for a version, using a unique path to isolate failed attempts."""
        name = f"{COMMIT_VERSION}={version.number}/{uuid.uuid4().hex[:8]}"
        folder = DataFolder(name, version.number, buckets=buckets)
        path = f"{self._path}/{name}"
        if buckets:
            self._registration.create_namespaces()
            table_name = self._registration.snapshot_table(
                replace(version, snapshot=folder)
            )
            keyed_df, null_key_df = split_null_keys(df, version.keys)
            df = keyed_df.repartition(buckets, *quote_all(version.keys)).union(
                null_key_df
            )
            writer = df.write.bucketBy(buckets, *version.keys).sortBy(*version.keys)
            writer.saveAsTable(table_name, format="parquet", path=path)
        else:
            df.write.parquet(path)
        return replace(folder, size=files.size_in_bytes(self._spark, path))

    def changes(
        self,
        version: Version,
        folders: Sequence[DataFolder],
        change_types: tuple[str, ...],
    ) -> DataFrame:
        """Read rows of the given ``change_types`` from ``folders``, using the version's schema."""
        return self._scan(version, folders).filter(f"{CHANGE_TYPE} IN {change_types}")

    def rows(self, version: Version) -> DataFrame:
        """Merge the snapshot and backlog on read, keeping live rows of each key's latest commit."""
        keys = version.keys
        columns = quote_all(version.schema.names)
        snapshot_df = self.snapshot(version)
        backlog_df = self._scan(version, version.backlog)
        if version.backlog and keys:
            max_version = F.max(COMMIT_VERSION).alias(COMMIT_VERSION)
            latest_df = backlog_df.groupBy(*quote_all(keys)).agg(max_version)
            unchanged_df = snapshot_df.filter(has_key(keys)).join(
                latest_df, keys, "left_anti"
            )
            changed_df = backlog_df.join(
                latest_df, [*keys, COMMIT_VERSION], "left_semi"
            )
            null_key_df = snapshot_df.union(backlog_df).filter(f"NOT {has_key(keys)}")
            return (
                null_key_df.unionByName(unchanged_df)
                .unionByName(changed_df)
                .filter(IS_LIVE)[columns]
            )
        return snapshot_df.union(backlog_df).filter(IS_LIVE)[columns]

    def snapshot(self, version: Version) -> DataFrame:
        """Read a version's full snapshot. Spark only gets bucketing metadata from the catalog."""
        table_name = self._registration.snapshot_table(version)
        if version.snapshot.buckets and self._spark.catalog.tableExists(table_name):
            version_expr = f"{version.snapshot.version}L AS {COMMIT_VERSION}"
            return self._spark.table(table_name).selectExpr("*", version_expr)
        return self._scan(version, [version.snapshot])

    def stored(self, version: Version) -> DataFrame:
        """Read the snapshot and backlog as a single change feed, excluding preimages."""
        return feed.without_preimages(
            self._scan(version, [version.snapshot, *version.backlog])
        )

    def stored_for(self, version: Version, source_df: DataFrame) -> DataFrame:
        """Return the :meth:`stored` rows whose keys appear in ``source_df``.

        Spark broadcasts the key set if it is small enough. A bucketed snapshot is filtered
        without being shuffled, regardless of the number of keys.
        """
        keys = version.keys
        buckets = version.snapshot.buckets
        keys_df = distinct_keys(align_to_schema(source_df, version.schema), keys)
        if buckets:
            bucketed_keys_df = keys_df.repartition(buckets, *quote_all(keys)).hint(
                "shuffle_hash"
            )
            snapshot_df = self.snapshot(version).join(
                bucketed_keys_df, keys, "left_semi"
            )
            backlog_df = self._scan(version, version.backlog).join(
                keys_df, keys, "left_semi"
            )
            matched_df = feed.without_preimages(backlog_df.unionByName(snapshot_df))
        else:
            matched_df = self.stored(version).join(keys_df, keys, "left_semi")
        return align_to_schema(matched_df, version.feed_schema)

    def _scan(self, version: Version, folders: Sequence[DataFolder]) -> DataFrame:
        if not folders:
            return create_empty_df(self._spark, version.feed_schema)
        reader = self._spark.read.schema(version.feed_schema).option(
            "basePath", self._path
        )
        return reader.parquet(*[f"{self._path}/{folder.name}" for folder in folders])
