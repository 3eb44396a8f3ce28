"""Version metadata and the commit log that maps table versions to data folders."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from terrace.operators.feed import CHANGE_TYPE, COMMIT_VERSION
from terrace.sources import files

Positions = dict[str, int | str | None]


@dataclass(frozen=True)
class DataFolder:
    """An immutable folder of Parquet files under a table's path."""

    name: str
    version: int
    size: int = 0
    buckets: int = 0


@dataclass(frozen=True)
class Version:
    """A table's state at one commit: ``snapshot`` with the ``backlog`` of changes applied.

    ``changes`` is the folder containing this version's changes. ``positions`` tracks how far each
    input has been loaded; it is committed with the data, so both stay consistent after a failure.
    ``unique_keys`` is None until uniqueness has been checked or declared by the caller.
    """

    number: int
    operation: str
    committed_at: str
    schema: StructType
    keys: list[str]
    sequence_by: list[str]
    hidden: list[str]
    unique_keys: bool | None
    positions: Positions
    snapshot: DataFolder | None = None
    backlog: tuple[DataFolder, ...] = ()
    changes: DataFolder | None = None

    @property
    def size(self) -> int:
        """The total size of the snapshot and backlog, in bytes on disk."""
        return sum(folder.size for folder in (self.snapshot, *self.backlog))

    @property
    def file_schema(self) -> StructType:
        """The schema of the data files: the table's columns plus the change type."""
        return StructType([*self.schema, StructField(CHANGE_TYPE, StringType())])

    @property
    def feed_schema(self) -> StructType:
        """The file schema plus the commit version, which is encoded in the folder name."""
        return self.file_schema.add(COMMIT_VERSION, LongType())

    def to_json(self) -> str:
        """Serialize this version record to JSON."""
        return json.dumps(asdict(self) | {"schema": self.schema.jsonValue()})

    @classmethod
    def from_json(cls, text: str) -> "Version":
        """Deserialize a version record produced by :meth:`to_json`."""
        record = json.loads(text)
        parsed_fields = {
            "schema": StructType.fromJson(record["schema"]),
            "snapshot": DataFolder(**record["snapshot"]),
            "backlog": tuple(DataFolder(**folder) for folder in record["backlog"]),
            "changes": record["changes"] and DataFolder(**record["changes"]),
        }
        return cls(**record | parsed_fields)


class VersionLog:
    """A table's commit log, with one small JSON file per version, numbered from 0."""

    def __init__(self, spark: SparkSession, table_path: str):
        self._spark = spark
        self._folder = f"{table_path}/_versions"
        self._seen: dict[int, Version] = {}

    def __len__(self) -> int:
        if not self._seen:
            file_names = files.list_names(self._spark, self._folder)
            return sum(name.endswith(".json") for name in file_names)
        count = max(self._seen) + 1
        while files.exists(self._spark, self._path(count)):
            count += 1
        return count

    def get(self, number: int) -> Version:
        """Return the record for version ``number``, caching it on first read."""
        if number not in self._seen:
            if not files.exists(self._spark, self._path(number)):
                raise LookupError(f"{self._folder} has no version {number}")
            self._seen[number] = Version.from_json(
                files.read_text(self._spark, self._path(number))
            )
        return self._seen[number]

    def save(self, version: Version) -> None:
        """Commit ``version``. Raises ``FileExistsError`` if another writer used its number."""
        files.create_text_file_atomically(
            self._spark, self._path(version.number), version.to_json()
        )
        self._seen[version.number] = version

    def _path(self, number: int) -> str:
        return f"{self._folder}/{number:08d}.json"
