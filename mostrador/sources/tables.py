"""Read source tables from a folder and enforce their declared schemas."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.operators.joins import require_unique
from mostrador.operators.salting import HotKeys, hot_keys
from mostrador.session import map_concurrently
from mostrador.sinks.published import PublishedTable
from mostrador.sources.schemas import KEYS, SCHEMAS, SchemaError, conform_to_schema
from mostrador.storage import Storage


class SourceTables:
    """Looks up `tables[name]` in a source folder, validating its schema on first access.

    A table is either plain Parquet (a file or a folder) called `<name>.parquet`, or the table
    `<name>` landed there by the database extract. DataFrames in `overrides` take precedence.
    Files are listed once, so all query plans built from one instance read the same data.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        overrides: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.source = str(source).rstrip("/")
        self.opened_at = datetime.now(UTC).isoformat(timespec="microseconds")
        self._storage = Storage(spark, self.source)
        self._opened = dict(overrides or {})
        self._conformed: dict[str, DataFrame] = {}
        self._hot_keys: dict[tuple[str, str], HotKeys] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._conformed:
            self._conformed[name] = conform_to_schema(self._stored(name), name)
        return self._conformed[name]

    def whole(self, name: str) -> DataFrame:
        """Return a table with its declared columns, followed by any extra columns."""
        return conform_to_schema(self._stored(name), name, keep_extra=True)

    def check(self, names: Iterable[str] = SCHEMAS) -> None:
        """Validate the named tables' schemas and report all errors in a single `SchemaError`."""
        errors = map_concurrently(self.spark, self._problem, sorted(set(names)))
        if any(errors):
            raise SchemaError("\n".join(filter(None, errors)))

    def check_keys(self, names: Iterable[str]) -> None:
        """Raise `DuplicateKeyError` if any of the named tables has duplicate primary keys."""
        map_concurrently(
            self.spark, lambda name: require_unique(self[name], KEYS[name], name), names
        )

    def hot_keys(self, name: str, column: str) -> HotKeys:
        """Return the skewed values to salt when joining the table on `column`."""
        if (name, column) not in self._hot_keys:
            has_rows = name in self._opened or not self._is_empty_folder(name)
            self._hot_keys[name, column] = (
                hot_keys(self[name], column) if has_rows else ()
            )
        return self._hot_keys[name, column]

    def state(self, names: Iterable[str]) -> str:
        """Hash the path, size and modification time of every data file in the named tables."""
        paths = [path for name in names for path in self._locations(name)]
        if not paths:
            return "empty"
        files = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(paths)
        )
        digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        return files.agg(F.hex(digest)).first()[0] or "empty"

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read a table's existing and newly arriving Parquet files as a stream.

        Existing files are validated against the declared schema before the stream starts.
        """
        path = self._path(name)
        if not self._storage.exists(path):
            raise SchemaError(f"table {name}: no files to stream at {path}")
        schema = (
            SCHEMAS[name] if self._is_empty_folder(name) else self._stored(name).schema
        )
        reader = self.spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if self._storage.is_file(path):
            # A file stream requires a folder or a glob pattern; this glob matches only this file.
            path = f"{self.source}/{{{name}.parquet}}"
        return conform_to_schema(reader.parquet(path), name)

    def _problem(self, name: str) -> str | None:
        try:
            self[name]
        except SchemaError as error:
            return str(error)
        return None

    def _path(self, name: str) -> str:
        return f"{self.source}/{name}.parquet"

    def _locations(self, name: str) -> list[str]:
        if self._storage.exists(self._path(name)):
            return [self._path(name)]
        return PublishedTable(self.spark, self.source, name).paths()

    def _is_empty_folder(self, name: str) -> bool:
        path = self._path(name)
        is_folder = self._storage.exists(path) and not self._storage.is_file(path)
        return is_folder and not self._storage.last_match(f"{path}/[^._]*")

    def _stored(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened.setdefault(name, self._open(name))
        return self._opened[name]

    def _open(self, name: str) -> DataFrame:
        if self._storage.exists(self._path(name)):
            return self.spark.read.parquet(self._path(name))
        landed_table = PublishedTable(self.spark, self.source, name)
        if landed_table.current() is None:
            raise SchemaError(f"table {name}: not found in {self.source}")
        return landed_table.read()
