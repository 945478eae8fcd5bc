"""Atomic outputs using the write-audit-publish pattern.

Every write goes to a new folder under `_loads/` through Spark's standard writers. Once the files
are complete and validated, a small commit record in `_published/` lists the active folders.
Readers use the latest commit record, so they never see a partial write, and a job can read the
table it is about to overwrite. External tools use `manifest.json`, which lists the same files.

A failed write deletes its own folder. Superseded loads are kept for auditing until a retention
policy expires them. Each output supports only one writer at a time.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from settlekit.errors import StorageError
from settlekit.operators.frames import create_empty_df
from settlekit.storage import files

# Spark's folder name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

MANIFEST = "manifest.json"

# Snappy does not compress random IDs, which make up most of a payment row.
HIGH_COMPRESSION_CODEC = "zstd"

MAX_LOADS_PER_DATE = 16

Check = Callable[[DataFrame], object]


def partitioned_writer(
    rows: DataFrame, *partition_by: str, arranged: bool = False
) -> DataFrameWriter:
    """Return a writer that limits files per partition and splits large partitions across tasks."""
    if not partition_by:
        return rows.write
    balanced_df = rows if arranged else rows.hint("rebalance", *partition_by)
    return balanced_df.write.partitionBy(*partition_by)


def write_parquet(
    rows: DataFrame, path: str, *partition_by: str, compression: str = "snappy"
) -> DataFrame:
    """Write Parquet to a new folder and read it back."""
    partitioned_writer(rows, *partition_by).parquet(path, compression=compression)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


class _VersionedStore:
    """A folder of loads tracked by versioned commit records."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        # Spark and Hive skip names with a leading underscore, so nobody reads all loads by mistake.
        self._loads = f"{self.path}/_loads"

    def exists(self) -> bool:
        return self._newest_record() is not None

    def notes(self) -> dict:
        """Return the metadata saved with the latest commit, such as source read progress."""
        return (self._newest_record() or {}).get("notes") or {}

    def _new_load(self) -> str:
        return (
            f"load={datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        )

    def _newest_record(self) -> dict | None:
        name = files.max_name_matching(self.spark, f"{self.path}/_published/*.json")
        return name and json.loads(
            files.read_text(self.spark, f"{self.path}/_published/{name}")
        )

    def _required_record(self) -> dict:
        record = self._newest_record()
        if record is None:
            raise StorageError(f"nothing has been published at {self.path}")
        return record

    def _publish(self, previous: dict | None, manifest: Mapping, **metadata) -> None:
        version = previous["version"] + 1 if previous else 1
        temp_path = f"{self.path}/_published/{uuid.uuid4().hex}.draft"
        files.create_text(
            self.spark, temp_path, json.dumps({"version": version, **metadata})
        )
        record_path = f"{self.path}/_published/{version:012}.json"
        if not files.rename_if_absent(self.spark, temp_path, record_path):
            raise StorageError(f"another job published to {self.path} in the meantime")
        files.update_text(
            self.spark, f"{self.path}/{MANIFEST}", json.dumps(manifest, indent=1)
        )


class Release(_VersionedStore):
    """A group of related files, such as a delivery or an export, that is replaced atomically."""

    @contextmanager
    def replacement(self, **parts: str) -> Iterator[str]:
        """Yield a staging folder that is published on success and deleted on failure.

        `parts` are the relative paths or glob patterns to list in the manifest.
        """
        previous = self._newest_record()
        load = self._new_load()
        folder = f"{self._loads}/{load}"
        with files.tentative_folder(self.spark, folder):
            yield folder
        manifest = {name: f"{folder}/{part}" for name, part in parts.items()}
        self._publish(previous, manifest, load=load)

    def current_folder(self) -> str:
        return f"{self._loads}/{self._required_record()['load']}"


class Table(_VersionedStore):
    """A Parquet table that supports partition overwrites if its first partition column is a date.

    A `check` callback receives the newly written rows and can raise to abort publication. Writes
    with a streaming `batch_id` are no-ops when that batch is replayed. Rows are shuffled by date
    before writing unless `arranged` is set, in which case their existing partitioning is used.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *partition_by: str,
        compression: str = "snappy",
    ):
        super().__init__(spark, path)
        self.partition_by = partition_by
        self.compression = compression
        self._last_scan: tuple[tuple, DataFrame] | None = None

    def read(self, dates: Iterable[date | None] | None = None) -> DataFrame:
        """Read the published snapshot, optionally only `dates`. Later writes don't affect it."""
        record = self._required_record()
        folders = record["folders"]
        if dates is not None:
            date_set = set(dates)
            folders = [
                folder
                for folder in folders
                if _parse_partition_date(folder) in date_set
            ]
        return self._scan(folders, StructType.fromJson(record["schema"]))

    def read_between(self, start: date | None, end: date | None) -> DataFrame:
        """Read an inclusive date range. Pass None to leave either side unbounded."""
        dates = self.dates() - {None}
        return self.read(
            day for day in dates if (start or date.min) <= day <= (end or date.max)
        )

    def dates(self) -> set[date | None]:
        """Return the partition dates that have published rows."""
        record = self._newest_record()
        return (
            {_parse_partition_date(folder) for folder in record["folders"]}
            if record
            else set()
        )

    def overwrite(
        self,
        rows: DataFrame,
        check: Check | None = None,
        batch_id: int | None = None,
        notes: Mapping | None = None,
        arranged: bool = False,
    ) -> "Table":
        """Overwrite the whole table."""
        previous = self._newest_record()
        if not _is_replay(previous, batch_id):
            written = self._write(rows, check, arranged=arranged)
            self._publish_folders(
                previous, written, rows.schema, batch_id=batch_id, notes=notes
            )
        return self

    def replace_dates(
        self,
        rows: DataFrame,
        dates: Iterable[date | None],
        check: Check | None = None,
        notes: Mapping | None = None,
        arranged: bool = False,
    ) -> "Table":
        """Overwrite the given date partitions with `rows`. Dates with no new rows are cleared."""
        previous = self._newest_record()
        dates = set(dates)
        written = self._write(rows, check, dates, arranged)
        self._extend(previous, rows.schema, written, dates, notes=notes)
        return self

    def append(self, rows: DataFrame, batch_id: int | None = None) -> "Table":
        """Append rows to the table."""
        previous = self._newest_record()
        if not _is_replay(previous, batch_id):
            self._extend(
                previous, rows.schema, self._write(rows, None), set(), batch_id=batch_id
            )
        return self

    def compact(self, most_loads: int = MAX_LOADS_PER_DATE) -> "Table":
        """Compact each date partition that spans more than `most_loads` loads into one folder."""
        record = self._required_record()
        load_counts = Counter(map(_parse_partition_date, record["folders"]))
        if dates := {day for day, count in load_counts.items() if count > most_loads}:
            df = self.read(dates)
            metadata = {key: record.get(key) for key in ("batch_id", "notes")}
            self._extend(
                record, df.schema, self._write(df, None, dates), dates, **metadata
            )
        return self

    def superseded_folders(self) -> list[str]:
        """List superseded or unpublished folders. They are safe to delete while no job runs."""
        active = set(self._required_record()["folders"])
        loads = files.names_matching(self.spark, f"{self._loads}/load=*")
        all_folders = [
            folder for load in loads for folder in self._partitions_of(load) or [load]
        ]
        return [
            f"{self._loads}/{folder}" for folder in all_folders if folder not in active
        ]

    def _write(
        self,
        rows: DataFrame,
        check: Check | None,
        dates: set | None = None,
        arranged: bool = False,
    ) -> list[str]:
        load = self._new_load()
        with files.tentative_folder(self.spark, f"{self._loads}/{load}") as folder:
            writer = partitioned_writer(rows, *self.partition_by, arranged=arranged)
            writer.parquet(folder, mode="append", compression=self.compression)
            folders = self._partitions_of(load) if self.partition_by else [load]
            if dates is not None and (
                unexpected_dates := set(map(_parse_partition_date, folders)) - dates
            ):
                date_list = ", ".join(sorted(map(str, unexpected_dates)))
                raise StorageError(
                    f"rows for dates that are not being replaced: {date_list}"
                )
            if check:
                check(self._scan(folders, rows.schema))
        return folders

    def _partitions_of(self, load: str) -> list[str]:
        pattern = f"{self._loads}/{load}/*=*"
        return [f"{load}/{name}" for name in files.names_matching(self.spark, pattern)]

    def _extend(
        self,
        previous: dict | None,
        schema: StructType,
        written: list[str],
        replaced_dates: set[date | None],
        **metadata,
    ) -> None:
        """Publish new folders alongside retained ones. New columns read as null in older files."""
        if previous:
            old_schema = StructType.fromJson(previous["schema"])
            schema = StructType(
                old_schema.fields
                + [f for f in schema if f.name not in old_schema.names]
            )
            retained = [
                f
                for f in previous["folders"]
                if not (replaced_dates and _parse_partition_date(f) in replaced_dates)
            ]
            written = retained + written
        self._publish_folders(previous, written, schema, **metadata)

    def _publish_folders(
        self, previous: dict | None, folders: list[str], schema: StructType, **metadata
    ) -> None:
        file_glob = "*/" * len(self.partition_by[1:]) + "*.parquet"
        manifest = {
            "files": [f"{self._loads}/{folder}/{file_glob}" for folder in folders]
        }
        self._publish(
            previous, manifest, folders=folders, schema=schema.jsonValue(), **metadata
        )

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        """Read the folders. They are immutable, so the last scan is cached to skip file listing."""
        if not folders:
            return create_empty_df(self.spark, schema)
        cache_key, df = self._last_scan or (None, None)
        if cache_key != (folders, schema):
            reader = self.spark.read.schema(schema).option("basePath", self._loads)
            df = reader.parquet(*[f"{self._loads}/{name}" for name in folders])
            self._last_scan = (folders, schema), df
        return df.select(*schema.names)


class TableSet(_VersionedStore):
    """A group of tables that commit atomically, pinned to the snapshot current when opened.

    Writes are visible only through this object until `commit` publishes them all.
    """

    def __init__(self, spark: SparkSession, path: str, compression: str = "snappy"):
        super().__init__(spark, path)
        self.compression = compression
        self._opened = super()._newest_record()
        self._tables: dict[str, dict] = (
            dict(self._opened["tables"]) if self._opened else {}
        )
        self._members: dict[tuple, Table] = {}

    def table(self, name: str, *partition_by: str) -> Table:
        return self._members.setdefault(
            (name, partition_by), _MemberTable(self, name, partition_by)
        )

    def commit(self, notes: Mapping | None = None) -> None:
        manifest = {name: record["files"] for name, record in self._tables.items()}
        self._publish(self._opened, manifest, tables=self._tables, notes=notes)
        self._opened = super()._newest_record()

    def _newest_record(self) -> dict | None:
        return self._opened


class _MemberTable(Table):
    """A table whose commit record is stored within its TableSet's record."""

    def __init__(self, tables: TableSet, name: str, partition_by: tuple):
        path = f"{tables.path}/{name}"
        super().__init__(
            tables.spark, path, *partition_by, compression=tables.compression
        )
        self._records, self._name = tables._tables, name

    def _newest_record(self) -> dict | None:
        return self._records.get(self._name)

    def _publish(self, previous: dict | None, manifest: Mapping, **metadata) -> None:
        self._records[self._name] = {**manifest, **metadata}


def _is_replay(previous: dict | None, batch_id: int | None) -> bool:
    return (
        batch_id is not None
        and previous is not None
        and previous.get("batch_id") == batch_id
    )


def _parse_partition_date(folder: str) -> date | None:
    value = folder.rpartition("=")[2]
    return None if value == NULL_PARTITION else date.fromisoformat(value)
