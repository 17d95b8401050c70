"""A zone is a directory of Parquet tables with atomic multi-table commits.

Every write goes to a new directory. A commit adds one small, numbered JSON version file that lists
the directories of each table. Readers use the latest version file, so they never see a
partial write, and a job can overwrite a table that it is reading.

A write can be split into named partitions (*parts* in the API), which can be read and overwritten independently.
"""

import json
import re
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, field, replace
from threading import RLock
from time import monotonic

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.types import StructType

from recallkit.functions.text import quoted
from recallkit.session import map_concurrently, create_local_dataframe
from recallkit.storage.files import (
    PARQUET_CODEC,
    RANDOM_NAME_PATTERN,
    Folder,
    NewFolder,
)

# Retention period for superseded directories, which active readers may still be using.
GRACE_SECONDS = 6 * 3600

_VERSION_FILE_PATTERN = re.compile(r"\d+\.json")
_PARTITION_COLUMN = "zone_part"
_PARTITION_FOLDER_PATTERN = rf"/{_PARTITION_COLUMN}=([^/]+)"
# Identify a write by its random name and partition, since its full path can have several equivalent forms.
_WRITE_PATH_PATTERN = re.compile(
    rf"{RANDOM_NAME_PATTERN.pattern}(?:{_PARTITION_FOLDER_PATTERN})?"
)
_publish_lock = RLock()


class MissingTableError(LookupError):
    """The requested table does not exist in the zone."""


class ConcurrentChangeError(RuntimeError):
    """Another job committed a conflicting change first, so none of this change was committed."""


@dataclass(frozen=True)
class Table:
    """Table metadata: the JSON schema, the data paths, and the highest ID ever assigned."""

    schema: str
    paths: list[str] = field(default_factory=list)
    last_id: int | None = None

    def parts(self) -> set[str | None]:
        """Return the partition names. None represents unpartitioned data."""
        return set(map(_parse_partition, self.paths))

    def paths_of(self, partitions: Collection[str]) -> list[str]:
        """Return the paths of these partitions, plus unpartitioned paths, which may also contain their rows."""
        selected = {None, *partitions}
        return [path for path in self.paths if _parse_partition(path) in selected]


@dataclass(frozen=True)
class _Version:
    number: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    marks: dict[str, int | str] = field(default_factory=dict)

    def writes(self) -> set[str]:
        locations = [
            *(path for table in self.tables.values() for path in table.paths),
            *map(str, self.marks.values()),
        ]
        write_ids = {
            match[0]
            for location in locations
            for match in _WRITE_PATH_PATTERN.finditer(location)
        }
        return write_ids | {write_id.partition("/")[0] for write_id in write_ids}


class Zone:
    """The committed state of the tables under `root`. Only one application may write to them at a time.

    `timer` returns the time in seconds and is used to measure the grace period.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        grace_seconds: float = GRACE_SECONDS,
        timer: Callable[[], float] = monotonic,
    ):
        self.spark = spark
        self.root = Folder(spark, root).uri
        self._grace_seconds = grace_seconds
        self._timer = timer
        self._versions = Folder(spark, f"{self.root}/_versions")
        self._known = _Version()
        # Writes committed by this instance, and when each was first seen to be superseded.
        self._own_writes: dict[str, NewFolder] = {}
        self._superseded_since: dict[str, float] = {}

    def table_names(self) -> list[str]:
        """Return the sorted names of the committed tables."""
        return sorted(self._latest().tables)

    def table(self, name: str) -> Table | None:
        """Return the table's committed metadata, or None if it does not exist."""
        return self._latest().tables.get(name)

    def has(self, name: str) -> bool:
        """Return whether a committed table with this name exists."""
        return self.table(name) is not None

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally pruned to the given partitions plus any unpartitioned data."""
        return _scan_table(
            self.spark, _require_table(self.table(name), name), partitions
        )

    def mark(self, name: str) -> int | str | None:
        """Return a metadata value committed with the tables, such as a stream's last batch ID."""
        return self._latest().marks.get(name)

    def folder_of(self, name: str) -> str:
        """Return the base directory for a table's writes."""
        return f"{self.root}/{re.sub(r'\W', '_', name).strip('_') or 'table'}"

    def versions_folder(self) -> str:
        """Return the commit log directory, which contains one version file per commit."""
        return self._versions.uri

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Open a transaction that commits atomically on exit, or rolls back if the block raises.

        Each commit also runs `reclaim` with the zone's grace period, so a long-running job cleans up superseded data.
        """
        change = Change(self)
        try:
            yield change
        except BaseException:
            change.discard()
            raise
        if change.written or change.marks:
            with _publish_lock:
                self._publish(change)
                self.reclaim(self._grace_seconds)

    def reclaim(self, grace_seconds: float) -> Counter[str]:
        """Delete data superseded for at least `grace_seconds` and return the bytes freed per table directory.

        Only directories written by this instance and not referenced by any committed table are deleted, so
        an interruption cannot cause data loss.
        """
        freed_bytes = Counter()
        with _publish_lock:
            now = self._timer()
            # Reverse order deletes partitions before their parent directory.
            for write_id in sorted(
                self._own_writes.keys() - self._known.writes(), reverse=True
            ):
                if (
                    now - self._superseded_since.setdefault(write_id, now)
                    >= grace_seconds
                ):
                    folder = self._own_writes.pop(write_id)
                    del self._superseded_since[write_id]
                    # Cleanup errors must not fail a committed change; `unused_folders` lists any leftovers.
                    with suppress(Py4JJavaError):
                        size = folder.size()
                        folder.remove()
                        freed_bytes[folder.uri.removesuffix(f"/{write_id}")] += size
        return freed_bytes

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table's data and schema with `df`, commit, and return the stored rows."""
        with self.change() as change:
            change.replace(name, df)
        return change.read(name)

    def unused_folders(self) -> list[str]:
        """List unreferenced directories from any writer. A running job may still be using recent ones."""
        latest = self._latest()
        used, unused = latest.writes(), []
        tables = [
            name
            for name in Folder(self.spark, self.root).names()
            if latest.number and not name.startswith("_")
        ]
        for folder in (f"{self.root}/{table}" for table in tables):
            for write_id in filter(
                RANDOM_NAME_PATTERN.fullmatch, Folder(self.spark, folder).names()
            ):
                partitions = (
                    Folder(self.spark, f"{folder}/{write_id}").names(
                        f"{_PARTITION_COLUMN}=*"
                    )
                    if write_id in used
                    else []
                )
                names = [
                    write_id,
                    *(f"{write_id}/{partition}" for partition in partitions),
                ]
                unused += [f"{folder}/{name}" for name in names if name not in used]
        return sorted(unused)

    def _latest(self) -> _Version:
        cached_version = self._known
        number = cached_version.number or self._newest_listed()
        while self._versions.holds(_version_file(number + 1)):
            number += 1
        if number != cached_version.number:
            state = json.loads(self._versions.read_text(_version_file(number)))
            tables = {name: Table(**table) for name, table in state["tables"].items()}
            cached_version = self._known = _Version(number, tables, state["marks"])
        return cached_version

    def _newest_listed(self) -> int:
        files = filter(_VERSION_FILE_PATTERN.fullmatch, self._versions.names())
        return max((int(name.removesuffix(".json")) for name in files), default=0)

    def _publish(self, change: "Change") -> None:
        latest = self._latest()
        version = _Version(
            latest.number + 1,
            latest.tables | change.written,
            latest.marks | change.marks,
        )
        has_conflict = any(
            latest.tables.get(name) != change.started_from[name]
            for name in change.written
        )
        if has_conflict or not self._versions.create_text(
            _version_file(version.number), json.dumps(asdict(version))
        ):
            change.discard()
            raise ConcurrentChangeError(f"another job changed {self.root} first")
        self._known = version
        self._own_writes |= change.folders


class Change:
    """A transaction on a zone. It reads its own writes, which other readers cannot see until it commits."""

    def __init__(self, zone: Zone):
        self.zone = zone
        self.spark = zone.spark
        self.started_from: dict[str, Table | None] = {}
        self.written: dict[str, Table] = {}
        self.marks: dict[str, int | str] = {}
        self.folders: dict[str, NewFolder] = {}
        # Parquet options applied to every write in this change.
        self.write_options: Mapping[str, str] = {}

    def table(self, name: str) -> Table | None:
        """Return the table's metadata as seen by this change, or None if it does not exist."""
        self._note_start(name)
        return self.written.get(name, self.started_from[name])

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table like `Zone.read`, including this change's uncommitted writes."""
        return _scan_table(
            self.spark, _require_table(self.table(name), name), partitions
        )

    def written_parts(self, name: str) -> set[str | None]:
        """Return the table partitions that this change has written to."""
        table = _require_table(self.table(name), name)
        base_table = self.started_from[name]
        return set(
            map(
                _parse_partition,
                set(table.paths).difference(base_table.paths if base_table else []),
            )
        )

    def ensure(self, name: str, schema: StructType) -> bool:
        """Create an empty table if it does not exist, and return whether it was created."""
        is_missing = self.table(name) is None
        if is_missing:
            self.create(name, schema)
        return is_missing

    def create(self, name: str, schema: StructType, paths: Sequence[str] = ()) -> None:
        """Create or replace a table, empty or backed by existing Parquet `paths`, which are not copied or modified."""
        self._note_start(name)
        self.written[name] = Table(
            schema.toNullable().json(), [Folder(self.spark, path).uri for path in paths]
        )

    def replace(self, name: str, df: DataFrame, part: Column | None = None) -> None:
        """Overwrite the table's schema and data. `part` gives each row's partition name (letters, digits, dashes)."""
        self._note_start(name)
        self.written[name] = Table(
            df.schema.toNullable().json(), self._write(name, df, df.schema, part)
        )

    def replace_all(
        self, tables: Mapping[str, DataFrame], part: Column | None = None
    ) -> None:
        """Run `replace` on several tables concurrently."""
        map_concurrently(
            self.spark, lambda name: self.replace(name, tables[name], part), tables
        )

    def replace_parts(
        self,
        name: str,
        partitions: Collection[str],
        df: DataFrame,
        part: Column | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite only the given partitions and any unpartitioned data with `df`, projected to the table's schema.

        Disabling `rebalance` skips the shuffle, but each task writes a file per partition, so it suits few partitions.
        """
        table = _require_table(self.table(name), name)
        replaced_paths = set(table.paths_of(partitions))
        retained_paths = [path for path in table.paths if path not in replaced_paths]
        self.written[name] = replace(
            table,
            paths=[
                *retained_paths,
                *self._write(name, df, _schema(table), part, rebalance),
            ],
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        last_id: int | None = None,
        part: Column | None = None,
    ) -> DataFrame:
        """Append `df` by column name and return the written rows. A missing table is created with its schema."""
        self.ensure(name, df.schema)
        table = self.table(name)
        schema = _schema(table)
        if sorted(df.columns) != sorted(schema.names):
            raise ValueError(f"{name} has the columns {schema.names}, not {df.columns}")
        paths = self._write(name, df, schema, part)
        self.written[name] = Table(table.schema, [*table.paths, *paths], last_id)
        return _scan_table(self.spark, Table(table.schema, paths))

    def append_all(
        self, tables: Mapping[str, DataFrame], part: Column | None = None
    ) -> dict[str, DataFrame]:
        """Run `append` on several tables concurrently."""
        written_dfs = map_concurrently(
            self.spark, lambda name: self.append(name, tables[name], part=part), tables
        )
        return dict(zip(tables, written_dfs))

    def compact(self, name: str) -> None:
        """Compact the small files left by repeated appends into one directory per partition."""
        df = self.read(name)
        partitions = self.table(name).parts()
        if partitions and None not in partitions:
            partition_expr = regexp_extract(
                df.metadataColumn("_metadata").file_path, _PARTITION_FOLDER_PATTERN, 1
            )
            self.replace_parts(name, partitions, df, partition_expr)
        else:
            self.replace_parts(name, partitions, df.hint("rebalance"))

    def new_folder(self, name: str) -> NewFolder:
        """Allocate a unique output directory, which is deleted if the change is rolled back."""
        folder = NewFolder(self.spark, self.zone.folder_of(name))
        self.folders[folder.name] = folder
        return folder

    def discard(self) -> None:
        """Delete all data written by this change."""
        for folder in self.folders.values():
            folder.remove()

    def _note_start(self, name: str) -> None:
        if name not in self.started_from:
            self.started_from[name] = self.zone.table(name)

    def _write(
        self,
        name: str,
        df: DataFrame,
        schema: StructType,
        part: Column | None,
        rebalance: bool = True,
    ) -> list[str]:
        if not schema.names:
            return []
        folder = self.new_folder(name)
        columns = (
            ["*"]
            if df.schema == schema
            else [col(quoted(column.name)).cast(column.dataType) for column in schema]
        )
        if part is None:
            df.select(*columns).write.options(**self.write_options).parquet(
                folder.uri, compression=PARQUET_CODEC
            )
            return [folder.uri]
        output_df = df.select(*columns, part.alias(_PARTITION_COLUMN))
        # Rebalancing writes a small partition as one file and splits a skewed partition across tasks.
        writer = (
            output_df.hint("rebalance", _PARTITION_COLUMN) if rebalance else output_df
        ).write
        writer.options(**self.write_options).partitionBy(_PARTITION_COLUMN).parquet(
            folder.uri
        )
        partition_folders = {
            f"{folder.name}/{child.name}": child
            for child in folder.subfolders(f"{_PARTITION_COLUMN}=*")
        }
        self.folders.update(partition_folders)
        return [child.uri for child in partition_folders.values()]


def _scan_table(
    spark: SparkSession, table: Table, partitions: Collection[str] | None = None
) -> DataFrame:
    paths = table.paths if partitions is None else table.paths_of(partitions)
    if not paths:
        return create_local_dataframe(spark, [], _schema(table))
    escaped_paths = [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path) for path in paths]
    return spark.read.schema(_schema(table)).parquet(*escaped_paths)


def _parse_partition(path: str) -> str | None:
    match = re.search(f"{_PARTITION_FOLDER_PATTERN}$", path)
    return match and match[1]


def _require_table(table: Table | None, name: str) -> Table:
    if table is None:
        raise MissingTableError(f"table {name} does not exist")
    return table


def _schema(table: Table) -> StructType:
    return StructType.fromJson(json.loads(table.schema))


def _version_file(number: int) -> str:
    return f"{number:012d}.json"
