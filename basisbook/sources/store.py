"""Versioned storage for the tracker's tables, backed by immutable Parquet folders.

Overwriting Parquet in place loses the table if the job fails midway. Each write therefore goes to
a new folder, and is then committed by a numbered manifest that maps partitions to folders:

    <store>/<table>/data/<random name>/part=<partition>/part-*.parquet
    <store>/<table>/versions/<number>.json

An upsert rewrites only the affected partitions. Each table supports one writer at a time. A folder
of plain `<table>.parquet` files can be opened as a store without conversion.
"""

import json
import uuid
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, concat, lit, pmod, when
from pyspark.sql.types import DataType

from basisbook.functions import ColumnOrName
from basisbook.functions.frames import prefiltered_anti_join
from basisbook.functions.times import to_year_month
from basisbook.session import get_shuffle_partitions
from basisbook.sources.files import Folder
from basisbook.sources.scratch import materialize_with_metrics, new_scratch_location
from basisbook.sources.tables import TableSpec

# An append compacts any partition that has accumulated this many folders.
MAX_FOLDERS = 16

_PARTITION_COLUMN = "part"
# Special partitions for rows with no single month, and for externally written Parquet files.
_NO_MONTH, _ADOPTED = 0, "adopted"


class MissingTableError(LookupError):
    """Raised when a table does not exist in the store."""


def materialize_with_month_partitions(
    rows: DataFrame, *time_cols: ColumnOrName
) -> tuple[DataFrame, set[int]]:
    """Materialize `rows` and also return the distinct months in `time_cols`, for `Table.read`."""
    months = concat(*[collect_set(to_year_month(time_col)) for time_col in time_cols])
    rows, metrics = materialize_with_metrics(rows, months=months)
    return rows, set(metrics["months"])


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot that maps each partition to its data `folders`.

    `buckets` is the partition count of a hash-partitioned table, `last_batch` is the ID of the
    last committed micro-batch, and `schema` is the declared schema at commit time.
    """

    buckets: int
    folders: dict[str, list[str]] = field(default_factory=dict)
    number: int = 0
    last_batch: int = -1
    schema: str = ""

    def includes(self, batch: int | None) -> bool:
        """Return whether the micro-batch has already been committed."""
        return batch is not None and batch <= self.last_batch


class Store:
    """A collection of tables under one root location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)

    def table(self, spec: TableSpec) -> "Table":
        """Return a handle to a table, whether or not it exists yet."""
        return Table(self, spec)

    def read(self, spec: TableSpec, months: Iterable[int] | None = None) -> DataFrame:
        """See `Table.read`."""
        return self.table(spec).read(months)

    def branch(
        self, specs: Iterable[TableSpec], location: str | None = None
    ) -> "Store":
        """Shallow-clone the given tables into another store, without copying their data files.

        Writes to the branch do not affect this store, and tables already in the branch are
        preserved. Without a location, the branch lasts as long as the Spark application.
        """
        branch = Store(
            self.spark, location or new_scratch_location(self.spark, "store")
        )
        for spec in specs:
            branch.table(spec).create(like=self.table(spec))
        return branch


class Table:
    """A versioned table in a store. All writes are atomic."""

    def __init__(self, store: Store, spec: TableSpec):
        self.spec = spec
        self._spark = store.spark
        self._folder = store.folder

    def version(self) -> TableVersion | None:
        """Return the current version, or None if the table does not exist."""
        number = self._latest_number()
        if number:
            return TableVersion(
                **json.loads(self._folder.read_text(self._version_file(number)))
            )
        parquet_path = f"{self.spec.name}.parquet"
        if self._folder.exists(parquet_path):
            return TableVersion(
                get_shuffle_partitions(self._spark), {_ADOPTED: [parquet_path]}
            )
        return None

    def read(self, months: Iterable[int] | None = None) -> DataFrame:
        """Read the current snapshot with the declared schema; later writes do not affect it.

        Pass `months`, as `to_year_month` values, to prune the partitions of all other months.
        """
        version = self._existing_version()
        if months is None or not self.spec.by_month:
            return self._rows_of(version, version.folders)
        return self._rows_of(version, {_ADOPTED, *map(str, [_NO_MONTH, *months])})

    def stored_columns(self) -> list[str]:
        """Return the stored column names; external files may not match the declared schema."""
        version = self._existing_version()
        if _ADOPTED in version.folders:
            return self._spark.read.parquet(*self._locate(version, [_ADOPTED])).columns
        return DataType.fromDDL(version.schema).fieldNames()

    def create(self, like: "Table | None" = None) -> "Table":
        """Create the table if it does not exist, either empty or as a shallow clone of `like`."""
        if self.version() is None:
            self._publish(like._shared_version() if like else self._version_or_empty())
        return self

    def partition_adopted_files(self) -> None:
        """Rewrite any external Parquet files into partitions to enable partition pruning."""
        current = self._existing_version()
        if _ADOPTED in current.folders:
            self._rewrite(current, [_ADOPTED], self._rows_of(current, [_ADOPTED]))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        current = self._version_or_empty()
        self._rewrite(current, current.folders, self._typed(rows), gather=False)

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        """Append rows, whose keys must be unique and new to the table; see `upsert` for `batch`."""
        current = self._version_or_empty()
        if not current.includes(batch):
            to_compact = [
                name
                for name, paths in current.folders.items()
                if len(paths) >= MAX_FOLDERS
            ]
            combined = self._typed(rows).union(self._rows_of(current, to_compact))
            self._rewrite(current, to_compact, combined, batch)

    def upsert(
        self,
        rows: DataFrame,
        delete_where: Column | None = None,
        batch: int | None = None,
        from_months: Iterable[int] | None = None,
        bulk: bool = False,
    ) -> None:
        """Insert or update by key; `rows` must have unique, non-null keys.

        Rows matching `delete_where` delete their key instead. The streaming `batch` ID is committed
        atomically with the data, so a replayed batch is skipped. If a key can move between month
        partitions, `from_months` must be the months used to read its existing row.

        Use `bulk` for changes spread across a large table. It shuffles only the existing rows that
        may be overwritten, and each task writes its own files.
        """
        current = self._version_or_empty()
        if current.includes(batch):
            return
        is_upsert = (
            lit(True) if delete_where is None else ~delete_where.eqNullSafe(True)
        )
        if not current.folders:
            self._rewrite(
                current, [], self._typed(rows.filter(is_upsert)), batch, gather=not bulk
            )
            return
        changes, metrics = materialize_with_metrics(
            self._typed(rows.withColumn("_stays", is_upsert), "_stays"),
            partitions=collect_set(self._partition(current)),
        )
        old_partitions = [] if from_months is None else [_NO_MONTH, *from_months]
        affected = metrics["partitions"] and {
            _ADOPTED,
            *map(str, metrics["partitions"] + old_partitions),
        }
        existing = self._rows_of(current, affected)
        key = list(self.spec.key)
        if bulk:
            prefilter_cols = [
                to_year_month(name) if name in self.spec.by_month else name
                for name in key
            ]
            unchanged = prefiltered_anti_join(
                existing, changes, key, sift_by=prefilter_cols
            )
        else:
            unchanged = existing.join(changes, key, "left_anti")
        merged = changes.filter("_stays").drop("_stays").unionByName(unchanged)
        self._rewrite(current, affected, merged, batch, gather=not bulk)

    def live_folders(self) -> list[str]:
        """Return the folders in the current version; a retention job may delete the others."""
        version = self._existing_version()
        return self._locate(version, version.folders)

    def _existing_version(self) -> TableVersion:
        version = self.version()
        if version is None:
            raise MissingTableError(f"No table {self.spec.name} in {self._folder.uri}")
        return version

    def _version_or_empty(self) -> TableVersion:
        return self.version() or TableVersion(get_shuffle_partitions(self._spark))

    def _shared_version(self) -> TableVersion:
        version = self._existing_version()
        folders = {name: self._locate(version, [name]) for name in version.folders}
        return TableVersion(version.buckets, folders)

    def _rows_of(self, version: TableVersion, partitions: Collection[str]) -> DataFrame:
        if folders := self._locate(version, partitions):
            return self._spark.read.schema(self.spec.schema).parquet(*folders)
        columns = self.spec.columns.items()
        nulls = [
            f"CAST(NULL AS {dtype.simpleString()}) AS {name}" for name, dtype in columns
        ]
        return self._spark.range(0).selectExpr(*nulls).limit(0)

    def _typed(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        columns = self.spec.columns.items()
        casts = [
            f"CAST({name} AS {dtype.simpleString()}) AS {name}"
            for name, dtype in columns
        ]
        return rows.selectExpr(*casts, *extra_cols)

    def _partition(self, version: TableVersion) -> Column:
        if self.spec.by_hash:
            return pmod(F.hash(*self.spec.by_hash), lit(version.buckets))
        if not self.spec.by_month:
            return lit(_NO_MONTH)
        start_month = to_year_month(self.spec.by_month[0])
        end_month = to_year_month(self.spec.by_month[-1])
        return when(start_month == end_month, start_month).otherwise(_NO_MONTH)

    def _rewrite(
        self,
        version: TableVersion,
        dropped_partitions: Collection[str],
        rows: DataFrame,
        batch: int | None = None,
        gather: bool = True,
    ) -> None:
        """Commit a version that removes `dropped_partitions` and adds `rows` to their partitions.

        `gather` rebalances by partition before writing, which costs a shuffle but yields fewer files.
        """
        folder = f"{self.spec.name}/data/{uuid.uuid4().hex}"
        partitioned = rows.withColumn(_PARTITION_COLUMN, self._partition(version))
        if gather:
            partitioned = partitioned.hint("rebalance", _PARTITION_COLUMN)
        writer = partitioned.write.option("compression", "zstd").partitionBy(
            _PARTITION_COLUMN
        )
        writer.parquet(self._folder.locate(folder))
        folders = {
            name: paths
            for name, paths in version.folders.items()
            if name not in dropped_partitions
        }
        for subfolder in self._folder.subfolders(folder):
            name = subfolder.removeprefix(f"{_PARTITION_COLUMN}=")
            folders[name] = [*folders.get(name, []), f"{folder}/{subfolder}"]
        self._publish(replace(version, folders=folders), batch)

    def _publish(self, version: TableVersion, batch: int | None = None) -> None:
        """Commit the version after `version`; fails if a concurrent writer has already done so."""
        last_batch = version.last_batch if batch is None else batch
        number = version.number + 1
        schema = self.spec.schema.simpleString()
        next_version = replace(
            version, number=number, last_batch=last_batch, schema=schema
        )
        manifest = json.dumps(asdict(next_version), indent=2)
        self._folder.publish_text(self._version_file(number), manifest)

    def _latest_number(self) -> int:
        """Binary-search the consecutive versions for the latest; there may be too many to list."""
        low, high = 0, 1
        while self._folder.exists(self._version_file(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._folder.exists(self._version_file(mid)):
                low = mid
            else:
                high = mid
        return low

    def _version_file(self, number: int) -> str:
        return f"{self.spec.name}/versions/{number:010d}.json"

    def _locate(self, version: TableVersion, partitions: Collection[str]) -> list[str]:
        existing = sorted(version.folders.keys() & partitions)
        return [
            self._folder.locate(folder)
            for name in existing
            for folder in version.folders[name]
        ]
