"""Parquet table folders under one root: the operational store and the warehouse.

A table is one or more folders of Parquet files written with its declared
schema, so every part file agrees on types. Appends add files. A replaced table
is written whole to a new folder; a small file that lists the folders of
the changed tables then publishes it. That file appears in one step, so a stop at any
point leaves the old or the new state, for one table or for several together. Earlier states
can be restored until `expire` removes them.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.session import path_exists, side_by_side
from tillstar.tables import TableSpec


def conform_to(df: DataFrame, spec: TableSpec, allow_missing: bool = True, notes: Sequence[str] = ()) -> DataFrame:
    """Bind by column name and cast to the declared types.

    A declared column the frame lacks becomes null; a column the table does
    not declare is an error, unless it is one of `notes`.
    """
    unknown = [c for c in df.columns if c not in spec.column_names and c not in notes]
    if unknown:
        raise ValueError(f"{spec.name} has no column(s) {unknown}")
    cols = []
    for name, typ in spec.columns:
        if name in df.columns:
            cols.append(F.col(name).cast(typ).alias(name))
        elif allow_missing:
            cols.append(F.lit(None).cast(typ).alias(name))
        else:
            raise ValueError(f"{spec.name}.{name} is missing")
    return df.select(*cols, *notes)


# Start of the names of folders whose partition columns are stored in the files.
FLAT = "_versions/flat-"
ROWS_PER_FILE = 1_000_000


def key_index(spec: TableSpec) -> dict[str, str]:
    """Write options for a Bloom filter of the key's first column in each part of a file, as large as its values need."""
    if not spec.key:
        return {}
    return {f"parquet.bloom.filter.enabled#{spec.key[0]}": "true", "parquet.bloom.filter.adaptive.enabled": "true"}


class TableStore:
    """Named Parquet tables under `root`."""

    def __init__(self, spark: SparkSession, root: str, specs: dict[str, TableSpec]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.specs = specs
        self._made: dict[str, float] = {}  # folders and states that this object wrote, and when

    def _file_system(self):
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_published")
        return jvm, folder, folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _published(self, state: int | None = None) -> tuple[int, dict[str, list[str]]]:
        """Number of a published state, the last by default, and the folders of each table that was ever replaced."""
        jvm, folder, fs = self._file_system()
        names = [path.getName() for path in jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(folder))] if fs.exists(folder) else []
        found = max((n for n in names if n.endswith(".json") and state in (None, int(n.split(".")[0]))), default=None)
        if found is None:
            if state:
                raise ValueError(f"{self.root} has no state {state}")
            return 0, {}
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(folder, found))
        try:
            return int(found.split(".")[0]), json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def state(self) -> int:
        """Number of the last published state; 0 before the first."""
        return self._published()[0]

    def publish(self, folders: dict[str, list[str]], after: int | None = None, whole: bool = False) -> None:
        """Make `folders`, relative to the root, the contents of the named tables, all in one step.

        Other tables stay as they are, unless `folders` is the `whole` state. With `after`, it fails if a later state has come since.
        """
        number, current = self._published()
        if after not in (None, number):
            raise RuntimeError(f"{self.root} has changed since state {after}")
        jvm, folder, fs = self._file_system()
        fs.mkdirs(folder)
        draft = jvm.org.apache.hadoop.fs.Path(folder, f"{uuid.uuid4().hex}.draft")
        stream = fs.create(draft)
        stream.write(bytearray(json.dumps(folders if whole else current | folders).encode()))
        stream.close()
        name = f"{number + 1:012d}.json"
        if not fs.rename(draft, jvm.org.apache.hadoop.fs.Path(folder, name)):
            raise RuntimeError(f"another run published state {number + 1} of {self.root} first")
        self._made[f"_published/{name}"] = time.time()

    def restore(self, state: int) -> None:
        """Take all tables back to an earlier state in one step, as a new state."""
        number, current = self._published()
        folders = self._published(state)[1]
        if folders != current:
            self.publish(folders, after=number, whole=True)

    def ledger(self, name: str) -> list[str]:
        """The folders of a table that `publish` has recorded as taken over by the tables made from it."""
        return self._published()[1].get(f"taken:{name}", [])

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Join the files of every table that has more than its rows need, and publish all in one step.

        Rows are sorted by partition columns and key, so a read for few keys passes over most of a file. Folders
        that a ledger doesn't name yet stay apart. A stop before the end changes nothing.
        """
        number, current = self._published()

        def join(name: str) -> dict[str, list[str]]:
            spec, taken, held = self.specs[name], current.get(f"taken:{name}"), self.folders(name)
            folders = [f for f in held if taken is None or f in taken]
            rows = self._rows(name, folders)
            most = 1 + rows.count() // rows_per_file
            if len(rows.inputFiles()) <= most:
                return {}
            order = [c for c, _ in spec.partition_by] + list(spec.key or spec.column_names[:1])
            folder = f"{FLAT}{name}-{uuid.uuid4().hex[:12]}"
            self._made[folder] = time.time()
            rows.repartitionByRange(most, *order).sortWithinPartitions(*order).write.options(**key_index(spec)).parquet(f"{self.root}/{folder}")
            return {name: [folder, *(f for f in held if f not in folders)]} | ({} if taken is None else {f"taken:{name}": [folder]})

        joined = {name: folders for table in side_by_side(self.spark, join, self.specs) for name, folders in table.items()}
        if joined:
            self.publish(joined, after=number)

    def expire(self, age: float = 0) -> list[str]:
        """Remove replaced states and unused folders that are older than `age` seconds; returns their names.

        Only what this object wrote itself can go. The published state always stays, and so does every folder that it or a
        younger state uses.
        """
        jvm, folder, fs = self._file_system()
        last, old = f"_published/{self.state():012d}.json", time.time() - age
        gone = [name for name, made in self._made.items() if made <= old and name.startswith("_published/") and name != last]
        states = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        kept = [self._published(int(n.split(".")[0]))[1] for n in states if n.endswith(".json") and f"_published/{n}" not in gone]
        used = {f for state in kept for folders in state.values() for f in folders}
        used |= {f.rsplit("/", 1)[0] for f in used}  # a folder goes only with all its parts
        used |= {name for name in self.specs if any(name not in state for state in kept)}  # such a state uses the first folder
        gone += [name for name, made in self._made.items() if made <= old and not name.startswith("_published/") and name not in used]
        for name in gone:
            fs.delete(jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}"), True)
            del self._made[name]
        return gone

    def folders(self, name: str) -> list[str]:
        """The table's folders, relative to the root; none before it is created."""
        return self.folders_of([name])[name]

    def folders_of(self, names: Iterable[str]) -> dict[str, list[str]]:
        """The folders of several tables in the same state."""
        current = self._published()[1]
        return {name: current.get(name) or ([name] if path_exists(self.spark, f"{self.root}/{name}") else []) for name in names}

    def exists(self, name: str) -> bool:
        return bool(self.folders(name))

    def _stored(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        """Declared columns plus the partition columns the layout derives from them."""
        for col_name, expr in spec.partition_by:
            df = df.withColumn(col_name, F.expr(expr))
        return df

    def arranged(self, name: str, df: DataFrame) -> DataFrame:
        """`df` with the rows of each stored partition in few tasks, so that a write makes few files of a good size."""
        layout = [c for c, _ in self.specs[name].partition_by]
        return self._stored(df, self.specs[name]).hint("rebalance", *layout).drop(*layout) if layout else df

    def _write(self, df: DataFrame, spec: TableSpec, mode: str, folder: str) -> None:
        writer = self._stored(df, spec).write.mode(mode).options(**key_index(spec))
        if spec.partition_by and not folder.startswith(FLAT):
            writer = writer.partitionBy(*[c for c, _ in spec.partition_by])
        writer.parquet(f"{self.root}/{folder}")

    def create(self, name: str) -> None:
        """Create the table empty, if it does not exist yet."""
        if not self.exists(name):
            spec = self.specs[name]
            self._write(self.spark.createDataFrame([], spec.struct()), spec, "append", name)
            self._made[name] = time.time()

    def create_all(self) -> None:
        side_by_side(self.spark, self.create, self.specs)

    def read(self, name: str, where=None, keep_layout: bool = False) -> DataFrame:
        """The stored rows; an empty frame of the declared schema if the table is absent.

        `where` is a predicate that may also use the partition columns, so a
        date- or month-bounded read skips whole partitions. `keep_layout`
        keeps the partition columns, for joins that prune partitions at run time.
        """
        df = self._rows(name, self.folders(name))
        if where is not None:
            df = df.where(where)
        return df if keep_layout else df.select(*self.specs[name].column_names)

    def _rows(self, name: str, folders: Sequence[str]) -> DataFrame:
        """The rows in some of the table's folders, with the partition columns."""
        schema = self.specs[name].stored_struct()
        layouts = [[f for f in folders if f.startswith(FLAT) == flat] for flat in (False, True)]
        frames = [self.spark.read.schema(schema).parquet(*[f"{self.root}/{f}" for f in own]) for own in layouts if own]
        if not frames:
            return self.spark.createDataFrame([], schema)
        return frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])

    def read_folders(self, name: str, folders: Sequence[str]) -> DataFrame:
        """The rows in some of the table's folders."""
        return self._rows(name, folders).select(*self.specs[name].column_names)

    def count(self, name: str) -> int:
        return self.read(name).count()

    def stage(self, df: DataFrame, label: str, layout: Sequence[str] = ()) -> DataFrame:
        """Write `df` once to a staging folder, by the columns of `layout` if given, and read it back (cuts lineage)."""
        folder = f"_staging/{label}-{uuid.uuid4().hex[:12]}"
        self._made[folder] = time.time()
        path = f"{self.root}/{folder}"
        df.write.partitionBy(*layout).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def append(self, name: str, df: DataFrame) -> None:
        spec = self.specs[name]
        self._write(conform_to(df, spec), spec, "append", (self.folders(name) or [name])[-1])

    def write_version(self, name: str, df: DataFrame, notes: Sequence[str] = (), flat: bool = False) -> str:
        """Write rows for the table to a new folder, which readers see once it is published.

        `notes` names further columns of `df` to store with the rows; the table doesn't show them. `flat` stores
        partition columns in the files, as fits a small part of a table; only such folders can be read several at a time.
        """
        folder = f"{FLAT if flat else '_versions/'}{name}-{uuid.uuid4().hex[:12]}"
        self._made[folder] = time.time()
        self._write(conform_to(df, self.specs[name], notes=notes), self.specs[name], "errorifexists", folder)
        return folder

    def write_parts(self, name: str, df: DataFrame, part: str, notes: Sequence[str] = ()) -> str:
        """Write rows for the table to a new folder, those of each value of column `part` to a folder `part=value` in it.

        Each of these can be published by itself. `notes` is as for `write_version`.
        """
        spec, folder = self.specs[name], f"{FLAT}{name}-{uuid.uuid4().hex[:12]}"
        self._made[folder] = time.time()
        rows = self._stored(conform_to(df, spec, notes=[*notes, part]), spec)
        rows.hint("rebalance", part).write.options(**key_index(spec)).partitionBy(part).parquet(f"{self.root}/{folder}")
        return folder

    def read_parts(self, name: str, folder: str, part: str) -> DataFrame:
        """All rows that `write_parts` wrote to the folder, with the number in column `part`."""
        return self.spark.read.schema(f"{self.specs[name].ddl()}, {part} int").parquet(f"{self.root}/{folder}")

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the whole table; `df` may read the table itself. Returns the stored rows."""
        self.publish({name: [self.write_version(name, df)]})
        return self.read(name)

    def register_views(self) -> None:
        """Expose every stored table to `spark.sql` under its name."""
        for name in self.specs:
            if self.exists(name):
                self.read(name).createOrReplaceTempView(name)
