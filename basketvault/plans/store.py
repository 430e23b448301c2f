"""Where the warehouse keeps its tables, and how it commits them.

Layout under one root folder::

    vault/<table>/<part>/<attempt>/     append-only parts; <part> names the batch that added them
    vault/<table>/_snapshots/<version>/ the rows of many parts in one; ``_replaces`` in it lists these
    vault/_batches/<batch>/             an empty marker folder per fully loaded batch
    marts/<table>/<version>/            each build writes a new version; the newest committed one is current

A part, snapshot or version is committed once Spark has written its ``_SUCCESS`` marker, so a job
killed while writing leaves a folder that nothing reads; a rerun writes a fresh one and nothing is
deleted. A vault table only grows: a batch's part is written once, and a batch marker is written after
every table of the batch is committed. Readers see the parts of marked batches only; loaders compare
new rows with every committed part, so a batch started again stores nothing twice. The newest
snapshot stands for the parts it lists, which stay on disk for readers that opened them before. Plain
Parquet has no merge, so append-only parts plus the loaders' anti-join give the vault's insert-only
merge. One writer per warehouse is assumed.

Hash keys would be most of what is stored. Files leave them out where they hold the business keys, and
readers hash these again.

All file-system access goes through Hadoop's FileSystem API, so the root may be any folder
the cluster shares (HDFS, an object store, a network mount).
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import threading
import uuid
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketvault.plans.model import HASHED_KEYS, SOURCE_TYPES, with_hashes, without_hashes

_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


def root_lock(root: str) -> threading.Lock:
    """A process-wide lock per warehouse root, for callers sharing one session."""
    with _LOCKS_GUARD:
        return _LOCKS.setdefault(root, threading.Lock())


class FileSystem:
    """The few Hadoop FileSystem calls the warehouse needs."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def list_dirs(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        statuses = self._fs(path).listStatus(self._path(path))
        return sorted(s.getPath().getName() for s in statuses if s.isDirectory())

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def write_text(self, path: str, text: str) -> None:
        out = self._fs(path).create(self._path(path))
        try:
            out.write(bytearray(text.encode()))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        stream = self._fs(path).open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def stamp(self, path: str) -> tuple[int, int, int]:
        """Bytes and files under ``path`` (a file or a folder of files), and when it changed."""
        held = self._fs(path).getContentSummary(self._path(path))
        changed = self._fs(path).getFileStatus(self._path(path)).getModificationTime()
        return int(held.getLength()), int(held.getFileCount()), int(changed)

    def qualify(self, path: str) -> str:
        fs = self._fs(path)
        return str(fs.makeQualified(self._path(path)).toString())


def workspace_root(spark: SparkSession) -> str:
    """The shared folder for stored tables: ``<spark.checkpoint.dir>/basketvault``.

    The cluster names the shared checkpoint folder in ``spark.checkpoint.dir``. Only a local
    session without that setting gets a fresh private folder of its own.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        import tempfile

        folder = tempfile.mkdtemp(prefix="basketvault-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/") + "/basketvault"


def source_fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """A short digest of the files' locations, sizes and modification times."""
    fs = FileSystem(spark)
    digest = hashlib.sha1()
    for p in sorted(paths):
        digest.update(f"{fs.qualify(p)}|{fs.stamp(p)};".encode())
    return digest.hexdigest()[:16]


def folder_key(spark: SparkSession, folder: str) -> str:
    """A short name for a source folder, the same however its files change."""
    return hashlib.sha1(FileSystem(spark).qualify(folder.rstrip("/")).encode()).hexdigest()[:16]


#: Digests are hexadecimal text, which takes half its room under this codec and all of it under the default one.
CODEC = "zstd"


def _new_attempt() -> str:
    return f"{_dt.datetime.now(_dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"


def _with_keys(schema: T.StructType) -> T.StructType:
    """``schema`` and the business keys that its hash keys are made of."""
    keys = dict.fromkeys(k for c in schema.fieldNames() for k in HASHED_KEYS.get(c, ()) if k not in schema.fieldNames())
    return T.StructType(schema.fields + [T.StructField(k, SOURCE_TYPES[k], True) for k in keys])


class Warehouse:
    """Stored vault and mart tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)

    # -- vault ---------------------------------------------------------------------------
    def _committed(self, folder: str) -> str | None:
        for attempt in self.fs.list_dirs(folder):
            candidate = f"{folder}/{attempt}"
            if self.fs.exists(f"{candidate}/_SUCCESS"):
                return candidate
        return None

    def _snapshot(self, table: str) -> tuple[str | None, set[str]]:
        """The folder of the newest committed snapshot and the parts it stands for."""
        base = f"{self.root}/vault/{table}/_snapshots"
        for version in reversed(self.fs.list_dirs(base)):
            if self.fs.exists(f"{base}/{version}/_SUCCESS"):
                return f"{base}/{version}", set(self.fs.read_text(f"{base}/{version}/_replaces").split("\n"))
        return None, set()

    def _parts(self, table: str, unfinished: bool) -> tuple[str | None, set[str], dict[str, str]]:
        """The snapshot, what it replaces, and the other committed parts with their folders; those of
        unfinished batches only if asked for."""
        base = f"{self.root}/vault/{table}"
        snapshot, replaced = self._snapshot(table)
        names = [p for p in self.fs.list_dirs(base) if not p.startswith("_") and p not in replaced]
        if not unfinished:
            finished = set(self.loaded_batches())
            names = [p for p in names if p in finished]
        found = {p: self._committed(f"{base}/{p}") for p in names}
        return snapshot, replaced, {p: folder for p, folder in found.items() if folder}

    def part_paths(self, table: str, unfinished: bool = False) -> list[str]:
        snapshot, _, parts = self._parts(table, unfinished)
        return [*([snapshot] if snapshot else []), *parts.values()]

    def read_parts(self, paths: Iterable[str], schema: T.StructType) -> DataFrame:
        """The rows of vault parts, hash keys included."""
        return with_hashes(self.spark.read.schema(_with_keys(schema)).parquet(*paths)).select(*schema.fieldNames())

    def vault_table(self, table: str, schema: T.StructType, unfinished: bool = False) -> DataFrame | None:
        """The rows of a vault table that finished batches brought, or None before the first; with
        ``unfinished``, those of every committed part."""
        paths = self.part_paths(table, unfinished)
        return self.read_parts(paths, schema) if paths else None

    def vault_table_or_empty(self, table: str, schema: T.StructType) -> DataFrame:
        found = self.vault_table(table, schema)
        return found if found is not None else self.spark.createDataFrame([], schema)

    def holds(self, table: str, columns: Iterable[str], unfinished: bool = False) -> bool:
        """Whether the files of every finished part (with ``unfinished``, every committed one) have these columns, declared or not."""
        paths = self.part_paths(table, unfinished)
        return bool(paths) and all(set(columns) <= set(self.spark.read.parquet(p).columns) for p in paths)

    def compact(self, table: str, schema: T.StructType) -> bool:
        """Put one snapshot in place of the table's finished parts; False if there are fewer than two.

        Readers see the parts until the snapshot is committed, in one step, and the snapshot from then on.
        Its rows are the same, whatever batch they came from; parts of unfinished batches stay apart.
        """
        snapshot, replaced, parts = self._parts(table, unfinished=False)
        paths = [*([snapshot] if snapshot else []), *parts.values()]
        if len(paths) < 2:
            return False
        target = f"{self.root}/vault/{table}/_snapshots/{_new_attempt()}"
        self.fs.write_text(f"{target}/_replaces", "\n".join(sorted(replaced | set(parts))))
        keyed = _with_keys(schema)
        rows = self.read_parts(paths, keyed if self.holds(table, keyed.fieldNames()) else schema)
        # The folder exists by now, so Spark must append to it.
        without_hashes(rows).write.mode("append").parquet(target, compression=CODEC)
        return True

    def part_path(self, table: str, part: str) -> str:
        """Where the committed attempt of a part lies; raises if the part is not committed."""
        found = self._committed(f"{self.root}/vault/{table}/{part}")
        if found is None:
            raise FileNotFoundError(f"{table}/{part} is not committed")
        return found

    def has_part(self, table: str, part: str) -> bool:
        return self._committed(f"{self.root}/vault/{table}/{part}") is not None or part in self._snapshot(table)[1]

    def append_part(self, table: str, part: str, rows: DataFrame) -> bool:
        """Store ``rows`` as the table's part for ``part``, unless that part is committed."""
        if self.has_part(table, part):
            return False
        without_hashes(rows).write.parquet(f"{self.root}/vault/{table}/{part}/{_new_attempt()}", compression=CODEC)
        return True

    def batch_loaded(self, batch: str) -> bool:
        return self.fs.exists(f"{self.root}/vault/_batches/{batch}")

    def loaded_batches(self) -> list[str]:
        return self.fs.list_dirs(f"{self.root}/vault/_batches")

    def mark_batch(self, batch: str) -> None:
        """Record a batch as fully loaded: an empty folder named after it, made in one call."""
        self.fs.mkdirs(f"{self.root}/vault/_batches/{batch}")

    # -- marts ---------------------------------------------------------------------------
    def write_mart(self, name: str, df: DataFrame, state: str = "") -> DataFrame:
        """Write a new version of a mart table and return it, read back from storage. ``state`` names what
        it was built from."""
        path = f"{self.root}/marts/{name}/{_new_attempt()}{state and '-' + state}"
        without_hashes(df).write.parquet(path, compression=CODEC)
        return with_hashes(self.spark.read.parquet(path))

    def split_mart(self, name: str, df: DataFrame, flag: str) -> tuple[DataFrame, DataFrame]:
        """Write a new version of a mart in one pass, in two folders: rows for which the boolean column ``flag`` is
        true, and the others (false or NULL). Returns both, read back without ``flag``."""
        path = f"{self.root}/marts/{name}/{_new_attempt()}"
        columns = [c for c in df.columns if c != flag]
        df.withColumn(flag, F.coalesce(flag, F.lit(False))).write.partitionBy(flag).parquet(path, compression=CODEC)
        rows = self.spark.read.schema(df.schema).parquet(path)
        return tuple(rows.filter(F.col(flag) == value).select(*columns) for value in (True, False))

    def mart(self, name: str, state: str | None = None) -> DataFrame | None:
        """The newest committed version of a mart table; None if it was built from another ``state``."""
        base = f"{self.root}/marts/{name}"
        for version in reversed(self.fs.list_dirs(base)):
            if self.fs.exists(f"{base}/{version}/_SUCCESS"):
                current = state is None or version.endswith(f"-{state}")
                return with_hashes(self.spark.read.parquet(f"{base}/{version}")) if current else None
        return None
