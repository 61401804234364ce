"""Folders on the cluster's shared file system, and scratch space that outlives any executor."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cache, cached_property, wraps

from py4j.java_gateway import JVMView
from pyspark.sql import DataFrame, SparkSession

_SCRATCH_SCOPE_KEY = "ledgerwatch.scratch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_COPY_BUFFER_BYTES = 1 << 20
_TEMP_PATHS: set[str] = set()

ZSTD_OPTIONS = {"compression": "zstd"}
"""Write options for large tables. Ciphertext is Base64, which Spark's default codec cannot shrink at all."""


@cache
def _get_jvm_ref(jvm: JVMView, name: str, member: str | None = None):
    """A JVM class or a static member of one. Each lookup would otherwise be a round trip."""
    found = getattr(jvm, name)
    return getattr(found, member) if member else found


@dataclass(frozen=True)
class Location:
    """A file or folder on any file system that Spark can write to. Only small metadata is handled here."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return self._hadoop("Path")(self.path)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _hadoop(self, name: str, member: str | None = None):
        return _get_jvm_ref(self.spark._jvm, f"org.apache.hadoop.fs.{name}", member)

    @property
    def qualified(self) -> str:
        """The path with its file system, and absolute."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """The bytes in this file, or in all files below this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """The sorted names in this folder; none if it does not exist. They are fetched as one text, not one by one."""
        if not self.exists():
            return []
        paths = self._hadoop("FileUtil", "stat2Paths")(self._fs.listStatus(self._path))
        listing = _get_jvm_ref(self.spark._jvm, "scala.Predef", "genericWrapArray")(
            paths
        ).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def visible_names(self) -> list[str]:
        """The names that Spark would read as data."""
        return [name for name in self.names() if not name.startswith(("_", "."))]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def replace_text(self, text: str) -> None:
        """Write a small file so that a reader finds the old text or the new one, never a part."""
        draft = Location(self.spark, f"{self.path}.draft")
        draft.write_text(text)
        draft.publish_as(self)

    def assemble(self, parts: Sequence[Location]) -> None:
        """Make this file of others in its folder, end to end, which may use them up.

        A file system that can, such as HDFS, just relinks their blocks. Elsewhere the bytes are streamed across.
        """
        if self._fs.hasPathCapability(self._path, "fs.capability.paths.concat"):
            self.write_bytes(b"")
            sources = self.spark.sparkContext._gateway.new_array(
                self._hadoop("Path"), len(parts)
            )
            sources[:] = [part._path for part in parts]
            self._fs.concat(self._path, sources)
            return
        copy = _get_jvm_ref(
            self.spark._jvm, "org.apache.hadoop.io.IOUtils", "copyBytes"
        )
        with closing(self._fs.create(self._path, True)) as target:
            for part in parts:
                with closing(self._fs.open(part._path)) as source:
                    copy(source, target, _COPY_BUFFER_BYTES)

    def publish_as(self, target: Location) -> None:
        """Give a finished file its final name in one step, so that no reader sees half of it."""
        if not target.exists() and self._fs.rename(self._path, target._path):
            return
        rename = self._hadoop("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        context = self._hadoop("FileContext").getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(self._path, target._path, options)

    def new_folder(self, prefix: str) -> Location:
        """Make a uniquely named folder in this one."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder._fs.mkdirs(folder._path)
        return folder

    def discard(self) -> None:
        """Remove this folder, which must lie in a temporary one that this application made. Others are refused."""
        parents = {self.path[:end] for end, char in enumerate(self.path) if char == "/"}
        if ".." in self.path.split("/") or _TEMP_PATHS.isdisjoint(parents):
            raise PermissionError(
                f"{self.path} was not made by this application, and is left to its owner to remove."
            )
        self._fs.delete(self._path, True)

    def session_folder(self, prefix: str) -> Location:
        """Make a new folder in this one that is removed when the application ends."""
        folder = self.new_folder(prefix)
        folder._fs.deleteOnExit(folder._path)
        _TEMP_PATHS.add(folder.path)
        return folder

    @contextmanager
    def working_folder(self, prefix: str) -> Iterator[Location]:
        """Make a new folder in this one that is removed when the block ends."""
        folder = self.new_folder(prefix)
        _TEMP_PATHS.add(folder.path)
        try:
            yield folder
        finally:
            _TEMP_PATHS.remove(folder.path)
            folder._fs.delete(folder._path, True)


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may do without that setting."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        context.setCheckpointDir(
            Location(spark, tempfile.gettempdir()).session_folder("ledgerwatch").path
        )
        root = context.getCheckpointDir()
    return Location(spark, root)


def create_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """A new shared folder that lasts as long as the enclosing ``scratch_scope``, or else the application."""
    shared = get_shared_folder(spark)
    if scope := spark.sparkContext.getLocalProperty(_SCRATCH_SCOPE_KEY):
        return Location(spark, scope).new_folder(purpose)
    return shared.session_folder(f"ledgerwatch-{purpose}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Give back the scratch space used in the block, so that streams and long backfills don't pile it up."""
    context = spark.sparkContext
    outer = context.getLocalProperty(_SCRATCH_SCOPE_KEY)
    with get_shared_folder(spark).working_folder("ledgerwatch-scope") as folder:
        context.setLocalProperty(_SCRATCH_SCOPE_KEY, folder.path)
        try:
            yield
        finally:
            context.setLocalProperty(_SCRATCH_SCOPE_KEY, outer)


def materialize(rows: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Compute rows once into scratch Parquet and read them back.

    This cuts lineage in a way that survives lost executors. Unlike a checkpoint, the copy has a known
    size and can be pruned, so Spark broadcasts it only when it really is small.
    """
    return write_and_read_back(
        create_scratch_folder(rows.sparkSession, purpose), rows, **options
    )


def write_and_read_back(folder: Location, rows: DataFrame, **options: str) -> DataFrame:
    rows.write.mode("append").options(**options).parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark drop each query's shuffle files when it ends, unless the user has decided otherwise."""
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def stored_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make an operator of many steps run at once, store its result and give back the disk that its steps took."""

    @wraps(operator)
    def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        folder = create_scratch_folder(spark, operator.__name__.strip("_"))
        with scratch_scope(spark), prompt_shuffle_cleanup(spark):
            return write_and_read_back(folder, operator(rows, *args, **kwargs))

    return run
