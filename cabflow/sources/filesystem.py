"""Directory operations on any Hadoop-compatible file system, and shared work directory helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaClass
from pyspark.sql import DataFrame, SparkSession

_HIDDEN_PREFIXES = ("_", ".")

# Work directories created in this thread's innermost ``temporary_work`` block.
_temp_folders: ContextVar[list["Folder"] | None] = ContextVar("temporary", default=None)


class Folder:
    """A directory accessible to the driver and all executors."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, usable by clients without the Hadoop configuration."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def shares_file_system(self, other: "Folder") -> bool:
        return self._fs.getUri() == other._fs.getUri()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size_in_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        return [
            name for name in self._listing() if not name.startswith(_HIDDEN_PREFIXES)
        ]

    def hidden_names(self) -> list[str]:
        """Return the sorted names of the hidden entries that Spark's readers skip."""
        return [name for name in self._listing() if name.startswith(_HIDDEN_PREFIXES)]

    def _listing(self) -> list[str]:
        if not self.exists():
            return []
        statuses = self._fs.listStatus(self._path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Joining in the JVM costs one gateway call instead of several per entry.
        joined_paths = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def create(self) -> "Folder":
        self._fs.mkdirs(self._path)
        return self

    def write_text(self, name: str, text: str, replace: bool = False) -> None:
        """Write a small file in this directory. Fail if it exists, unless ``replace`` is set."""
        with closing(self._fs.create((self / name)._path, replace)) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        with closing(self._fs.open((self / name)._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def move_to(self, target: "Folder") -> None:
        """Rename atomically so that readers of ``target`` never see partial contents."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete recursively. Use only on directories that the caller has just created."""
        self._fs.delete(self._path, True)

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark.sparkContext._jvm, class_name)


def get_shared_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="cabflow-")
        sc.setCheckpointDir(root)
    return root


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique work directory path under the shared root."""
    path = f"{get_shared_root(spark).rstrip('/')}/cabflow/{prefix}-{uuid.uuid4().hex}"
    if (tracked_folders := _temp_folders.get()) is not None:
        tracked_folders.append(Folder(spark, path))
    return path


@contextmanager
def temporary_work() -> Iterator[None]:
    """On exit, delete the work directories and materialized tables created inside the block."""
    tracked_folders: list[Folder] = []
    token = _temp_folders.set(tracked_folders)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so the result survives executor loss.

    This computes it once, truncates its lineage and gives Spark its size.
    """
    return materialize_and_clean_up(df.sparkSession, lambda: df)


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df``, then delete any intermediate data it wrote."""
    path = new_work_folder(spark, "stage")
    with temporary_work():
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
