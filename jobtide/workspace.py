"""Output staging and intermediate results. The latter are kept in shared storage to survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from jobtide.session import is_local
from jobtide.sources import files

SUPERSEDED = "_superseded"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="jobtide-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once into a reliable checkpoint, for plans that read it several times."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark clean up the shuffle files of each step in the block as soon as that step finishes.

    Intended for steps that persist their results, so a long job holds only one step's shuffle files at a time.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to a path that does not exist yet, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class JobFolder:
    """A new, uniquely named folder under `parent`, which defaults to the checkpoint directory.

    It cannot be pointed at an existing path, and it is the only place where the library deletes
    anything. When used as a context manager, the folder is deleted on exit.
    """

    def __init__(
        self, spark: SparkSession, prefix: str, parent: str | None = None
    ) -> None:
        self.spark = spark
        self._root = (
            f"{parent or get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
        )

    def path(self, name: str = "") -> str:
        """Return the path of the child `name`, or of the folder itself if no name is given."""
        return f"{self._root}/{name}" if name else self._root

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as Parquet and read it back, so later reads benefit from column pruning."""
        return save_table(df, self.path(name))

    def remove(self, names: set[str]) -> list[str]:
        """Delete the folder's direct children that are in `names`, and return the deleted names."""
        to_delete = [
            name for name in files.children(self.spark, self._root) if name in names
        ]
        for name in to_delete:
            self._delete(self.path(name))
        return to_delete

    def __enter__(self) -> "JobFolder":
        return self

    def __exit__(self, *_: object) -> None:
        self._delete(self._root)

    def _delete(self, owned_path: str) -> None:
        fs, path = files.resolve(self.spark, owned_path)
        fs.delete(path, True)


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging folder whose subfolders replace those of the same name in `folder` on success.

    If the block fails, `folder` is left unchanged. Replaced entries are moved to `folder/_superseded`.
    """
    with JobFolder(spark, "_draft", parent=folder) as staging:
        yield staging.path()
        for name in files.list_visible_children(spark, staging.path()):
            move_to_superseded(spark, folder, name)
            files.publish(spark, staging.path(name), f"{folder}/{name}")


def move_to_superseded(spark: SparkSession, folder: str, name: str) -> None:
    """Move `folder/name`, if it exists, into `folder/_superseded`, which readers ignore."""
    if files.exists(spark, f"{folder}/{name}"):
        files.make_folder(spark, f"{folder}/{SUPERSEDED}")
        files.publish(
            spark,
            f"{folder}/{name}",
            f"{folder}/{SUPERSEDED}/{name}-{uuid.uuid4().hex}",
        )
