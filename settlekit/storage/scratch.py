"""Scratch storage that is shared by all executors and survives executor loss."""

import functools
import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from settlekit.errors import StorageError
from settlekit.storage import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]


@functools.cache
def _application_folder(context: SparkContext, root: str) -> str:
    return files.new_temporary_folder(context, root)


def _scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    if not root:
        if context.master.partition("[")[0] != "local":
            raise StorageError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        root = f"file://{tempfile.gettempdir()}"
    return _application_folder(context, root)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, retained until the application exits.

    The checkpoint directory may be left unset only in local mode.
    """
    return f"{_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new scratch path for a trial run."""
    return (
        str(output_dir).rstrip("/") if output_dir else scratch_folder(spark, "output")
    )


def _materialize_in(parent: str, rows: DataFrame) -> DataFrame:
    folder = f"{parent}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    This truncates lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    return _materialize_in(_scratch_root(rows.sparkSession), rows)


@contextmanager
def interim_storage(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer for intermediate results and delete its files on exit."""
    with files.own_folder(spark, _scratch_root(spark)) as folder:
        yield functools.partial(_materialize_in, folder)


def _iter_modules(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to executors so Python workers can import it without installation."""
    context = spark.sparkContext
    if context.applicationId in _shipped_app_ids:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_modules(resources.files("settlekit"), "settlekit"):
            archive.writestr(name, source)
    path = f"{scratch_folder(spark, 'library')}.zip"
    files.create_bytes(spark, path, zip_buffer.getvalue())
    context.addPyFile(path)
    _shipped_app_ids.add(context.applicationId)
