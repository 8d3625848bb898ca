"""Shared storage for checkpoints and intermediate results that must survive executor loss."""

import io
import tempfile
import threading
import uuid
import zipfile
from contextlib import AbstractContextManager
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from curvefold.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_lock = threading.RLock()
_shipped_app_ids: set[str] = set()


def is_local_session(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> Folder:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _lock:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        current_dir = sc.getCheckpointDir()
        if configured_dir and not (
            current_dir and Folder(spark, configured_dir).contains(current_dir)
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not is_local_session(spark):
                raise ValueError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="curvefold-"))
        return Folder(spark, sc.getCheckpointDir())


def resolve_output_folder(
    spark: SparkSession, output_path: str | None, job_name: str
) -> Folder:
    """Return a resumable job's output folder: ``output_path`` if given, else a new unique one."""
    if output_path is not None:
        return Folder(spark, output_path)
    return get_shared_folder(spark) / f"{job_name}-{uuid.uuid4().hex[:12]}"


def new_output_version(
    spark: SparkSession, output_path: str | None, job_name: str
) -> AbstractContextManager[Folder]:
    """Open a new output version for a full rerun. It supersedes the previous one on success."""
    return (
        get_shared_folder(spark) / job_name
        if output_path is None
        else Folder(spark, output_path)
    ).new_version()


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_as_parquet(df: DataFrame, rows_per_file: int) -> DataFrame:
    """Checkpoint a wide DataFrame as Parquet, which is far smaller and allows column pruning.

    Parquet input is split by compressed size, so rows per file must be capped to keep tasks
    balanced. Dictionary encoding is disabled to avoid hashing every long value.
    """
    spark = df.sparkSession
    folder = resolve_output_folder(df.sparkSession, None, "columns")
    renamed_df = df.toDF(*(f"column_{i}" for i in range(len(df.columns))))
    options = {"maxRecordsPerFile": rows_per_file, "parquet.enable.dictionary": False}
    renamed_df.write.options(**options).parquet(folder.path, compression="zstd")
    return (
        spark.read.schema(renamed_df.schema)
        .parquet(folder.literal_path)
        .toDF(*df.columns)
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, unless it was submitted as an archive."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source_file in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(source_file, source_file.relative_to(_PACKAGE_DIR.parent))
        # Spark may fetch the archive again at any time, so in local mode store it under the
        # SparkFiles root, where checkpoint cleanup cannot delete it.
        spark_files_root = Folder(spark, f"file:{SparkFiles.getRootDirectory()}")
        folder = (
            spark_files_root if is_local_session(spark) else get_shared_folder(spark)
        ) / "code"
        archive_name = f"curvefold-{uuid.uuid4().hex[:12]}.zip"
        folder.write_bytes(archive_name, buffer.getvalue())
        sc.addPyFile((folder / archive_name).uri)
        _shipped_app_ids.add(sc.applicationId)
