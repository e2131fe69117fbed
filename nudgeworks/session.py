"""SparkSession helpers and the shared directory for checkpoints and scratch tables."""

import io
import tempfile
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from nudgeworks.errors import JobError
from nudgeworks.storage import OwnedFolder, StoragePath

# These settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single micro-batch uses more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a call site for every column operation doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Item = TypeVar("Item")
Result = TypeVar("Result")

_materialized_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "pinned", default=None
)
_ship_package_lock = threading.Lock()


def get_session(app_name: str = "nudgeworks") -> SparkSession:
    """Get or create the session for CLI jobs. Master, memory and sizing come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, made ready for checkpoints.

    Only a local master may go without the setting: on a cluster, a machine's own temporary
    folder is invisible to the other machines and is lost with it.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise JobError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        temp_dir = OwnedFolder(
            StoragePath(spark, f"file:{tempfile.gettempdir()}"), "nudgeworks"
        )
        temp_dir.remove_on_exit()
        checkpoint_dir = str(temp_dir)
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Create a folder under the checkpoint directory that is deleted on application exit."""
    folder = OwnedFolder(StoragePath(spark, get_checkpoint_dir(spark)), prefix)
    folder.remove_on_exit()
    return folder


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to Python workers, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    zip_name = f"{package_dir.name}.zip"
    with _ship_package_lock:
        if package_dir.is_dir() and not any(
            path.endswith(f"/{zip_name}") for path in sc.listFiles
        ):
            zip_path = create_scratch_folder(spark, "package") / zip_name
            zip_path.write_bytes(_zip_package(package_dir))
            sc.addPyFile(str(zip_path))


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    return buffer.getvalue()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back.

    This truncates the lineage with a copy that survives executor loss. It also gives Spark
    accurate size statistics, so later joins broadcast the result if and only if it is small.
    """
    folder = create_scratch_folder(df.sparkSession, "pinned")
    if (tracked_folders := _materialized_folders.get()) is not None:
        tracked_folders.append(folder)
    df.write.parquet(str(folder), mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(str(folder))


@contextmanager
def releasing_pins() -> Iterator[None]:
    """Delete tables materialized in the block when it exits, instead of on application exit."""
    tracked_folders: list[OwnedFolder] = []
    token = _materialized_folders.set(tracked_folders)
    try:
        yield
    finally:
        _materialized_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for reuse within the block and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def overridden(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override session settings within the block and restore them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run independent chains of Spark jobs in threads, keeping cores busy while a chain waits."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
