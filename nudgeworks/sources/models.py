"""Model persistence: the training run store and saved segmentations."""

import uuid
from collections.abc import Mapping
from contextlib import suppress
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from nudgeworks import schemas
from nudgeworks.errors import JobError, MissingInputError, MissingModelError
from nudgeworks.operators.segments import Segmentation
from nudgeworks.operators.shapes import create_small_dataframe
from nudgeworks.operators.trees import Node, TreeEnsemble
from nudgeworks.sources.tables import read_table, table_path
from nudgeworks.storage import StoragePath

FINISHED = "FINISHED"
DEFAULT_EXPERIMENT = "default"
# Models are sent to every task, so cap their size at 50x the maximum under default settings.
MAX_MODEL_NODES = 1_000_000
_TABLES = schemas.TABLES | {"model_metrics": schemas.MODEL_METRICS}


class SavedModel(NamedTuple):
    """A model and the ID of the training run that produced it."""

    run_id: str
    ensemble: TreeEnsemble


class RunStore:
    """An append-only store of training runs, backed by the `model_runs` and `model_trees` tables.

    Each run belongs to a named experiment, which serves its own latest model. Unpromoted
    challengers are retained but can only be loaded by run ID. Later evaluations are written to
    `model_metrics`. Tables stored as single files are read-only.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder)

    def runs(self) -> DataFrame:
        """Return the metadata of every run."""
        return self._table("model_runs").fillna({"experiment_name": DEFAULT_EXPERIMENT})

    def registry(self) -> DataFrame:
        """Return `runs` with added `version`, `loadable` and `is_served` columns."""
        tree_flags = self._table("model_trees").select(
            "run_id", F.lit(True).alias("has_trees")
        )
        window = Window.partitionBy("experiment_name")
        served_version = F.max(
            F.when(F.col("loadable") & _is_servable(), F.col("version"))
        ).over(window)
        return (
            self.runs()
            .join(tree_flags.distinct(), "run_id", "left")
            .withColumn(
                "version", F.row_number().over(window.orderBy("started_at", "run_id"))
            )
            .withColumn(
                "loadable", F.isnotnull("has_trees") & (F.col("run_status") == FINISHED)
            )
            .withColumn("is_served", F.col("version").eqNullSafe(served_version))
            .drop("has_trees")
        )

    def metrics(self) -> DataFrame:
        """Return the latest metrics written by `record_metrics` for each run."""
        latest = F.max(F.struct("measured_at", *schemas.METRICS)).alias("latest")
        by_run = self._table("model_metrics").groupBy("run_id")
        return by_run.agg(latest).select("run_id", "latest.*")

    def record_metrics(self, metrics: DataFrame) -> None:
        """Append rows matching `schemas.MODEL_METRICS` to the store's `model_metrics` table."""
        self._write("model_metrics", metrics, f"measured-{uuid.uuid4().hex}")

    def file_runs(self, runs: DataFrame, trees: DataFrame) -> None:
        """Import externally trained runs and their trees, skipping existing run IDs."""
        folder = f"filed-{uuid.uuid4().hex}"
        trees = trees.join(runs.select("run_id"), "run_id", "left_semi")
        for table_name, df in (("model_trees", trees), ("model_runs", runs)):
            with suppress(MissingModelError):
                df = df.join(
                    self._table(table_name).select("run_id"), "run_id", "left_anti"
                )
            self._write(table_name, df, folder)

    def save(self, model: TreeEnsemble, metadata: Mapping[str, Any]) -> str:
        """Save a model with its parameters and metrics, and return the new run ID."""
        run_id = uuid.uuid4().hex
        trees = [
            {"tree_no": tree_no, "nodes": [node._asdict() for node in tree]}
            for tree_no, tree in enumerate(model.trees)
        ]
        self._add("model_trees", run_id, trees)
        # Write the run record last so that a partially saved run can never be loaded.
        run_record = {
            **metadata,
            "run_status": FINISHED,
            "base_margin": model.base_margin,
        }
        self._add("model_runs", run_id, [run_record | {"inputs": model.fitted_on}])
        return run_id

    def load(
        self, run_id: str | None = None, experiment: str | None = None
    ) -> SavedModel:
        """Load a finished run's model by `run_id`, or else the model served by `experiment`.

        If neither is given, load the default experiment's latest model, raising an error if its
        trees are missing.
        """
        if run_id is None and experiment is None:
            return self.load_newest(1)[0]
        if run_id is None:
            experiment_runs = self.registry().filter(
                F.col("experiment_name") == experiment
            )
            if not (served_run := experiment_runs.filter("is_served").first()):
                raise MissingModelError(
                    f"{self._folder} holds no loadable run of {experiment!r}"
                )
            return self._model_of(served_run)
        matching_runs = self._newest(self.runs().filter(F.col("run_id") == run_id), 1)
        if not matching_runs:
            raise MissingModelError(
                f"{self._folder} holds no finished run with the id {run_id!r}"
            )
        return self._model_of(matching_runs[0])

    def load_newest(self, count: int) -> list[SavedModel]:
        """Load the default experiment's latest `count` finished, servable models, newest first."""
        servable = self.runs().filter(
            (F.col("experiment_name") == DEFAULT_EXPERIMENT) & _is_servable()
        )
        runs = self._newest(servable, count)
        if len(runs) < count:
            raise MissingModelError(
                f"{self._folder} holds {len(runs)} finished runs, not {count}"
            )
        return [self._model_of(run) for run in runs]

    @staticmethod
    def _newest(runs: DataFrame, count: int) -> list[Row]:
        finished_runs = runs.filter(F.col("run_status") == FINISHED)
        return (
            finished_runs.orderBy(F.desc("started_at"), F.desc("run_id"))
            .limit(count)
            .collect()
        )

    def _model_of(self, run: Row) -> SavedModel:
        trees = self._table("model_trees").filter(F.col("run_id") == run.run_id)
        [(n_nodes,)] = trees.agg(F.sum(F.size("nodes"))).collect()
        if not n_nodes:
            raise MissingModelError(
                f"The trees of run {run.run_id} are not in {self._folder}"
            )
        if n_nodes > MAX_MODEL_NODES:
            raise JobError(
                f"Run {run.run_id} has {n_nodes} nodes; the limit is {MAX_MODEL_NODES}"
            )
        raw_trees = (
            trees.select("tree_no", "nodes")
            .toArrow()
            .sort_by("tree_no")["nodes"]
            .to_pylist()
        )
        trees = [[Node(**node) for node in tree] for tree in raw_trees]
        return SavedModel(
            run.run_id, TreeEnsemble(run.base_margin, trees, tuple(run.inputs or ()))
        )

    def _table(self, table_name: str) -> DataFrame:
        path = table_path(self._folder, table_name)
        try:
            return read_table(
                self._spark, path, _TABLES[table_name], recursiveFileLookup="true"
            )
        except MissingInputError as error:
            raise MissingModelError(
                f"{self._folder} holds no table {table_name}"
            ) from error

    def _add(self, table_name: str, run_id: str, rows: list[dict[str, Any]]) -> None:
        # Use one folder per run so that training jobs can save concurrently.
        df = create_small_dataframe(self._spark, rows, _TABLES[table_name]).coalesce(1)
        self._write(table_name, df.withColumn("run_id", F.lit(run_id)), f"run-{run_id}")

    def _write(self, table_name: str, df: DataFrame, folder: str) -> None:
        df.to(_TABLES[table_name]).write.parquet(
            f"{table_path(self._folder, table_name)}/{folder}"
        )


def _is_servable() -> Column:
    return F.coalesce("promoted", F.lit(True))


def save_segmentation(
    spark: SparkSession, segmentation: Segmentation, path: str
) -> None:
    """Save the scaling parameters, centroids and cluster IDs to a JSON file."""
    StoragePath(spark, path).write_json(segmentation.to_json())


def load_segmentation(spark: SparkSession, path: str) -> Segmentation:
    """Load a segmentation written by `save_segmentation`."""
    file = StoragePath(spark, path)
    if not file.exists():
        raise MissingModelError(f"No segmentation is saved at {path}")
    return Segmentation.from_json(file.read_json())
