"""The daily pipeline: six sequential stages, with a completion marker written after each."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.feature_store.views import ITEM_VIEW, VISITOR_VIEW
from shoptrail.functions.times import run_id
from shoptrail.models.factor_model import FactorModel
from shoptrail.operators.profiling import union_with_label
from shoptrail.plans.ingest import Sources, ingest
from shoptrail.plans.prepare import prepare
from shoptrail.plans.publish import publish_features
from shoptrail.plans.train import Training, train
from shoptrail.plans.transform import CONTROL_COLUMNS, transform
from shoptrail.plans.validate import QualityError, read_checks, validate
from shoptrail.plans.workspace import Workspace
from shoptrail.sources import feed, storage

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyRun:
    """Daily run config. ``as_of`` sets the run, snapshot and model ids and feature timestamps."""

    workspace: Workspace
    sources: Sources
    as_of: datetime
    training: Training = Training()
    stop_on_failed_check: bool = False


# Stages in execution order. Each is idempotent, so a rerun does not duplicate its output.
STAGES: dict[str, Callable[[DailyRun], object]] = {
    "ingest": lambda run: ingest(run.workspace, run.sources, run.as_of),
    "validate": lambda run: validate(
        run.workspace, run.as_of, run.stop_on_failed_check
    ),
    "prepare": lambda run: prepare(run.workspace),
    "transform": lambda run: transform(run.workspace),
    "feature_store": lambda run: publish_features(run.workspace, run.as_of),
    "train": lambda run: train(run.workspace, run.as_of, run.training),
}


def run_daily(
    run: DailyRun, retries: int = 1, retry_delay_seconds: float = 0
) -> list[str]:
    """Run the stages that have not completed for the run's ``as_of``, and return their names.

    A stage that exhausts its retries aborts the run. Calling again resumes from that stage and
    leaves the outputs of completed stages untouched.
    """
    spark, executed_stages = run.workspace.spark, []
    for stage in STAGES:
        marker_path = f"{run.workspace.root}/progress/{run_id(run.as_of)}/{stage}.json"
        if storage.exists(spark, marker_path):
            logger.info("Stage %s had finished already", stage)
            continue
        start_time = time.monotonic()
        attempts = _run_stage_with_retries(run, stage, retries, retry_delay_seconds)
        elapsed_seconds = round(time.monotonic() - start_time, 1)
        storage.write_json(
            spark, marker_path, {"attempts": attempts, "seconds": elapsed_seconds}
        )
        logger.info("Stage %s finished in %s s", stage, elapsed_seconds)
        executed_stages.append(stage)
    return executed_stages


def _run_stage_with_retries(
    run: DailyRun, stage: str, retries: int, delay_seconds: float
) -> int:
    for attempt in range(1, retries + 1):
        try:
            STAGES[stage](run)
            return attempt
        except QualityError:
            raise
        except Exception:
            logger.exception("Stage %s failed and will be retried", stage)
            time.sleep(delay_seconds)
    STAGES[stage](run)
    return retries + 1


def count_output_rows(run: DailyRun) -> DataFrame:
    """Return the row count of each output of a completed run, read back from storage."""
    workspace = run.workspace
    model = FactorModel.load(workspace.spark, workspace.model_path(run_id(run.as_of)))
    outputs = {
        "raw_files": workspace.raw.manifest.read(),
        "enrichment": feed.read_feed(workspace.spark, workspace.raw.folder),
        "quality_checks": read_checks(workspace),
        "events_cleaned": workspace.read("events_cleaned"),
        "item_attributes": workspace.read("item_attributes"),
        **{name: workspace.warehouse.read(name) for name in CONTROL_COLUMNS},
        "online_users": workspace.online(VISITOR_VIEW).read(),
        "online_items": workspace.online(ITEM_VIEW).read(),
        "model_visitors": model.visitors,
        "model_items": model.items,
        "model_components": model.sigma_table(),
    }
    # Add one placeholder row per output so that empty outputs still appear in the result.
    placeholders = workspace.spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(outputs)))
    )
    labels = union_with_label(
        "output_name", {name: df.select() for name, df in outputs.items()}
    )
    return (
        labels.union(placeholders)
        .groupBy("output_name")
        .agg((F.count("*") - 1).alias("row_count"))
    )
