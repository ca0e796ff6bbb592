"""Spark session setup and configuration helpers."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from assaylake.errors import AssayLakeError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
AUTO_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
BROADCAST_LIMIT_KEY = "spark.assaylake.broadcastLimit"
ROWS_PER_TASK_KEY = "spark.assaylake.rowsPerTask"

DEFAULT_ROWS_PER_TASK = 250_000
TINY_TABLE_BYTES = 256 * 1024
MAX_CONCURRENT_JOBS = 6

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName("assaylake")
    builder = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def _create_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="assaylake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Configure and return the checkpoint directory, which must be accessible to all executors.

    Only local sessions may leave it unset; they use a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise AssayLakeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        checkpoint_dir = _create_temp_dir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_workspace(spark: SparkSession, job_name: str) -> str:
    """Return a unique path under the checkpoint directory for a job with no output directory."""
    return f"{ensure_checkpoint_dir(spark)}/{job_name}-{uuid.uuid4().hex}"


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum group size, in rows, for a single task. Larger groups are split."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))


def _parse_byte_size(size: str) -> int:
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(amount) * 1024 ** "bkmgtp".index(unit or "b")


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast.

    Defaults to Spark's auto-broadcast threshold. If that is disabled because size estimates are
    unreliable, tables measured at up to `TINY_TABLE_BYTES` are still broadcast.
    """
    if configured_limit := spark.conf.get(BROADCAST_LIMIT_KEY, None):
        return _parse_byte_size(configured_limit)
    return max(
        _parse_byte_size(spark.conf.get(AUTO_BROADCAST_THRESHOLD_KEY)), TINY_TABLE_BYTES
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with_inherited_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, with_inherited_properties(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
