"""Where jobs write, and how they replace stored tables.

Jobs write only under folders they create themselves, below the session's
checkpoint directory (``spark.checkpoint.dir``), which a cluster points at
shared storage.  The directory is read from the session; when it is unset
and Spark runs in local mode (tests, a laptop), a fresh local folder is
created and registered, and on a cluster an unset directory is an error,
since a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str | None:
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    return spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, registering one if the session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so jobs can "
            "checkpoint and stage their outputs"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barwise-checkpoints-"))
    return sc.getCheckpointDir()


def _join(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``, below the checkpoint directory."""
    root = ensure_checkpoint_dir(spark)
    return _join(root, "barwise-runs", f"{job}-{uuid.uuid4().hex}")


def sub_path(base: str, *parts: str) -> str:
    return _join(base, *parts)


def replace_partitions(
    rows: DataFrame,
    path: str,
    partition_col: str,
    sort_cols: list[str],
    fmt: str = "parquet",
    clustered: bool = False,
) -> None:
    """Replace the partitions of ``path`` present in ``rows``; leave every other partition alone.

    Dynamic partition overwrite: Spark stages the new files and swaps each
    touched partition at job commit.  Rows are clustered by the partition
    column first so each partition is written by one task as one file, in
    ``sort_cols`` order; pass ``clustered=True`` when every partition value's
    rows already sit in a single task, to skip that shuffle.  ``fmt`` is
    ``parquet`` (the stores) or ``csv`` (an export with a header line).
    """
    if not clustered:
        rows = rows.repartition(partition_col)
    writer = (
        rows.sortWithinPartitions(partition_col, *sort_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
    )
    _save(writer, path, fmt)


def replace_table(rows: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the whole table at ``path`` with ``rows`` (in the given order), as Parquet or CSV."""
    _save(rows.write.mode("overwrite"), path, fmt)


def _save(writer, path: str, fmt: str) -> None:
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}; use 'parquet' or 'csv'")
