"""Session helpers: output locations, published outputs and checkpointing.

Nothing here creates a SparkSession for library users; jobs receive the
session they run in.  Shared locations come from the session:

* ``spark.checkpoint.dir`` (or the context's checkpoint directory) is where
  lineage is cut with ``DataFrame.checkpoint()``.  When neither is set, a
  folder under ``spark.sql.warehouse.dir`` is used, which on a cluster is
  shared storage.
* ``meterflow.output.dir`` is the root of every table and file the jobs write.
  It defaults to ``<spark.sql.warehouse.dir>/meterflow``.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_CONF = "meterflow.output.dir"
PUBLISHED = "key string, path string, at double"


def _warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, registering it on the context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = _warehouse_dir(spark) + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession, *parts: str) -> str:
    """Path under the package's output root."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or (_warehouse_dir(spark) + "/meterflow")
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts if p])


def run_dir(spark: SparkSession, data_dir: str) -> str:
    """A new folder for the outputs of one run over ``data_dir``; no other run writes there."""
    return output_dir(spark, dataset_tag(data_dir), "runs", uuid.uuid4().hex)


def publish(spark: SparkSession, name: str, key: str, path: str) -> None:
    """Record that the output at ``path`` is complete and was made from what ``key`` describes.

    Every record is a new folder, so publishing never touches an earlier one.
    """
    record = spark.createDataFrame([(key, path, time.time())], PUBLISHED)
    record.coalesce(1).write.parquet(output_dir(spark, "published", name, uuid.uuid4().hex))


def published(spark: SparkSession, name: str, key: str) -> str | None:
    """Path of the newest complete output for ``key``, or None."""
    try:
        records = spark.read.schema(PUBLISHED).parquet(output_dir(spark, "published", name) + "/*")
    except AnalysisException:  # nothing published yet
        return None
    newest = records.where(F.col("key") == key).orderBy(F.desc("at")).first()
    return newest["path"] if newest else None


def new_version(place: str) -> str:
    """A new folder below ``place`` for the next version of an output; later versions sort after earlier ones."""
    return f"{place.rstrip('/')}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def complete_versions(spark: SparkSession, place: str) -> list[str]:
    """The complete versions of the output at ``place``, the newest last.

    A version is complete once Spark has put its ``_SUCCESS`` file there,
    which is the last thing a write does.  So readers never see a version in
    the making, and a failed run leaves the earlier one as the newest.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{place.rstrip('/')}/*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(str(status.getPath().getParent().toString()) for status in found or [])


def dataset_tag(data_dir: str) -> str:
    """Short stable tag that keeps outputs of different input folders apart."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint directory."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
