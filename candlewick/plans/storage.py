"""Where jobs write their tables.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session, never invented here), under ``candlewick/<table>``;
without it, into the session's table warehouse (``spark.sql.warehouse.dir``).
A caller may pass an explicit root instead. Writing a table is also how jobs
cut lineage between stages; nothing uses a machine-local temporary folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def table_root(spark: SparkSession) -> str:
    """``<spark.checkpoint.dir>/candlewick``, else ``<warehouse>/candlewick``."""
    try:
        return shared_root(spark) + "/candlewick"
    except RuntimeError:
        return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/candlewick"


def output_path(spark: SparkSession, table: str, root: str | None = None) -> str:
    """Path of a job's table under the given root or the table root."""
    base = root.rstrip("/") if root else table_root(spark)
    return f"{base}/{table}"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | tuple[str, ...] = (),
    mode: str = "overwrite",
) -> None:
    """Write a table; ``overwrite`` replaces it, so a rerun never appends."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def spread_by(df: DataFrame, *columns: str) -> DataFrame:
    """Rows of one table partition together, in few files of a good size: a large
    partition is split over tasks and small ones share a task."""
    return df.hint("rebalance", *columns)


def read_if_written(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A table's rows; none before its first write. Any other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def save_and_reload(
    df: DataFrame,
    path: str,
    partition_by: list[str] | tuple[str, ...] = (),
    repartition_by_partitions: bool = False,
) -> DataFrame:
    """Write ``df`` as a table (replacing it) and read it back with the same
    declared schema, so partition values keep their types (a numeric-looking
    coin id stays a string) and readers never infer."""
    out = df.repartition(*partition_by) if (partition_by and repartition_by_partitions) else df
    write_table(out, path, partition_by=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def materialize(df: DataFrame) -> DataFrame:
    """Compute once and cut lineage with a reliable checkpoint in the shared
    folder the session names (``spark.checkpoint.dir``). Raises where no such
    folder is set: a copy on the executors' own disks would not survive them."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint(eager=True)
