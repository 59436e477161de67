"""Writers for the selected table, run reports and fitted models.

Each write is its own call, so a failed report never blocks the table or the model, and
every call either completes or leaves what was there before.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def hadoop_fs(spark: SparkSession, path: str):
    """The file system of a path, the path as it wants it, and the session's JVM."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder; empty if the folder does not exist."""
    fs, hpath, _ = hadoop_fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))


def _table_files(spark: SparkSession, name: str) -> set[str]:
    if not spark.catalog.tableExists(name):
        return set()
    return set(spark.read.table(name).inputFiles())


def write_selected_table(
    df: DataFrame,
    name: str,
    keys: Sequence[str],
    label: str,
    features: Sequence[str],
    location: str | None = None,
) -> DataFrame:
    """Replace the catalog table ``name`` with keys, label and ``features`` of ``df``.

    Values are written raw (no fill). The rows are first written to a staging table, and
    only once that write has succeeded is the old table moved aside, the staging table given
    its name and the old one dropped, so a failure at any point leaves the old rows. With ``location`` the table's
    files go to a new folder under it (an external table), so replacing the table never
    deletes the files of the old one. Writing a table that ``df``
    itself reads from, or naming a feature ``df`` lacks, fails before anything is written.
    Returns the table as read back.
    """
    spark = df.sparkSession
    columns = [*keys, label, *features]
    missing = [c for c in columns if c not in set(df.columns)]
    if missing:
        raise ValueError(f"cannot write {name}: no column(s) {', '.join(missing)}")
    if len(set(columns)) != len(columns):
        raise ValueError(f"cannot write {name}: repeated column in {columns}")
    reading = _table_files(spark, name)
    if reading and reading & set(df.inputFiles()):
        raise ValueError(f"cannot overwrite table {name} while reading from it")
    staging = f"{name}__staging_{uuid.uuid4().hex[:12]}"
    writer = df.select(*[df[f"`{c}`"] for c in columns]).write
    if location:
        writer = writer.option("path", f"{location.rstrip('/')}/{staging}")
    writer.saveAsTable(staging, mode="error")
    old = f"{name}__old_{uuid.uuid4().hex[:12]}"
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} RENAME TO {old}")
    spark.sql(f"ALTER TABLE {staging} RENAME TO {name}")
    spark.sql(f"DROP TABLE IF EXISTS {old}")
    return spark.read.table(name)


def report_name(kind: str, timestamp: str, report: str) -> str:
    """File name of a run report, such as ``rfe-<timestamp>-metrics.csv``."""
    return f"{kind}-{timestamp}-{report}.csv"


def write_report_csv(df: DataFrame, folder: str, kind: str, timestamp: str, report: str) -> str:
    """Write a small report as exactly one CSV file with a header; return its path.

    The file is ``<folder>/<kind>-<timestamp>-<report>.csv``. The folder is created when
    missing and an existing file of that name is replaced by one atomic rename. Nulls become empty fields.
    Reports hold one row per round or pick, so a single task writes them.
    """
    spark = df.sparkSession
    folder = folder.rstrip("/")
    target = f"{folder}/{report_name(kind, timestamp, report)}"
    staging = f"{folder}/.staging-{uuid.uuid4().hex[:12]}"
    df.coalesce(1).write.csv(staging, header=True, mode="error", emptyValue="", nullValue="")
    fs, staging_path, jvm = hadoop_fs(spark, staging)
    parts = [st.getPath() for st in fs.listStatus(staging_path)
             if str(st.getPath().getName()).startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part in {staging}, found {len(parts)}")
    target_path = jvm.org.apache.hadoop.fs.Path(target)
    # an atomic rename that replaces a report of the same name
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        target_path.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(parts[0], target_path, overwrite)
    # a local file system keeps a checksum beside each file; the moved one is ours
    checksum = jvm.org.apache.hadoop.fs.Path(f"{folder}/.{report_name(kind, timestamp, report)}.crc")
    if fs.exists(checksum):
        fs.delete(checksum, False)
    fs.delete(staging_path, True)
    return target


def read_report_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a report written by ``write_report_csv`` with the given schema."""
    return spark.read.csv(path, header=True, schema=schema, emptyValue="", nullValue="")


def model_path(folder: str, kind: str, timestamp: str) -> str:
    """Folder of a saved model, ``<folder>/model-<kind>-<timestamp>``."""
    return f"{folder.rstrip('/')}/model-{kind}-{timestamp}"


def save_model(model: PipelineModel, folder: str, timestamp: str, kind: str = "rfe") -> str:
    """Save a whole fitted pipeline, preparation stages included; return its folder.

    Saving never replaces an existing model: a second run must use its own timestamp.
    """
    path = model_path(folder, kind, timestamp)
    model.write().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Reload a pipeline saved by ``save_model``; it scores raw rows."""
    return PipelineModel.load(path)
