"""Reading document tables, and storing intermediate tables in the shared folder."""

from __future__ import annotations

import gc

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.session import job_dir
from lodestar.sources.tables import table_path


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return spark.read.parquet(table_path(folder, "documents"))


#: Tables that this process has stored and not yet discarded.
_STORED: set[str] = set()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new table in the shared folder and read back.

    Later steps then read the stored rows: they are computed once, and a lost
    executor costs no recomputation of what came before.
    """
    path = job_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    _STORED.add(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(*tables: DataFrame) -> None:
    """Remove stored tables that nothing will read again; other frames are left as they are."""
    for table in tables:
        files = table.inputFiles()
        _remove(table.sparkSession, {path for path in _STORED if any(f"{path}/" in file for file in files)})


def discard_all_but(df: DataFrame) -> None:
    """Remove every table that this process has stored, except those that ``df`` reads."""
    files = df.inputFiles()
    _remove(df.sparkSession, {path for path in _STORED if not any(f"{path}/" in file for file in files)})


def _remove(spark: SparkSession, paths: set[str]) -> None:
    jvm = spark.sparkContext._jvm
    for path in paths:
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
        _STORED.discard(path)
    release_shuffles(spark)


def release_shuffles(spark: SparkSession) -> None:
    """Free the disk that frames out of use still hold.

    Spark deletes their shuffle files once the JVM has found the frames to be garbage.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def id_remainder(doc_id: str, modulus: int) -> Column:
    """crc32 of the id's text modulo ``modulus``; a null id counts as empty text."""
    text = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % modulus
