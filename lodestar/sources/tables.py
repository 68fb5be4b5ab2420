"""Declared schemas of the input tables and a reader that applies them.

Reading with an explicit schema means a field that a stored file lacks
reads as NULL instead of changing the shape of the result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
])

ADDRESS = T.StructType([
    T.StructField("building", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("zipcode", T.StringType()),
    T.StructField("coord", T.ArrayType(T.DoubleType())),
])

GRADE = T.StructType([
    T.StructField("date", T.TimestampType()),
    T.StructField("grade", T.StringType()),
    T.StructField("score", T.IntegerType()),
])

DOCUMENT_FIELDS = [
    T.StructField("restaurant_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("borough", T.StringType()),
    T.StructField("cuisine", T.StringType()),
    T.StructField("address", ADDRESS),
    T.StructField("grades", T.ArrayType(GRADE)),
]

SCHEMAS: dict[str, T.StructType] = {
    "corpus_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]),
    "ngram_model_text": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("value", T.StringType()),
    ]),
    "ngram_model_runs": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("value", T.StringType()),
    ]),
    "restaurants": T.StructType(
        [T.StructField("_id", T.StringType())] + DOCUMENT_FIELDS
        + [T.StructField("seq", T.LongType())]
    ),
    "restaurant_updates": T.StructType([
        T.StructField("change_id", T.LongType()),
        T.StructField("_id", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ] + DOCUMENT_FIELDS),
    "meteorites": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("nametype", T.StringType()),
        T.StructField("recclass", T.StringType()),
        T.StructField("mass", T.DoubleType()),
        T.StructField("fall", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("geolocation", POINT),
    ]),
    "worldcities": T.StructType([
        T.StructField("city_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("city_ascii", T.StringType()),
        T.StructField("lat", T.StringType()),
        T.StructField("lng", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("population", T.StringType()),
    ]),
    "restaurants_durham": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("Premise_Name", T.StringType()),
        T.StructField("Rpt_Area_Desc", T.StringType()),
        T.StructField("Seats", T.IntegerType()),
        T.StructField("geolocation", T.StringType()),
        T.StructField("Premise_Zip", T.StringType()),
    ]),
    "durham_foreclosures": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("parcel_id", T.StringType()),
        T.StructField("filed_at", T.TimestampType()),
        T.StructField("geometry", POINT),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_table_stream(spark: SparkSession, source: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of files.

    ``source`` is either a folder of tables (the table's own file or folder is
    then watched) or any path or glob that holds its parquet files.
    """
    path = source
    if os.path.isdir(source) and os.path.exists(table_path(source, name)):
        path = table_path(source, name)
        if not os.path.isdir(path):
            # A single file is read through a glob so the stream can list it.
            path = path + "*"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
