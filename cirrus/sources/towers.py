"""Cell-tower records: the fixed 14-column schema and its typed scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column names and types of one exported tower record, in file order.
TOWER_SCHEMA = T.StructType(
    [
        T.StructField("radio", T.StringType()),
        T.StructField("mcc", T.IntegerType()),
        T.StructField("net", T.IntegerType()),
        T.StructField("area", T.IntegerType()),
        T.StructField("cell", T.IntegerType()),
        T.StructField("unit", T.IntegerType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("range_m", T.IntegerType()),
        T.StructField("samples", T.IntegerType()),
        T.StructField("changeable", T.IntegerType()),
        T.StructField("created", T.IntegerType()),
        T.StructField("updated", T.IntegerType()),
        T.StructField("average_signal", T.IntegerType()),
    ]
)
TOWER_COLUMNS = [f.name for f in TOWER_SCHEMA.fields]


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """Typed scan of tower records; the schema is applied, never inferred.

    Comma-separated files must start with a header line, which is skipped; a row
    that does not fit the schema fails the job. Parquet tables are read with the
    same schema. Object-store URIs work like local paths.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(TOWER_SCHEMA).parquet(path)
    return (
        spark.read.schema(TOWER_SCHEMA)
        .option("header", "true")
        .option("sep", ",")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "true")
        .csv(path)
    )
