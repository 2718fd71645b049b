"""Table access: the raw inputs by name, optional inputs and warehouse tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "double": DoubleType(),
    "date": DateType(),
    "boolean": BooleanType(),
    "timestamp_ntz": TimestampNTZType(),
    "decimal(10,2)": DecimalType(10, 2),
    "decimal(20,0)": DecimalType(20, 0),
    "decimal(38,2)": DecimalType(38, 2),
}


def schema(spec: str) -> StructType:
    """A StructType from ``"name type, name type"`` (no session needed)."""
    fields = []
    for part in spec.replace("decimal(10, 2)", "decimal(10,2)").split(", "):
        name, kind = part.strip().split(" ", 1)
        fields.append(StructField(name, _TYPES[kind.strip()]))
    return StructType(fields)


PRODUCT_MASTER_SCHEMA = schema(
    "ID bigint, TYPE string, DESCRIP string, PRICE decimal(10,2), COST decimal(10,2), "
    "PCODE string, supplier string"
)
CUSTOMERS_SCHEMA = schema("customer_id bigint, customer_name string")
FACTS_SCHEMA = schema(
    "id bigint, transaction_id bigint, source_id bigint, customer_id bigint, "
    "invoice_num decimal(20,0), date_id int, product_pcode string, sucursal_id int, quantity int"
)
LINES_SCHEMA = schema("file_name string, line_no bigint, line string")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, cast; absent columns become nulls.

    Names match without regard to case and outer blanks; an exact match goes first.
    """
    have = {c.strip().lower(): c for c in df.columns} | {c: c for c in df.columns}

    def source(name: str) -> Column:
        found = have.get(name, have.get(name.lower()))
        return F.lit(None) if found is None else df[f"`{found}`"]

    return df.select(*[source(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def is_missing_path(err: Exception) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return conform(spark.read.parquet(path), schema)


def read_optional(spark: SparkSession, path: str, schema: StructType) -> tuple[DataFrame, bool]:
    """The table at ``path``, or an empty table if the path does not exist.

    Only a missing path counts as absent; any other failure is raised.
    Returns the DataFrame and whether the table was found.
    """
    try:
        return read_parquet(spark, path, schema), True
    except AnalysisException as err:
        if is_missing_path(err):
            return spark.createDataFrame([], schema), False
        raise


def read_input(spark: SparkSession, folder: str, name: str, schema: StructType) -> DataFrame:
    return read_parquet(spark, table_path(folder, name), schema)


def product_master(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "product_master", PRODUCT_MASTER_SCHEMA)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan over the cluster's cores when it yields fewer partitions.

    A large input already arrives in many splits and is left alone; a small
    file read as one split would otherwise parse on a single core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def web_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_input(spark, folder, "web_order_lines", LINES_SCHEMA))


def catalog_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_input(spark, folder, "catalog_order_lines", LINES_SCHEMA))


def line_patches(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "line_patches", LINES_SCHEMA)


def warehouse_customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "warehouse_customers", CUSTOMERS_SCHEMA)


def warehouse_facts(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "warehouse_facts", FACTS_SCHEMA)
