"""File sinks and sources: catalogue CSV and JSON lines, keyed JSON lines, dimension CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ovenline.operators.tables import global_rank

CATALOG_CSV_COLUMNS = ["name", "description", "price", "category", "image"]

# A null marker that never occurs in the data, so a quoted "" reads back as an
# empty string while an absent field still reads as null.
CSV_NO_NULL_TOKEN = "\u0000"


def write_catalog(products: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the catalogue as CSV (database load) and as JSON lines with every field.

    The CSV writer would trim values by default; text is written as it is.

    Beverages carry no options, so their JSON objects omit crusts, sizes and prices.
    """
    csv_path, json_path = f"{out_dir}/csv", f"{out_dir}/json"
    (
        products.select(*CATALOG_CSV_COLUMNS).write.mode("overwrite").option("header", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(csv_path)
    )
    products.select(
        "name", "description", "price", "category", "image", "crusts",
        F.col("crust_sizes").alias("crustSizes"), "prices",
    ).write.mode("overwrite").json(json_path)
    return {"csv": csv_path, "json": json_path}


MENU_CSV_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("price", T.DecimalType(18, 2)),
    T.StructField("category", T.StringType()),
    T.StructField("image", T.StringType()),
])


def load_dimension_csv(spark: SparkSession, path: str, schema: T.StructType = MENU_CSV_SCHEMA, as_of=None) -> DataFrame:
    """Load a CSV dimension: header skipped, columns bound by position, ids 1..n in file order.

    Quoted empty strings stay empty strings instead of becoming null. Ids
    follow (file name, position in file) through a distributed rank, and
    ``created_at`` / ``updated_at`` stamp the load time.
    """
    raw = (
        spark.read.schema(schema).option("header", True).option("escape", '"')
        .option("nullValue", CSV_NO_NULL_TOKEN).option("emptyValue", "").option("enforceSchema", True)
        .option("multiLine", True).csv(path)
    )
    raw = raw.withColumn("_file", F.input_file_name()).withColumn("_pos", F.monotonically_increasing_id())
    ranked = global_rank(raw, [F.col("_file").asc(), F.col("_pos").asc()], rank_col="id")
    stamp = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    return ranked.select(
        F.col("id").cast("long").alias("id"), *schema.fieldNames(),
        stamp.alias("created_at"), stamp.alias("updated_at"),
    )


def write_keyed_json_lines(records: DataFrame, path: str) -> str:
    """Write (key, value) records as ``key: {json}`` text lines."""
    records.select(F.concat_ws(": ", F.col("key"), F.col("value")).alias("value")).write.mode("overwrite").text(path)
    return path


def with_text_leaves(kind: T.DataType) -> T.DataType:
    """The same nesting with text in place of every plain value."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(field.name, with_text_leaves(field.dataType)) for field in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(with_text_leaves(kind.elementType))
    if isinstance(kind, T.MapType):
        return T.MapType(T.StringType(), with_text_leaves(kind.valueType))
    return T.StringType()


def read_keyed_json_lines(spark: SparkSession, path: str, schema: T.StructType | str, keyed: bool = True, files: str = "") -> DataFrame:
    """Typed records from ``key: {json}`` lines (or plain JSON lines when not keyed).

    Numbers may be quoted or bare, and the space behind the key may be missing.
    Blank lines are skipped. ``files`` keeps only files with that text in their path.
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    lines = spark.read.text(path).where(F.trim("value") != "")
    if files:
        lines = lines.where(F.input_file_name().contains(files))
    if keyed:
        parts = F.split(F.col("value"), r":\s*", 2)
        lines = lines.select(parts[0].alias("key"), parts[1].alias("json"))
    else:
        lines = lines.select(F.lit(None).cast("string").alias("key"), F.col("value").alias("json"))
    parsed = lines.select("key", F.from_json("json", with_text_leaves(schema)).try_cast(schema).alias("r"))
    return parsed.select("key", "r.*")


def rewrite_retained(orders: DataFrame, out_path: str, retained_rows) -> str:
    """Write the rows a retention rule keeps as a new table partitioned by ``dt``.

    ``retained_rows`` maps the stored table to the rows to keep (its ``dt``
    filter prunes whole partitions before any file is read). Only the
    partitions holding kept rows are rewritten; every partition wholly outside
    the kept period is absent from the new table.
    """
    retained_rows(orders).write.mode("overwrite").partitionBy("dt").parquet(out_path)
    return out_path
