"""Write results as Parquet tables or plain delimited text, overwriting existing output.

Text output uses Spark's text writer because the CSV writer trims values, quotes empty ones and drops
empty lines. Each output is a directory of part files; reading them in filename order preserves row order.
"""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from refrain.functions.fields import Layout
from refrain.plans.materialize import checkpoint
from refrain.sources.location import Location

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads the written files."""
    _staged_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_text(df: DataFrame, path: str, separator: str = "\t") -> None:
    """Write one UTF-8 line per row, without a header, quoting or trimming. Nulls become empty strings."""
    line = F.concat_ws(separator, *map(_as_text, df.schema))
    lines = df.select(line.alias("line"), F.monotonically_increasing_id().alias("id"))
    # Readers strip a file's leading byte order mark (BOM), so add another if the first value starts with one.
    is_first_row = F.col("id") == F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    bom_prefix = F.when(
        is_first_row & F.col("line").startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    )
    _staged_overwrite_writer(
        lines.select(F.concat_ws("", bom_prefix, "line")), path
    ).text(path)


def read_text(
    spark: SparkSession, path: str, schema: StructType, separator: str = "\t"
) -> DataFrame:
    """Read the output of ``write_text``. Numeric nulls are preserved; null strings are read as empty strings."""
    lines = spark.read.text(path, lineSep="\n").toDF("raw_line")
    layout = Layout(path, _field_delimiter(schema, separator), schema)
    return lines.select([layout.value(name).alias(name) for name in schema.names])


def is_text_serializable(schema: StructType, separator: str = "\t") -> Column:
    """Return a predicate for rows that round-trip as text: no value contains a delimiter or line break."""
    string_values = F.concat_ws(
        "", *[field.name for field in schema if field.dataType == StringType()]
    )
    return ~(
        string_values.contains("\r")
        | string_values.contains("\n")
        | string_values.contains(_field_delimiter(schema, separator))
    )


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` is a file or contains anything other than previous output."""
    location = Location(spark, path)
    if location.is_file():
        raise FileExistsError(f"{path} is a file, but output is written as a folder")
    for name in location.names():
        if not (name.startswith(("part-", "_")) or name.endswith(".crc")):
            raise FileExistsError(
                f"{path} holds {name!r}, which is not output of an earlier run"
            )


def _field_delimiter(schema: StructType, separator: str) -> str:
    """Return ``separator``, or a newline for a single-column schema so its values may contain the separator."""
    return separator if len(schema) > 1 else "\n"


def _as_text(field: StructField) -> Column:
    value = F.col(field.name)
    text = value.cast("string")
    if field.dataType == DoubleType():
        # Casting would format whole numbers of magnitude 1e7 or more in scientific notation.
        is_large_integer = (F.abs(value) >= 1e7) & (value == F.rint(value))
        text = F.when(is_large_integer, F.format_string("%.1f", value)).otherwise(text)
    return F.coalesce(text, F.lit(""))


def _staged_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, checkpointing all new rows before any existing output is replaced."""
    check_replaceable(df.sparkSession, path)
    if Location(df.sparkSession, path).names():
        df = checkpoint(df)
    return df.write.mode("overwrite")
