"""CSV extracts read without losing or changing a value, and control totals to prove it."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_exact_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed UTF-8 CSV files, columns in any order, with the names and types of ``schema``.

    An empty field is NULL and a quoted empty one is empty text.  Quoted text keeps its spaces, commas, line breaks
    and doubled quotes; a byte-order mark and CRLF line ends are no part of the values.  A declared column that
    the files lack stops the read, as does a number or time that isn't one.  Each file is read by one task, since
    a line break may be part of a value, so large extracts should come as several files.
    """
    # The parser returns this for quoted empty fields; no text equals it, as it is new in each call.
    empty = f"empty-{uuid.uuid4().hex}"
    rows = spark.read.options(header=True, multiLine=True, quote='"', escape='"', emptyValue=empty).csv(path)
    given = {c.removeprefix("\ufeff"): c for c in rows.columns}
    missing = [name for name in schema.fieldNames() if name not in given]
    if missing:
        raise ValueError(f"{path} lacks the declared columns {', '.join(missing)}")
    values = []
    for field in schema.fields:
        text = F.col(f"`{given[field.name]}`")
        value = F.when(text == empty, F.lit("")).otherwise(text)
        values.append(value.cast(field.dataType).alias(field.name))
    return rows.select(*values)


def control_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, empty texts and characters of each column; the last two are NULL where a column isn't text."""

    def totals(name: str, rows: DataFrame) -> DataFrame:
        columns = []
        for field in rows.schema.fields:
            value, is_text = F.col(field.name), isinstance(field.dataType, T.StringType)
            no_text = F.lit(None).cast("bigint")
            columns.append(
                F.struct(
                    F.lit(field.name).alias("column_name"),
                    F.count(F.lit(1)).alias("row_count"),
                    F.count_if(value.isNull()).alias("null_count"),
                    (F.count_if(value == "") if is_text else no_text).alias("empty_count"),
                    (F.coalesce(F.sum(F.length(value)), F.lit(0)) if is_text else no_text).alias("char_count"),
                )
            )
        return rows.agg(F.array(*columns).alias("totals")).select(F.lit(name).alias("staging_table"), F.inline("totals"))

    return reduce(DataFrame.unionByName, [totals(name, rows) for name, rows in tables.items()])
