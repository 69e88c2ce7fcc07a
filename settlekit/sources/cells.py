"""Spreadsheet-style reports as cell tables: (src_file, sheet, row_no, col_no, value).

Workbook and HTML reports are decoded to one row per cell upstream; these
jobs address cells by labels, in parallel over all files, instead of by
position in one file at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.sources.tables import read_table

FILE_KEY = ["src_file", "sheet"]


# Cells that stand for a missing value.
NO_VALUE = ("@NA", "Inf", "-Inf")


def type_cells_from(cells: DataFrame) -> DataFrame:
    """Kind of every cell (``null``, ``number``, ``date`` or ``text``) and its value in the column of that kind.

    Thousands commas are dropped. Only plain decimals with a point are numbers: whole numbers,
    signs and brackets stay text, because codes and identifiers look the same.
    """
    rest = F.replace("value", F.lit(","), F.lit(""))
    day = F.when(rest.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), rest.try_cast("date"))
    kind = (
        F.when(F.col("value").isNull() | F.col("value").isin(*NO_VALUE), "null")
        .when(rest.rlike(r"\A[0-9]+\.[0-9]*\z"), "number")
        .when(day.isNotNull(), "date")
        .otherwise("text")
    )
    return cells.dropDuplicates([*FILE_KEY, "row_no", "col_no"]).withColumn("kind", kind).select(
        *FILE_KEY,
        "row_no",
        "col_no",
        "kind",
        F.when(F.col("kind") == "number", rest.try_cast("double")).alias("number_value"),
        F.when(F.col("kind") == "date", day).alias("date_value"),
        F.when(F.col("kind") == "text", rest).alias("text_value"),
    )


def type_cells(spark: SparkSession, base: str) -> DataFrame:
    return type_cells_from(read_table(spark, base, "report_cells"))
