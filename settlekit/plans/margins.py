"""Cash and margin at the brokers, read from the tables inside their margin workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.functions.amounts import parse_double
from settlekit.sources.cells import FILE_KEY
from settlekit.sources.tables import read_table

CLIENT, TOTAL = "CLIENT", "TOTAL"
CASH = "BALANCE AVAILABLE AFTER INTRA TRANSFER"
MARGIN = "END OF DAY BALANCE (AFTER DEDUCTIONS OF MARGIN UTILISED)"


def margin_summary_from(cells: DataFrame) -> DataFrame:
    """``date``, ``broker``, ``currency``, ``cash``, ``margin`` and ``src_file`` of every broker's margin report.

    The table is found by its labels, wherever it starts: the first row of a sheet with the label of the client column and one of the two amounts. The
    amounts are those of the first row below whose client is ``TOTAL``. An amount without a column or a number is null.

    Of several files for a day, a corrected one counts before others. Files cut off before the total row give nothing, so that an
    earlier complete one stays.
    """
    cells = cells.where(F.col("src_file").like("%\\_margin\\_%")).withColumn("label", F.upper(F.trim("value")))
    column = lambda label: F.min(F.when(F.col("label") == label, F.col("col_no")))
    headers = (
        cells.where(F.col("label").isin(CLIENT, CASH, MARGIN))
        .groupBy(*FILE_KEY, "row_no")
        .agg(column(CLIENT).alias("client_col"), column(CASH).alias("cash_col"), column(MARGIN).alias("margin_col"))
        .where("client_col IS NOT NULL AND (cash_col IS NOT NULL OR margin_col IS NOT NULL)")
        .groupBy(*FILE_KEY)
        .agg(F.min(F.struct(F.col("row_no").alias("header_row"), "client_col", "cash_col", "margin_col")).alias("h"))
        .select(*FILE_KEY, "h.*")
    )
    totals = (
        cells.where(F.col("label") == TOTAL)
        .join(headers, FILE_KEY)
        .where("row_no > header_row AND col_no = client_col")
        .groupBy(*FILE_KEY, "cash_col", "margin_col")
        .agg(F.min("row_no").alias("row_no"))
    )
    amount = lambda name: F.max(F.when(F.col("col_no") == F.col(f"{name}_col"), parse_double(F.col("value")))).alias(name)
    found = cells.join(totals, [*FILE_KEY, "row_no"]).groupBy(*FILE_KEY).agg(amount("cash"), amount("margin"))
    parts = F.split("src_file", "/")
    found = found.withColumns({"date": F.to_date(parts[0], "yyyyMMdd"), "broker": parts[1], "is_corrected": F.col("src_file").contains("_corrected")})
    best = found.groupBy("date", "broker").agg(F.max(F.struct("is_corrected", "src_file", "sheet", "cash", "margin")).alias("best"))
    return best.select("date", "broker", F.lit("INR").alias("currency"), "best.cash", "best.margin", "best.src_file")


def margin_summary(spark: SparkSession, base: str) -> DataFrame:
    return margin_summary_from(read_table(spark, base, "report_cells"))
