"""Security master jobs: aliases, parent resolution, identifier completion, point-in-time views.

The master is reference data that does not grow with trading volume. Every
lookup first reduces it to one row per key (smallest SEDOL, or lowest alias
priority then smallest SEDOL), so joins never multiply fact rows; identifier
combinations are resolved once per distinct combination and joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from settlekit.functions.identifiers import admin_ric, blank_to_null, strip_equity, traded_ric
from settlekit.operators.asof import asof_dates, fx_long
from settlekit.operators.lookup import unique_by
from settlekit.sources.tables import Tables

# Listing variants of a master row, in priority order: (listing, SEDOL column, ticker column).
LISTINGS = [
    ("primary", "sedol", "bb_code"),
    ("long", "sedol_long", "bb_code_long"),
    ("short", "sedol_short", "bb_code_short"),
    ("long_alt", "sedol_long_alt", "bb_code_long_alt"),
    ("short_alt", "sedol_short_alt", "bb_code_short_alt"),
]

# Fields a change log entry can rewind.
CHANGE_FIELDS = ["sedol", "bb_code", "isin", "name", "ric"]


def security_aliases_from(master: DataFrame) -> DataFrame:
    """One row per master row and listing variant that has a SEDOL or ticker."""
    variants = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("priority"),
                F.lit(name).alias("listing"),
                F.col(s).alias("sedol"),
                F.col(b).alias("bb_code"),
            )
            for i, (name, s, b) in enumerate(LISTINGS)
        ]
    )
    return (
        master.select(F.col("sedol").alias("master_sedol"), F.col("sedol_hist_0").alias("parent_sedol"), F.explode(variants).alias("v"))
        .where(F.col("v.sedol").isNotNull() | F.col("v.bb_code").isNotNull())
        .select(
            "master_sedol",
            F.col("v.priority").cast("int").alias("priority"),
            F.col("v.listing").alias("listing"),
            F.col("v.sedol").alias("sedol"),
            F.col("v.bb_code").alias("bb_code"),
            "parent_sedol",
        )
    )


def security_aliases(spark: SparkSession, base: str) -> DataFrame:
    return security_aliases_from(Tables(spark, base).security_master)


def with_parents(df: DataFrame, master: DataFrame) -> DataFrame:
    """Add ``z_sedol`` and ``z_bb_code`` to rows carrying ``_s6``, ``_bb`` and ``_isin``.

    Parent by SEDOL (first six characters) when present, an unknown SEDOL
    standing for itself; by ticker only without SEDOL; then by ISIN. Ties go
    to the lowest alias priority, then the smallest master SEDOL. Every
    lookup is a unique-key dimension of the (fixed-size) master, so the rows
    are joined without being shuffled or multiplied.
    """
    aliases = security_aliases_from(master)
    by_sedol = unique_by(
        aliases.where(F.col("sedol").isNotNull()),
        F.substring("sedol", 1, 6),
        "_k",
        [F.col("parent_sedol").alias("p_sedol")],
        F.struct("priority", "master_sedol"),
    )
    by_ticker = unique_by(
        aliases.where(F.col("bb_code").isNotNull()),
        "bb_code",
        "_k",
        [F.col("parent_sedol").alias("p_ticker")],
        F.struct("priority", "master_sedol"),
    )
    by_isin = unique_by(master, "isin", "_k", [F.col("sedol_hist_0").alias("p_isin")], "sedol")
    names = unique_by(master, "sedol", "_k", [F.col("bb_code").alias("z_bb_code")], "sedol")
    joined = (
        df.join(by_sedol.withColumnRenamed("_k", "_s6"), "_s6", "left")
        .join(by_ticker.withColumnRenamed("_k", "_bb"), "_bb", "left")
        .join(by_isin.withColumnRenamed("_k", "_isin"), "_isin", "left")
    )
    z = F.when(F.col("_s6").isNotNull(), F.coalesce("p_sedol", "_s6")).otherwise(F.coalesce("p_ticker", "p_isin"))
    joined = joined.withColumn("z_sedol", z).drop("p_sedol", "p_ticker", "p_isin")
    return joined.join(names.withColumnRenamed("_k", "z_sedol"), "z_sedol", "left")


def parents_of(combos: DataFrame, master: DataFrame) -> DataFrame:
    """Parent security of identifier combinations ``(_s6, _bb, _isin)``; see :func:`with_parents`."""
    return with_parents(combos, master).select("_s6", "_bb", "_isin", "z_sedol", "z_bb_code")


def reported_combinations(lines: DataFrame) -> DataFrame:
    """Distinct (six-character SEDOL, ticker, ISIN) over kept position lines."""
    from settlekit.plans.holdings import kept_lines

    return (
        kept_lines(lines)
        .select(
            blank_to_null(F.substring(F.trim("sedol_cell"), 1, 6)).alias("sedol"),
            strip_equity(F.col("ticker_cell")).alias("bb_code"),
            blank_to_null(F.col("isin_cell")).alias("isin"),
        )
        .distinct()
    )


def resolve_parent_security_from(lines: DataFrame, master: DataFrame) -> DataFrame:
    combos = reported_combinations(lines).select(
        F.col("sedol").alias("_s6"), F.col("bb_code").alias("_bb"), F.col("isin").alias("_isin")
    )
    return parents_of(combos, master).select(
        F.col("_s6").alias("sedol"), F.col("_bb").alias("bb_code"), F.col("_isin").alias("isin"), "z_sedol", "z_bb_code"
    )


def resolve_parent_security(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return resolve_parent_security_from(t.position_lines, t.security_master)


def _probe(df: DataFrame, dim: DataFrame, key: Column, out: str) -> DataFrame:
    """Left join a two-column (key, value) dimension on ``key``; the value lands in ``out``."""
    k, v = dim.columns
    d = dim.select(F.col(k).alias(f"_{out}_k"), F.col(v).alias(out))
    return df.join(d, key == F.col(f"_{out}_k"), "left").drop(f"_{out}_k")


def complete_identifiers_from(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Fill ticker, SEDOL, ISIN, entity id and parent ticker from each other, in order."""

    def dim(key: Column, value: str) -> DataFrame:
        return unique_by(master, key, "_k", [F.col(value).alias("_v")], "sedol")

    s6 = F.substring("sedol", 1, 6)
    df = reported_combinations(lines)
    df = _probe(df, dim(s6, "bb_code"), F.col("sedol"), "_bb_by_sedol")
    df = _probe(df, dim(F.col("isin"), "bb_code"), F.col("isin"), "_bb_by_isin")
    df = df.withColumn("bb_code_out", F.coalesce("bb_code", "_bb_by_sedol", "_bb_by_isin"))
    df = _probe(df, dim(s6, "sedol"), F.col("sedol"), "_sedol_master")
    df = _probe(df, dim(F.col("bb_code"), "sedol"), F.col("bb_code_out"), "_sedol_by_bb")
    df = _probe(df, dim(F.col("isin"), "sedol"), F.col("isin"), "_sedol_by_isin")
    df = df.withColumn(
        "sedol_out",
        F.when(F.col("sedol").isNotNull(), F.coalesce("_sedol_master", "sedol")).otherwise(
            F.coalesce("_sedol_by_bb", "_sedol_by_isin")
        ),
    )
    df = _probe(df, dim(s6, "isin"), F.substring("sedol_out", 1, 6), "_isin_by_sedol")
    df = _probe(df, dim(F.col("bb_code"), "isin"), F.col("bb_code_out"), "_isin_by_bb")
    df = df.withColumn("isin_out", F.coalesce("isin", "_isin_by_sedol", "_isin_by_bb"))
    df = _probe(df, dim(s6, "fs_id_r"), F.substring("sedol_out", 1, 6), "_fs_by_sedol")
    df = df.withColumn("fs_id_r", F.coalesce("_fs_by_sedol", "sedol_out"))
    df = _probe(df, dim(F.col("fs_id_r"), "sedol_hist_0"), F.col("fs_id_r"), "_z_by_fs")
    df = _probe(df, dim(s6, "sedol_hist_0"), F.substring("sedol_out", 1, 6), "_z_by_sedol")
    df = df.withColumn("z_sedol", F.coalesce("_z_by_fs", "_z_by_sedol", "sedol_out"))
    df = _probe(df, dim(F.col("sedol"), "bb_code"), F.col("z_sedol"), "z_bb_code")
    return df.select(
        "sedol", "bb_code", "isin", "bb_code_out", "sedol_out", "isin_out", "fs_id_r", "z_sedol", "z_bb_code"
    )


def complete_identifiers(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return complete_identifiers_from(t.position_lines, t.security_master)


def clean_identifiers_from(lines: DataFrame) -> DataFrame:
    """Six-character SEDOLs (cash, forward and swap ids whole), sentinels to null, commas out of names."""
    from settlekit.functions.identifiers import clean_name, null_sentinels, sedol6

    sedol = null_sentinels(F.col("sedol_cell"))
    ticker = F.regexp_replace(F.trim("ticker_cell"), r"(?i)\s+equity$", "")
    return lines.select(
        "src_file",
        "line_no",
        sedol6(sedol).alias("sedol"),
        null_sentinels(F.col("ric_cell")).alias("ric"),
        null_sentinels(F.col("isin_cell")).alias("isin"),
        null_sentinels(ticker).alias("bb_code"),
        clean_name(F.col("name_cell")).alias("name"),
    )


def clean_identifiers(spark: SparkSession, base: str) -> DataFrame:
    return clean_identifiers_from(Tables(spark, base).position_lines)


def traded_ticker_map_from(master: DataFrame) -> DataFrame:
    bb = F.trim(F.regexp_replace(F.col("bb_code"), r"\s+Equity$", ""))
    return master.select(
        "sedol",
        bb.alias("bb_code_traded"),
        traded_ric(bb, F.col("ric")).alias("ric_traded"),
        "isin",
        "currency",
        "country_exchange",
        "lot_size",
    )


def traded_ticker_map(spark: SparkSession, base: str) -> DataFrame:
    return traded_ticker_map_from(Tables(spark, base).security_master)


def normalize_admin_rics_from(valuations: DataFrame) -> DataFrame:
    return valuations.where(F.col("asset_type") == "CFD").select(
        "src_file", "row_no", "investment", admin_ric(F.col("investment")).alias("ric")
    )


def normalize_admin_rics(spark: SparkSession, base: str) -> DataFrame:
    return normalize_admin_rics_from(Tables(spark, base).admin_valuations)


def publish_check(master: DataFrame, key: str = "bb_code") -> DataFrame:
    """Keys that are null or repeated, with their row count and sorted SEDOLs; empty means publishable."""
    return (
        master.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_list("sedol")).alias("sedols"))
        .where(F.col(key).isNull() | (F.col("rows") > 1))
    )


def publish_security_master(spark: SparkSession, base: str) -> DataFrame:
    return publish_check(Tables(spark, base).security_master)


def publish_keyed(master: DataFrame, path: str, key: str = "bb_code") -> bool:
    """Create or replace the keyed table at ``path`` only when every key is unique and non-null."""
    if publish_check(master, key).limit(1).count():
        return False
    master.repartition(key).sortWithinPartitions(key).write.mode("overwrite").parquet(path)
    return True


def month_ends_of_years(years: list[int]) -> list:
    import calendar
    import datetime as dt

    return [dt.date(y, m, calendar.monthrange(y, m)[1]) for y in sorted(years) for m in range(1, 13)]


def security_master_asof_from(master: DataFrame, changes: DataFrame, years: list[int]) -> DataFrame:
    """The master as it stood at each month end of ``years``.

    Each change row is spread over the few month ends before it (an
    explode), then the earliest later change per field wins; master rows are
    spread over the month ends the same way, so nothing is cross-joined.
    """
    ends = month_ends_of_years(years)
    ends_col = F.array(*[F.lit(d) for d in ends])
    ch = changes.dropDuplicates().withColumn("asof_date", F.explode(F.filter(ends_col, lambda a: a < F.col("date"))))
    rewinds = ch.groupBy(F.col("sedol").alias("current_sedol"), "asof_date").agg(
        *[
            F.min(F.when(F.col(f"{f}_old").isNotNull(), F.struct(F.col("date"), F.col(f"{f}_old").alias("v"))))
            .getField("v")
            .alias(f"_old_{f}")
            for f in CHANGE_FIELDS
        ]
    )
    base = master.select(F.col("sedol").alias("current_sedol"), *CHANGE_FIELDS, F.explode(ends_col).alias("asof_date"))
    return base.join(rewinds, ["current_sedol", "asof_date"], "left").select(
        "asof_date", "current_sedol", *[F.coalesce(f"_old_{f}", f).alias(f) for f in CHANGE_FIELDS]
    )


def security_master_asof(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    years = [r[0] for r in t.fx_daily.select(F.year("date")).distinct().collect()]  # the years that rates were published for
    return security_master_asof_from(t.security_master, t.security_changes, years)


def fx_rates_long(spark: SparkSession, base: str) -> DataFrame:
    return fx_long(Tables(spark, base).fx_daily)


def asof_fx_rates_from(lots: DataFrame, fx_daily: DataFrame) -> DataFrame:
    """FX per (date, currency) of the books from the latest rate date on or before the date."""
    probes = lots.select("date", F.col("curr_underlying").alias("currency")).distinct()
    dates = asof_dates(probes, "date", fx_daily, "date")
    rates = fx_long(fx_daily).select(F.col("date").alias("asof_date"), "currency", "fx")
    return (
        probes.join(dates, "date", "left")
        .join(rates, ["asof_date", "currency"], "left")
        .select("date", "currency", F.col("asof_date").alias("rate_date"), "fx")
    )


def asof_fx_rates(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return asof_fx_rates_from(t.internal_lots, t.fx_daily)


def forward_asof(probes: DataFrame, history: DataFrame, key: str, date: str, value: str) -> DataFrame:
    """Per key: the ``value`` of the first history date on or after the probe date, else of the last before it."""
    epoch = F.lit("1970-01-01").cast("date")
    p = probes.select(key, date, F.datediff(F.col(date), epoch).alias("_day")).distinct()
    h = history.select(key, F.datediff(F.col(date), epoch).alias("_day"), F.col(value).alias("_v"))
    h = h.groupBy(key, "_day").agg(F.min("_v").alias("_v"))
    # Forward lookup: the latest negated day <= the negated probe day.
    ahead = asof_dates(
        p.select(key, (-F.col("_day")).alias("_neg")), "_neg", h.select(key, (-F.col("_day")).alias("_hneg")), "_hneg", keys=[key]
    ).select(key, (-F.col("_neg")).alias("_day"), (-F.col("asof__hneg")).alias("_ahead"))
    behind = asof_dates(p.select(key, "_day"), "_day", h.select(key, F.col("_day").alias("_hday")), "_hday", keys=[key])
    behind = behind.withColumnRenamed("asof__hday", "_behind")
    va = h.select(key, F.col("_day").alias("_ahead"), F.col("_v").alias("_va"))
    vb = h.select(key, F.col("_day").alias("_behind"), F.col("_v").alias("_vb"))
    out = (
        p.join(ahead, [key, "_day"], "left")
        .join(behind, [key, "_day"], "left")
        .join(va, [key, "_ahead"], "left")
        .join(vb, [key, "_behind"], "left")
    )
    return out.select(key, date, F.coalesce("_va", "_vb").alias(value))


# --- ticker changes -----------------------------------------------------------------


def ticker_history_from(master: DataFrame, changes: DataFrame) -> DataFrame:
    """Periods in which each security kept its ticker, the current one last. ``valid_from`` is null for the first and ``valid_to`` for the last.

    A change says that the old ticker held until the day before it. Changes without an old ticker, or of unknown securities, do not count.
    """
    listed = master.select("sedol", F.col("bb_code").alias("current_bb_code")).distinct()
    old = changes.where("bb_code_old IS NOT NULL").groupBy("sedol", "date").agg(F.min("bb_code_old").alias("bb_code"))
    last = listed.select("sedol", F.lit(None).cast("date").alias("date"), F.col("current_bb_code").alias("bb_code"))
    by_time = Window.partitionBy("sedol").orderBy(F.col("date").asc_nulls_last())
    spells = old.unionByName(last).withColumns({"valid_from": F.lag("date").over(by_time), "_before": F.lag("bb_code").over(by_time)})
    spells = spells.where("_before IS NULL OR _before != bb_code")
    by_start = Window.partitionBy("sedol").orderBy(F.col("valid_from").asc_nulls_first())
    spells = spells.withColumns({"period": F.row_number().over(by_start), "valid_to": F.date_sub(F.lead("valid_from").over(by_start), 1)})
    return spells.join(listed, "sedol").select("sedol", "period", "bb_code", "valid_from", "valid_to", "current_bb_code")


def ticker_history(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ticker_history_from(t.security_master, t.security_changes)
