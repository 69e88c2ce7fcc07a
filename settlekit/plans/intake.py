"""Report intake: which received files and mail attachments are the reports to use.

``inbound_files`` is the catalog of files received by mail or found on the
share. Routing rules are a table like any other. Rule matching
equi-joins the beginnings of the rules' titles with the pieces of each subject,
so no message is compared with every rule.
Choices of "newest" use explicit total orders.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from settlekit.functions.dates import is_weekday
from settlekit.session import checkpoint_root
from settlekit.sources.tables import Tables

# Prime brokers that send reports, and the report kinds expected from each.
BROKERS = ["GS", "MS", "JPM", "UBS", "BOAML", "CS"]
KINDS = ["positions", "settlement", "activity", "cash", "dividends", "loan_rates", "valuation", "trade_recap"]


def rules(spark: SparkSession) -> DataFrame:
    """One routing rule per broker and kind, titled ``<BROKER> <kind with spaces> Report``."""
    rows = [(b, k, f"{b} {k.replace('_', ' ')} Report") for b, k in itertools.product(BROKERS, KINDS)]
    return spark.createDataFrame(rows, "broker string, kind string, title string")


def attachments(inbound: DataFrame) -> DataFrame:
    """Mail attachments (rows with a message id); a file seen twice counts once."""
    return inbound.where(F.col("message_id").isNotNull()).dropDuplicates(["file_id"])


def folder_day(folder: Column) -> Column:
    return F.try_to_date(F.substring(folder, 1, 8), "yyyyMMdd")


def eligibility(att: DataFrame) -> DataFrame:
    """Add ``dated``, ``is_pdf`` and ``eligible`` to attachments."""
    d = folder_day(F.col("folder"))
    text = F.lower(F.concat_ws("", F.col("subject"), F.col("file_name")))
    forms = [F.date_format(d, "yyyyMMdd"), F.lower(F.date_format(d, "ddMMMyyyy")), F.date_format(d, "MMddyy")]
    dated = F.lit(False)
    for f in forms:
        dated = dated | F.coalesce(text.contains(f), F.lit(False))
    is_pdf = F.lower(F.col("file_name")).endswith(".pdf") | F.coalesce(
        F.lower(F.col("content_type")) == "application/pdf", F.lit(False)
    )
    is_pdf = F.coalesce(is_pdf, F.lit(False))
    return att.withColumn("dated", dated).withColumn("is_pdf", is_pdf).withColumn("eligible", dated & ~is_pdf)


def filter_attachments_from(inbound: DataFrame) -> DataFrame:
    return eligibility(attachments(inbound)).select("file_id", "dated", "is_pdf", "eligible")


def filter_attachments(spark: SparkSession, base: str) -> DataFrame:
    return filter_attachments_from(Tables(spark, base).inbound_files)


# Letters of a title by which subjects are looked up. More would not narrow the choice by much.
TITLE_START = 12


def _plain(text: Column) -> Column:
    """Lower case, every run of white space as one space, null as empty."""
    return F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " "))


def rule_matches(att: DataFrame, rule_table: DataFrame) -> DataFrame:
    """(attachment row, broker, kind) for every rule that applies to it.

    A rule applies when the subject contains its title, ignoring case and treating white space as one space. The rule
    table may have two more columns: ``market``, which the subject must contain too unless it is blank or ``IN``, and
    ``keyword``, which the body must contain unless it is blank. Rules with a blank title match nothing.

    Every title begins with a few letters that a matching subject contains somewhere, so subjects cut at every
    position are equi-joined with the beginnings of titles, and only those pairs are compared in full.
    """
    optional = [F.col(c) if c in rule_table.columns else F.lit(None).cast("string").alias(c) for c in ("market", "keyword")]
    keyed = rule_table.select("broker", "kind", _plain(F.col("title")).alias("_title"), *optional).where("trim(_title) != ''")
    width = keyed.agg(F.least(F.min(F.length("_title")), F.lit(TITLE_START))).first()[0] or TITLE_START
    keyed = keyed.select(
        F.col("broker").alias("_broker"),
        F.col("kind").alias("_kind"),
        "_title",
        F.when(F.upper(F.trim("market")) == "IN", F.lit("")).otherwise(_plain(F.trim("market"))).alias("_market"),
        _plain(F.trim("keyword")).alias("_keyword"),
        F.substring("_title", 1, width).alias("_start"),
    )
    subjects = att.select("subject").distinct().withColumn("_text", _plain(F.col("subject")))
    last = F.length("_text") - width + 1
    starts = F.transform(F.sequence(F.lit(1), last), lambda i: F.substring(F.col("_text"), i, F.lit(width)))
    cut = subjects.where(last >= 1).withColumn("_start", F.explode(F.array_distinct(starts)))
    found = (
        cut.join(keyed, "_start")
        .where(F.contains("_text", "_title") & F.contains("_text", "_market"))
        .select("subject", "_broker", "_kind", "_keyword")
        .distinct()
    )
    matched = att.join(found, "subject")
    if "keyword" in rule_table.columns:
        matched = matched.where(F.contains(_plain(F.col("body")), F.col("_keyword"))).dropDuplicates(["file_id", "_broker", "_kind"])
    return matched.select(*att.columns, F.col("_broker").alias("broker"), F.col("_kind").alias("kind"))


def match_mail_rules_from(spark: SparkSession, inbound: DataFrame) -> DataFrame:
    return rule_matches(attachments(inbound), rules(spark)).select("file_id", "broker", "kind")


def match_mail_rules(spark: SparkSession, base: str) -> DataFrame:
    return match_mail_rules_from(spark, Tables(spark, base).inbound_files)


def _clean(c: Column, digits: bool = False) -> Column:
    pattern = r"[-/:\r\n0-9]" if digits else r"[-/:\r\n]"
    return F.regexp_replace(F.coalesce(c, F.lit("")), pattern, "")


def with_keys(att: DataFrame) -> DataFrame:
    """Add the landing key and the revision-blind key of each attachment."""
    landing = F.concat(F.col("folder"), F.lit("/"), _clean(F.col("subject")), F.lit(" - "), _clean(F.col("file_name")))
    revision = F.concat(
        F.col("folder"), F.lit("/"), _clean(F.col("subject"), True), F.lit(" - "), _clean(F.col("file_name"), True)
    )
    return att.withColumn("landing_key", landing).withColumn("revision_key", revision)


def name_attachments_from(inbound: DataFrame) -> DataFrame:
    return with_keys(attachments(inbound)).select("file_id", "landing_key", "revision_key")


def name_attachments(spark: SparkSession, base: str) -> DataFrame:
    return name_attachments_from(Tables(spark, base).inbound_files)


# Which attachments to land: of each rule the newest, unless a revision of it has landed before; or all of them.
AUTOMATIC, MANUAL = "automatic", "manual"


def chosen_attachments(
    spark: SparkSession, inbound: DataFrame, rule_table: DataFrame | None = None, mode: str = AUTOMATIC
) -> DataFrame:
    """Per folder day and rule, the newest eligible attachment; each landing key once, newest wins.

    In manual mode every eligible attachment that a rule matches is chosen, not only the newest. Without a table of
    rules, those of :func:`rules` apply.
    """
    att = with_keys(eligibility(attachments(inbound))).where("eligible")
    picked = rule_matches(att, rule_table if rule_table is not None else rules(spark))
    if mode == AUTOMATIC:
        newest = Window.partitionBy("folder", "broker", "kind").orderBy(F.col("sent_ts").desc(), F.col("file_id").desc())
        picked = picked.withColumn("_n", F.row_number().over(newest)).where("_n = 1").drop("_n")
    per_key = Window.partitionBy("landing_key").orderBy(
        F.col("sent_ts").desc(), F.col("file_id").desc(), F.col("broker"), F.col("kind")
    )
    return (
        picked.withColumn("_n", F.row_number().over(per_key))
        .where("_n = 1")
        .select("folder", "broker", "kind", "file_id", "file_name", "sent_ts", "landing_key")
    )


def land_report_attachments(spark: SparkSession, base: str) -> DataFrame:
    return chosen_attachments(spark, Tables(spark, base).inbound_files)


def missing_rule_reports(spark: SparkSession, inbound: DataFrame) -> DataFrame:
    """Rules with no chosen attachment for a folder day that received mail."""
    days = attachments(inbound).select("folder").distinct().withColumn("_day", F.substring("folder", 1, 8))
    expected = days.select("_day", F.explode(F.array(*[F.lit(b) for b in BROKERS])).alias("broker")).select(
        "_day", "broker", F.explode(F.array(*[F.lit(k) for k in KINDS])).alias("kind")
    ).distinct()
    got = chosen_attachments(spark, inbound).select(F.substring("folder", 1, 8).alias("_day"), "broker", "kind")
    return expected.join(got, ["_day", "broker", "kind"], "left_anti").withColumnRenamed("_day", "folder_day")


def _without_revision(landing_key: Column) -> Column:
    """A landing key without the digits after its folder: the same for all revisions of a report."""
    return F.regexp_replace(landing_key, "[0-9](?=[^/]*$)", "")


def land(spark: SparkSession, chosen: DataFrame, landed_path: str, mode: str = AUTOMATIC) -> DataFrame:
    """Record chosen attachments under their landing keys, skipping those landed by earlier runs.

    In automatic mode a report also counts as landed when another revision of it is, one whose name differs in digits
    only; in manual mode only the very same key does. The landing catalog is a Parquet table of (landing_key, file_id, ...);
    returns the rows added by this run.
    """
    name = _without_revision if mode == AUTOMATIC else (lambda key: key)
    try:
        done = spark.read.parquet(landed_path).select(name(F.col("landing_key")).alias("_name")).distinct()
        new = chosen.join(done, name(chosen.landing_key) == done._name, "left_anti")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        new = chosen
    checkpoint_root(spark)
    # Materialise before appending so the returned rows are this run's, not a re-read.
    new = new.checkpoint(eager=True)
    new.write.mode("append").parquet(landed_path)
    return new


def _report_files(inbound: DataFrame) -> DataFrame:
    """Received files with the day and broker of their folder; a file seen twice counts once."""
    return (
        inbound.select("file_id", "folder", "file_name", "modified_ts", "size_bytes")
        .dropDuplicates(["file_id"])
        .withColumn("report_date", folder_day(F.col("folder")))
        .withColumn("broker", F.substring_index(F.col("folder"), "/", -1))
    )


def _of_kind(files: DataFrame) -> DataFrame:
    """Files once per kind of report that their name matches, PDFs left out."""
    kinds = F.filter(
        F.array(*[F.lit(k) for k in KINDS]), lambda k: F.col("file_name").contains(F.concat(F.lit("_"), k, F.lit("_")))
    )
    return files.withColumn("kind", F.explode(kinds)).where(~F.lower(F.col("file_name")).endswith(".pdf"))


def _expected_reports(files: DataFrame) -> DataFrame:
    """Every weekday of the files' span with every broker and kind."""
    span = files.agg(F.min("report_date").alias("lo"), F.max("report_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("report_date")).where(is_weekday(F.col("report_date")))
    brokers = days.select("report_date", F.explode(F.array(*[F.lit(b) for b in BROKERS])).alias("broker"))
    return brokers.select("report_date", "broker", F.explode(F.array(*[F.lit(k) for k in KINDS])).alias("kind"))


def latest_report_file_from(inbound: DataFrame) -> DataFrame:
    """Per weekday, broker and kind: the newest, then largest matching file, or ``missing``."""
    files = _report_files(inbound)
    best = _of_kind(files).groupBy("report_date", "broker", "kind").agg(
        F.max(F.struct("modified_ts", "size_bytes", "file_id", "file_name")).alias("b")
    )
    return _expected_reports(files).join(best, ["report_date", "broker", "kind"], "left").select(
        "report_date",
        "broker",
        "kind",
        F.col("b.file_id").alias("file_id"),
        F.col("b.file_name").alias("file_name"),
        F.when(F.col("b").isNull(), F.lit("missing")).otherwise(F.lit("found")).alias("status"),
    )


def preferred_report_from(inbound: DataFrame) -> DataFrame:
    """Per weekday, broker and kind: the file to load.

    An early run beats a regular one, then the last name wins. Only without any file of the day
    does the weekday before count.
    """
    files = _report_files(inbound)
    key = ["report_date", "broker", "kind"]
    early = F.lower(F.col("file_name")).contains("earlyrun")
    best = _of_kind(files).groupBy(*key).agg(F.max(F.struct(early.alias("early"), "file_name", "file_id")).alias("b"))
    monday = F.dayofweek("report_date") == 2
    expected = _expected_reports(files).withColumn("_before", F.date_sub("report_date", F.when(monday, 3).otherwise(1)))
    earlier = best.select(F.col("report_date").alias("_before"), "broker", "kind", F.col("b").alias("p"))
    found = F.coalesce("b", "p")
    return (
        expected.join(best, key, "left")
        .join(earlier, ["_before", "broker", "kind"], "left")
        .select(
            *key,
            found.getField("file_id").alias("file_id"),
            found.getField("file_name").alias("file_name"),
            F.when(found.isNotNull(), F.col("b").isNull()).alias("previous_day"),
        )
    )


def preferred_report(spark: SparkSession, base: str) -> DataFrame:
    return preferred_report_from(Tables(spark, base).inbound_files)


def latest_report_file(spark: SparkSession, base: str) -> DataFrame:
    return latest_report_file_from(Tables(spark, base).inbound_files)


def latest_file_version_from(inbound: DataFrame) -> DataFrame:
    """Highest numbered revision of each report file per folder and base name."""
    files = inbound.dropDuplicates(["file_id"])
    pattern = r"^(.*)_([0-9]+)(\.[^.]*)$"
    has_version = F.col("file_name").rlike(pattern)
    base = F.when(
        has_version,
        F.concat(F.regexp_extract("file_name", pattern, 1), F.regexp_extract("file_name", pattern, 3)),
    ).otherwise(F.col("file_name"))
    version = F.when(has_version, F.regexp_extract("file_name", pattern, 2).try_cast("int")).otherwise(F.lit(0))
    df = files.select("file_id", "folder", base.alias("base"), version.alias("version"))
    w = Window.partitionBy("folder", "base")
    return df.withColumn("is_latest", F.col("version") == F.max("version").over(w))


def latest_file_version(spark: SparkSession, base: str) -> DataFrame:
    return latest_file_version_from(Tables(spark, base).inbound_files)


def carry_forward_empty_report_from(inbound: DataFrame) -> DataFrame:
    """Empty loan-rate reports replaced by the same broker's previous report, one step back only."""
    found = latest_report_file_from(inbound).where((F.col("kind") == "loan_rates") & (F.col("status") == "found"))
    sizes = inbound.dropDuplicates(["file_id"]).select("file_id", "size_bytes")
    df = found.join(sizes, "file_id", "left")
    w = Window.partitionBy("broker").orderBy("report_date")
    df = df.withColumn("_prev_id", F.lag("file_id").over(w)).withColumn("_prev_size", F.lag("size_bytes").over(w))
    empty = F.coalesce(F.col("size_bytes"), F.lit(0)) <= 0
    used = F.when(~empty, F.col("file_id")).when(F.col("_prev_size") > 0, F.col("_prev_id"))
    return df.select("report_date", "broker", "file_id", used.alias("used_file_id"), empty.alias("carried"))


def carry_forward_empty_report(spark: SparkSession, base: str) -> DataFrame:
    return carry_forward_empty_report_from(Tables(spark, base).inbound_files)


def classify_recaps(recap_lines: DataFrame, default_account: str) -> DataFrame:
    """Classify trade recap files: ``recall`` when the first commission is negative, else ``market``.

    ``recap_lines`` holds (src_file, line_no, account, commission). Blank
    accounts take ``default_account``.
    """
    first = recap_lines.where(F.col("commission").isNotNull()).groupBy("src_file").agg(
        F.min_by("commission", "line_no").alias("_first")
    )
    return (
        recap_lines.join(first, "src_file", "left")
        .withColumn("recap_type", F.when(F.col("_first") < 0, F.lit("recall")).otherwise(F.lit("market")))
        .withColumn(
            "account",
            F.when(F.col("account").isNull() | (F.trim("account") == ""), F.lit(default_account)).otherwise(
                F.col("account")
            ),
        )
        .drop("_first")
    )


# Account of recap lines that name none.
DEFAULT_RECAP_ACCOUNT = "KTF_MST"


def recap_lines(cells: DataFrame) -> DataFrame:
    """Lines of trade recap workbooks (account, ticker, quantity, commission) from their cells."""
    sheet = cells.where(F.col("src_file").contains("_trade_recap_") & (F.col("sheet") == "Trades")).dropDuplicates()
    labels = sheet.where("row_no = 1").select("src_file", "col_no", F.lower(F.trim("value")).alias("label"))
    named = sheet.where("row_no > 1").join(labels, ["src_file", "col_no"])
    value = lambda label: F.max(F.when(F.col("label") == label, F.col("value")))
    return named.groupBy("src_file", F.col("row_no").alias("line_no")).agg(
        value("account").alias("account"),
        value("ticker").alias("ticker"),
        value("quantity").try_cast("double").alias("quantity"),
        value("commission").try_cast("double").alias("commission"),
    )


def classified_recaps(spark: SparkSession, base: str) -> DataFrame:
    """Every line of the brokers' trade recaps, told apart as recalls or market trades."""
    return classify_recaps(recap_lines(Tables(spark, base).report_cells), DEFAULT_RECAP_ACCOUNT)
