"""Groups of documents with the same text but for white space, by merging sorted runs of digests in a tree.

Every document goes to one of ``RUNS`` runs. A run holds one row per digest: its count and the
document that stays. In each round ``FAN_IN`` runs merge into one, digest by digest, until one
run is left. A run is not a task: rows are dealt by run and digest, so every round uses the whole cluster,
and a text with very many copies has at most one row per run to merge.

The digest is the SHA-256 of the text without white space, so equal digests mean equal texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from settlekit.llm.tables import ROW_KEY, keyed, stored

RUNS, FAN_IN = 512, 8
#: The characters of ``[\x20\x09-\x0D]``.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def _best(key: list[str]) -> Column:
    """The document that stays: more characters first, then the smaller id, a null id last."""
    return F.max(F.struct("n_chars", "minus_id", *key)).alias("best")


def exact_copy_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id`` long, ``text`` string; other columns are ignored).

    Returns ``doc_id``, ``keep_id`` (of the group's longest original text, then the smallest ``doc_id``),
    ``group_size`` in rows, ``kept`` and ``text_sha256`` (lowercase hex).

    Null, empty and blank texts are equal to each other. A null ``doc_id`` is kept only in a group
    without others. All rows that repeat the ``doc_id`` that stays are marked as kept;
    if ``docs`` has the column ``ROW_KEY``, it is returned too and exactly one row of a group is kept.
    """
    key = [c for c in docs.columns if c == ROW_KEY]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digests = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.unhex(F.sha2(F.translate(text, WHITE_SPACE, ""), 256)).alias("digest"),
            F.length(text).cast("long").alias("n_chars"),
            *key,
        ).withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(RUNS)).cast("int")),
        "digests",
    )
    first = digests.withColumn("minus_id", -F.col("doc_id")).groupBy("run", "digest").agg(_best(key), F.count("*").alias("n"))
    merged, runs = first, RUNS
    while runs > 1:
        runs = -(-runs // FAN_IN)
        merged = (
            merged.select(F.floor(F.col("run") / FAN_IN).cast("int").alias("run"), "digest", "best.*", "n")
            .groupBy("run", "digest")
            .agg(_best(key), F.sum("n").alias("n"))
        )
    keep_key = [F.col(f"best.{c}").alias("keep_key") for c in key]
    groups = merged.select("digest", (-F.col("best.minus_id")).alias("keep_id"), F.col("n").alias("group_size"), *keep_key)
    # Back down the tree: first to one row per run and digest, then to the documents of that run.
    by_run = first.select("run", "digest").join(groups, "digest")
    kept = F.col(ROW_KEY) == F.col("keep_key") if key else F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return digests.join(by_run, ["run", "digest"]).select(
        "doc_id", "keep_id", "group_size", kept.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"), *key
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each text, white space aside; all columns stay.

    Rows that repeat a ``doc_id`` or have none are judged by their own texts.
    """
    rows = keyed(docs)
    dropped = exact_copy_groups(rows).where("not kept").select(ROW_KEY)
    return rows.join(dropped, ROW_KEY, "left_anti").select(docs.columns)
