"""Streams agree with their batch jobs, survive a restart from the checkpoint, and ignore re-delivered files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from settlekit.plans.holdings import consolidate_holdings_from
from settlekit.plans.intake import attachments, eligibility, with_keys
from settlekit.sources.tables import Tables
from settlekit.streaming.attachments import LANDED_COLUMNS, first_arrivals, run_attachment_landing
from settlekit.streaming.blotter import KEY, STATE_COLUMNS, latest_order_state, run_blotter_state
from settlekit.streaming.holdings import STREAM_COLUMNS, run_holdings_refresh
from tests.replay import replay_files


def _rows(df, cols):
    rows = [tuple(r) for r in df.select(*cols).collect()]
    return sorted(rows, key=lambda row: tuple((v is None, str(v)) for v in row))


def test_blotter_state_restarts_to_batch_result(spark, small, tmp_path):
    blotter = Tables(spark, small).blotter_snapshots
    cols = [*KEY, "snapshot_ts", *STATE_COLUMNS]
    src, log, state, cp = (str(tmp_path / name) for name in ("arrivals", "log", "state", "cp"))
    mid = blotter.agg(F.percentile_approx("loaded_ts", 0.5)).first()[0]
    replay_files(blotter.where(F.col("loaded_ts") <= mid), "loaded_ts", src)
    run_blotter_state(spark, src, blotter.schema, log, state, cp, files_per_batch=2)
    # restart on the same checkpoint after the rest arrives, some of it delivered twice
    late = blotter.where(F.col("loaded_ts") > mid)
    replay_files(late, "loaded_ts", src)
    replay_files(late, "loaded_ts", src)
    run_blotter_state(spark, src, blotter.schema, log, state, cp, files_per_batch=3)
    assert _rows(spark.read.parquet(state), cols) == _rows(latest_order_state(blotter), cols)


def test_holdings_stream_equals_batch(spark, odd, tmp_path):
    t = Tables(spark, odd)
    lines = t.position_lines
    src = str(tmp_path / "arrivals")
    replay_files(lines, "report_date", src)
    replay_files(lines.where(F.month("report_date") == 3), "report_date", src)  # a month delivered twice
    run_holdings_refresh(
        spark, src, lines.schema, t.security_master, str(tmp_path / "log"), str(tmp_path / "holdings"),
        str(tmp_path / "cp"), files_per_batch=5,
    )
    streamed = spark.read.parquet(str(tmp_path / "holdings"))
    batch = consolidate_holdings_from(lines, t.security_master)
    cols = [c for c in STREAM_COLUMNS if c != "h_ref"]
    assert _rows(streamed, cols) == _rows(batch, cols)
    assert streamed.select("h_ref").distinct().count() == streamed.count()


def fail_once(monkeypatch, module):
    """Make the write after the log fail, as if the job had died between the two."""

    def fail(*_):
        raise RuntimeError("lost")

    monkeypatch.setattr(f"{module}.replace_dates", fail)


def test_failures_between_the_writes_lose_nothing(spark, small, tmp_path, monkeypatch):
    t = Tables(spark, small)
    blotter, lines = t.blotter_snapshots, t.position_lines

    def run_all():
        paths = [str(tmp_path / f"b-{name}") for name in ("log", "state", "cp")]
        run_blotter_state(spark, str(tmp_path / "b"), blotter.schema, *paths, files_per_batch=2)
        return paths[1]

    def refresh():
        paths = [str(tmp_path / f"h-{name}") for name in ("log", "holdings", "cp")]
        run_holdings_refresh(spark, str(tmp_path / "h"), lines.schema, t.security_master, *paths, files_per_batch=2)
        return paths[1]

    # Each half of the rows touches every date, so the second batch needs the first one's rows again.
    for half in (0, 1):
        blotter.where(F.pmod(F.hash("emsx_sequence"), F.lit(2)) == half).coalesce(1).write.mode("append").parquet(str(tmp_path / "b"))
        lines.where(F.pmod(F.hash("src_file"), F.lit(2)) == half).coalesce(1).write.mode("append").parquet(str(tmp_path / "h"))
        with monkeypatch.context() as patched:
            for run, module in ((run_all, "settlekit.streaming.blotter"), (refresh, "settlekit.streaming.holdings")):
                fail_once(patched, module)
                with pytest.raises(Exception, match="lost"):
                    run()
        state, holdings = run_all(), refresh()
    cols = [*KEY, "snapshot_ts", *STATE_COLUMNS]
    assert _rows(spark.read.parquet(state), cols) == _rows(latest_order_state(blotter), cols)
    cols = [c for c in STREAM_COLUMNS if c != "h_ref"]
    assert _rows(spark.read.parquet(holdings), cols) == _rows(consolidate_holdings_from(lines, t.security_master), cols)


def test_attachments_land_once(spark, medium, tmp_path):
    inbound = Tables(spark, medium).inbound_files
    mail = inbound.where(F.col("message_id").isNotNull())
    src, landed, cp = str(tmp_path / "arrivals"), str(tmp_path / "landed"), str(tmp_path / "cp")
    replay_files(mail.where(F.month("sent_ts") <= 6), "sent_ts", src)
    run_attachment_landing(spark, src, inbound.schema, landed, cp, files_per_batch=2)
    replay_files(mail, "sent_ts", src)  # polled again: everything seen before arrives once more
    run_attachment_landing(spark, src, inbound.schema, landed, cp, files_per_batch=4)
    got = spark.read.parquet(landed)
    assert got.count() == got.select("landing_key").distinct().count()
    want = first_arrivals(with_keys(eligibility(attachments(inbound))).where("eligible"))
    assert _rows(got, LANDED_COLUMNS) == _rows(want, LANDED_COLUMNS)
