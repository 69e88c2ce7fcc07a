"""Mail rules as data, and which attachments are landed again."""

from __future__ import annotations

import datetime as dt

import pytest

from settlekit.plans import intake

MAIL = "file_id long, message_id long, sent_ts timestamp, subject string, body string, folder string, file_name string, content_type string"


def mails(spark, *rows):
    """Made-up mail: (file id, subject, body, file name), sent a minute apart."""
    sent = lambda i: dt.datetime(2024, 3, 4, 8, i)
    return spark.createDataFrame(
        [(i, i, sent(i), subject, body, "20240304/GS", name, "text/csv") for i, subject, body, name in rows], MAIL
    )


def test_any_table_of_rules(spark):
    rules = spark.createDataFrame(
        [
            ("GS", "pre", "Pre-Allocation", None, None),
            ("GS", "pre_hk", "pre-allocation", "HK", ""),
            ("GS", "pre_in", "pre-allocation", "IN", None),
            ("MS", "margin", "Margin   call", " ", "deadline"),
            ("MS", "short", "x1", None, None),
            ("MS", "none", " ", None, None),
            ("MS", "null", None, None, None),
        ],
        "broker string, kind string, title string, market string, keyword string",
    )
    att = mails(
        spark,
        (1, "FW: PRE-allocation\t HK today", None, "a"),
        (2, "urgentmargin \n callx1", "The DEADLINE is noon", "b"),
        (3, "margin call", "no date", "c"),
        (4, None, "deadline", "d"),
        (5, "x", None, "e"),
        (6, "pre-allocation", None, "f"),
        (7, "pre-allocation", None, "g"),
    )
    got = {(r.file_id, r.kind) for r in intake.rule_matches(att, rules).collect()}
    want = {(1, "pre"), (1, "pre_hk"), (1, "pre_in"), (2, "margin"), (2, "short")}
    assert got == want | {(i, kind) for i in (6, 7) for kind in ("pre", "pre_in")}
    assert intake.rule_matches(att, rules.limit(0)).count() == 0


def test_rules_are_joined_by_equality(spark, small, capsys):
    intake.match_mail_rules(spark, small).explain()
    plan = capsys.readouterr().out
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize("mode,again", [(intake.AUTOMATIC, []), (intake.MANUAL, [2])])
def test_revisions_land_again_by_hand_only(spark, tmp_path, mode, again):
    landed = str(tmp_path / "landed")
    first = mails(spark, (1, "GS cash Report 20240304", None, "GS_cash_1.csv"))
    both = first.unionByName(mails(spark, (2, "GS cash Report 20240304", None, "GS_cash_2.csv")))
    land = lambda mail: [r.file_id for r in intake.land(spark, intake.chosen_attachments(spark, mail, mode=mode), landed, mode).collect()]
    assert land(first) == [1]
    assert land(both) == again
    assert land(both) == []
