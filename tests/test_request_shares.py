"""Requests are answered from shares of the lines, which are shuffled once for it."""

import datetime as dt
import re

import pytest

from rxlens import workspace
from rxlens.sources import schemas
from rxlens.workspace import Workspace
from tests import edge_tables

# Made up for the test: filters that are on, off, or on only because of what others keep.
START = dt.date(2019, 1, 1)


def asking(spark, folder):
    names = [r[0] for r in Workspace(spark, folder).labelled.select("bnf_name").where("bnf_name is not null").distinct().orderBy("bnf_name").collect()]
    details = Workspace(spark, folder).labelled.select("cd_category", "bnf_chapter").distinct().orderBy("cd_category", "bnf_chapter").collect()
    category, chapter = details[0]["cd_category"], details[-1]["bnf_chapter"]
    filters = [([], [], []), ([category], [], []), (["none such"], [chapter], []), ([category], [chapter], []), ([], [], names[:1]), ([category], [chapter], names[-1:])]
    rows = [
        (2 * i + j, dt.datetime(2025, 1, 1), [], [], [], start, None, 3, sort_by, *chosen)
        for i, chosen in enumerate(filters) for j, (start, sort_by) in enumerate(((START, "Cost"), (None, "Items")))
    ]
    return spark.createDataFrame(rows, schemas.REPORT_REQUESTS)


def test_many_shares_answer_like_one(spark, scratch, monkeypatch):
    edge_tables.write_edge_tables(spark, scratch)
    requests, found = asking(spark, scratch), []
    lines = Workspace(spark, scratch).line_count
    for size in (lines + 1, lines // 4):
        monkeypatch.setattr(workspace, "SHARE_LINES", size)
        answers = Workspace(spark, scratch).request_set(requests)
        found.append([sorted(map(repr, df.collect())) for df in (answers.top, answers.counts, answers.shown, answers.breakdown)])
    assert answers.shares > 3 and all(found[0])
    assert found[0] == found[1]


@pytest.mark.parametrize("answer", ["top", "counts", "breakdown"])
def test_lines_are_dealt_out_in_one_shuffle(spark, scratch, monkeypatch, answer):
    edge_tables.write_edge_tables(spark, scratch)
    plans, settle = [], workspace.settle
    monkeypatch.setattr(workspace, "settle", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or settle(df))
    plans.append(getattr(Workspace(spark, scratch).request_set(), answer)._jdf.queryExecution().executedPlan().toString())
    # These plans read the lines and answer the requests.
    plans = [p for p in plans if "hospital_rx" in p and "InArrow" in p]
    assert plans or answer != "breakdown"
    for plan in plans:
        assert "hashpartitioning(share" in plan
        # Lines summed or made distinct in a shuffle of their own would meet there by month.
        assert not re.search(r"hashpartitioning\([^)]*\bmonth#", plan)
