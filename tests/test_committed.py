"""Parts that stopped half way, tables stored as folders, and the edges of landing rules."""

import os
from datetime import datetime

import pytest

from postaudit.operators.analysis import weekly_volume
from postaudit.operators.quality import floor_impact
from postaudit.sources import landing
from postaudit.sources.tables import postings


def test_text_after_a_document_makes_it_unreadable(spark):
    # Bodies made up for this test.
    bodies = ['{"a": 1}', ' [1, 2]\n', '{"a": 1} xyz', '{"a": 1}{"b": 2}', '1, 2', '{"a": ', None]
    rows = landing.parse_documents(spark.createDataFrame([(b,) for b in bodies], "body string")).select("readable").collect()
    assert [r[0] for r in rows] == [True, True, False, False, False, False, False]


def test_floor_impact_of_an_empty_table_has_the_overall_row(spark, sf0001):
    rows = floor_impact(postings(spark, sf0001).limit(0)).collect()
    assert [(r.scope, r.with_salary) for r in rows] == [("ALL", 0)]
