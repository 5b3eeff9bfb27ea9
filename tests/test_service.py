"""Stored tables that runs replace and share, and the reports over them, on hand-written rows."""

import datetime
import shutil

import pytest

from biotope.operators.index import build_title_index
from biotope.plans.entity_table import extraction_drift, hot_page_revisions
from biotope.plans.search import stored_index
from biotope.plans.service import refresh_and_serve
from biotope.sources.tables import read_table

REVISION = ("page_id long, title string, ns int, redirect_title string, revision_id long, revision_ts timestamp, "
            "contributor_name string, contributor_id long, contributor_ip string, text string")


def test_hot_page_revisions(spark, tmp_path):
    def row(page, revision, month, name=None, user=None, ip=None):
        return page, "t", 0, None, revision, datetime.datetime(2024, month, 28, 23), name, user, ip, None

    rows = [row(1, 1, 1, "ann", 5), row(1, 2, 1, "ann", 5), row(1, 3, 1, ip="ann"), row(1, 3, 1, ip="ann"), row(1, 4, 2), row(2, 5, 1, user=9)]
    spark.createDataFrame(rows, REVISION).write.parquet(str(tmp_path / "wiki_pages.parquet"))
    got = {(r.page_id, r.month.month): (r.revisions, r.contributors, r.share) for r in hot_page_revisions(spark, str(tmp_path)).collect()}
    assert got == {(1, 1): (3, 2, 0.75), (1, 2): (1, 0, 1.0), (2, 1): (1, 1, 0.25)}


@pytest.fixture
def data(sf001, tmp_path):
    """A copy of the tables that a test may change."""
    for name in ("wiki_pages", "gazetteer", "species_list", "title_searches", "meet_requests"):
        shutil.copyfile(f"{sf001}/{name}.parquet", tmp_path / f"{name}.parquet")
    return tmp_path


def test_index_is_stored_once_until_the_entities_change(spark, data):
    first, again = (stored_index(spark, str(data)).inputFiles() for _ in range(2))
    assert first == again
    read_table(spark, str(data), "species_list").limit(5).toPandas().to_parquet(data / "species_list.parquet", coerce_timestamps="us")
    changed = stored_index(spark, str(data))
    assert changed.inputFiles() != first
    assert changed.count() == build_title_index(read_table(spark, str(data), "species_list")).count()
