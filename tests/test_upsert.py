"""The merge into a stored entity table: equal to a fresh extraction for touched
pages, stored rows kept otherwise, and idempotent when run again."""

import json
import os
import tempfile

from biotope.plans.entity_table import upsert_entity_table
from biotope.sources.tables import read_table
from biotope.sources.versioned import read_versioned, write_versioned
from helpers import rows


def test_upsert_twice_equals_once(spark, sf001):
    target = os.path.join(tempfile.mkdtemp(prefix="biotope-upsert-"), "entities")
    write_versioned(read_table(spark, sf001, "species_list"), target)
    wp, gaz = read_table(spark, sf001, "wiki_pages"), read_table(spark, sf001, "gazetteer")
    once = rows(upsert_entity_table(spark, target, wp, gaz))
    with open(os.path.join(target, "_REPORT.json")) as f:
        first = json.load(f)
    twice = rows(upsert_entity_table(spark, target, wp, gaz))
    assert once == twice
    assert rows(read_versioned(spark, target)) == once
    with open(os.path.join(target, "_REPORT.json")) as f:
        second = json.load(f)
    assert second["inserted"] == second["updated"] == second["deleted"] == 0
    assert second["kept"] == len(once)
    assert first["kept"] + first["inserted"] + first["updated"] == len(once)


def test_upsert_paths_agree(spark, sf001, monkeypatch):
    from biotope.operators import entity_table as et

    wp, gaz = read_table(spark, sf001, "wiki_pages"), read_table(spark, sf001, "gazetteer")
    stored = read_table(spark, sf001, "species_list")
    broadcast_ids = rows(et.upsert(stored, wp, gaz)[0])
    monkeypatch.setattr(et, "TOUCHED_BROADCAST_ROWS", 0)
    reduced_first = rows(et.upsert(stored, wp, gaz)[0])
    assert broadcast_ids == reduced_first
