"""Plan shape: the rules run inside the JVM (no Python in the data path), extraction
adds no shuffle, and scans read only the columns a job uses."""

from biotope.operators.extraction import accepted, extract_entities, page_facts, with_places
from biotope.plans import articles as article_jobs
from biotope.plans import search as search_jobs
from biotope.sources.revisions import current_revisions
from biotope.sources.tables import read_table
from helpers import rows, shuffled_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_extraction_runs_in_the_jvm_without_shuffle(spark, sf001):
    wp = read_table(spark, sf001, "wiki_pages")
    arts = wp.select("page_id", "title", wp.text.alias("content"))
    plan = _plan(page_facts(accepted(arts)))
    assert "Exchange" not in plan and not any(n in plan for n in PYTHON_NODES)


def test_place_names_are_joined_by_equality(spark, sf001):
    arts = read_table(spark, sf001, "wiki_pages").withColumnRenamed("text", "content")
    plan = _plan(extract_entities(arts, read_table(spark, sf001, "gazetteer")))
    assert "Join" in plan and "NestedLoop" not in plan and "Cartesian" not in plan
    assert not any(n in plan for n in PYTHON_NODES)


def test_current_revisions_scan_once(spark, sf001):
    plan = _plan(current_revisions(read_table(spark, sf001, "wiki_pages")))
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_search_scans_only_needed_columns(spark, sf001):
    df = search_jobs.title_search(spark, sf001)
    plan = _plan(df)
    assert "locations" not in plan and "habitats" not in plan
    assert not any(n in plan for n in PYTHON_NODES)


def test_article_jobs_have_no_python(spark, sf001):
    for job in (article_jobs.classify_pages_job, article_jobs.content_locations, article_jobs.activity_time):
        plan = _plan(job(spark, sf001))
        assert not any(n in plan for n in PYTHON_NODES)


def test_only_facts_without_locations_are_joined_with_places(spark):
    """Facts keep their locations, empty ones too, and only the others are shuffled for the gazetteer."""
    phrase = [(0, "found in Kenyaz", None), (1, "in Africa", "africa")]
    data = [(i, ["china"], None) for i in range(50)] + [(50, [], phrase), (51, None, phrase), (51, None, phrase), (52, None, []), (None, None, None)]
    facts = spark.createDataFrame(data, "page_id long, locations array<string>, phrases array<struct<pos:int,text:string,name:string>>")
    gazetteer = spark.createDataFrame([("Kenyaz", "east africa"), (None, "x")], "country string, region string")
    got = with_places(facts, gazetteer)
    assert got.columns == ["page_id", "locations"]
    assert rows(got) == rows(spark.createDataFrame(
        [(i, ["china"]) for i in range(50)] + [(50, []), (51, ["east africa"]), (51, ["east africa"]), (52, []), (None, None)], got.schema))
    assert max(shuffled_rows(got)) < 50
