"""Properties over generated inputs: cleaning leaves text without markup unchanged,
and the pair verdict does not depend on which entity is asked first."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from biotope.functions.clean import clear_content

# text that holds none of the characters every cleaning rule starts with
PLAIN = st.text(alphabet=st.characters(blacklist_characters="<&[", blacklist_categories=("Cs",)), max_size=200)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(PLAIN, min_size=1, max_size=20))
def test_cleaning_keeps_plain_text(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    got = [r[0] for r in df.orderBy("id").select(clear_content(F.col("t"))).collect()]
    assert got == texts


VALUES = st.lists(st.sampled_from(["west africa", "china", "madagascar", "forest", "lake"]), max_size=4)
