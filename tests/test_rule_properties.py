"""Random header values: the Spark rules agree with direct Python statements of them."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mailflow.functions import address_list, subject_class

CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# Values built from the characters that matter to the rules, plus a few others.
ADDRESS_TEXT = st.text(alphabet=st.sampled_from(list("ab@,<> \t\r\n\x01.Aé")), max_size=30)
SUBJECT_TEXT = st.text(alphabet=st.sampled_from(list("rRfFwWeE: \t\r\nx-Σ")), max_size=25)


def expected_addresses(value):
    text = value.replace("\r", "").replace("\n", "")
    if "," in text:
        parts = [p.strip(CONTROL_AND_SPACE) for p in text.split(",") if "@" in p]
    else:
        parts = [text.strip(CONTROL_AND_SPACE)]
    return sorted(set(parts), key=lambda s: s.encode("utf-8"))


def expected_subject(value):
    text = value.replace("\r", "").replace("\n", "").lower()
    if "fw:" in text:
        key, original = text.split("fw:")[1], True
    elif "re:" in text:
        key, original = text.split("re:")[1], False
    else:
        key, original = text, True
    return key.strip(CONTROL_AND_SPACE), original


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ADDRESS_TEXT, min_size=50, max_size=80))
def test_address_rule_matches_its_statement(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = [r[0] for r in df.select(address_list(F.col("value"))).collect()]
    assert got == [expected_addresses(v) for v in values]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(SUBJECT_TEXT, min_size=50, max_size=80))
def test_subject_rule_matches_its_statement(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = [tuple(r) for r in df.select(subject_class(F.col("value")).alias("s")).select("s.*").collect()]
    assert got == [expected_subject(v) for v in values]
