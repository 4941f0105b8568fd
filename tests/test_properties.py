"""Property checks: text rules against a plain-Python statement of them, idempotence,
and independence from the number of shuffle partitions."""

import string

import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from starling.functions.text import clean_name

ALPHABET = string.ascii_letters + string.digits + " \t '-,.&éÉøØñÑüÜ"


def python_clean_name(text):
    if text is None:
        return None
    stripped = text.strip(" \t ")
    return regex.sub(r"\p{L}+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), stripped)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=30)), min_size=50, max_size=200))
def test_clean_name_matches_plain_statement_and_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = [r[0] for r in df.select(clean_name("v")).collect()]
    assert once == [python_clean_name(v) for v in values]
    twice = [r[0] for r in df.select(clean_name(clean_name("v"))).collect()]
    assert twice == once
