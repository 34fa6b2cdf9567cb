"""Property tests: column functions agree with a plain-Python statement of their rule."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from martwright.functions.columns import pad_zip, title_case

RUN = re.compile(r"[^\W_]+|[\W_]+", re.UNICODE)

# letters with and without accents, digits, punctuation and spaces, as city names mix them
ALPHABET = st.sampled_from(list("abcXYZ áéÃçÕü09-'/., "))


def title_case_rule(s: str) -> str:
    out = []
    for part in RUN.findall(s):
        out.append(part[:1].upper() + part[1:].lower())
    return "".join(out)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet=ALPHABET, max_size=20), min_size=50, max_size=50))
def test_title_case_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == [title_case_rule(t) for t in texts]


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.integers(min_value=0, max_value=10 ** 7), min_size=50, max_size=50))
def test_pad_zip_matches_rule(spark, zips):
    df = spark.createDataFrame([(z,) for z in zips], "z bigint")
    got = [r[0] for r in df.select(pad_zip("z")).collect()]
    assert got == [str(z).rjust(5, "0")[:5] for z in zips]
