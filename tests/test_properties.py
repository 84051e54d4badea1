"""Laws of the text normalisation over generated text, checked in one batch."""
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kestrel.functions import text

# Code points long assigned in Unicode, so Java's and Python's character data agree on them.
CHARS = st.characters(max_codepoint=0x24FF, exclude_categories=("Cs",))
TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet=CHARS, max_size=60)), min_size=1, max_size=60)


def _is_alnum(ch: str) -> bool:
    return unicodedata.category(ch)[0] in ("L", "N")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=TEXTS)
def test_normalized_text_laws(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    normalized = df.select(text.normalize_text("v").alias("t"))
    rows = normalized.select("t", text.normalized_word_count("t").alias("n"),
                             text.normalize_text("t").alias("again")).collect()
    assert len(rows) == len(values)
    for r in rows:
        t = r.t
        assert t == t.strip(" ") and "  " not in t
        assert all(_is_alnum(ch) or ch == " " for ch in t)
        assert t == t.lower() and r.again == t
        assert r.n == (0 if t == "" else len(t.split(" ")))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=126), max_size=40),
                       min_size=1, max_size=40))
def test_swap_case_is_an_involution_on_ascii(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", text.swap_case("v").alias("s"), text.swap_case(text.swap_case("v")).alias("b")).collect()
    for r in rows:
        assert r.b == r.v and r.s == r.v.swapcase()
