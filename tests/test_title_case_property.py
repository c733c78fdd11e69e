"""Letter-run title-casing against a brute-force version on generated text.

The texts are generated for the test from ASCII and Latin-1 letters,
digits, punctuation and white space.  The brute-force version walks the
text: in every maximal run of letters the first letter is title-cased and
the rest lower-cased.
"""

from __future__ import annotations

import itertools

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from depotlens.functions.expressions import title_case

ALPHABET = "abcxyzABCXYZéÉàÀöÖçÇñÑ0123456789 -'()./&,\t"


def brute_force(text: str) -> str:
    out = []
    for is_letter, run in itertools.groupby(text, key=str.isalpha):
        run = "".join(run)
        out.append(run[0].title() + run[1:].lower() if is_letter else run)
    return "".join(out)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=200, max_size=200))
def test_title_case_matches_brute_force(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(title_case(F.col("s"))).collect()]
    assert got == [brute_force(t) for t in texts]
