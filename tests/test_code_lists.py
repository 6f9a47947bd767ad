"""Code-list text whose entries run over lines, against a sequential reading of the whole text."""

from __future__ import annotations

import random

import pytest

from portolan.sources.code_lists import load_code_lists
from tests.test_brute_force import parse_code_lists

TEXT = """proc format library = work; value $One 'A' = 'ALPHA' 'B' = 'it''s; here' c='  x ' ;
value two 1 = 'one' /* 2 = 'not; this' value three */ 3 = 'three' ; run ; value $i94four
007 = 'seven = 7' '8 ' = 'eight /* gone */ still' ; 9 = 'outside' ; value six 6='a' ; value seven 7='b'"""


@pytest.mark.parametrize("seed", range(6))
def test_entries_may_run_over_lines(spark, seed):
    rng = random.Random(seed)
    # Breaks at some of the spaces, and blank lines, none of which change what the text says.
    lines = "".join(rng.choice("\n\n \n") * rng.choice((1, 1, 2)) if c == " " and rng.random() < seed / 6 else c for c in TEXT).split("\n")
    numbered = spark.createDataFrame(list(enumerate(lines, start=1)), "line_no long, line string")
    found = sorted(map(tuple, load_code_lists(numbered, bucket_rows=rng.choice((2, 5, 1000))).collect()))
    assert found == sorted(parse_code_lists([*lines, ";"])) and len(found) == 9


def test_code_and_label_on_lines_of_their_own(spark):
    lines = ["value $x", "'B'", "= 'BETA'", "", "'C' =", "'GAM", "MA'", ";"]
    numbered = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    assert sorted(map(tuple, load_code_lists(numbered, 3).collect())) == [("x", "B", "BETA"), ("x", "C", "GAM\nMA")]
