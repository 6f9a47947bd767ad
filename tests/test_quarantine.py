"""Clean and quarantined arrivals together are the staged ones, and every fault is told."""

from __future__ import annotations

from collections import Counter

import pytest

from portolan import jobs
from portolan.operators.codes import CodedColumn, classify_codes
from portolan.plans import quarantine
from portolan.sources.releases import StoredTables


@pytest.mark.parametrize("tables", ("sf0.001", "odd"))
def test_no_row_is_lost_or_repeated(spark, data_dir, tmp_path, tables):
    source_dir, root = f"{data_dir}/{tables}", str(tmp_path)
    first = Counter(map(tuple, jobs.quarantine_arrivals(spark, source_dir, root).collect()))
    found = jobs.quarantine_arrivals(spark, source_dir, root)
    assert found.columns == ["cicid", "i94yr", "i94mon", "fault"] and Counter(map(tuple, found.collect())) == first

    staged, stored = jobs.stage_arrivals(spark, source_dir), StoredTables(spark, root)
    clean, held = (quarantine.stored_side(stored, staged, side).drop("faults") for side in (quarantine.CLEAN, quarantine.QUARANTINED))
    both = clean.unionByName(held)
    assert both.count() == staged.count() and both.exceptAll(staged).count() == 0

    codes = [CodedColumn(c, l, f"class_{c}") for c, l in (("i94cit", "i94cntyl"), ("i94res", "i94cntyl"), ("i94port", "i94prtl"), ("i94mode", "i94model"))]
    want = Counter()
    for r in classify_codes(staged, jobs.load_code_lists(spark, source_dir), codes).collect():
        faults = [name for name, c in zip(("birth_country", "residence", "port", "mode"), codes) if r[c.output] not in ("valid", "missing")]
        faults += ["departure"] if r.depdate is not None and r.depdate < r.arrdate else []
        faults += ["age"] if r.i94bir is not None and r.i94bir < 0 else []
        want.update((r.cicid, r.i94yr, r.i94mon, fault) for fault in faults)
    assert first == want and len({fault for *_, fault in want}) > 2
