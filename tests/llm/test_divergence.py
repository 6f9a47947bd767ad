from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from portolan.llm import divergence
from portolan.sources.tables import read_table
from tests.llm.rows import documents, odd_texts


def plain_divergences(rows, min_docs=10, top=10):
    """The same from (text, lang, source) rows with Python's own integers."""
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    found = []
    for lang, documents_with in seen.items():
        kept = [t for t, n in documents_with.items() if n >= min_docs]
        of = {s: c for (x, s), c in counts.items() if x == lang}
        whole = sum(of.values(), Counter())

        def share(c, t):
            return 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept))

        p = {s: {t: share(c, t) for t in kept} for s, c in of.items()}
        q = {t: share(whole, t) for t in kept}

        def apart(a, b):
            return (a - b) ** 2 // (a + b)

        for s, c in of.items():
            parts = {
                "pair": [(-sum(apart(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in of if o != s],
                "term": [(-apart(p[s][t], q[t]), t.encode(), t) for t in kept if c[t] and p[s][t] > q[t]],
            }
            for part, items in parts.items():
                for rank, (value, _, item) in enumerate(sorted(items)[: None if part == "pair" else top], start=1):
                    found.append((lang, s, part, item, -value, rank))
    return sorted(found)


def found(docs, **kw):
    result = divergence.source_divergences(docs, **kw)
    assert result.columns == ["lang", "source", "part", "item", "value", "rank"]
    return sorted(map(tuple, result.collect()))


def test_equals_plain_python(spark, data_dir):
    docs = read_table(spark, f"{data_dir}/sf0.001", "documents").select("text", "lang", "source")
    assert found(docs) == plain_divergences(docs.collect())


@pytest.mark.parametrize("cells", (divergence._SHARD_CELLS, 7))
def test_odd_rows_in_any_number_of_shards(spark, monkeypatch, cells):
    monkeypatch.setattr(divergence, "_SHARD_CELLS", cells)
    rng = random.Random(3)
    texts = [*odd_texts(), *(" ".join(rng.choice(("Éa", "B\x00b", "b_c", "d", "É", "e9f", "zz")) for _ in range(rng.randrange(30))) for _ in range(60))]
    sources = [rng.choice(("x", "é", "Z", None, "")) for _ in texts]
    docs = documents(spark, texts, sources).selectExpr("*", "if(doc_id % 3 = 0, null, 'a') language", "'t' as term", "1 as n").drop("lang")
    rows = [(r.text, r.language, r.source) for r in docs.collect()]
    assert found(docs, lang_col="language", min_docs=3, top=4) == plain_divergences(rows, 3, 4)
    assert {r[2] for r in found(docs, lang_col="language", min_docs=999)} == {"pair"}
    assert found(docs.limit(0), lang_col="language") == []


def test_shares_of_huge_counts_are_exact():
    count, total = np.array([7 * 10**14 + 1, 3]), np.array([9 * 10**14 + 7, 10**15])
    assert divergence._billionths(count, total).tolist() == [1 + 10**9 * int(c) // int(t) for c, t in zip(count, total)]
