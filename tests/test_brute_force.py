"""Jobs without reference SQL, checked against straightforward single-machine versions
computed in the test, over the sf0.01 tables and over the small tables seeded with NULLs,
repeated rows and repeated keys."""

from __future__ import annotations

import math
import re

import duckdb
import pyarrow.parquet as pq
import pytest

from portolan import jobs
from portolan import reference_sql as ref

RAW = ("arrivals", "temperatures", "demographics", "airports", "countries", "label_lines")


def _con(source_dir):
    con = duckdb.connect()
    for name in RAW:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def parse_code_lists(lines: list[str]) -> list[tuple[str, str, str]]:
    """A sequential reading of the code-list text: strip comments, then walk the blocks."""
    text = re.sub(r"/\*.*?\*/", "", "\n".join(lines), flags=re.S)
    out = []
    for block in re.finditer(r"(?i)(?:^|\s)value\s+(\$?\w+)((?:[^';]|'(?:[^']|'')*')*);", text):
        name = block.group(1).lstrip("$").lower()
        for code, label in re.findall(r"('[^']*'|[^\s'=;]+)\s*=\s*'((?:[^']|'')*)'", block.group(2)):
            out.append((name, code.strip("'").strip(), label.replace("''", "'").strip()))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def code_lists(sf001):
    lines = [r[0] for r in _con(sf001).execute("SELECT line FROM label_lines ORDER BY line_no").fetchall()]
    return parse_code_lists(lines)


def test_load_code_lists(spark, sf001, code_lists):
    got = sorted(tuple(r) for r in jobs.load_code_lists(spark, sf001).collect())
    assert got == sorted(code_lists)


def test_country_lookup_from_labels(spark, sf001, code_lists):
    bad = ("invalid", "no country code", "collapsed")
    want = sorted((int(c), label) for n, c, label in code_lists if n == "i94cntyl" and not label.lower().startswith(bad))
    got = sorted(tuple(r) for r in jobs.country_lookup_from_labels(spark, sf001).collect())
    assert got == want


def _lists_view(con, code_lists):
    con.execute("CREATE TABLE lists (list_name VARCHAR, code VARCHAR, label VARCHAR)")
    con.executemany("INSERT INTO lists VALUES (?, ?, ?)", code_lists)


def test_arrivals_decoded(spark, sf001, code_lists):
    con = _con(sf001)
    _lists_view(con, code_lists)
    sql = f"""
    WITH s AS ({ref.STAGED_ARRIVALS_SQL})
    SELECT s.cicid, r.label, p.label, m.label,
           CASE WHEN s.i94addr IS NULL THEN NULL ELSE coalesce(a.label, (SELECT label FROM lists WHERE list_name = 'i94addrl' AND code = '99')) END,
           CASE s.i94visa WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' WHEN 3 THEN 'Student' END
    FROM s
    LEFT JOIN lists r ON r.list_name = 'i94cntyl' AND r.code = CAST(s.i94res AS VARCHAR)
    LEFT JOIN lists p ON p.list_name = 'i94prtl' AND p.code = s.i94port
    LEFT JOIN lists m ON m.list_name = 'i94model' AND m.code = CAST(s.i94mode AS VARCHAR)
    LEFT JOIN lists a ON a.list_name = 'i94addrl' AND a.code = s.i94addr
    """
    want = sorted(con.execute(sql).fetchall(), key=str)
    got = sorted((tuple(r) for r in jobs.arrivals_decoded(spark, sf001).collect()), key=str)
    assert got == want


def test_code_validity_report(spark, sf001, code_lists):
    con = _con(sf001)
    _lists_view(con, code_lists)
    parts = []
    for column, lst, text in [("i94cit", "i94cntyl", True), ("i94res", "i94cntyl", True), ("i94port", "i94prtl", False),
                              ("i94mode", "i94model", True), ("i94addr", "i94addrl", False)]:
        key = f"CAST(s.{column} AS VARCHAR)" if text else f"s.{column}"
        parts.append(f"""
        SELECT '{column}' AS column_name,
               CASE WHEN s.{column} IS NULL THEN 'missing'
                    WHEN l.label IS NULL THEN 'unlisted'
                    WHEN lower(l.label) LIKE 'invalid%' THEN 'invalid'
                    WHEN lower(l.label) LIKE 'no country code%' OR lower(l.label) LIKE 'no port code%' THEN 'unassigned'
                    WHEN lower(l.label) LIKE 'collapsed%' THEN 'collapsed' ELSE 'valid' END AS code_class
        FROM ({ref.STAGED_ARRIVALS_SQL}) s LEFT JOIN lists l ON l.list_name = '{lst}' AND l.code = {key}""")
    sql = f"SELECT column_name, code_class, count(*) FROM ({' UNION ALL '.join(parts)}) GROUP BY ALL"
    want = sorted(con.execute(sql).fetchall())
    got = sorted(tuple(r) for r in jobs.code_validity_report(spark, sf001).collect())
    assert got == want


def test_profile_schema(spark, sf001):
    want = []
    for name in RAW:
        meta = pq.read_metadata(f"{sf001}/{name}.parquet")
        names = meta.schema.to_arrow_schema().names
        for i, column in enumerate(names):
            want.append((name, i + 1, column, meta.num_rows, len(names)))
    got = sorted((r.table_name, r.position, r.column_name, r.table_rows, r.table_columns) for r in jobs.profile_schema(spark, sf001).collect())
    assert got == sorted(want)


def test_profile_sources(spark, sf001):
    con = _con(sf001)
    got = {(r.table_name, r.column_name): r for r in jobs.profile_sources(spark, sf001).collect()}
    for table in ("arrivals", "temperatures", "demographics", "airports"):
        frame = con.execute(f"SELECT * FROM {table}").df()
        for column in frame.columns:
            values = frame[column]
            missing = values.isna()
            present = values[~missing]
            row = got[(table, column)]
            assert row.rows == len(frame)
            assert row.missing_count == int(missing.sum())
            assert row.distinct_count == present.nunique() + (1 if missing.any() else 0), (table, column)
            if values.dtype == object:
                text = present.astype(str)
                flagged = (~text.str.replace(".", "", n=1, regex=False).str.fullmatch("[0-9]+")).any()
                assert row.non_numeric == bool(flagged), (table, column)
            else:
                assert row.non_numeric is False


def test_profile_samples(spark, sf001):
    con = _con(sf001)
    frame = con.execute("SELECT * FROM arrivals").df()
    got = {}
    for r in jobs.profile_samples(spark, sf001).collect():
        got.setdefault(r.column_name, []).append((r.rank, r.value))
    for column in frame.columns:
        present = frame[column].dropna()
        smallest = sorted(set(present.tolist()))[:10]
        if frame[column].dtype == object:
            want = list(smallest)
        elif column == "cicid":
            want = [str(int(v)) for v in smallest]
        else:
            want = [repr(float(v)) for v in smallest]
        assert [v for _, v in sorted(got.get(column, []))] == want, column


def test_duplicate_count(spark, sf001):
    con = _con(sf001)
    got = {r.table_name: (r.rows, r.distinct_rows, r.duplicates_removed) for r in jobs.duplicate_count(spark, sf001).collect()}
    for table in ("temperatures", "demographics", "airports"):
        rows = con.execute(f"SELECT count(*) FROM {table}").fetchall()[0][0]
        distinct = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {table})").fetchall()[0][0]
        assert got[table] == (rows, distinct, rows - distinct)
    staged_cols = ref.SPARSE_DROPPED_ARRIVALS_SQL
    rows = con.execute(f"SELECT count(*) FROM ({staged_cols})").fetchall()[0][0]
    distinct = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM ({staged_cols}))").fetchall()[0][0]
    assert got["arrivals"] == (rows, distinct, rows - distinct)


def test_profile_distinct_approx_within_five_percent(spark, sf001):
    frame = _con(sf001).execute("SELECT * FROM arrivals").df()
    got = {r.column_name: r.approx_distinct for r in jobs.profile_distinct_approx(spark, sf001).collect()}
    for column in frame.columns:
        exact = frame[column].dropna().nunique() + (1 if frame[column].isna().any() else 0)
        assert abs(got[column] - exact) <= 0.05 * exact, (column, got[column], exact)


def test_stay_length_quantiles_within_rank_tolerance(spark, sf001):
    con = _con(sf001)
    stays = con.execute(
        f"SELECT i94visa, depdate - arrdate FROM ({ref.STAGED_ARRIVALS_SQL}) WHERE depdate >= arrdate"
    ).fetchall()
    groups = {}
    for visa, stay in stays:
        groups.setdefault(visa, []).append(stay)
    got = {r.i94visa: r for r in jobs.stay_length_quantiles(spark, sf001).collect()}
    assert set(got) == set(groups)
    for visa, values in groups.items():
        values.sort()
        n = len(values)
        assert got[visa].stays == n
        for q, answer in ((0.5, got[visa].median_stay), (0.9, got[visa].p90_stay)):
            target = math.ceil(q * n)
            first = values.index(answer) + 1
            last = n - values[::-1].index(answer)
            assert first - 0.01 * n <= target <= last + 0.01 * n


def test_arrivals_by_port_and_mode(spark, sf001, code_lists):
    con = _con(sf001)
    _lists_view(con, code_lists)
    sql = f"""
    SELECT s.i94port, p.label, s.i94mode, m.label, count(*)
    FROM ({ref.STAGED_ARRIVALS_SQL}) s
    LEFT JOIN lists p ON p.list_name = 'i94prtl' AND p.code = s.i94port
    LEFT JOIN lists m ON m.list_name = 'i94model' AND m.code = CAST(s.i94mode AS VARCHAR)
    GROUP BY ALL
    """
    want = sorted(con.execute(sql).fetchall(), key=str)
    got = sorted((tuple(r) for r in jobs.arrivals_by_port_and_mode(spark, sf001).collect()), key=str)
    assert got == want
