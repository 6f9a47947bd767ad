"""Parse the code-list format text into ``(list_name, code, label)`` rows.

The text arrives as numbered lines. A block starts with ``value NAME`` and ends at the first
``;`` outside quotes; inside it each entry reads ``CODE = 'LABEL'``, the code bare or quoted,
with any spaces or tabs around ``=``. Text between ``/*`` and ``*/`` is ignored, also across
lines. Labels undouble their quotes and lose outer white space; codes lose quotes and outer
white space but keep leading zeros.

The text is parsed in parallel, though an entry may run over several lines. Whether a line
starts inside a comment, inside quotes or in the middle of an entry depends only on counts and
last marks of the lines before it, which :mod:`portolan.operators.ordered` carries forward.
Lines in the middle of an entry are put to the line that began it; no task holds more text at
once than that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.operators.ordered import carried_before, last_event_before
from portolan.session import shared_dir

_COMMENT_TOKEN = r"/\*|\*/"
_QUOTED = r"'(?:[^']|'')*'"
_HEADER = r"(?i)(?:^|\s)value\s+(\$?[A-Za-z0-9_]+)"
_AFTER_HEADER = r"(?is)(?:^|\s)value\s+\$?[A-Za-z0-9_]+(.*)$"
_STATEMENT = r"(?:[^';]|'(?:[^']|'')*')*;|(?:[^';]|'(?:[^']|'')*')+"
# What leaves an entry or a block's name to come on a later line.
_UNFINISHED = r"(?i)(?:=|(?:^|\s)value)\s*$"
# More statements than this never begin on one line.
_PER_LINE = 1 << 31
_ENTRY = r"('[^']*'|[^\s'=;]+)\s*=\s*'((?:[^']|'')*)'"
_OUTER_SPACE = r"^\s+|\s+$"


def _strip_comments(raw, starts_inside):
    text = F.when(
        starts_inside,
        F.when(raw.contains("*/"), F.regexp_replace(raw, r"^.*?\*/", "")).otherwise(F.lit("")),
    ).otherwise(raw)
    text = F.regexp_replace(text, r"/\*.*?\*/", "")
    return F.regexp_replace(text, r"/\*.*$", "")


def _statements(lines: DataFrame, bucket_rows: int) -> DataFrame:
    """Comment-free lines to whole statements, with a number that puts them in text order."""
    quotes = F.length("text") - F.length(F.replace("text", F.lit("'")))
    filled = F.trim(F.regexp_replace("text", r"\s+", " ")) != ""
    lines = lines.withColumns({"quotes": quotes, "unfinished": F.when(filled, F.col("text").rlike(_UNFINISHED))})
    lines = carried_before(lines, "line_no", {"continues": "unfinished"}, {"quotes_before": "quotes"}, bucket_rows)
    begins = filled & (F.col("quotes_before") % 2 == 0) & ~F.col("text").rlike(r"^\s*=") & ~F.coalesce("continues", F.lit(False))
    lines = lines.withColumn("begins", F.when(begins, F.col("line_no")))
    lines = last_event_before(lines, "line_no", "begins", "begun", bucket_rows)
    together = lines.groupBy(F.coalesce("begins", "begun").alias("first_line")).agg(F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("lines"))
    text = F.array_join(F.col("lines.text"), "")
    split = together.select("first_line", F.posexplode(F.regexp_extract_all(text, F.lit(_STATEMENT), 0)).alias("place", "text"))
    # Each carried column joins the lines with a summary of themselves; stored here, the plan stays small.
    shared_dir(lines.sparkSession)
    return split.select((F.col("first_line") * _PER_LINE + F.col("place")).alias("number"), "text").checkpoint()


def load_code_lists(label_lines: DataFrame, bucket_rows: int = 100_000) -> DataFrame:
    """``label_lines(line_no, line)`` to one row per list entry: list_name, code, label."""
    lines = label_lines.select(F.col("line_no"), F.coalesce(F.col("line"), F.lit("")).alias("raw"))
    tokens = F.regexp_extract_all(F.col("raw"), F.lit(_COMMENT_TOKEN), 0)
    lines = lines.withColumn("comment_event", F.when(F.size(tokens) > 0, F.element_at(tokens, -1)))
    lines = last_event_before(lines, "line_no", "comment_event", "comment_before", bucket_rows)
    starts_inside = F.coalesce(F.col("comment_before") == F.lit("/*"), F.lit(False))
    # A line break inside a comment goes with it.
    line_break = F.when(starts_inside, "").otherwise("\n")
    lines = lines.select("line_no", F.concat(line_break, _strip_comments(F.col("raw"), starts_inside)).alias("text"))

    unquoted = F.regexp_replace(F.col("text"), _QUOTED, "''")
    header = F.regexp_extract(unquoted, _HEADER, 1)
    ended, headed = F.struct(F.lit(None).cast("string").alias("name")), F.struct(header.alias("name"))
    event = F.when(unquoted.endswith(";"), ended).when(header != "", headed)
    statements = last_event_before(
        _statements(lines, bucket_rows).withColumn("event", event), "number", "event", "before", bucket_rows * _PER_LINE
    )
    body = F.when(header != "", F.regexp_extract("text", _AFTER_HEADER, 1)).otherwise(F.col("text"))
    entries = F.arrays_zip(*(F.regexp_extract_all(body, F.lit(_ENTRY), i).alias(name) for i, name in ((1, "code"), (2, "label"))))
    held = statements.select(F.when(header != "", header).otherwise(F.col("before.name")).alias("block"), F.explode(entries).alias("entry"))
    code = F.regexp_replace(F.regexp_replace(F.col("entry.code"), r"^'|'$", ""), _OUTER_SPACE, "")
    label = F.regexp_replace(F.regexp_replace(F.col("entry.label"), "''", "'"), _OUTER_SPACE, "")
    return held.where("block is not null").select(
        F.lower(F.regexp_replace(F.col("block"), r"^\$", "")).alias("list_name"), code.alias("code"), label.alias("label")
    )
