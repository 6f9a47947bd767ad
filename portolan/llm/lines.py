"""Fuzzy removal of repeated lines, with DataFrame functions only.

Lines are normalised (lower case, letters and digits only) and grouped by that text at any
length. Longer lines that are near copies are found by a sketch: the smallest hashes of
their pairs of neighbouring words. Lines that have two neighbouring hashes of the sketch in
common share a bucket and are joined there, then verified by edit similarity. Of every group
connected by such links the first occurrence stays, by document id and line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.llm.components import connected_components
from portolan.llm.text import with_value
from portolan.session import new_work_dir, shared_dir

# Hashes in a sketch. With 12, over 98% of lines of ten words and more share a bucket with a copy in which 15% of the words differ.
_SKETCH = 12
# Bytes in a pair of words that tells more of a line than pairs of articles and prepositions do.
_LONG_PAIR = 12
# Between words, and after each character of scripts that put no spaces between words.
_WORD_END = r" |(?<=[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])(?! |$)"
# All of these scripts lie in this range; a line without such characters has spaces between its words.
_MAYBE_SPACELESS = r"[\x{0E00}-\x{10FFFF}]"
# Most line addresses that are broadcast: at most 24 megabytes of longs.
_BROADCAST_LINES = 1_000_000


def normalised_lines(text: Column) -> Column:
    """The lines of a text in lower case, with each run of other characters than letters and digits
    as one space. One pass covers the whole text, so no line is normalised once per use."""
    return F.split(F.lower(F.regexp_replace(text.cast("string"), r"[^\p{L}\p{M}\p{N}\n]+", " ")), "\n")


def sketch(normal: Column) -> Column:
    """The smallest distinct hashes of the pairs of neighbouring words, in order; the line's ends count as words.

    Pairs of longer words have negative hashes and so go first: most unrelated lines of a language have pairs
    of its shortest words in common, and the more lines there are, the more of them would share buckets by these."""
    end = F.array(F.lit(""))
    words = F.when(normal.rlike(_MAYBE_SPACELESS), F.split(normal, _WORD_END)).otherwise(F.split(normal, " "))
    pairs = with_value(words, lambda w: F.zip_with(F.concat(end, w), F.concat(w, end), _pair_hash))
    return F.slice(F.sort_array(F.array_distinct(pairs)), 1, _SKETCH)


def _pair_hash(x: Column, y: Column) -> Column:
    long = F.octet_length(x) + F.octet_length(y) >= _LONG_PAIR
    return F.when(long, F.hash(x, y).bitwiseOR(F.lit(-(2**31)))).otherwise(F.hash(x, y).bitwiseAND(F.lit(2**31 - 1)))


def _stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` from Parquet in the shared folder, which takes a fraction of a checkpoint's space."""
    path = f"{new_work_dir(df.sparkSession, label)}/{label}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def line_table(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per line with a word: ``doc``, ``line_no``, ``line`` (a hash of its normalised text)
    and ``normal``, that text."""
    lines = docs.select(F.col(id_col).alias("doc"), F.posexplode(normalised_lines(F.col(text_col))).alias("line_no", "raw"))
    lines = lines.select("doc", "line_no", F.btrim("raw").alias("normal")).where("normal != ''")
    return lines.select("doc", "line_no", F.xxhash64("normal").alias("line"), "normal")


def repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20, min_similarity: float = 0.8
) -> DataFrame:
    """The occurrences to remove: ``doc``, ``line_no``; the first of each connected group is not among them.

    Exact repeats count at any length, near copies from ``min_chars`` characters of normalised text."""
    shared_dir(docs.sparkSession)
    slim = line_table(docs, id_col, text_col).select("doc", "line_no", "line")
    slim = _stored(slim, "lines")
    distinct = slim.groupBy("line").agg(F.min(F.struct("doc", "line_no")).alias("first")).checkpoint()
    links = _similar(line_table(docs, id_col, text_col).where(F.length("normal") >= min_chars), distinct, min_similarity)
    groups = connected_components(links).checkpoint()
    first = groups.join(distinct, groups["node"] == distinct["line"]).groupBy("component").agg(F.min("first").alias("group_first"))
    linked = groups.join(first, "component").select(F.col("node").alias("line"), "group_first")
    kept = distinct.join(linked, "line", "left").select("line", F.coalesce("group_first", "first").alias("kept"))
    return slim.join(kept, "line").where(F.struct("doc", "line_no") != F.col("kept")).select("doc", "line_no")


def _similar(lines: DataFrame, distinct: DataFrame, min_similarity: float) -> DataFrame:
    """Links ``a``, ``b`` that connect all lines which share a bucket and are near in edit distance.

    Only lines that share a bucket have their text fetched. In each bucket all are compared
    with its smallest line first. While many pairs are still between groups, each line is verified
    against its likeliest partner of another group, and groups merge, until a pass finds no link;
    the pairs that are then still between groups are verified in full. So a large group of near copies costs a few
    verified pairs per line, and no link between groups is missed."""
    hashes = lines.select("line", sketch(F.col("normal")).alias("hashes")).dropDuplicates(["line"])
    ring = F.zip_with("hashes", F.concat(F.slice("hashes", 2, _SKETCH), F.slice("hashes", 1, 1)), lambda x, y: F.xxhash64(x, y))
    dealt = hashes.select("line", F.explode(F.array_distinct(ring)).alias("bucket"))
    # One sort by bucket tells which lines have company; most have none and go no further.
    bucket = Window.partitionBy("bucket")
    dealt = dealt.select("*", F.min("line").over(bucket).alias("low"), F.max("line").over(bucket).alias("high"))
    shared = dealt.where("low < high").select("bucket", "line").checkpoint()
    wanted = shared.select("line").distinct().join(distinct, "line").select("first.doc", "first.line_no").checkpoint()
    n_wanted = wanted.count()
    wanted = F.broadcast(wanted) if n_wanted <= _BROADCAST_LINES else wanted
    texts = _stored(lines.join(wanted, ["doc", "line_no"]).select("line", "normal").dropDuplicates(["line"]), "texts")
    marks = F.aggregate(sketch(F.col("normal")), F.lit(0).cast("long"), lambda bits, h: bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(h, F.lit(64)).cast("int"))))
    near = shared.join(texts.select("line", F.length("normal").alias("length"), marks.alias("marks")), "line").checkpoint()

    def likely(a: str, b: str) -> Column:
        """Lengths that allow the similarity, and two fifths of the sketch in common."""
        lengths = F.least(f"length{a}", f"length{b}") >= F.greatest(f"length{a}", f"length{b}") * (min_similarity - 1e-9)
        common = F.bit_count(F.col(f"marks{a}").bitwiseAND(F.col(f"marks{b}")))
        return lengths & (common * 5 >= 2 * F.least(F.bit_count(f"marks{a}"), F.bit_count(f"marks{b}")))

    def verified(pairs: DataFrame) -> DataFrame:
        sides = [texts.select(F.col("line").alias(side), F.col("normal").alias(f"text_{side}")) for side in "ab"]
        both = pairs.join(sides[0], "a").join(sides[1], "b")
        allowed = f"cast(floor({1 - min_similarity:.6f} * greatest(length(text_a), length(text_b)) + 1e-9) as int)"
        # The work grows with the limit, and most near copies differ in far less than is allowed.
        near_enough = " or ".join(f"levenshtein(text_a, text_b, cast({allowed} div {part} as int)) >= 0" for part in (32, 6, 1))
        return both.where(F.expr(near_enough)).select("a", "b")

    smallest = near.groupBy("bucket").agg(F.min(F.struct("line", "length", "marks")).alias("s"))
    smallest = smallest.select("bucket", *(F.col(f"s.{c}").alias(f"{c}_b") for c in ("line", "length", "marks")))
    spokes = near.join(smallest, "bucket").where((F.col("line") != F.col("line_b")) & likely("", "_b"))
    found = verified(spokes.select(F.col("line").alias("a"), F.col("line_b").alias("b")).distinct()).checkpoint()
    while True:
        across = _between_groups(near, connected_components(found), likely("_a", "_b")).checkpoint()
        if across.count() <= 4 * n_wanted:
            return found.union(verified(across.select("a", "b").where("a < b")))
        likeliest = across.groupBy("a").agg(F.max(F.struct("common", "b")).alias("n")).select("a", F.col("n.b").alias("b"))
        more = verified(likeliest).checkpoint()
        if more.isEmpty():
            return found.union(verified(across.select("a", "b").where("a < b")))
        found = found.union(more)


def _between_groups(near: DataFrame, groups: DataFrame, likely: Column) -> DataFrame:
    """Likely pairs ``a``, ``b`` of lines in one bucket but different groups, with the buckets they have in ``common``."""
    held = near.join(groups, near["line"] == groups["node"], "left").select(*near.columns, F.coalesce("component", "line").alias("held"))
    mixed = held.groupBy("bucket").agg(F.min("held").alias("low"), F.max("held").alias("high")).where("low < high").select("bucket")
    held = held.join(mixed, "bucket").checkpoint()
    left, right = (held.select(*(F.col(c).alias(f"{c}_{s}") for c in held.columns)) for s in "ab")
    pairs = left.join(right, (F.col("bucket_a") == F.col("bucket_b")) & (F.col("held_a") != F.col("held_b")) & likely)
    return pairs.groupBy(F.col("line_a").alias("a"), F.col("line_b").alias("b")).agg(F.count("*").alias("common"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **rules) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text_col``, and how many: ``lines_removed``.

    ``rules`` are those of ``repeated_lines``. Lines without letters and digits always stay,
    as do null and empty texts. A document keeps its row even when all its lines go;
    its text is then empty. Ids should be unique: rows that share an id lose the same line
    numbers. Other columns pass through untouched; an input column ``lines_removed`` is replaced.
    """
    gone = repeated_lines(docs, id_col, text_col, **rules).groupBy("doc").agg(F.collect_set("line_no").alias("__gone")).checkpoint()
    # Whole texts are shuffled only when the removed lines are too many to be sent to each task.
    if (gone.agg(F.sum(F.size("__gone"))).first()[0] or 0) <= _BROADCAST_LINES:
        gone = F.broadcast(gone)
    columns = [c for c in docs.columns if c != "lines_removed"]
    joined = docs.select(*columns).join(gone.withColumnRenamed("doc", "__doc"), F.col(id_col) == F.col("__doc"), "left")
    kept = F.array_join(F.filter(F.split(text_col, "\n"), lambda _, i: ~F.array_contains("__gone", i)), "\n")
    text = F.when(F.col("__gone").isNull(), F.col(text_col)).otherwise(kept)
    return joined.select(
        *(text.alias(c) if c == text_col else F.col(c) for c in columns), F.coalesce(F.size("__gone"), F.lit(0)).alias("lines_removed")
    )
