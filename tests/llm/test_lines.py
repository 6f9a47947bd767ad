from __future__ import annotations

from pyspark.sql import functions as F

from portolan.llm import lines as line_removal
from portolan.llm.lines import repeated_lines, sketch, without_repeated_lines
from tests.llm.rows import documents, odd_texts, sentence


def test_exact_and_near_copies_of_lines_go(spark):
    line = sentence(11, 120)
    near = line.replace(line.split()[60], "changed", 1)
    texts = [f"{line}\nFirst  document ends here", "Something else\n" + line.upper() + "!", f"{near}\nyes\nyes", sentence(12, 120)]
    found = without_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in found] == [texts[0], "Something else", "yes", texts[3]]
    assert [r.lines_removed for r in found] == [0, 1, 2, 0]


def test_near_copies_of_ordinary_lines_go(spark):
    lines = [sentence(100 + n, n) for n in range(10, 41)]
    copies = []
    for line in lines:
        words = line.split()
        words[len(words) // 3] = "changed"
        copies.append(" ".join(words))
    gone = repeated_lines(documents(spark, lines + copies)).collect()
    assert sorted(r.doc for r in gone) == list(range(len(lines), 2 * len(lines)))


def test_exact_repeats_go_at_any_length(spark):
    # Lines made up for the test; the Chinese ones have no spaces, and the last differs in one character.
    line = "我们明天早上在河边的石桥上见面然后一起去看那座旧房子里的画"
    texts = ["Menu\nRead more", "menu!\nmore", line, line, line.replace("旧", "新")]
    found = without_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in found] == [texts[0], "more", line, "", ""]


def test_copies_group_across_many_variants(spark):
    words = sentence(2, 200).split()
    texts = [" ".join(words[:i] + [f"v{i}"] + words[i + 1 :]) for i in range(0, 200, 5)]
    gone = repeated_lines(documents(spark, texts))
    assert sorted(r.doc for r in gone.collect()) == list(range(1, len(texts)))


def test_similar_bits_but_other_text_stay(spark):
    words = sentence(8, 60).split()
    texts = [" ".join(words), " ".join(reversed(words))]
    assert repeated_lines(documents(spark, texts)).count() == 0


def test_odd_rows_keep_their_place(spark):
    texts = odd_texts()
    docs = documents(spark, texts)
    found = without_repeated_lines(docs)
    assert found.columns == [*docs.columns, "lines_removed"]
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(texts) and [rows[i].text for i in range(6)] == texts[:6]
    assert rows[6].text.count("\n") == 6 and rows[7].text == ""
    assert without_repeated_lines(documents(spark, [])).count() == 0


def test_lines_without_company_are_not_stored_per_bucket(spark, monkeypatch):
    docs, stored = documents(spark, [sentence(200 + n, 30) for n in range(40)]), []
    checkpoint = type(docs).checkpoint

    def counted(df, *args):
        kept = checkpoint(df, *args)
        stored.append(kept.count())
        return kept

    monkeypatch.setattr(type(docs), "checkpoint", counted)
    assert repeated_lines(docs).count() == 0
    assert max(stored) == 40


def test_pairs_of_short_words_bring_no_lines_together(spark):
    # Made-up lines: other long words, but the same short ones between them.
    lines = [" of the in a to ".join(f"{name}{n}first {name}{n}second {name}{n}third" for n in range(8)) for name in ("harbour", "mountain")]
    one, other = (set(r.hashes) for r in documents(spark, lines).select(sketch(F.col("text")).alias("hashes")).collect())
    assert len(one) == len(other) == 12 and not one & other


def test_many_removed_lines_give_the_same_texts(spark, monkeypatch):
    docs = documents(spark, [f"{sentence(n % 5, 30)}\nline {n}" for n in range(20)] + [None])
    found = without_repeated_lines(docs).orderBy("doc_id").collect()
    monkeypatch.setattr(line_removal, "_BROADCAST_LINES", 0)
    assert without_repeated_lines(docs).orderBy("doc_id").collect() == found
    assert sum(r.lines_removed for r in found) == 15
