"""The operators applied with production settings to the tables of a source folder.

Each function takes the session and the folder and returns a DataFrame over whole tables.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm import (
    divergence,
    kernel_quality,
    language_model,
    lines,
    mixing,
    neighbours,
    periodic,
    personal_data,
    quality,
    sentencepiece,
    simhash,
    token_files,
    toxicity,
)
from portolan.session import new_work_dir
from portolan.sources.tables import read_table


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text measures of every document and whether it passes the base limits and the rule cascade."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    judged = quality.text_measures(quality.quality_verdicts(docs))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *measures, failed.alias("base_failed"), (~failed & ~F.col("rejected")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint in hexadecimal and the group of near copies it belongs to."""
    found = simhash.near_duplicates(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix to target weights takes."""
    plan = mixing.mixture_plan(read_table(spark, source_dir, "documents"))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", F.col("blocks.shard").alias("shards"))


def repeated_line_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without lines that repeat, nearly or exactly, an earlier one."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return lines.without_repeated_lines(docs)


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """log10 probability of every document under a hidden Markov model learned from six sevenths of them."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2
    found = language_model.score_documents(docs, ~held_out)
    columns = ("n_tokens", "n_known", "train_tokens", F.col("unigram_score").alias("base_score"), "score")
    return found.select("doc_id", (~F.col("trained_on")).alias("held_out"), *columns)


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probabilities of low quality and toxicity for every document, and whether it counts as toxic."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = toxicity.toxicity(docs, toxicity_chain(docs, read_table(spark, source_dir, "labels")))
    return found.select("doc_id", "p_low_quality", "p_toxic", (F.col("p_toxic") > 0.5).alias("toxic"))


def toxicity_chain(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityChain:
    """The chain that predicts low quality, then toxicity, fitted on at most 6,000 labelled documents."""
    marked = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    categories = ("low_quality", "toxic")
    return toxicity.fit_chain(docs, marked, categories)


def token_id_files(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token ids, read the files back, and give each document's place and checksum."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, source_dir, "documents"), path, _tokenizer_file(tokenizer_dir, "word_bpe_49k.json").decode(), end_id=1)
    found = token_files.token_checksums(spark, path)
    return found.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.col("crc32").alias("ids_crc32"))


def sentencepiece_ids(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's SentencePiece ids, and whether decoding them gives its text back."""
    return sentencepiece.encode_documents(read_table(spark, source_dir, "documents"), sentencepiece_model(tokenizer_dir))


def sentencepiece_model(tokenizer_dir: str | None = None) -> bytes:
    """The SentencePiece model file in ``tokenizer_dir``, or in the folder that TOKENIZER_DIR names."""
    return _tokenizer_file(tokenizer_dir, "piece_bpe_32k.model")


def _tokenizer_file(tokenizer_dir: str | None, name: str) -> bytes:
    return (Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of well-formed spans, and all spans found."""
    found = personal_data.personal_data(read_table(spark, source_dir, "documents"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("sure", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed("sure"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one by cosine, searched among all."""
    return neighbours.nearest_neighbours(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def periodic_stretches(docs: DataFrame) -> DataFrame:
    """How many periodic stretches each document has, the one with the most periods, and digests
    of all of them and of the text without their repeats."""
    found = periodic.collapse_runs(docs.select("doc_id", "text"))

    def stronger(best: Column, run: Column) -> Column:
        more = best["length"].isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(more, run).otherwise(best)

    nothing = F.lit(None).cast("struct<start: long, length: long, period: long>")
    held = found.withColumn("best", F.aggregate("runs", nothing, stronger))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return held.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the wording of each source is from the others of its language, and its most telling terms."""
    return divergence.source_divergences(read_table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's probability of being marked good, learned from four fifths of the labelled ones."""
    path = new_work_dir(spark, "text-statistics")
    kernel_quality.with_statistics(read_table(spark, source_dir, "documents").select("doc_id", "text")).write.parquet(path)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    measured = spark.read.parquet(path).withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    labels = read_table(spark, source_dir, "labels").select("doc_id", "quality")
    model = kernel_quality.fit_quality(measured.where(~F.col("held_out")).join(labels, "doc_id"), "quality")
    scores = kernel_quality.quality_scores(measured, model)
    return scores.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
