"""A hidden Markov language model over words, trained and applied on Spark.

Hidden states emit word classes, and a class emits its words by smoothed counts. The most
frequent words are classes of their own; all others share classes by hash, so the model has
a fixed size while the word counts behind it grow with the corpus and stay distributed.
Baum-Welch runs over all training documents: each partition sums its expected counts, and
the sums are added up. Scoring is the exact scaled forward recursion over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from portolan.llm.workers import received, send
from portolan.session import shared_dir

# The token that ends each text. Words hold no white space, so none equals it.
END = " "
_PIECE = 128


@dataclass
class Hmm:
    """``start`` (states), ``move`` (states x states) and ``emit`` (states x classes) probabilities."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, states: int, classes: np.ndarray) -> Hmm:
        """Probabilities from expected counts; ``classes``, how often each occurs, smooths the emissions."""
        start, move, emit = np.split(counts, [states, states + states * states])
        emit = emit.reshape(states, -1) + (classes + 1) / (classes + 1).sum()
        move = move.reshape(states, states) + 0.01
        return cls((start + 0.01) / (start + 0.01).sum(), move / move.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True))

    @classmethod
    def random(cls, states: int, classes: np.ndarray, seed: int) -> Hmm:
        emit = (classes + 1) * np.exp(np.random.default_rng(seed).normal(0, 0.5, (states, len(classes))))
        move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        return cls(np.full(states, 1 / states), move, emit / emit.sum(1, keepdims=True))


def expected_counts(model: Hmm, sequences: list[np.ndarray]) -> np.ndarray:
    """One Baum-Welch expectation: how often states start, follow each other and emit classes.

    The last number is the log likelihood of the sequences under ``model``.
    Long texts are cut into pieces that overlap by a token, so every move counts once. Only the
    first piece of a text counts as a start; others begin as states are spread in the long run."""
    states, classes = model.emit.shape
    total = np.zeros(states + states * states + states * classes + 1)
    pieces = [(s[max(0, i - 1) : i + _PIECE], i == 0) for s in sequences for i in range(0, len(s), _PIECE)]
    spread = np.linalg.matrix_power(model.move, 1024)[0]
    by_class = np.vstack([model.emit.T, np.ones(states)])
    for first in range(0, len(pieces), 2048):
        some = sorted(pieces[first : first + 2048], key=lambda p: len(p[0]), reverse=True)
        lengths, opens = np.array([len(p) for p, _ in some]), np.array([first_piece for _, first_piece in some])
        tokens = np.full((lengths[0], len(some)), classes)
        for i, (piece, _) in enumerate(some):
            tokens[: len(piece), i] = piece
        inside = tokens < classes
        emitted = by_class[tokens]
        ahead, scale = np.empty(emitted.shape), np.empty(tokens.shape)
        now = np.where(opens[:, None], model.start, spread) * emitted[0]
        for t in range(len(tokens)):
            if t:
                now = (now @ model.move) * emitted[t]
            scale[t] = now.sum(1)
            ahead[t] = now = now / scale[t][:, None]
        back = np.ones((len(some), states))
        after = np.zeros(emitted.shape)
        share = np.empty(emitted.shape)
        for t in range(len(tokens) - 1, -1, -1):
            share[t] = ahead[t] * back
            if t:
                after[t] = emitted[t] * back / scale[t][:, None]
                back = np.where(inside[t][:, None], after[t] @ model.move.T, 1.0)
        share *= inside[:, :, None]
        after *= inside[:, :, None]
        # The first token of a later piece was counted with the piece before.
        share[0, ~opens] = 0
        total[:states] += share[0].sum(0)
        moves = ahead[:-1].reshape(-1, states).T @ after[1:].reshape(-1, states)
        total[states : states + states * states] += (moves * model.move).ravel()
        emits = [np.bincount(tokens.ravel(), share[:, :, k].ravel(), classes + 1)[:classes] for k in range(states)]
        total[states + states * states : -1] += np.concatenate(emits)
        total[-1] += np.log(scale[1:]).sum() + np.log(scale[0, opens]).sum()
    return total


def log10_likelihoods(model: Hmm, sequences: list[np.ndarray]) -> np.ndarray:
    """log10 probability of each whole class sequence, by the scaled forward recursion."""
    order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
    lengths = np.array([len(sequences[i]) for i in order])
    result, by_class = np.zeros(len(order)), np.ascontiguousarray(model.emit.T)
    for first in range(0, len(order), 1024):
        some = [sequences[i] for i in order[first : first + 1024]]
        flat, starts = np.concatenate(some), np.cumsum([0] + [len(s) for s in some[:-1]])
        total, now = np.zeros(len(some)), np.tile(model.start, (len(some), 1))
        alive = np.searchsorted(-lengths[first : first + 1024], -np.arange(lengths[first]))
        for t, n in enumerate(alive):
            now = (now[:n] @ model.move if t else now[:n]) * by_class[flat[starts[:n] + t]]
            scale = now.sum(1)
            total[:n] += np.log10(scale)
            now /= scale[:, None]
        result[order[first : first + 1024]] = total
    return result


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The number of words of each text, and all words with A-Z in lower case."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words, text = pc.list_flatten(split), np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    # White space at the ends of a text leaves empty words.
    full = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    return np.bincount(text[full], minlength=len(texts)), pc.dictionary_encode(words.filter(pa.array(full, pa.bool_())))


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``token`` and ``count`` over all texts; each text adds one end token. Null texts count as empty."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, words = _words(batch.column(0))
            counts = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
            tokens = pa.concat_arrays([words.dictionary, pa.array([END])])
            yield pa.RecordBatch.from_arrays([tokens, pa.array(np.append(counts, batch.num_rows))], ["token", "count"])

    texts = docs.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(counted, "token string, count long").groupBy("token").agg(F.sum("count").alias("count"))


def _most_frequent(vocabulary: DataFrame, most: int, least: int) -> list[Row]:
    """At most ``most`` of the words with the highest counts, and at least ``least`` if there are as many.

    Words are first counted by the size of their count, in steps of a sixth of a doubling. That tells from
    which size on the words fit, so that partitions send only those and not ``most`` words each."""
    size = F.floor(F.log2("count") * 6)
    held, smallest = 0, 0
    for row in vocabulary.groupBy(size.alias("size")).agg(F.count("*").alias("words")).orderBy(F.desc("size")).collect():
        if held >= least and held + row.words > most:
            break
        held, smallest = held + row.words, row["size"]
    return vocabulary.where(size >= smallest).orderBy(F.desc("count"), "token").limit(most).collect()


def score_documents(
    docs: DataFrame,
    training: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    states: int = 6,
    settled: float = 1e-4,
    own_classes: int = 1000,
    shared_classes: int = 1024,
    common_words: int = 200_000,
    seed: int = 0,
) -> DataFrame:
    """Score whole texts with a model learned from the documents for which ``training`` holds.

    Returns the id, ``trained_on``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``unigram_score`` (log10 under add-one unigram
    counts) and ``score`` (log10 under the hidden Markov model). Null texts count as empty;
    repeated rows are scored each; without training documents all tokens are unknown.

    Counts of up to ``common_words`` most frequent words are broadcast; those of all others
    are joined. Training starts from random states and passes over all training documents
    until the log likelihood rises by no more than its share ``settled``.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    slim = docs.select(F.col(id_col).alias("id"), F.coalesce(training, F.lit(False)).alias("trained_on"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    vocabulary = word_counts(slim.where("trained_on")).checkpoint()
    total, distinct = vocabulary.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    top = _most_frequent(vocabulary, common_words, own_classes)
    common = {row.token: (i, row["count"]) for i, row in enumerate(top)}
    ends = vocabulary.where(F.col("token") == END).first()
    common[END] = (0, ends["count"] if ends else 0)
    own = {END: 0} | {row.token: i for i, row in enumerate((r for r in top[:own_classes] if r.token != END), 1)}
    shared = F.pmod(F.crc32(F.col("token").cast("binary")), F.lit(shared_classes))
    grouped = vocabulary.where(~F.col("token").isin(*own)).groupBy(shared.alias("class")).agg(F.sum("count").alias("n"), F.count("*").alias("v")).collect()
    sizes, room = np.zeros(len(own) + shared_classes), np.ones(len(own) + shared_classes)
    for token, number in own.items():
        sizes[number] = common[token][1]
    for row in grouped:
        sizes[len(own) + row["class"]], room[len(own) + row["class"]] = row.n, row.n + row.v + 1
    lookup = send(spark, (common, own, np.log10(room)))

    def classed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, alone, log_room = received(lookup)
        row_number = TaskContext.get().partitionId() << 33
        for batch in batches:
            n = batch.num_rows
            held, words = _words(batch.column(2))
            names = words.dictionary.to_pylist()
            kind = np.array([alone[w] if w in alone else len(alone) + crc32(w.encode()) % shared_classes for w in names], np.int64)
            count = np.array([known[w][1] if w in known else -1 for w in names], np.int64)
            index, doc = words.indices.to_numpy(), np.repeat(np.arange(n), held)
            log_count = np.log10(np.maximum(count, 0) + 1.0)
            within = np.where(kind < len(alone), 0.0, log_count - log_room[kind]) if names else log_count
            end = known[END][1]
            rare = count[index] < 0
            pairs, times = np.unique(doc[rare] * max(1, len(names)) + index[rare], return_counts=True)
            ends = np.concatenate([[0], np.cumsum(np.bincount(pairs // max(1, len(names)), minlength=n))]).astype(np.int32)
            tokens = words.dictionary.take(pa.array(pairs % max(1, len(names))))
            rest = pa.StructArray.from_arrays([tokens, pa.array(times)], ["token", "times"])
            classes = np.split(np.insert(kind[index], np.cumsum(held), 0).astype("<u2"), np.cumsum(held + 1)[:-1])
            columns = [
                pa.array(row_number + np.arange(n)), batch.column(0), batch.column(1), pa.array(held + 1, pa.int64()),
                pa.array(np.bincount(doc, ~rare, n).astype(np.int64) + (end > 0)), pa.array(np.bincount(doc, log_count[index], n).astype(float) + np.log10(end + 1)),
                pa.array(np.bincount(doc, within[index], n).astype(float)), pa.array([c.tobytes() for c in classes], pa.binary()), pa.ListArray.from_arrays(ends, rest),
            ]
            row_number += n
            yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in fields])

    kind = slim.schema["id"].dataType.simpleString()
    fields = ["row long", f"id {kind}", "trained_on boolean", "n_tokens long", "n_known long", "log_counts double", "within double", "classes binary"]
    fields.append("rare array<struct<token:string,times:bigint>>")
    prepared = slim.mapInArrow(classed, ", ".join(fields)).checkpoint()

    model = _train(prepared.where("trained_on").select("classes"), sizes, states, settled, seed)
    fitted = send(spark, model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = log10_likelihoods(received(fitted), _sequences(batch.column(batch.num_columns - 1)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found)], [*batch.schema.names[:-1], "states_score"])

    slim_fields = ", ".join([*fields[:7], "states_score double"])
    result = prepared.select(*(f.split()[0] for f in fields[:8])).mapInArrow(scored, slim_fields)
    rare = prepared.select("row", F.inline("rare")).join(vocabulary, "token")
    rare = rare.groupBy("row").agg(F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias("rare_log"), F.sum("times").alias("rare_known"))
    result = result.join(rare, "row", "left").na.fill(0, ["rare_log", "rare_known"])
    unigram = F.col("log_counts") + F.col("rare_log") - F.col("n_tokens") * float(np.log10(total + distinct + 1))
    return result.select(
        F.col("id").alias(id_col), "trained_on", "n_tokens", (F.col("n_known") + F.col("rare_known")).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        unigram.alias("unigram_score"), (F.col("states_score") + F.col("within") + F.col("rare_log")).alias("score"),
    )


def _sequences(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), "<u2").astype(np.int64) for x in column]


def _train(texts: DataFrame, sizes: np.ndarray, states: int, settled: float, seed: int) -> Hmm:
    """Baum-Welch over all ``classes`` sequences until the likelihood settles."""
    model, before = Hmm.random(states, sizes, seed), -np.inf
    while True:
        current = send(texts.sparkSession, model)

        def counted(batches: Iterator[pa.RecordBatch], current=current) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in batches:
                total = total + expected_counts(received(current), _sequences(batch.column(0)))
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(np.atleast_1d(total)[at])], ["place", "n"])

        counts = np.zeros(states + states * states + states * len(sizes) + 1)
        for row in texts.mapInArrow(counted, "place long, n double").groupBy("place").agg(F.sum("n").alias("n")).collect():
            counts[row.place] = row.n
        model, likelihood = Hmm.from_counts(counts[:-1], states, sizes), counts[-1]
        if likelihood - before <= settled * abs(likelihood):
            return model
        before = likelihood
