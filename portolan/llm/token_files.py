"""Write tokenised documents to compact files and read them back.

Files are Parquet, so any store that Spark reaches will do. Each row is a run of whole
documents in id order: ``part`` and ``run`` give the order of rows, ``ids`` and ``lengths``
the documents, ``data`` their token ids as coded by ``range_coder``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.llm.range_coder import decode_ids, encode_ids
from portolan.llm.wordwise import WordEncoder
from portolan.llm.workers import received, send

# Token ids that are coded together at most, unless one document alone has more.
RUN_TOKENS = 4_000_000


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenise every whole text, add ``end_id``, and write all documents in ascending id order.

    Null texts count as empty and give the end id alone; null ids come first. Ids must lie
    below 65,536. Only the id (an integer) and the text are read. ``path`` must not exist yet."""
    encoder = send(docs.sparkSession, WordEncoder(tokenizer_json))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, run, held, count = TaskContext.get().partitionId(), 0, [], 0

        def row() -> pa.RecordBatch:
            names, lengths, ids = (np.concatenate(x) if i else pa.concat_arrays(x) for i, x in enumerate(zip(*held)))
            columns = [[part], [run], [names], [pa.array(lengths, pa.int32())], [encode_ids(ids)]]
            kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "run", "ids", "lengths", "data"])

        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                some = batch.slice(start, 1000)
                ids, lengths = received(encoder).encode(some.column(1))
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                if held and count + len(ids) > RUN_TOKENS:
                    yield row()
                    run, held, count = run + 1, [], 0
                held.append((some.column(0), lengths + 1, ids))
                count += len(ids)
        if held:
            yield row()

    slim = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    ordered = slim.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(coded, "part int, run int, ids array<bigint>, lengths array<int>, data binary").write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document as read back: ``id``, ``start``, ``n_tokens`` and ``tokens`` (little-endian 32-bit ids).

    ``start`` is the number of ids of all documents before it. A damaged block raises an error."""
    return _read(spark, path, "tokens binary", lambda coded: pa.array(coded, pa.binary()))


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_token_files``, with ``crc32`` of a document's token bytes in place of the tokens."""
    return _read(spark, path, "crc32 long", lambda coded: pa.array(map(zlib.crc32, coded), pa.int64()))


def _read(spark: SparkSession, path: str, result: str, of_tokens) -> DataFrame:
    stored = spark.read.parquet(path)
    runs = stored.select("part", "run", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("held"))
    parts = runs.groupBy("part").agg(F.sum("held").alias("held"))
    before = parts.select("part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("part_start"))
    within = F.sum("held").over(Window.partitionBy("part").orderBy("run")) - F.col("held")
    starts = runs.withColumn("within", within).join(before, "part").select("part", "run", (F.col("part_start") + F.col("within")).alias("run_start"))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, run, names, lengths, data = (c[i] for c in batch.columns)
                lengths = lengths.values.to_numpy()
                ids = decode_ids(data.as_py()).astype("<u4")
                ends = np.cumsum(lengths, dtype=np.int64)
                coded = (ids[end - n : end].tobytes() for end, n in zip(ends, lengths))
                n = len(lengths)
                columns = [pa.array(np.full(n, part.as_py()), pa.int32()), pa.array(np.full(n, run.as_py()), pa.int32())]
                columns += [names.values, pa.array(ends - lengths), pa.array(lengths, pa.int64()), of_tokens(coded)]
                yield pa.RecordBatch.from_arrays(columns, ["part", "run", "id", "offset", "n_tokens", result.split()[0]])

    schema = f"part int, run int, id long, offset long, n_tokens long, {result}"
    found = stored.mapInArrow(decoded, schema).join(starts, ["part", "run"])
    return found.select("id", (F.col("run_start") + F.col("offset")).alias("start"), "n_tokens", result.split()[0])
