"""A store of tokenised documents with random access.

Each document's ids are compressed by themselves with Zstandard and a dictionary that all
share, so that short documents compress well and can be read alone. A store is a folder with

- ``dictionary.zdict``: the dictionary,
- ``*.ids``: compressed documents, one frame after another in ascending doc_id order, and
- ``index``: a Parquet table with the place of each frame and the dictionary's SHA-256.

Tasks give their files new names and the index lists only those of tasks that succeeded, so a
repeated or lost task leaves no trace in what is read."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldcast.llm.batches import map_batches, open_storage, read_table, utf8
from fieldcast.llm.tokens import text_encoder
from fieldcast.session import fresh_path

INDEX = ("doc_id bigint, part int, before bigint, n_tokens bigint, file string, position bigint, size bigint, "
         "dictionary string")

#: Documents from which the dictionary is trained, and its size in bytes.
SAMPLE_DOCUMENTS, DICTIONARY_BYTES = 1000, 64 << 10


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A Zstandard dictionary of serialised id arrays; of too few to train on, their bytes."""
    import zstandard

    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size] or b"\0" * 8


def write_store(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Tokenise the whole text of every document, append ``end_id`` and write a store.

    A null or empty text is the end id alone. Only doc_id and text are read; rows with the
    same doc_id are all stored, next to each other."""
    texts = docs.select(F.col("doc_id").cast("bigint"), utf8("text"))
    end = int(end_id).to_bytes(4, "little")
    encoder = text_encoder(tokenizer_file)
    sample = texts.select(F.substring("text", 1, 1 << 16)).limit(SAMPLE_DOCUMENTS)  # for the dictionary alone
    samples = [encoder.encode(bytes(text)) + end for text, in sample.collect()]
    dictionary = train_dictionary(samples)
    digest = hashlib.sha256(dictionary).hexdigest()
    fs, root = open_storage(folder)
    fs.create_dir(root)
    with fs.open_output_stream(f"{root}/dictionary.zdict") as f:
        f.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        encoder = text_encoder(tokenizer_file)
        part, name = TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.ids"
        position = before = 0
        out, f = open_storage(folder)[0], None
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encoder.encode(text) + end
                frame = compressor.compress(ids)
                f = f or out.open_output_stream(f"{root}/{name}")
                f.write(frame)
                rows.append((doc_id, part, before, len(ids) // 4, name, position, len(frame), digest))
                position += len(frame)
                before += len(ids) // 4
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) if i != 1 else pa.array(c, pa.int32())
                                                  for i, c in enumerate(zip(*rows))],
                                                 names=[c.split()[0] for c in INDEX.split(", ")])
        if f:
            f.close()

    (texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, INDEX).write.parquet(f"{folder}/index"))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of a store with ``start``, the number of ids of all documents before each."""
    index = spark.read.parquet(f"{folder}/index")
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row for each data file
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("first"))
    return (index.join(F.broadcast(before), "part")
            .withColumn("start", (F.col("first") + F.col("before")).cast("bigint")).drop("first", "before"))


def read_ids(index: DataFrame, folder: str) -> DataFrame:
    """Documents of a store by rows of its index: ``doc_id``, ``start`` and ``ids``, the bytes
    of the little-endian unsigned 32-bit ids."""

    def make():
        import zstandard

        fs, root = open_storage(folder)
        with fs.open_input_stream(f"{root}/dictionary.zdict") as f:
            dictionary = f.read()
        digest = hashlib.sha256(dictionary).hexdigest()
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        opened: dict = {}

        def read(batch: pa.RecordBatch) -> dict:
            rows, ids = batch.to_pydict(), []
            for name, position, size, known in zip(rows["file"], rows["position"], rows["size"], rows["dictionary"]):
                if known != digest:
                    raise ValueError(f"{folder}: the index names another dictionary than the store has")
                if name not in opened:
                    for f in opened.values():
                        f.close()
                    opened.clear()
                    opened[name] = fs.open_input_file(f"{root}/{name}")
                opened[name].seek(position)
                ids.append(decompressor.decompress(opened[name].read(size)))
            return {"doc_id": rows["doc_id"], "start": rows["start"], "ids": ids}

        return read

    return map_batches(index, make, "doc_id bigint, start bigint, ids binary")


def tokenised_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None,
                        end_id: int = 1) -> DataFrame:
    """Write all documents as a token store and read it back: per document its place among all
    ids, its number of ids and their checksum."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = fresh_path(spark, "token-store")
    write_store(read_table(spark, data_dir, "documents"), folder, tokenizer_file, end_id)
    ids = read_ids(read_index(spark, folder), folder)
    return ids.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                      F.crc32("ids").alias("ids_crc32"))
