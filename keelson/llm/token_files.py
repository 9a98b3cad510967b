"""Token ids of documents in compact binary files.

Few token ids make up most of a text, so ids are numbered by how often they occur, and each
number is written in as few whole bytes as it needs. How many those are stands apart from them,
in control bytes for four numbers each, so that readers look up where all numbers start
instead of testing every byte.

A folder of token files holds ``data/*.ids``, a Parquet table ``files`` that lists them in
order, and one ``ranked`` with the ids by falling frequency. A file is a row of blocks:

======================  ====================================================
``uint32[3]``           documents, numbers and bytes of numbers in the block
``int64[documents]``    ``doc_id``
``uint8[documents]``    whether the document has a ``doc_id``
``uint32[documents]``   numbers in each document
``uint8[numbers / 4]``  bytes of four numbers each, less one, two bits a number, the first lowest
``uint8[bytes]``        the numbers, little-endian
======================  ====================================================
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.components import saved
from keelson.llm.encoder import Encoder
from keelson.llm.words import column_function

#: Token ids after which a block is written.
BLOCK = 1 << 18
#: For each control byte, the bytes of its four numbers.
WIDTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + np.uint8(1)
#: The bits that numbers of 0 to 4 bytes use.
BITS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def packed(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and bytes of unsigned 32-bit numbers."""
    width = 1 + (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    codes = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    codes[: len(numbers)] = width - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = numbers.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control.tobytes(), data[np.arange(4) < width[:, None]].tobytes()


def unpacked(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``packed`` made these bytes of."""
    width = WIDTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    starts = np.cumsum(width, dtype=np.int64) - width
    every = np.ndarray(len(data), "<u4", data + bytes(3), strides=(1,))  # four bytes from each place on
    return every[starts] & BITS[width]


def block(docs: list[tuple[int | None, np.ndarray]]) -> bytes:
    """A block of documents' ids and numbers."""
    numbers = np.concatenate([own for _, own in docs])
    control, data = packed(numbers)
    return b"".join([
        np.array([len(docs), len(numbers), len(data)], "<u4").tobytes(),
        np.array([key or 0 for key, _ in docs], "<i8").tobytes(),
        np.array([key is not None for key, _ in docs], np.uint8).tobytes(),
        np.array([len(own) for _, own in docs], "<u4").tobytes(),
        control,
        data,
    ])


def read_blocks(file) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """The documents' ids, their lengths and all numbers of each block of an open file."""
    while head := file.read(12):
        docs, count, size = np.frombuffer(head, "<u4").tolist()
        keys = np.frombuffer(file.read(8 * docs), "<i8").tolist()
        there = np.frombuffer(file.read(docs), np.uint8)
        lengths = np.frombuffer(file.read(4 * docs), "<u4").astype(np.int64)
        numbers = unpacked(file.read(-(-count // 4)), file.read(size), count)
        yield [key if known else None for key, known in zip(keys, there)], lengths, numbers


def ids_of(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a binary column in a row, and where each document's start and the last ones end."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset :][: len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    ids = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]].view(kind) if data else np.zeros(0, kind)
    return ids, (ends - ends[0]) // ids.itemsize


def ranked_ids(tokens: DataFrame, kind: str) -> np.ndarray:
    """All token ids that occur in ``ids`` by falling frequency, then by id: no more than the tokenizer has."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            if len(batch):
                own = np.bincount(ids_of(batch["ids"], kind)[0], minlength=len(total))
                own[: len(total)] += total
                total = own
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": there, "times": total[there]})

    counted = tokens.select("ids").mapInArrow(count, "id long, times long").groupBy("id").agg(F.sum("times").alias("times")).toArrow()
    ids, times = counted["id"].to_numpy(), counted["times"].to_numpy()
    return ids[np.lexsort((ids, -times))].astype(np.uint32)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end: int) -> None:
    """Encode the whole ``text`` of each of ``docs`` and write its ids below ``folder`` in the order of ``doc_id``.

    ``tokenizer`` is the path of a tokenizer's JSON description; ``end`` is the id after each
    document. A null text is empty. Rows without ``doc_id`` come first; rows that repeat one
    are all written, in the order of a hash of their text. Each task writes one file under a name of its own, and a
    file counts only once Spark has accepted its task, so tasks can run again. ``folder``
    is a path or URI that every executor reaches, also without Spark.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        description = spark.sparkContext.broadcast(file.read())
    most = max(end, *Encoder(description.value).tokenizer.get_vocab().values())
    kind = "<u2" if most < 1 << 16 else "<u4"
    encoders: list[Encoder] = []

    def encode(texts: pa.Array) -> pa.Array:
        if not encoders:
            encoders.append(Encoder(description.value))
        return pa.array([np.append(ids, np.uint32(end)).astype(kind).tobytes() for ids in encoders[0].texts(texts)], pa.binary())

    tokens = saved(docs.select("doc_id", F.xxhash64("text").alias("tie"), column_function(encode, "binary")("text").alias("ids")), "tokens", "zstd")
    by_rank = ranked_ids(tokens, kind)
    ranks = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank))
    shared = spark.sparkContext.broadcast(ranks)
    spark.createDataFrame([(by_rank.tolist(),)], "ids array<long>").write.parquet(f"{folder}/ranked")
    store, root = FileSystem.from_uri(folder)
    store.create_dir(f"{root}/data")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, name = TaskContext.get().partitionId(), f"data/{uuid.uuid4().hex}.ids"
        held, size, docs, numbers = [], 0, 0, 0
        with FileSystem.from_uri(folder)[0].open_output_stream(f"{root}/{name}") as file:
            for batch in batches:
                ids, ends = ids_of(batch["ids"], kind)
                own = shared.value[ids]
                for key, start, stop in zip(batch["doc_id"].to_pylist(), ends, ends[1:]):
                    held.append((key, own[start:stop]))
                    size += stop - start
                    if size >= BLOCK:
                        file.write(block(held))
                        held, size = [], 0
                docs, numbers = docs + len(batch), numbers + len(own)
            if held:
                file.write(block(held))
        yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "docs": [docs], "ids": [numbers]})

    ordered = tokens.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    ordered.mapInArrow(write, "part long, file string, docs long, ids long").write.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids`` (little-endian unsigned 32-bit, the end included)."""
    files = spark.read.parquet(f"{folder}/files").filter("docs > 0").orderBy("part").toArrow()  # a row for each file
    ranked = spark.sparkContext.broadcast(spark.read.parquet(f"{folder}/ranked").toArrow()["ids"].combine_chunks().flatten().to_numpy().astype("<u4"))
    store_path = FileSystem.from_uri(folder)[1]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                with FileSystem.from_uri(folder)[0].open_input_stream(f"{store_path}/{name}") as file:
                    for keys, lengths, numbers in read_blocks(file):
                        ids, ends = ranked.value[numbers], np.cumsum(lengths)
                        columns = {
                            "doc_id": pa.array(keys, pa.int64()),
                            "start": start + ends - lengths,
                            "n_tokens": lengths,
                            "ids": pa.array([own.tobytes() for own in np.split(ids, ends[:-1])], pa.binary()),
                        }
                        yield pa.RecordBatch.from_pydict(columns)
                        start += int(ends[-1])

    sizes = files["ids"].to_numpy()
    listed = [(name, int(start)) for name, start in zip(files["file"].to_pylist(), np.cumsum(sizes) - sizes)]
    tasks = spark.createDataFrame(listed, "file string, start long").repartition(max(len(listed), 1))
    return tasks.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
