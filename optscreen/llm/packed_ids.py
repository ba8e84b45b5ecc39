"""Token ids of documents in files of fixed-width bit fields, written and read as a Spark data source.

Every id takes the fewest bits that hold the largest id of the vocabulary. A
file holds one block per document, padded to a multiple of eight ids, then the
ids of its documents, their numbers of tokens and the byte offset of every
block. As all fields are equally wide, any run of ids of any document is read by
seeking to its bytes and unpacked by a few numpy operations.

The folder's index lists the files in order with the number of tokens before
each. It is written last, so files of failed attempts are never read.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from optscreen.llm import textbatch as tb
from optscreen.sources.scratch import scratch_path

FORMAT = "packed_ids"
INDEX = "_index.parquet"
PIECE_BYTES = 1 << 20
STRETCH_BYTES = 1 << 16
KNOWN_BYTES = 3 << 22
RUN_IDS = 1 << 21
_TAIL = 8  # spare bytes, so that a wide read at the last id stays inside

# A byte-level tokenizer always parts a letter from these.
_MARKS = np.isin(np.arange(256), list(b".,;:!?"))
_ASCII_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_CUTTING = set(" \n.,;:!?")
# Byte-level tokenizers show bytes as visible characters: themselves where possible, the others from U+0100 on.
_HIDDEN = [b for b in range(256) if b <= 0x20 or 0x7F <= b <= 0xA0 or b == 0xAD]
_SHOWN = np.arange(256, dtype="<u4")
_SHOWN[_HIDDEN] = 0x100 + np.arange(len(_HIDDEN))

_tokenizers: dict[str, tuple[Tokenizer, bool]] = {}


# -- bit fields ---------------------------------------------------------------
def pack(ids: np.ndarray, bits: int) -> np.ndarray:
    """Bytes of ``ids``, whose number is a multiple of eight, in fields of ``bits`` bits, lowest bits first."""
    rows = ids.astype(np.uint64).reshape(-1, 8)
    out = np.zeros((len(rows), bits), np.uint8)
    for k in range(8):
        first, shift = divmod(k * bits, 8)
        field = rows[:, k] << np.uint64(shift)
        for j in range((shift + bits + 7) // 8):
            out[:, first + j] |= (field >> np.uint64(8 * j)).astype(np.uint8)
    return out.ravel()


def unpack(data: np.ndarray, bit: np.ndarray, bits: int) -> np.ndarray:
    """The fields that start at the positions ``bit`` of ``data``, which ends in eight spare bytes."""
    wide = np.ndarray((len(data) - _TAIL + 1,), "<u8", data, strides=(1,))
    return (wide[bit >> 3] >> (bit & 7).astype(np.uint64) & np.uint64((1 << bits) - 1)).astype(np.int32)


def _padded(n):
    return (n + 7) // 8 * 8


def _counting(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each size, one after the other."""
    return np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)


# -- tokenizing ---------------------------------------------------------------
def _tokenizer(path: str) -> tuple[Tokenizer, bool]:
    """The tokenizer, and whether it is a byte-level one, whose words can be encoded one by one."""
    if path not in _tokenizers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        found = Tokenizer.from_file(path)
        before, added = found.pre_tokenizer, found.get_added_tokens_decoder().values()
        plain = isinstance(found.model, BPE) and isinstance(before, ByteLevel) and before.use_regex and not before.add_prefix_space
        plain = plain and found.normalizer is None and not any(t.lstrip or t.rstrip or set(t.content) & _CUTTING or t.content.isalpha() for t in added)
        _tokenizers[path] = found, plain
    return _tokenizers[path]


def _encoded(tool: Tokenizer, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the given stretches of ``data``, and how many each has; some stretches at a time, as encodings are large."""
    whole = data.tobytes()
    ids, group, size = [], [], 0
    for a, b in zip(starts.tolist(), ends.tolist()):
        group.append(whole[a:b].decode("utf-8", "replace"))
        size += b - a
        if size >= STRETCH_BYTES:
            ids += [np.asarray(e.ids, np.int32) for e in tool.encode_batch_fast(group, add_special_tokens=False)]
            group, size = [], 0
    ids += [np.asarray(e.ids, np.int32) for e in tool.encode_batch_fast(group, add_special_tokens=False)]
    return (np.concatenate(ids) if ids else np.empty(0, np.int32)), np.fromiter(map(len, ids), np.int64, len(ids))


class _Words:
    """Ids of the words that this worker has met, by the hash of their bytes."""

    def __init__(self):
        none = np.empty(0, np.int32)
        self.hash, self.at, self.size, self.ids_at, self.n = none.astype(np.uint64), none, none, none, none
        self.text, self.ids = np.empty(0, np.uint8), np.empty(0, np.int32)

    def add(self, key: np.ndarray, text: np.ndarray, size: np.ndarray, ids: np.ndarray, n: np.ndarray) -> None:
        """Add words that are not there yet, given one after the other."""
        order = np.argsort(np.concatenate([self.hash, key]))
        for name, more in (("hash", key), ("at", np.cumsum(size) - size + len(self.text)), ("size", size), ("ids_at", np.cumsum(n) - n + len(self.ids)), ("n", n)):
            setattr(self, name, np.concatenate([getattr(self, name), more.astype(getattr(self, name).dtype)])[order])
        self.text, self.ids = np.concatenate([self.text, text]), np.concatenate([self.ids, ids])

    def find(self, key: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.hash, key)


_met: dict[int, _Words] = {}


def _visible(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a character that is surely no white space begins, and where one ends: visible ASCII, or two bytes from U+00C0 on."""
    ascii = (data > 0x20) & (data < 0x7F)
    lead = (data >= 0xC3) & (data < 0xE0)
    return ascii | lead, ascii | np.r_[False, lead[:-1]]


def encode(tokenizer: tuple[Tokenizer, bool], data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts in ``data``, and how many each text has.

    A byte-level tokenizer never joins two words, nor a word and a punctuation
    mark behind it, so a worker encodes each distinct one once and copies its ids to
    all places.
    """
    tool, plain = tokenizer
    if not plain or not len(data):
        return _encoded(tool, data, offsets[:-1], offsets[1:])
    begin, end = _visible(data)
    begins = (data == 0x20) & np.r_[begin[1:], False] & np.r_[False, end[:-1]]
    begins[1:] |= _MARKS[data[1:]] & _ASCII_LETTER[data[:-1]]
    # The first word of a line that follows a line with text.
    begins[2:] |= _ASCII_LETTER[data[2:]] & (data[1:-1] == 0x0A) & end[:-2]
    begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(begins)
    length = np.diff(np.r_[starts, len(data)])
    key, first, word = np.unique(tb.word_hashes(data, starts, starts + length), return_index=True, return_inverse=True)

    met = _met.get(id(tool))
    if met is None or len(met.text) > KNOWN_BYTES:
        met = _met[id(tool)] = _Words()
    at = met.find(key)
    new = np.r_[met.hash, np.uint64(0)][at] != key
    new |= at == len(met.hash)
    _learn(tool, met, key[new], data, starts[first][new], length[first][new])

    found = met.find(key)[word]
    if not np.array_equal(met.size[found], length) or not np.array_equal(met.text[np.repeat(met.at[found], length) + _counting(length)], data):
        return _encoded(tool, data, offsets[:-1], offsets[1:])  # two words of one hash
    n = met.n[found]
    until = np.r_[0, np.cumsum(n)][np.searchsorted(starts, offsets)]
    return met.ids[np.repeat(met.ids_at[found], n) + _counting(n)], np.diff(until)


def _learn(tool: Tokenizer, met: _Words, key: np.ndarray, data: np.ndarray, starts: np.ndarray, length: np.ndarray) -> None:
    """Encode words and add them to ``met``; a run of letters, with or without a space, is a single word to the model itself."""
    latin = np.r_[(data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7), False] if len(data) else data == 0
    other = np.r_[0, np.cumsum(~(_ASCII_LETTER[data] | latin | np.r_[False, latin[:-1]]))]
    inner = starts + (data[starts] == 0x20)
    run = (other[starts + length] == other[inner]) & (inner < starts + length)

    shown = _SHOWN[data].tobytes().decode("utf-32-le")
    size = length[run]
    tokens = tool.model.tokenize
    ids = [[t.id for t in tokens(shown[a:b])] for a, b in zip(starts[run].tolist(), (starts[run] + size).tolist())]
    flat = np.fromiter(chain.from_iterable(ids), np.int32)
    met.add(key[run], data[np.repeat(starts[run], size) + _counting(size)], size, flat, np.fromiter(map(len, ids), np.int64, len(ids)))

    size = length[~run]
    ids, n = _encoded(tool, data, starts[~run], starts[~run] + size)
    met.add(key[~run], data[np.repeat(starts[~run], size) + _counting(size)], size, ids, n)


def packed_documents(docs: DataFrame, tokenizer: str, end_id: int, bounds: list[int]) -> DataFrame:
    """``part, doc_id, n_tokens, block``: each text's ids and ``end_id``, packed; ``part`` counts the ``bounds`` below the id."""
    bits = width(tokenizer, end_id)

    def run(batches):
        tool, limits = _tokenizer(tokenizer), np.asarray(bounds, np.int64)
        for batch in batches:
            for row, data, offsets in tb.text_pieces(batch.column(1), PIECE_BYTES):
                ids, n = encode(tool, data, offsets)
                room = _padded(n + 1)
                at = np.cumsum(room) - room
                fields = np.zeros(int(room.sum()), np.int32)
                fields[np.repeat(at, n) + _counting(n)] = ids
                fields[at + n] = end_id
                block = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(n), [None, pa.py_buffer(np.r_[0, np.cumsum(room)] * bits // 8), pa.py_buffer(pack(fields, bits))])
                key = batch.column(0).slice(row, len(n))
                part = np.where(key.is_null().to_numpy(zero_copy_only=False), 0, np.searchsorted(limits, key.fill_null(0).to_numpy()))
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), key, pa.array(n + 1), block.cast(pa.binary())], ["part", "doc_id", "n_tokens", "block"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "part int, doc_id long, n_tokens long, block binary")


def width(tokenizer: str, end_id: int) -> int:
    """Bits that hold every id of the vocabulary and ``end_id``."""
    return max(max(_tokenizer(tokenizer)[0].get_vocab(with_added_tokens=True).values()), end_id, 1).bit_length()


# -- files --------------------------------------------------------------------
def _place(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path)


@dataclass
class _Written(WriterCommitMessage):
    part: int
    file: str
    n_docs: int
    n_tokens: int


class _Writer(DataSourceArrowWriter):
    """One file per partition; the partitions' order is the order of the documents."""

    def __init__(self, path: str, bits: int):
        self.path, self.bits = path, bits

    def write(self, batches: Iterator[pa.RecordBatch]) -> _Written:
        store, folder = _place(self.path)
        name = f"{uuid.uuid4().hex}.ids"
        keys, counts, sizes = [], [], []
        with store.open_output_stream(f"{folder}/{name}") as out:
            for batch in batches:
                block = batch.column("block").cast(pa.large_binary())
                offsets = np.frombuffer(block.buffers()[1], np.int64)[block.offset : block.offset + len(block) + 1]
                if len(block):
                    out.write(block.buffers()[2].slice(int(offsets[0]), int(offsets[-1] - offsets[0])))
                keys.append(batch.column("doc_id"))
                counts.append(batch.column("n_tokens").to_numpy())
                sizes.append(np.diff(offsets))
            size = np.concatenate(sizes) if sizes else np.empty(0, np.int64)
            table = pa.table({"doc_id": pa.chunked_array(keys, pa.int64()), "n_tokens": pa.chunked_array(counts, pa.int64()), "offset": np.cumsum(size) - size})
            footer = pa.BufferOutputStream()
            with pa.ipc.new_stream(footer, table.schema) as stream:
                stream.write_table(table)
            footer = footer.getvalue()
            out.write(footer)
            out.write(np.array([footer.size, self.bits], "<i8").tobytes())
        return _Written(TaskContext.get().partitionId(), name, table.num_rows, int(sum(c.sum() for c in counts)))

    def commit(self, messages: list[_Written | None]) -> None:
        files = sorted((m for m in messages if m and m.n_docs), key=lambda m: m.part)
        tokens = np.array([m.n_tokens for m in files], np.int64)
        store, folder = _place(self.path)
        table = pa.table({"file": pa.array([m.file for m in files], pa.string()), "n_docs": pa.array([m.n_docs for m in files], pa.int64()), "n_tokens": tokens, "start": np.cumsum(tokens) - tokens})
        pq.write_table(table, f"{folder}/{INDEX}", filesystem=store)


class PackedFile:
    """Random access to one file of packed ids."""

    def __init__(self, path: str):
        store, file = _place(path)
        self._in = store.open_input_file(file)
        size = self._in.size()
        footer, self.bits = np.frombuffer(self._in.read_at(16, size - 16), "<i8").tolist()
        table = pa.ipc.open_stream(self._in.read_at(footer, size - 16 - footer)).read_all()
        self.doc_ids = table["doc_id"].combine_chunks()
        self.n_tokens = table["n_tokens"].to_numpy()
        self._offset = np.r_[table["offset"].to_numpy(), size - 16 - footer].astype(np.int64)

    def _fields(self, first: int, last: int, bit: np.ndarray) -> np.ndarray:
        data = np.zeros(last - first + _TAIL, np.uint8)
        data[: last - first] = np.frombuffer(self._in.read_at(last - first, first), np.uint8)
        return unpack(data, bit, self.bits)

    def ids(self, doc: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file's document number ``doc``; only their bytes are read."""
        start, stop, _ = slice(start, stop).indices(int(self.n_tokens[doc]))
        if start >= stop:
            return np.empty(0, np.int32)
        bit = np.arange(start, stop, dtype=np.int64) * self.bits
        first, last = int(bit[0]) // 8, (int(bit[-1]) + self.bits + 7) // 8
        return self._fields(self._offset[doc] + first, self._offset[doc] + last, bit - 8 * first)

    def runs(self, limit: int = RUN_IDS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """All documents in runs of about ``limit`` ids: number of the first, all ids, and the tokens of each."""
        ends = np.cumsum(self.n_tokens)
        doc = 0
        while doc < len(ends):
            until = max(doc + 1, int(np.searchsorted(ends, (ends[doc - 1] if doc else 0) + limit, "right")))
            n, first = self.n_tokens[doc:until], self._offset[doc]
            bit = np.repeat((self._offset[doc:until] - first) * 8, n) + _counting(n) * self.bits
            yield doc, self._fields(first, self._offset[until], bit), n
            doc = until

    def close(self) -> None:
        self._in.close()


@dataclass
class _File(InputPartition):
    file: str
    start: int


class _Reader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path

    def partitions(self) -> list[_File]:
        store, folder = _place(self.path)
        files = pq.read_table(f"{folder}/{INDEX}", filesystem=store, columns=["file", "start"]).to_pylist()
        return [_File(f["file"], f["start"]) for f in files] or [_File("", 0)]

    def read(self, partition: _File) -> Iterator[pa.RecordBatch]:
        if not partition.file:
            return
        file = PackedFile(f"{self.path}/{partition.file}")
        start = partition.start + np.cumsum(file.n_tokens) - file.n_tokens
        for doc, ids, n in file.runs():
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(n)], pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([file.doc_ids.slice(doc, len(n)), pa.array(start[doc : doc + len(n)], pa.int64()), lists], ["doc_id", "start", "ids"])
        file.close()


class PackedIds(DataSource):
    """``packed_ids``: read as ``doc_id, start, ids``; written from :func:`packed_documents` with option ``bits``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "doc_id long, start long, ids array<int>"

    def reader(self, schema) -> _Reader:
        return _Reader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> _Writer:
        return _Writer(self.options["path"], int(self.options["bits"]))


# -- operators ----------------------------------------------------------------
def write_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text of ``docs`` and store its ids and ``end_id`` under the new folder ``path``, ascending by ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and
    empty texts have the end id alone. Rows without id come first; rows of one id
    keep no certain order. Strings of special tokens in a text become those tokens.
    ``tokenizer`` is a file of the tokenizers library that all workers can read, and
    ``path`` a folder that they share. The ids are dealt by quantiles into as many
    files as the session has shuffle partitions.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(F.col("doc_id").cast("long"))
    bounds = sorted({int(b) for b in ids.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.2 / parts)}) if parts > 1 else []
    blocks = packed_documents(docs, tokenizer, end_id, bounds)
    store, folder = _place(path)
    store.create_dir(folder)
    spark.dataSource.register(PackedIds)
    ordered = blocks.repartitionById(len(bounds) + 1, "part").sortWithinPartitions("doc_id").drop("part")
    ordered.write.format(FORMAT).option("bits", width(tokenizer, end_id)).mode("append").save(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of a folder that :func:`write_ids` wrote."""
    spark.dataSource.register(PackedIds)
    return spark.read.format(FORMAT).load(path)


def digests(ids: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens`` and ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers."""

    def run(batches):
        for batch in batches:
            lists = batch.column(2)
            offsets, flat = lists.offsets.to_numpy(), memoryview(lists.values.to_numpy().astype("<u4", copy=False)).cast("B")
            check = [zlib.crc32(flat[4 * a : 4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.diff(offsets), pa.int64()), pa.array(check, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return ids.select("doc_id", "start", "ids").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_ids(docs: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Write the ids of ``docs`` to a new shared folder and return the digests of what stands there."""
    path = scratch_path(docs.sparkSession, "token-ids")
    write_ids(docs, path, tokenizer, end_id)
    return digests(read_ids(docs.sparkSession, path))
