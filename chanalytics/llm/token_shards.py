"""Token ids of whole documents in bit-packed binary shards.

Shard layout, all integers little-endian:

* blocks of ``BLOCK_IDS`` ids; each id takes the fewest bits that hold the largest
  id of the vocabulary, packed without gaps from the lowest bit up; a block starts
  on a byte boundary;
* the byte offset of every block (uint64), then per document its id (int64) and the
  position of its first token id in the shard (uint64);
* a trailer of four uint64: bits per id, number of ids, of blocks, of documents.

Any range of ids can be read through the block offsets without touching the rest.
A null document id is stored as the smallest int64.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanalytics.llm import storage

BLOCK_IDS = 1 << 16
NULL_ID = -(1 << 63)
END_OF_DOCUMENT = 0
# Chunks remembered per worker: bounds its memory, not what is encoded.
REMEMBERED_CHUNKS = 1_200_000
LONGEST_REMEMBERED = 48


def id_bits(vocabulary_size: int) -> int:
    """The fewest bits that hold every id below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids into ``bits`` bits each."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    planes = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(planes.astype(np.uint8), bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype(np.uint32)
    planes = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little")
    return (planes.reshape(count, bits).astype(np.uint32) << np.arange(bits, dtype=np.uint32)).sum(
        axis=1, dtype=np.uint32)


class ShardWriter:
    """Streams documents into one shard; holds one block and the document index."""

    def __init__(self, stream, bits: int):
        self._stream, self._bits = stream, bits
        self._waiting, self._n_waiting, self._written = [], 0, 0
        self._blocks: list[int] = []
        self._ids: list[int] = []
        self._starts: list[int] = []
        self.n_ids = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._ids.append(NULL_ID if doc_id is None else doc_id)
        self._starts.append(self.n_ids)
        self.n_ids += len(ids)
        self._waiting.append(ids)
        self._n_waiting += len(ids)
        if self._n_waiting >= BLOCK_IDS:
            self._flush(whole_blocks=True)

    def _flush(self, whole_blocks: bool) -> None:
        ids = np.concatenate(self._waiting) if self._waiting else np.empty(0, np.uint32)
        end = len(ids) - len(ids) % BLOCK_IDS if whole_blocks else len(ids)
        for at in range(0, end, BLOCK_IDS):
            data = pack(ids[at:min(at + BLOCK_IDS, end)], self._bits)
            self._blocks.append(self._written)
            self._written += len(data)
            self._stream.write(data)
        self._waiting, self._n_waiting = [ids[end:]], len(ids) - end

    def close(self) -> None:
        self._flush(whole_blocks=False)
        self._stream.write(np.array(self._blocks, "<u8").tobytes())
        self._stream.write(np.array(self._ids, "<i8").tobytes())
        self._stream.write(np.array(self._starts, "<u8").tobytes())
        self._stream.write(np.array(
            [self._bits, self.n_ids, len(self._blocks), len(self._ids)], "<u8").tobytes())
        self._stream.close()


class ShardReader:
    """Random access to the ids of one shard."""

    def __init__(self, file):
        self._file = file
        size = file.seek(0, 2)
        self.bits, self.n_ids, n_blocks, n_docs = map(int, np.frombuffer(self._at(size - 32, 32), "<u8"))
        index = size - 32 - 8 * n_blocks - 16 * n_docs
        table = self._at(index, size - 32 - index)
        self._blocks = np.append(np.frombuffer(table, "<u8", n_blocks), np.uint64(index)).astype(np.int64)
        self.doc_ids = np.frombuffer(table, "<i8", n_docs, 8 * n_blocks)
        self.starts = np.append(np.frombuffer(table, "<u8", n_docs, 8 * (n_blocks + n_docs)),
                                np.uint64(self.n_ids)).astype(np.int64)

    def _at(self, position: int, length: int) -> bytes:
        self._file.seek(position)
        return self._file.read(length)

    def ids(self, first: int, last: int) -> np.ndarray:
        """Ids ``first`` (inclusive) to ``last`` (exclusive) of the shard."""
        if first >= last:
            return np.empty(0, np.uint32)
        lo, hi = first // BLOCK_IDS, (last - 1) // BLOCK_IDS + 1
        data = self._at(self._blocks[lo], int(self._blocks[hi] - self._blocks[lo]))
        parts = []
        for block in range(lo, hi):
            count = min(BLOCK_IDS, self.n_ids - block * BLOCK_IDS)
            begin = self._blocks[block] - self._blocks[lo]
            parts.append(unpack(data[begin:self._blocks[block + 1] - self._blocks[lo]], self.bits, count))
        return np.concatenate(parts)[first - lo * BLOCK_IDS:last - lo * BLOCK_IDS]

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """Every document's id and token ids, read about a million ids at a time."""
        doc = 0
        while doc < len(self.doc_ids):
            end = max(doc + 1, int(np.searchsorted(self.starts, self.starts[doc] + (1 << 20), "right")) - 1)
            base, ids = self.starts[doc], self.ids(int(self.starts[doc]), int(self.starts[end]))
            for k in range(doc, end):
                name = int(self.doc_ids[k])
                yield None if name == NULL_ID else name, ids[self.starts[k] - base:self.starts[k + 1] - base]
            doc = end


class _SpansWhiteSpace(Exception):
    """A run of white space reaches over a split point."""


def _byte_characters() -> dict[int, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes, in order,
    take the characters from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: byte for byte in visible} | {byte: 256 + k for k, byte in enumerate(hidden)}


_BYTE_CHARACTERS = _byte_characters()


def _as_bytes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class _ChunkIds(dict):
    """Token ids, as bytes, of text chunks that follow ``prefix``; encodes a chunk when first asked."""

    def __init__(self, tokenizer, prefix: str):
        super().__init__()
        self._tokenizer, self._model, self._prefix = tokenizer, tokenizer.model, prefix
        self._marks = {mark: _as_bytes([token.id for token in self._model.tokenize(mark)]) for mark in ",."}

    def __missing__(self, chunk: str) -> bytes:
        if self._prefix and (not chunk or chunk[0].isspace()):
            raise _SpansWhiteSpace
        if chunk.isalpha():
            # Letters alone are one piece to the tokenizer, which its model takes directly.
            piece = (self._prefix + chunk).encode().decode("latin-1").translate(_BYTE_CHARACTERS)
            ids = [token.id for token in self._model.tokenize(piece)]
        elif len(chunk) > 1 and chunk[-1] in ",." and chunk[:-1].isalpha():
            value = self[chunk] = self[chunk[:-1]] + self._marks[chunk[-1]]
            return value
        else:
            ids = self._tokenizer.encode(self._prefix + chunk, add_special_tokens=False).ids
        value = _as_bytes(ids)
        if len(chunk) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_CHUNKS:
                self.clear()
            self[chunk] = value
        return value


class TextEncoder:
    """Encodes whole texts with a byte-level BPE, remembering the ids of frequent chunks.

    Such a tokenizer never merges across the start of a space that stands
    between two visible characters, so the chunks between those spaces can be
    encoded one by one with the same result as the whole text.
    """

    _SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self.bits = id_bits(self._tokenizer.get_vocab_size(with_added_tokens=True))
        self._first = _ChunkIds(self._tokenizer, "")
        self._later = _ChunkIds(self._tokenizer, " ")

    def encode(self, text: str) -> np.ndarray:
        first, *later = text.split(" ")
        try:
            ids = b"".join([self._first[first], *map(self._later.__getitem__, later)])
        except _SpansWhiteSpace:
            first, *later = self._SINGLE_SPACE.split(text)
            ids = b"".join([self._first[first], *map(self._later.__getitem__, later)])
        return np.frombuffer(ids, "<u4")


_encoders: dict[str, TextEncoder] = {}


def encoder(tokenizer_file: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, loaded once per process."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = TextEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


SHARD_FILES = "path string, first_doc bigint, n_ids bigint"
TOKEN_ROWS = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


def write_token_shards(docs: DataFrame, tokenizer_file: str, folder: str) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into shards in ascending ``doc_id`` order.

    Every document ends with the id 0; a null or empty text is that id alone.
    Each shard holds one range of document ids; null ids come first. Returns
    the committed list of shards (path, first_doc, n_ids); an empty table has none.
    """

    def write(batches):
        encode = encoder(tokenizer_file)
        end = np.array([END_OF_DOCUMENT], np.uint32)
        uri = shard = first = None
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if shard is None:
                    uri, stream = storage.create_file(folder, ".ids")
                    shard, first = ShardWriter(stream, encode.bits), doc_id
                shard.add(doc_id, np.concatenate([encode.encode(text.as_py() or ""), end]))
        if shard is not None:
            shard.close()
            yield pa.RecordBatch.from_pydict(
                {"path": [uri], "first_doc": pa.array([first], pa.int64()), "n_ids": [shard.n_ids]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return storage.stored(ordered.mapInArrow(write, SHARD_FILES), "token-shard-list")


def read_token_shards(shards: DataFrame) -> DataFrame:
    """Read shards back: per document its place among all ids, token count and checksum.

    ``start`` counts the ids of all documents before it in the order of the
    shards; ``ids_crc32`` is the CRC-32 of the ids as little-endian uint32.
    """

    def read(batches):
        names = ["doc_id", "start", "n_tokens", "ids_crc32"]
        for batch in batches:
            for path, at in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with storage.open_file(path) as file:
                    rows = []
                    for doc_id, ids in ShardReader(file).documents():
                        rows.append((doc_id, at, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        at += len(ids)
                for k in range(0, len(rows), 50_000):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, pa.int64()) for column in zip(*rows[k:k + 50_000])], names)

    # One row per shard: the running total over them is small work for one task.
    before = Window.orderBy(F.col("first_doc").asc_nulls_first(), "path").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = shards.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))
    return storage.one_task_per_file(placed).mapInArrow(read, TOKEN_ROWS)
