"""Token ids of a corpus in seekable Zstandard files.

A file holds one Zstandard frame for each document, in ascending order of ids: its token ids as little-endian
unsigned integers of two bytes (a vocabulary of up to 65,536) or four. Two skippable frames follow. The first has the
documents' ids, 8 bytes each, and the integers' width as its last byte. The second is a seek table as in the public
seekable format: for each frame its compressed size, its size, and the low half of its content's XXH64 as a checksum.
Readers find any document from the table at the end and decompress only its frame.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from tillstar.llm.text import Rolling, pieces, utf8
from tillstar.operators.joins import computed_once as kept
from tillstar.session import checkpoint_root

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
NULL_ID = -(1 << 63)
END_ID = 0
REMEMBERED = 1 << 21  # pieces of text whose ids a worker keeps
SPACE, MARK, LETTER, OTHER = range(4)
KINDS = np.full(256, OTHER, np.uint8)  # of ASCII characters; digits and all bytes above count as other
KINDS[33:128] = MARK
KINDS[48:58] = OTHER
KINDS[[*range(65, 91), *range(97, 123)]] = LETTER
KINDS[[*range(9, 14), 32]] = SPACE


class Encoder:
    """Encodes whole texts, looking each distinct piece of text up once.

    The byte-level tokenizer first splits a text into words, each with the space before it, and runs of other characters.
    So a text's ids are those of its pieces, cut before a space that starts a word, and between a letter and white space
    or punctuation.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.special = [x.content.encode() for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.keys, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.ids, self.starts = np.full(1, END_ID, f"<u{self.width}"), np.array([0, 1], np.int64)  # place 0: the end of a document

    def learn(self, keys: np.ndarray, texts: list[str]) -> None:
        for at in range(0, len(texts), 10_000):
            found = [x.ids for x in self.tokenizer.encode_batch_fast(texts[at : at + 10_000], add_special_tokens=False)]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), self.ids.dtype, lengths.sum()))
            self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(lengths))
        at = np.searchsorted(self.keys, keys)
        self.keys, self.places = np.insert(self.keys, at, keys), np.insert(self.places, at, np.arange(len(keys)) + len(self.starts) - 1 - len(keys))

    def known(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, keys)
        return self.keys[np.minimum(at, len(self.keys) - 1)] == keys if len(self.keys) else np.zeros(len(keys), bool)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with its end id, and where each text's ids start."""
        data, offsets = utf8(texts)
        kind = KINDS[data]
        letter = kind == LETTER
        letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # the accented letters of Latin-1
        cut = np.append((data[:-1] == 32) & (kind[1:] != SPACE), np.zeros(min(len(data), 1), bool))
        cut[1:] |= letter[:-1] & (kind[1:] <= MARK)
        raw = data.tobytes()
        for token in self.special:  # they are found first, whatever stands around them
            at = raw.find(token)
            while at >= 0:
                cut[max(at - 1, 0) : at + len(token)] = False
                at = raw.find(token, at + 1)
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        keys, first, each = np.unique(Rolling(data.astype(np.uint64) + np.uint64(1)).slices(starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self.forget()
        new = ~self.known(keys)
        if new.any():
            self.learn(keys[new], [raw[a:b].decode() for a, b in zip(starts[first[new]], ends[first[new]])])
        places = self.places[np.searchsorted(self.keys, keys)][each]
        places = np.insert(places, np.searchsorted(starts, offsets[1:]), 0)
        lengths = np.diff(self.starts)[places]
        until = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.starts[places] - until + lengths, lengths) + np.arange(until[-1] if len(until) else 0)]
        return ids, np.append(0, until[places == 0])


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs, so that it keeps what it has looked up."""
    return Encoder(path)


def write_file(sink, documents: Iterable[tuple[int, bytes]], width: int) -> int:
    """Write one file; returns the number of documents."""
    packer = zstandard.ZstdCompressor(level=1)
    ids, table = [], []
    for doc_id, content in documents:
        frame = packer.compress(content)
        sink.write(frame)
        ids.append(doc_id)
        table.append(struct.pack("<III", len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
    listed = np.array(ids, "<i8").tobytes() + bytes([width])
    sink.write(struct.pack("<II", SKIPPABLE, len(listed)) + listed)
    sink.write(struct.pack("<II", SKIPPABLE, 12 * len(ids) + 9) + b"".join(table) + struct.pack("<IBI", len(ids), 0x80, SEEKABLE))
    return len(ids)


class TokenFile:
    """Reads documents from one file by their place in it."""

    def __init__(self, source):
        self.source, self.unpacker, end = source, zstandard.ZstdDecompressor(), source.size()
        count, flags, magic = struct.unpack("<IBI", self._at(end - 9, 9))
        if magic != SEEKABLE or flags != 0x80:
            raise ValueError("not a token file: it has no seek table")
        self.table = np.frombuffer(self._at(end - 9 - 12 * count, 12 * count), "<u4").reshape(count, 3)
        listed = self._at(end - 17 - 12 * count - 8 * count - 1, 8 * count + 1)
        self.doc_ids, self.width = np.frombuffer(listed[:-1], "<i8"), listed[-1]
        self.starts = np.cumsum(self.table[:, 0], dtype=np.int64) - self.table[:, 0]

    def _at(self, start: int, size: int) -> bytes:
        self.source.seek(start)
        return self.source.read(size)

    def ids(self, place: int) -> np.ndarray:
        packed, size, checksum = map(int, self.table[place])
        content = self.unpacker.decompress(self._at(int(self.starts[place]), packed), max_output_size=size)
        if len(content) != size or xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != checksum:
            raise ValueError(f"document {self.doc_ids[place]} is damaged")
        return np.frombuffer(content, f"<u{self.width}").astype("<u4")


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str | None = None) -> DataFrame:
    """Encode every whole text and write the files; returns one row per file: ``part, path, documents, tokens, start``.

    Files are numbered in ascending order of ``doc_id``, and ``start`` is the number of ids in the files before. Null
    texts are empty documents, null ids are stored as the lowest 64-bit number, and repeated rows are all written.
    ``folder`` is any path or URI that all executors reach; it defaults to the shared checkpoint folder. A task that is
    run again writes a new file, and only files in the result belong to the corpus.
    """
    folder = f"{folder or checkpoint_root(docs.sparkSession)}/tokens-{uuid.uuid4().hex}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, tokens = encoder(tokenizer_path), 0

        def documents() -> Iterator[tuple[int, bytes]]:
            nonlocal tokens
            for batch in batches:
                for piece in pieces(batch, "text", 2 << 20):
                    ids, starts = known.encode(piece["text"])
                    tokens += len(ids)
                    for doc_id, a, b in zip(piece["doc_id"].to_pylist(), starts[:-1], starts[1:]):
                        yield NULL_ID if doc_id is None else doc_id, ids[a:b].tobytes()

        files, at = FileSystem.from_uri(folder)
        files.create_dir(at, recursive=True)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}.tokens"
        with files.open_output_stream(f"{at}/{name}") as sink:
            count = write_file(sink, documents(), known.width)
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [f"{folder}/{name}"], "documents": [count], "tokens": [tokens]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = kept(ordered.mapInArrow(write, "part long, path string, documents long, tokens long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return written.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document, read back from the files: ``doc_id, start, n_tokens, ids_crc32``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                store, at = FileSystem.from_uri(path)
                with store.open_input_file(at) as source:
                    found = TokenFile(source)
                    sums = [zlib.crc32(found.ids(i).tobytes()) for i in range(len(found.doc_ids))]
                counts = found.table[:, 1].astype(np.int64) // found.width
                doc_ids = pa.array(found.doc_ids, mask=found.doc_ids == NULL_ID)
                yield pa.RecordBatch.from_arrays([doc_ids, pa.array(start + np.cumsum(counts) - counts), pa.array(counts), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.select("path", "start").repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
