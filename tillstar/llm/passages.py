"""Removing repeated passages of words, found with compressed FM-indexes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.repeats import MARK, PIECE, Unit, covered, removed_spans
from tillstar.llm.text import pieces, split_words, utf8, word_hashes


def word_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8(texts)
    starts, ends, first = split_words(data, offsets)
    return word_hashes(data, starts, ends), first


class Bits:
    """A bit vector that counts the ones before any place: packed words and one running count for each."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.frombuffer(packed.tobytes() + bytes(16 - len(packed) % 8), "<u8")
        self.counts = np.zeros(len(self.words), np.int32)
        np.cumsum(np.bitwise_count(self.words[:-1]), out=self.counts[1:])

    def ones(self, before: np.ndarray) -> np.ndarray:
        word = before >> 6
        below = (np.uint64(1) << (before & 63).astype(np.uint64)) - np.uint64(1)
        return self.counts[word] + np.bitwise_count(self.words[word] & below)


class PassageIndex:
    """An FM-index of a text of word numbers, for patterns of up to ``width`` words.

    It keeps the Burrows-Wheeler transform as a wavelet tree, not the text or its suffix array. Suffixes are sorted by
    their first ``width`` words, which is all that backward search for such patterns needs. For each distinct window it
    keeps the lowest document that has it.
    """

    def __init__(self, words: np.ndarray, docs: np.ndarray, width: int):
        rank, span = words.astype(np.int64), 1
        while span < width:
            step = min(span, width - span)
            after = np.append(rank[step:], np.zeros(min(step, len(rank)), np.int64))
            _, rank = np.unique(rank * (rank.max() + 1) + after, return_inverse=True)
            span += step
        suffixes = np.argsort(rank, kind="stable")
        turned = words[suffixes - 1]
        self.before = np.append(0, np.cumsum(np.bincount(words)))
        self.levels = []
        for shift in range(int(words.max()).bit_length() - 1, -1, -1):
            bit = (turned >> shift & 1).astype(bool)
            self.levels.append((shift, Bits(bit), int((~bit).sum())))
            turned = np.concatenate([turned[~bit], turned[bit]])
        new = np.append(True, np.diff(rank[suffixes]) != 0)
        self.windows, self.starts = Bits(new), np.append(np.flatnonzero(new), len(words))
        self.lowest = np.minimum.reduceat(docs[suffixes], self.starts[:-1])

    def extend(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One step of backward search: the suffixes that start with ``word`` and go on as those from low to high."""
        base = np.zeros_like(low)
        for shift, bits, zeros in self.levels:
            one = (word >> shift & 1).astype(bool)
            low, high, base = (np.where(one, zeros + n, x - n) for x in (low, high, base) for n in (bits.ones(x),))
        return self.before[word] + low - base, self.before[word] + high - base

    def lowest_docs(self, words: np.ndarray, ends: np.ndarray, lengths: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Stream passages of ``words`` right to left: for each step (passages, window starts, lowest document of each).

        The match of a passage grows by a word a step. Once it has ``width`` words it is cut back to that length, by going
        from its suffixes to all that share the window. Passages without a match of ``width`` words are left out.
        """
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.before) and self.before[-1])
        alive = np.arange(len(ends))
        for step in range(1, int(lengths.max(initial=0)) + 1):
            alive = alive[(lengths[alive] >= step) & (high[alive] > low[alive])]
            place = ends[alive] - step
            low[alive], high[alive] = self.extend(words[place], low[alive], high[alive])
            if step >= width:
                full = alive[high[alive] > low[alive]]
                window = self.windows.ones(low[full] + 1) - 1
                low[full], high[full] = self.starts[window], self.starts[window + 1]
                yield full, ends[full] - step, self.lowest[window]


def _compare(unit: Unit, texts: DataFrame, shards: int) -> DataFrame:
    """Index each shard's segments, and search the segments' documents for windows of lower documents."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", PIECE):
                data, offsets = utf8(piece["text"])
                starts, ends, first = split_words(data, offsets)
                raw, listed = data.tobytes(), piece["segments"]
                doc = np.repeat(np.arange(piece.num_rows), listed.value_lengths().to_numpy())
                start, count, _, anchor = (listed.flatten().field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(4))
                a, b = starts[first[doc] + start], ends[first[doc] + start + count + unit.width - 2]
                yield pa.RecordBatch.from_arrays(
                    [pa.array((anchor.view(np.uint64) % np.uint64(shards)).astype(np.int64)), pa.array(piece["doc_id"].to_numpy()[doc]), pa.array(piece["text_id"].to_numpy()[doc]), pa.array(start), pa.array([raw[i:j] for i, j in zip(a, b)], pa.binary())],
                    ["shard", "doc_id", "text_id", "start", "passage"],
                )

    def search(rows: pa.Table) -> pa.Table:
        hashed, first = word_tokens(rows["passage"].combine_chunks())
        docs, starts, lengths = rows["doc_id"].to_numpy(), rows["start"].to_numpy(), np.diff(first)
        _, words = np.unique(hashed, return_inverse=True)
        words = np.insert(words + 1, first[1:], 0)  # 0 ends a passage
        owner = np.repeat(np.arange(len(docs)), lengths + 1)
        index = PassageIndex(words, docs[owner], unit.width)
        ends = np.cumsum(lengths + 1) - 1
        out = [(passage[lower], place[lower]) for passage, place, lowest in index.lowest_docs(words, ends, lengths, unit.width) for lower in (lowest < docs[passage],)]
        passage, place = (np.concatenate(x) for x in zip((np.zeros(0, np.int64),) * 2, *out))
        order = np.argsort(place)
        passage, place = passage[order], place[order]
        new = np.flatnonzero(np.append(True, np.diff(place) != 1)) if len(place) else np.zeros(0, np.int64)
        count = np.diff(np.append(new, len(place)))
        return pa.table({"doc_id": docs[passage[new]], "text_id": rows["text_id"].to_numpy()[passage[new]], "start": starts[passage[new]] + place[new] - (ends - lengths)[passage[new]], "count": count.astype(np.int32)})

    return texts.mapInArrow(cut, "shard long, doc_id long, text_id int, start long, passage binary").groupBy("shard").applyInArrow(search, MARK)


def remove_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """Remove the words of all windows of ``width`` words that also occur in a document with a lower id.

    Returns ``doc_id, n_words, n_removed, kept``, where ``kept`` has the remaining words joined by single spaces, in UTF-8.
    Windows are judged on the input, not on what is left. Null and short texts lose nothing. Neither do rows without a ``doc_id``,
    as they have no place in the order. Of rows that share one, none comes before the other, whether their texts are equal or not.

    Each shard's FM-index holds the passages around some anchors; documents are streamed through it, and only matches of
    at least ``width`` words are reported.
    """
    unit = Unit(width, max(1, min(8, width // 2)), False, word_tokens)

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", PIECE):
                data, offsets = utf8(piece["text"])
                starts, ends, first = split_words(data, offsets)
                gone = covered(unit, piece["spans"], first)
                stays = np.append(0, np.cumsum(~gone))[first]
                length = (ends - starts)[~gone] + 1
                until = np.cumsum(length)
                source = np.repeat(starts[~gone] - until + length, length) + np.arange(until[-1] if len(until) else 0)
                text = data[np.minimum(source, max(len(data) - 1, 0))]
                text[until - 1] = 32
                raw, until = text.tobytes(), np.append(0, until)
                kept = [raw[until[a] : max(until[b] - 1, until[a])] for a, b in zip(stays[:-1], stays[1:])]
                yield pa.RecordBatch.from_arrays([piece["doc_id"], pa.array(np.diff(first)), pa.array(np.diff(first) - np.diff(stays)), pa.array(kept, pa.binary())], ["doc_id", "n_words", "n_removed", "kept"])

    spans = removed_spans(unit, docs, lambda texts, shards: _compare(unit, texts, shards))
    return spans.mapInArrow(rest, "doc_id long, n_words long, n_removed long, kept binary")
