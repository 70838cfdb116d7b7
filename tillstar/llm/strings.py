"""Removing repeated strings of bytes, found by a distributed merge sort of suffixes that knows common prefixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstar.llm.repeats import MARK, PIECE, Unit, covered, removed_spans
from tillstar.llm.text import Rolling, pieces, utf8

Run = tuple[list[int], list[bytes]]  # of sorted suffixes: bytes in common with the one before, and the other bytes


def byte_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8(texts)
    return data.astype(np.uint64) + np.uint64(1), offsets


def common(a: bytes, b: bytes, known: int) -> int:
    """How many bytes two strings have in common, when the first ``known`` are."""
    a, b = a[known:], b[known:]
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return known + n - (differ.bit_length() + 7) // 8


def front_coded(suffixes: list[bytes]) -> Run:
    """Sorted suffixes without the bytes that each has in common with the one before."""
    shared, before = [], b""
    for suffix in suffixes:
        shared.append(common(before, suffix, 0))
        before = suffix
    return shared, [s[n:] for s, n in zip(suffixes, shared)]


def merge_runs(runs: list[Run]) -> Iterator[tuple[int, int, int]]:
    """Merge front-coded runs with a loser tree: (run, place in the run, bytes in common with the suffix before).

    Every suffix in the tree knows how much it has in common with the one that beat it. Of two suffixes, the one with more
    in common with the last winner is the lower; only if they tie are bytes compared, and only those after that prefix.
    """
    size = 1 << max(1, (len(runs) - 1).bit_length())
    text: list[bytes | None] = [None] * size
    place, shared, losers = [-1] * size, [0] * size, [0] * size

    def advance(run: int) -> None:
        place[run] += 1
        if run < len(runs) and place[run] < len(runs[run][0]):
            shared[run] = runs[run][0][place[run]]
            text[run] = (text[run] or b"")[: shared[run]] + runs[run][1][place[run]]
        else:
            text[run], shared[run] = None, -1

    def wins(a: int, b: int) -> bool:
        if shared[a] != shared[b] or text[a] is None:
            return shared[a] > shared[b]
        n = common(text[a], text[b], shared[a])
        first = text[a][n:] <= text[b][n:] if n < min(len(text[a]), len(text[b])) else len(text[a]) <= len(text[b])
        shared[b if first else a] = n
        return first

    for run in range(size):
        advance(run)
    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if wins(a, b) else (b, a)
    best = winners[1]
    while text[best] is not None:
        yield best, place[best], shared[best]
        advance(best)
        node = (best + size) // 2
        while node:
            if not wins(best, losers[node]):
                best, losers[node] = losers[node], best
            node //= 2


def _compare(unit: Unit, texts: DataFrame, shards: int) -> DataFrame:
    """Sort the suffixes that start at the segments' anchors, and find windows that occur earlier among neighbours."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", 4 * PIECE):
                data, offsets = utf8(piece["text"])
                raw, listed = data.tobytes(), piece["segments"]
                doc = np.repeat(np.arange(piece.num_rows), listed.value_lengths().to_numpy())
                start, count, at, anchor = (listed.flatten().field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(4))
                begin = offsets[doc] + start
                middle, end = begin + at, begin + count + unit.width - 1
                suffixes = [raw[a:b] for a, b in zip(middle, end)]
                shard = (anchor.view(np.uint64) % np.uint64(shards)).astype(np.int64)
                order = np.array(sorted(range(len(suffixes)), key=lambda i: (shard[i], suffixes[i])), np.int64)
                for rows in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1) if len(order) else []:
                    shared, rest = front_coded([suffixes[i] for i in rows])
                    lists = shared, rest, [raw[begin[i] : middle[i]] for i in rows], piece["doc_id"].to_numpy()[doc[rows]], piece["text_id"].to_numpy()[doc[rows]], start[rows], count[rows]
                    kinds = pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int32(), pa.int64(), pa.int32()
                    yield pa.RecordBatch.from_arrays([pa.array([shard[rows[0]]]), *(pa.array([list(x)], pa.list_(k)) for x, k in zip(lists, kinds))], ["shard", "shared", "rest", "left", "doc_id", "text_id", "start", "count"])

    def combine(runs: pa.Table) -> pa.Table:
        merged = np.array(list(merge_runs(list(zip(runs["shared"].to_pylist(), runs["rest"].to_pylist())))), np.int64).reshape(-1, 3)
        sizes = runs["doc_id"].combine_chunks().value_lengths().to_numpy()
        order = (np.cumsum(sizes) - sizes)[merged[:, 0]] + merged[:, 1]
        doc, text, start, count = (runs[k].combine_chunks().flatten().to_numpy()[order].astype(np.int64) for k in ("doc_id", "text_id", "start", "count"))
        left = runs["left"].combine_chunks().flatten().take(pa.array(order))
        data, offsets = utf8(left)
        at, before = np.diff(offsets), Rolling(data.astype(np.uint64) + np.uint64(1))
        age = np.empty(len(order), np.int64)
        age[np.lexsort([start + at, doc])] = np.arange(len(order))
        found = [np.zeros((0, 2), np.int64)]
        for offset in range(int(at.max(initial=-1)) + 1):  # of the anchor in a window
            rows = np.flatnonzero((at >= offset) & (at - offset < count))
            # Neighbours with this many bytes in common have the windows' right parts in common; the left parts are compared.
            block = np.cumsum(merged[:, 2] < unit.width - offset)[rows]
            part = before.slices(offsets[rows + 1] - offset, offsets[rows + 1])
            by = np.lexsort([age[rows], part, block])
            new = np.append(True, (np.diff(block[by]) != 0) | (np.diff(part[by]) != 0))[: len(by)]
            # Rows that share an id bring the first of equal windows more than once: only other places are later ones.
            own, first = rows[by], rows[by[np.flatnonzero(new)[np.cumsum(new) - 1]]]
            later = own[(doc[own] != doc[first]) | ((start + at)[own] != (start + at)[first])]
            found.append(np.stack([later, (start + at - offset)[later]], 1))
        row, place = np.concatenate(found).T
        by = np.lexsort([place, row])
        row, place = row[by], place[by]
        new = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(place) != 1))) if len(row) else np.zeros(0, np.int64)
        return pa.table({"doc_id": doc[row[new]], "text_id": text[row[new]].astype(np.int32), "start": place[new], "count": np.diff(np.append(new, len(row))).astype(np.int32)})

    run = "shard long, shared array<int>, rest array<binary>, left array<binary>, doc_id array<long>, text_id array<int>, start array<long>, count array<int>"
    return texts.mapInArrow(sort, run).groupBy("shard").applyInArrow(combine, MARK)


def remove_repeated_strings(docs: DataFrame, width: int = 100) -> DataFrame:
    """Remove the bytes of all strings of ``width`` bytes that also start earlier: in a lower document or earlier in their own.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``: ``kept`` has the remaining bytes (a cut may split a character), and
    ``n_spans`` counts the runs removed. Strings overlap, never cross documents, and are judged on the input, not on what is
    left. Null texts are empty. Rows without a ``doc_id`` lose nothing, as they have no place in the order. Rows that share one
    count as one document: of equal strings in them, those with the lowest start stay.

    Tasks sort the suffixes at the anchors of possible repeats into front-coded runs. Runs are exchanged by anchor and merged,
    and the merge yields how much neighbours have in common.
    """
    unit = Unit(width, max(1, min(16, width // 2)), True, byte_tokens)

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", PIECE):
                data, offsets = utf8(piece["text"])
                gone = covered(unit, piece["spans"], offsets)
                begins = gone & ~np.append(False, gone[:-1])
                inner = offsets[:-1][offsets[:-1] < len(data)]
                begins[inner] = gone[inner]
                stays, spans = (np.append(0, np.cumsum(x))[offsets] for x in (~gone, begins))
                raw = data[~gone].tobytes()
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], pa.array(np.diff(offsets)), pa.array(np.diff(offsets) - np.diff(stays)), pa.array(np.diff(spans)), pa.array([raw[a:b] for a, b in zip(stays[:-1], stays[1:])], pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    spans = removed_spans(unit, docs, lambda texts, shards: _compare(unit, texts, shards))
    return spans.mapInArrow(rest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
