"""Packing of tokenised documents into training sequences of a fixed length, with as few sequences as possible.

Every document is encoded, closed with an end id and, only if it is longer than a
sequence, cut into pieces. Each task packs the pieces that it reads: the longest
first, each into the fullest sequence that has room. Where sequences stay
underfull, a local search exchanges pieces between them, one for one, two for
one, one for two or one for nothing. Each exchange raises the sum of squared
fills, which empties the poorest sequences.

A task's few poorest sequences are opened again and packed together with those
of other tasks, level by level, until one task can hold what is left. So tokens
are made once and nearly all of them stay where they were read.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.columns import whole_text
from shoplens.storage import run_dir

CAPACITY = 2_048
#: Sequences that a task packs at once, sequences that it hands on at most, and those that meet in one task after that.
HELD, HANDED_ON, PER_TASK = 2_000, 16, 4_000
#: Sequences, the poorest first, from which the local search takes pieces.
GIVERS = 16
#: How the vocabulary's words are split: contractions, letters, digits, other signs and white space.
WORDS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
END_OF_TEXT = "<|endoftext|>"

PIECES = [("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
PACKED = pa.schema([*PIECES, ("sequence_id", pa.int64()), ("offset", pa.int64()), ("open", pa.bool_())])
ID, LENGTH = 0, 3


@cache
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content; the end-of-text mark has the id after the last rank."""
    words = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=words, special_tokens={END_OF_TEXT: len(words)})


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Numbers of the items in each sequence: the longest first, each into the fullest sequence with room for it."""
    sequences: list[list[int]] = []
    with_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set if a sequence has room r
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[item]
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, number = capacity, len(sequences)
            sequences.append([])
        sequences[number].append(item)
        if room > length:
            with_room[room - length].append(number)
            rooms |= 1 << (room - length)
    return sequences


def _choices(sequence: list[int], lengths: list[int], most: int) -> dict[int, tuple[int, ...]]:
    """One choice of 1 to ``most`` items for each sum of lengths; equal lengths are tried once or, in pairs, twice."""
    seen: dict[int, int] = defaultdict(int)
    items = []
    for item in sequence:
        seen[lengths[item]] += 1
        if seen[lengths[item]] <= most:
            items.append(item)
    return {sum(lengths[i] for i in chosen): chosen for n in range(most, 0, -1) for chosen in combinations(items, n)}


def exchange(sequences: list[list[int]], lengths: list[int], capacity: int, givers: int = GIVERS) -> list[list[int]]:
    """The sequences after local search: the poorest ``givers`` give to fuller ones until none can fill those further."""
    fills = [sum(lengths[i] for i in s) for s in sequences]

    def give(poorer: int, fuller: list[int]) -> bool:
        """Exchanges with each fuller sequence what fills it most; whether anything moved."""
        given, moved = _choices(sequences[poorer], lengths, 2), False
        sums = sorted(given)
        for richer in fuller:
            room, best = capacity - fills[richer], (0, (), ())
            if not room or not given:
                continue
            for back, out in ({0: ()} | _choices(sequences[richer], lengths, 2)).items():
                at = bisect_right(sums, back + room) - 1
                # Two pieces are exchanged for one or none, not for two.
                while at >= 0 and len(out) + len(given[sums[at]]) > 3:
                    at -= 1
                if at >= 0 and sums[at] - back > best[0]:
                    best = (sums[at] - back, given[sums[at]], out)
            gain, into, out = best
            if gain:
                sequences[richer] = [i for i in sequences[richer] if i not in out] + list(into)
                sequences[poorer] = [i for i in sequences[poorer] if i not in into] + list(out)
                fills[richer] += gain
                fills[poorer] -= gain
                given, moved = _choices(sequences[poorer], lengths, 2), True
                sums = sorted(given)
        return moved

    moved = True
    while moved:
        underfull = sorted((n for n, s in enumerate(sequences) if s and fills[n] < capacity), key=fills.__getitem__)
        moved = any(give(poorer, underfull[:at:-1]) for at, poorer in enumerate(underfull[:givers]))
    return [s for s in sequences if s]


def _cut(batches: Iterable[pa.RecordBatch], ranks: bytes, capacity: int, end_id: int) -> Iterator[tuple]:
    """The pieces of every document; the first of several takes what the others leave over."""
    words = encoding(ranks)
    for batch in batches:
        for doc, text in zip(batch.column("id").to_pylist(), batch.column("text")):
            ids = np.array([*words.encode(text.as_py(), allowed_special="all"), end_id], "<u4")
            start, piece = 0, 0
            while start < len(ids):
                end = start + ((len(ids) - start) % capacity or capacity)
                yield doc, piece, start, end - start, ids[start:end].tobytes()
                start, piece = end, piece + 1


def _packed(pieces: Iterator[tuple], capacity: int, level: int, last: bool) -> Iterator[pa.RecordBatch]:
    """Packs a task's pieces, at most about HELD sequences of them at once."""
    number = (level << 60) + (TaskContext.get().partitionId() << 32)

    def rows(sequences: list[list[int]], is_open: bool) -> pa.RecordBatch:
        nonlocal number
        out = []
        for sequence in sequences:
            offset = 0
            for piece in (held[i] for i in sequence):
                out.append((*piece, number, offset, is_open))
                offset += piece[LENGTH]
            number += 1
        columns = list(zip(*out)) or [()] * len(PACKED)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PACKED)], schema=PACKED)

    def fill(sequence: list[int]) -> int:
        return sum(held[i][LENGTH] for i in sequence)

    held, tokens = [], 0
    for piece in pieces:
        held.append(piece)
        tokens += piece[LENGTH]
        if tokens >= HELD * capacity:
            sequences = sorted(best_fit([p[LENGTH] for p in held], capacity), key=fill, reverse=True)
            kept = len(sequences) // 2
            yield rows(sequences[:kept], False)
            held = [held[i] for s in sequences[kept:] for i in s]
            tokens = sum(p[LENGTH] for p in held)
    lengths = [p[LENGTH] for p in held]
    sequences = sorted(exchange(best_fit(lengths, capacity), lengths, capacity), key=fill, reverse=True)
    full = sum(fill(s) == capacity for s in sequences)
    closed = len(sequences) if last else max(full, len(sequences) - HANDED_ON)
    yield rows(sequences[:closed], False)
    yield rows(sequences[closed:], True)


def pack_documents(
    docs: DataFrame,
    ranks_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """One row per piece: ``id``, ``piece`` from 0, its ``start`` among the document's ids and ``length``, its ``ids``
    as little-endian unsigned 32-bit numbers, the ``sequence_id`` it is packed into and its ``offset`` there.

    ``ranks_file`` holds a byte-pair vocabulary, a base64 word and its rank per
    line. Every document ends with ``end_id``. Missing texts count as empty and
    have that id only. Rows that share an id, or have none, are packed one by
    one. An empty table gives an empty result. Whole texts are encoded; the
    packing is written to the session's shared folder.
    """
    spark = docs.sparkSession
    with open(ranks_file, "rb") as file:
        ranks = file.read()
    folder = run_dir(spark, "packed_sequences")
    schema = "id long, piece int, start long, length long, ids binary, sequence_id long, offset long, open boolean"

    def written(rows: DataFrame, level: int, run) -> DataFrame:
        path = os.path.join(folder, f"level-{level}")
        rows.mapInArrow(run, schema).write.parquet(path)
        return spark.read.schema(schema).parquet(path)

    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), whole_text(text_col).alias("text"))
    done = written(texts, 0, lambda batches: _packed(_cut(batches, ranks, capacity, end_id), capacity, 0, False))
    finished, level, last = done.where("not open"), 0, False
    while not last:
        again = done.where("open").select(*[name for name, _ in PIECES])
        tasks = -(-done.where("open").select("sequence_id").distinct().count() // PER_TASK) or 1
        level, last = level + 1, tasks == 1

        def repack(batches: Iterable[pa.RecordBatch], level: int = level, last: bool = last) -> Iterator[pa.RecordBatch]:
            pieces = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
            return _packed(pieces, capacity, level, last)

        done = written(again.repartition(tasks), level, repack)
        finished = finished.unionByName(done.where("not open"))
    return finished.drop("open")
