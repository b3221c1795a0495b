"""Passage deduplication: repeated byte strings found by difference-cover suffix sorting.

A byte is removed where it lies in a string of ``LENGTH`` bytes that an earlier
document has too. Suffix sorting brings equal strings together, but sorting
every suffix of a large corpus would move many times its size. So strings are
first dealt out by content, and only those that can repeat are sorted.

* Each string's anchor is the smallest hash among its short substrings. Equal
  strings have equal anchors, and neighbouring strings mostly share theirs.
* Text is cut where the anchor changes. Pieces whose anchor no other text has are
  left out. A text whose pieces with an anchor equal those of an older text
  loses them.
* Where texts share an anchor but differ in its pieces, as at the ends of a
  repeated passage, the oldest text with each of these pieces sends them to one
  task.
* There the suffixes are sorted by the difference cover modulo 3: triples at two
  of three positions are sorted and named, the string of names is sorted by the
  same method, the remaining suffixes are merged in, and neighbours in the
  order are compared over ``LENGTH`` bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.columns import whole_text

LENGTH = 50
#: Fewer would be shared by chance ever more often as a corpus grows; more would make more anchors.
ANCHOR_BYTES = 20
#: Bytes whose suffixes are sorted together; all pieces with one anchor always are.
CHUNK_BYTES = 1_000_000
#: Anchors are listed by bucket, this many at a time in each task.
BUCKETS, LISTED_ANCHORS = 4096, 500_000
#: Where more texts than this send pieces with one anchor, each of their strings is dealt out by its own hash.
BUSY_TEXTS = 20_000
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64)


def _keys(*columns: np.ndarray) -> np.ndarray:
    """One number per row; the numbers sort as the rows do."""
    keys, size = columns[0].astype(np.int64), int(columns[0].max(initial=0)) + 1
    for column in columns[1:]:
        width = int(column.max(initial=0)) + 1
        if size * width >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
            size = int(keys.max(initial=0)) + 1
        keys, size = keys * width + column, size * width
    return keys


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a string of positive numbers, in the suffixes' order."""
    n = len(text)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    padded = np.concatenate([text.astype(np.int64), np.zeros(4, np.int64)])
    # With n = 1 modulo 3, an empty suffix closes the names of the first kind.
    first, second, rest = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3), np.arange(0, n, 3)
    sample = np.concatenate([first, second])
    names = np.unique(_keys(padded[sample], padded[sample + 1], padded[sample + 2]), return_inverse=True)[1] + 1
    if names.max() < len(names):
        order = suffix_array(names)
    else:
        order = np.argsort(names)
    rank = np.zeros(n + 5, np.int64)
    rank[sample[order]] = np.arange(1, len(order) + 1)
    sample = sample[order]
    sample = sample[sample < n]
    rest = rest[np.argsort(_keys(padded[rest], rank[rest + 1]))]

    # A remaining suffix comes after the sampled ones that are smaller; each kind has its own comparable key.
    def before(starts: np.ndarray, *keys) -> np.ndarray:
        both = _keys(*(np.concatenate([key(starts), key(rest)]) for key in keys))
        return np.searchsorted(both[: len(starts)], both[len(starts) :])

    ahead = before(sample[sample % 3 == 1], lambda i: padded[i], lambda i: rank[i + 1])
    ahead = ahead + before(sample[sample % 3 == 2], lambda i: padded[i], lambda i: padded[i + 1], lambda i: rank[i + 2])
    merged = np.empty(n, np.int64)
    places = ahead + np.arange(len(rest))
    others = np.ones(n, bool)
    others[places] = False
    merged[places], merged[others] = rest, sample
    return merged


def string_anchors(data: np.ndarray) -> np.ndarray:
    """Per start of a string of LENGTH bytes, the smallest hash of the ANCHOR_BYTES bytes at any place in it."""
    if len(data) < LENGTH:
        return np.empty(0, np.uint64)
    words = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
    least = (words[:-12] * MULTIPLIERS[0]) ^ (words[12:] * MULTIPLIERS[1]) ^ (words[6:-6] * MULTIPLIERS[2])
    least = (least ^ (least >> np.uint64(29))) * MULTIPLIERS[2]
    least ^= least >> np.uint64(32)
    reach, places = 1, LENGTH - ANCHOR_BYTES + 1
    while reach < places:
        step = min(reach, places - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return least


def _runs(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last start of each run of strings with one anchor."""
    change = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    return np.concatenate([[0], change]), np.concatenate([change - 1, [len(anchors) - 1]])


def _bytes(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8)


def _piece_hashes(data: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    """A hash of the bytes that each run of strings covers: a sum over its 8-byte words, weighted by place."""
    words = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
    words = (words ^ (words >> np.uint64(31))) * MULTIPLIERS[2]
    words ^= words >> np.uint64(29)
    place = np.full(len(words), MULTIPLIERS[0])
    back = np.full(len(words), np.uint64(pow(int(MULTIPLIERS[0]), -1, 2**64)))
    place[0] = back[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(place))])
    ends = lasts + LENGTH - 7
    return (sums[ends] - sums[firsts]) * np.cumprod(back)[firsts] + (ends - firsts).astype(np.uint64)


LISTED = "bucket int, anchor array<long>, hash array<long>, id array<long>"


def _list_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct anchors, each with one hash of all the text's pieces that have it, by bucket of anchors.

    A row per bucket moves fewer bytes than one per anchor.
    """

    def listed(ids: list[int], found: list[np.ndarray]) -> pa.RecordBatch:
        anchors, hashes = np.concatenate(found, axis=1)
        texts = np.repeat(np.array(ids, np.int64), [f.shape[1] for f in found])
        buckets = (anchors % np.uint64(BUCKETS)).astype(np.int32)
        order = np.argsort(buckets, kind="stable")
        filled, starts = np.unique(buckets[order], return_index=True)
        offsets = pa.array([*starts.tolist(), len(order)], pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, c[order].view(np.int64)) for c in (anchors, hashes, texts)]
        return pa.RecordBatch.from_arrays([pa.array(filled), *lists], names=["bucket", "anchor", "hash", "id"])

    ids, found, size = [], [], 0
    for batch in batches:
        for text_id, text in zip(batch.column("id").to_pylist(), batch.column("text")):
            data = _bytes(text.as_buffer())
            if len(data) < LENGTH:
                continue
            anchors = string_anchors(data)
            firsts, lasts = _runs(anchors)
            order = np.argsort(anchors[firsts])
            sorted_anchors = anchors[firsts][order]
            starts = np.flatnonzero(np.concatenate([[True], sorted_anchors[1:] != sorted_anchors[:-1]]))
            hashes = np.add.reduceat(_piece_hashes(data, firsts, lasts)[order], starts)
            ids.append(text_id)
            found.append(np.array([sorted_anchors[starts], hashes]))
            size += len(starts)
            if size >= LISTED_ANCHORS:
                yield listed(ids, found)
                ids, found, size = [], [], 0
    if found:
        yield listed(ids, found)


PIECES = "anchor long, piece binary, id long, starts array<int>"


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces of each text's ``differing`` anchors, each distinct one with all its places in the text."""

    def pieces(row: dict) -> Iterator[tuple]:
        text, anchors = row["text"], string_anchors(_bytes(row["text"]))
        firsts, lasts = _runs(anchors)
        found = anchors[firsts].view(np.int64)
        runs = np.flatnonzero(np.isin(found, row["differing"]))
        places = {}
        busy = np.isin(found[runs], row["busy"]).tolist()
        for anchor, first, last, split in zip(found[runs].tolist(), firsts[runs].tolist(), lasts[runs].tolist(), busy):
            if not split:
                places.setdefault((anchor, text[first : last + LENGTH]), []).append(first)
                continue
            for start in range(first, last + 1):
                string = text[start : start + LENGTH]
                own = int.from_bytes(hashlib.blake2b(string, digest_size=8).digest(), "big", signed=True)
                places.setdefault((own, string), []).append(start)
        return ((*piece, row["id"], starts) for piece, starts in places.items())

    types = [pa.int64(), pa.binary(), pa.int64(), pa.list_(pa.int32())]
    names = [field.split(" ")[0] for field in PIECES.split(", ")]
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            rows = [piece for row in batch.slice(at, 500).to_pylist() if row["differing"] for piece in pieces(row)]
            columns = list(zip(*rows)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _spans(marked: np.ndarray) -> np.ndarray:
    """Start and end of each run of true values."""
    return np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]]).astype(np.int8))).reshape(-1, 2)


def _older_strings(pieces: list[bytes], firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes in strings that a piece of an earlier document has too: numbers of pieces, each with a span in it."""
    sizes = np.array(list(map(len, pieces)))
    data = np.frombuffer(b"".join(pieces), np.uint8)
    ends = np.cumsum(sizes)
    order = suffix_array(data.astype(np.int64) + 1)
    owner = np.repeat(np.arange(len(pieces)), sizes)
    order = order[order + LENGTH <= ends[owner[order]]]
    strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    differs = np.ones(len(order), bool)
    for at in range(1, len(order), 100_000):
        until = min(at + 100_000, len(order))
        differs[at:until] = (strings[order[at:until]] != strings[order[at - 1 : until - 1]]).any(axis=1)
    starts = np.flatnonzero(differs)
    least = np.repeat(np.minimum.reduceat(firsts[owner[order]], starts), np.diff([*starts, len(order)]))
    older = np.zeros(len(data), bool)
    older[order] = least < firsts[owner[order]]
    # No string starts in the last bytes of a piece, so that a run of starts lies in one piece.
    spans = _spans(older)
    owners = owner[spans[:, 0]]
    return owners, spans - (ends - sizes)[owners, None] + [0, LENGTH - 1]


def _judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spans that texts lose, by sorting the suffixes of a partition's pieces in chunks that keep anchors whole.

    The rows arrive by anchor, piece and id. So the first of equal pieces is the oldest, and the others are lost.
    """

    def judged(rows: list[tuple], copies: list[tuple]) -> pa.RecordBatch:
        _, pieces, ids, _ = zip(*rows)
        owners, spans = _older_strings(list(pieces), np.array(ids))
        lost = [(row[2], start, start + len(row[1])) for row in copies for start in row[3]]
        for owner, (a, b) in zip(owners.tolist(), spans.tolist()):
            lost.extend((ids[owner], start + a, start + b) for start in rows[owner][3])
        columns = [pa.array(c, t) for c, t in zip(zip(*lost), (pa.int64(), pa.int32(), pa.int32()))]
        return pa.RecordBatch.from_arrays(columns or [pa.array([], pa.int64()), *[pa.array([], pa.int32())] * 2], names=["id", "from", "to"])

    held, copies, size = [], [], 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "piece", "id", "starts"))):
            if held and row[:2] == held[-1][:2]:
                copies.append(row)
                continue
            if size > CHUNK_BYTES and row[0] != held[-1][0]:
                yield judged(held, copies)
                held, copies, size = [], [], 0
            held.append(row)
            size += len(row[1])
    if held:
        yield judged(held, copies)


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())]))

    def gone(row: dict) -> np.ndarray:
        data = _bytes(row["text"])
        # Adding one where a span starts and taking it off where it ends counts the spans over each byte.
        depth = np.zeros(len(data) + 1, np.int64)
        for found in row["spans"] or ():
            depth[found["from"]] += 1
            depth[found["to"]] -= 1
        if row["repeated"]:
            anchors = string_anchors(data)
            firsts, lasts = _runs(anchors)
            lost = np.isin(anchors[firsts].view(np.int64), row["repeated"])
            np.add.at(depth, firsts[lost], 1)
            np.add.at(depth, lasts[lost] + LENGTH, -1)
        return np.cumsum(depth[:-1]) > 0

    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part, removed, kept = batch.slice(at, 500), [], []
            for row in part.to_pylist():
                marked = gone(row)
                removed.append([{"from": int(a), "to": int(b)} for a, b in _spans(marked)])
                kept.append(_bytes(row["text"])[~marked].tobytes())
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(removed, span), pa.array(kept, pa.binary())], names=["id", "removed", "kept"]
            )


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", busy_texts: int = BUSY_TEXTS
) -> DataFrame:
    """Per distinct text, under its smallest ``id``: the spans ``removed`` from it and the bytes ``kept``.

    Copies with a larger id have no row; they repeat every string of the first.
    Missing texts count as empty. Of rows that repeat an id, the one whose text
    sorts last counts, and rows without an id are left out. An empty table gives
    an empty result.
    """
    text = whole_text(text_col).cast("binary")
    named = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), text.alias("text")).where("id is not null")
    units = named.groupBy("id").agg(F.max("text").alias("text"))
    hashes = named.select("id", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    firsts = hashes.groupBy("a", "b").agg(F.min("id").alias("first"))
    copies = hashes.join(firsts, ["a", "b"]).where("id > first").select("id")
    texts = units.join(copies, "id", "left_anti")

    # Windows read the listing once, where a join with its own aggregate would make it twice. They hold one
    # short row per text for an anchor, and spill.
    buckets = texts.mapInArrow(_list_pieces, LISTED).repartition("bucket")
    listed = buckets.select("bucket", F.inline(F.arrays_zip("anchor", "hash", "id")))
    having = Window.partitionBy("bucket", "anchor")
    older = F.lag("hash").over(having.orderBy("hash", "id"))
    met = listed.select("bucket", "id", "anchor", "hash", older.eqNullSafe(F.col("hash")).alias("repeated")).select(
        "id",
        "anchor",
        "repeated",
        (F.min("hash").over(having) != F.max("hash").over(having)).alias("varied"),
        (F.count_if(~F.col("repeated")).over(having) > busy_texts).alias("busy"),
    )
    # Few anchors of a text lie together, so that lists made before the shuffle would only take more room.
    marks = met.where(F.col("varied") | F.col("repeated")).select("id", "anchor", "repeated", "busy").repartition("id")
    anchor, repeated = F.col("anchor"), F.col("repeated")
    shared = marks.groupBy("id").agg(
        F.collect_list(F.when(repeated, anchor)).alias("repeated"),
        F.collect_list(F.when(~repeated, anchor)).alias("differing"),
        F.collect_list(F.when(~repeated & F.col("busy"), anchor)).alias("busy"),
    )
    marked = texts.join(shared, "id", "left")
    # Both passes over the texts read all columns, so that Spark makes the marks once.
    pieces = marked.mapInArrow(_cut, PIECES).repartition("anchor").sortWithinPartitions("anchor", "piece", "id")
    lost = pieces.mapInArrow(_judge, "id long, from int, to int")
    spans = lost.groupBy("id").agg(F.collect_list(F.struct("from", "to")).alias("spans"))
    return marked.join(spans, "id", "left").mapInArrow(
        _remove, "id long, removed array<struct<from:int,to:int>>, kept binary"
    )
