"""Near-duplicate documents by SimHash, found through Golay-code fuzzy hashing.

The 64-bit fingerprint is cut into three segments. A segment is decoded, as it
is and with any one bit flipped, by the perfect (23, 12) Golay code. That gives
up to six codeword numbers, and two segments that differ in at most two bits
have at least one in common. Let two fingerprints differ in at most four bits.

* If one segment is the same in both, one of the other two differs in at most
  two bits: they meet under the equal segment and a codeword number.
* Otherwise two segments differ in one bit each, so each has an equal half, and
  the third in at most two: they meet under the halves and a codeword number.

A key holds at least 33 bits of the fingerprint, so chance meetings stay rare
at any corpus size. Equal fingerprints count once. Within a key's bucket,
members are first linked to one of them, and only those that this leaves in
another component are compared with the rest, so a large group of near copies
gives as many links as it has members, not as many as it has pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.batches import map_texts
from shoplens.llm.components import components
from shoplens.storage import shared_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

CODE_BITS, DATA_BITS = 23, 12
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
#: First bit and width of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
HALF = 11
KEYS_PER_SEGMENT = 6


def simhash(text: str, words: int = SHINGLE_WORDS) -> int:
    """The text's fingerprint: a bit is set where over half of its shingles' hashes have it.

    A-Z are compared as a-z, words end at ASCII white space and repeated
    shingles count each time. Fewer words than a shingle make one shingle; a
    text without words has fingerprint zero.
    """
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    starts = np.cumsum([0, *(len(t) + 1 for t in tokens)])
    last = max(len(tokens) - words + 1, 1)
    ends = starts[min(words, len(tokens)) :] - 1
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[a:b], SEED) for a, b in zip(starts[:last].tolist(), ends.tolist())]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """Per document its ``id`` and ``fingerprint``, as a signed 64-bit number. Missing texts count as empty."""

    def make():
        return lambda texts: (np.array([simhash(t, words) for t in texts], np.uint64).view(np.int64),)

    return map_texts(docs, make, "fingerprint long", id_col, text_col)


def _syndrome(words: np.ndarray) -> np.ndarray:
    """The remainder of each 23-bit word divided by the code's generator."""
    rest = words.astype(np.int64)
    for bit in range(CODE_BITS - 1, CODE_BITS - DATA_BITS - 1, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - CODE_BITS + DATA_BITS)), rest)
    return rest


@lru_cache(maxsize=1)
def _errors() -> np.ndarray:
    """By syndrome, the one error of at most three bits that causes it."""
    patterns = [sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(CODE_BITS), n)]
    table = np.zeros(1 << (CODE_BITS - DATA_BITS), np.int64)
    table[_syndrome(np.array(patterns))] = patterns
    return table


def nearby_codewords(segments: np.ndarray, width: int) -> np.ndarray:
    """Per segment, the numbers of the codewords nearest to it and to it with one bit flipped.

    A row has KEYS_PER_SEGMENT places; those not needed hold -1.
    """
    flips = np.array([0, *(1 << b for b in range(width))])
    words = segments.astype(np.int64)[:, None] ^ flips
    # Syndromes add up like the words themselves.
    syndromes = _syndrome(segments)[:, None] ^ _syndrome(flips)
    numbers = np.sort((words ^ _errors()[syndromes]) >> (CODE_BITS - DATA_BITS), axis=1)
    fresh = np.concatenate([np.ones((len(numbers), 1), bool), numbers[:, 1:] != numbers[:, :-1]], axis=1)
    found = np.full((len(numbers), KEYS_PER_SEGMENT), -1)
    rows, places = np.nonzero(fresh)
    found[rows, (np.cumsum(fresh, axis=1) - 1)[rows, places]] = numbers[rows, places]
    return found


def _keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per fingerprint and key under which its near copies are to meet it."""
    for batch in batches:
        for start in range(0, batch.num_rows, 20_000):
            prints = batch.column("fingerprint").slice(start, 20_000).to_numpy(zero_copy_only=False)
            segments = [(prints.view(np.uint64) >> np.uint64(at)).astype(np.int64) & ((1 << width) - 1) for at, width in SEGMENTS]
            halves = [(s & ((1 << HALF) - 1), s >> HALF) for s in segments]
            kind = 0
            for coded, (_, width) in enumerate(SEGMENTS):
                numbers = nearby_codewords(segments[coded], width)
                row, place = np.nonzero(numbers >= 0)
                i, j = (k for k in range(len(SEGMENTS)) if k != coded)
                equal = [segments[i], segments[j], *((a << HALF) | b for a, b in product(halves[i], halves[j]))]
                for part in equal:
                    keys = (((kind << 2 * HALF) | part[row]) << DATA_BITS) | numbers[row, place]
                    kind += 1
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[row])], names=["key", "fingerprint"])


def fingerprint_components(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Per distinct ``fingerprint`` linked to another: ``root``, equal within a component.

    ``prints`` holds distinct fingerprints. Links join those that differ in at
    most ``max_bits`` bits, which may be up to 4.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")
    shared_dir(prints.sparkSession)
    close = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_bits
    keyed = prints.select("fingerprint").mapInArrow(_keys, "key long, fingerprint long").repartition("key")

    # A bucket's first member is linked to those near it.
    firsts = keyed.groupBy("key").agg(F.min("fingerprint").alias("other"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = keyed.join(firsts.drop("n"), "key").checkpoint()
    stars = shared.where(close & (F.col("fingerprint") != F.col("other")))
    stars = stars.select(F.col("fingerprint").alias("a"), F.col("other").alias("b")).distinct().checkpoint()
    roots = components(stars)

    # Members outside the component that most of a bucket belongs to are compared with all of it.
    sizes = roots.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    named = roots.join(sizes, "root").withColumnRenamed("node", "fingerprint")
    members = shared.select("key", "fingerprint").join(named, "fingerprint", "left").select(
        "key", "fingerprint", F.coalesce("root", "fingerprint").alias("root"), F.coalesce("size", F.lit(1)).alias("size")
    )
    largest = members.groupBy("key").agg(F.max(F.struct("size", "root"))["root"].alias("largest"))
    strays = members.join(largest, "key").where("root != largest")
    strays = strays.select(
        F.col("key").alias("other_key"), F.col("fingerprint").alias("other"), F.col("root").alias("other_root")
    )
    apart = (F.col("key") == F.col("other_key")) & (F.col("root") != F.col("other_root"))
    found = members.join(strays, apart & close)
    return components(stars.union(found.select("fingerprint", "other")))


def near_copy_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Per row: id, ``fingerprint`` and ``component_id``, the smallest id it is linked to over any number of steps.

    Texts without words have fingerprint zero and are linked like any other.
    Rows that repeat an id each get their own row, null ids never name a
    component unless all its ids are null, and an empty table gives an empty
    result. Other columns are not read.
    """
    shared_dir(docs.sparkSession)
    rows = fingerprints(docs, id_col, text_col, words).checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("id").alias("least_id")).checkpoint()
    roots = fingerprint_components(prints, max_bits).withColumnRenamed("node", "fingerprint")
    rooted = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    by_print = rooted.join(named, "root").select("fingerprint", "component_id")
    return rows.join(by_print, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """The documents with one left of each group of near copies: the one with the smallest id.

    Rows that repeat an id stay or go together; rows without an id stay.
    """
    groups = near_copy_groups(docs, id_col, text_col, words, max_bits)
    dropped = groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
