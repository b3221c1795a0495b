"""Packed sequences: token ids of the library, no gaps, and close to the least number of sequences."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from shoplens.llm import packing

FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
SCHEMA = "doc_id long, text string, piece int, ids string"


def made_up():
    rng = random.Random(5)
    words = "the river shop's don't 12 2024 Straße 東京 \n  ... ① <|endoftext|> \x1c été".split(" ")
    texts = [" ".join(rng.choice(words) for _ in range(int(rng.paretovariate(0.8) * 9) % 4000)) for _ in range(900)]
    return texts + [None, "", " " * 5000 + "a", "x" * 9000, "a　b\x85 \t c", "end " * 30_000]


def test_pieces_hold_the_library_s_ids_without_gaps(spark, monkeypatch):
    texts = made_up()
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    expected = [[*library.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA)

    def check(rows):
        docs, sequences = defaultdict(list), defaultdict(list)
        for r in rows:
            docs[r.id].append((r.piece, r.start, r.length, np.frombuffer(r.ids, "<u4").tolist()))
            sequences[r.sequence_id].append((r.offset, r.length))
        for i, ids in enumerate(expected):
            pieces = sorted(docs[i])
            assert [x for p in pieces for x in p[3]] == ids
            assert [p[1] for p in pieces] == np.cumsum([0, *[p[2] for p in pieces]])[:-1].tolist()
            assert [p[0] for p in pieces] == list(range(len(pieces))) and all(p[2] == 2048 for p in pieces[1:])
            assert len(pieces) == -(-len(ids) // 2048)
        for places in sequences.values():
            places.sort()
            assert [o for o, _ in places] == np.cumsum([0, *[n for _, n in places]])[:-1].tolist()
            assert sum(places[-1]) <= 2048
        return len(sequences)

    least = -(-sum(map(len, expected)) // 2048)
    assert check(packing.pack_documents(df.repartition(8), RANKS).collect()) <= least + 1
    for name, size in [("HELD", 12), ("HANDED_ON", 5), ("PER_TASK", 15)]:  # several levels
        monkeypatch.setattr(packing, name, size)
    assert check(packing.pack_documents(df.repartition(8), RANKS).collect()) <= least * 1.03 + 1
    assert packing.pack_documents(df.limit(0), RANKS).count() == 0


def test_local_search_empties_sequences():
    lengths = [5, 5, 4, 4, 2]  # 5 and 5 must meet before the last piece fits
    packed = packing.exchange([[0, 2], [1, 3], [4]], lengths, 10)
    assert sorted(i for s in packed for i in s) == list(range(5)) and len(packed) == 2
    rng = random.Random(2)
    for _ in range(200):
        lengths = [rng.randrange(1, 60) for _ in range(rng.randrange(1, 40))]
        start = packing.best_fit(lengths, 60)
        packed = packing.exchange([list(s) for s in start], lengths, 60)
        assert sorted(i for s in packed for i in s) == list(range(len(lengths)))
        assert all(sum(lengths[i] for i in s) <= 60 for s in packed) and len(packed) <= len(start)
