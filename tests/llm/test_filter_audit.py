"""The filter audit against brute force over every order, on small made-up documents."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

from shoplens.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, mask int, hash string"


def made_up():
    rng = random.Random(4)
    texts = [None, "", " \t", "ONE TWO", "a # b", "long " * 3000, "\x1c x" * 99]
    for _ in range(150):
        words = [f"{rng.choice(['w', 'W', 'É', 'w&'])}{rng.randrange(rng.choice([60, 9000]))}" for _ in range(rng.choice([20, 99, 100, 150]))]
        texts.append(rng.choice([" ", "\n", " \r\n "]).join(words))
    texts += [rng.choice(texts) for _ in range(120)]
    rows = [(i, t, rng.choice(["en", "de", None, ""]), 1, "x") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows + [rows[0], (None, "ONE TWO", "en", 1, "x")]


def brute_force(rows, labels):
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, t in labels if t == 1}
    first = {}
    for i, text, *_ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    docs = defaultdict(list)
    for i, text, part, *_ in rows:
        t = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        fails = {"A"} if len(words) < 100 else set()
        fails |= {"B"} if 100 * len(set(words)) < 80 * len(words) else set()
        fails |= {"C"} if 100 * len(re.findall("[A-Z]", t)) > 10 * len(t) else set()
        fails |= {"D"} if re.search(r"[#$%&*|]", t) else set()
        fails |= {"E"} if i is not None and first[t] < i else set()
        docs[part or ""].append((i, fails))
    found, shapley = {}, Counter()
    for part, own in docs.items():
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                removed = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                failing = sum(f in d[1] for d in own)
                shapley[part, f] += len(removed)
                found[part, "".join(order), step] = (
                    len(left), len(removed), failing - len(removed), sum(d[1] == {f} for d in own),
                    sum(d[0] in good for d in removed), sum(d[0] in toxic for d in removed), f,
                )
    return {(*key, *values[:-1], shapley[key[0], values[-1]]) for key, values in found.items()}


def test_audit_equals_brute_force(spark, monkeypatch):
    rows = made_up()
    labels = [(i, i % 3 % 2, None if i % 7 else 1) for i in range(0, 280, 2)] + [(4, 1, 1), (999, 1, 1)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    expected = brute_force(rows, labels)
    result = filter_audit.audit_filters(df, marks)
    assert len(expected) == 3 * 600 and {tuple(r) for r in result.collect()} == expected
    # A sketch far too small clears no text and changes nothing.
    monkeypatch.setattr(filter_audit, "MOST_CELLS", 8)
    assert {tuple(r) for r in filter_audit.audit_filters(df, marks).collect()} == expected
    assert filter_audit.audit_filters(df.limit(0), marks).count() == 0
