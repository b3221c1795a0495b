"""Token counts under a unigram vocabulary, computed once per distinct word.

The best split of a word into pieces is found from left to right, and its state
after a few characters depends on those characters alone. Words that begin
alike therefore share it: the distinct words form a trie, each node is scored
once from the nodes above it, and the node where a word ends stores its number
of tokens. The trie is walked in sorted order, so only the branch down to the
current word is in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from os.path import commonprefix

import sentencepiece
from pyspark.sql import DataFrame

from shoplens.llm.batches import map_texts

SPACE = "▁"
#: Words whose counts each task remembers.
REMEMBERED = 500_000
#: Score, per UTF-8 byte, of a character without a piece of its own; each byte is a token.
BYTE_SCORE = -25.0


def vocabulary(model_file: str) -> dict[str, float]:
    """Pieces of a SentencePiece model with a log probability each.

    A byte-pair model stores ranks instead of probabilities. They are taken
    from the rank by Zipf's law, as one over the rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [
        model.id_to_piece(i)
        for i in range(model.vocab_size())
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
    ]
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(pieces, 1)}


def terminal_counts(words: Iterable[str], scores: Mapping[str, float], longest: int) -> dict[str, int]:
    """Tokens in the best-scored split of each word; of equal scores, the last piece is the longest possible."""
    counts: dict[str, int] = {}
    branch, best, tokens = "", [0.0], [0]
    for word in sorted(words):
        shared = len(commonprefix((branch, word)))
        del best[shared + 1 :], tokens[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            top, count = -math.inf, 0
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None and best[start] + score > top:
                    top, count = best[start] + score, tokens[start] + 1
            if word[end - 1] not in scores:
                size = len(word[end - 1].encode())
                if best[end - 1] + size * BYTE_SCORE > top:
                    top, count = best[end - 1] + size * BYTE_SCORE, tokens[end - 1] + size
            best.append(top)
            tokens.append(count)
        counts[word] = tokens[-1]
        branch = word
    return counts


def count_tokens(
    docs: DataFrame, scores: Mapping[str, float], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: ``id``, ``n_words`` split at white space, and ``n_tokens`` of those words.

    Pieces in ``scores`` mark the start of a word with ``▁``. Missing texts
    count as empty and have no tokens. Repeated rows each get their own row, and
    an empty table gives an empty result.
    """
    sent = docs.sparkSession.sparkContext.broadcast(dict(scores))

    def make():
        pieces, known = sent.value, {}
        longest = max(map(len, pieces), default=1)

        def work(texts: list[str]) -> tuple:
            split = [text.split() for text in texts]
            fresh = {SPACE + word for words in split for word in words if word not in known}
            if len(known) + len(fresh) > REMEMBERED:
                known.clear()
                fresh = {SPACE + word for words in split for word in words}
            known.update((word[1:], n) for word, n in terminal_counts(fresh, pieces, longest).items())
            return list(map(len, split)), [sum(map(known.__getitem__, words)) for words in split]

        return work

    return map_texts(docs, make, "n_words long, n_tokens long", id_col, text_col)
