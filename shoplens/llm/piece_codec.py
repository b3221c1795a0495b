"""SentencePiece encoding and decoding with a table of last tokens per prefix.

In a byte-pair encoding, every prefix of a text has one encoding, so it has one
last token. That token is the vocabulary match ending there which the last
token of the text before it tolerates: encoding the two side by side leaves
them as they are. An Aho-Corasick automaton lists the matches, the table keeps
the one that fits, and reading the table backwards gives the whole encoding in
one pass, however long the text.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from shoplens.llm.batches import map_texts

SPACE = "▁"
#: Entries kept of encoded words and of tested pairs, per Python worker.
REMEMBERED = 800_000


class _Words(dict):
    """Word to token ids, filled on demand and emptied when full."""

    def __init__(self, codec: PieceCodec) -> None:
        self.codec = codec

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[word] = self.codec.encode_run(word)
        return ids


class PieceCodec:
    """Encodes and decodes like the SentencePiece library, without begin or end ids.

    Needs a byte-pair model with byte fallback that leaves characters unchanged.
    """

    def __init__(self, model_file: str) -> None:
        self.library = lib = sentencepiece.SentencePieceProcessor(model_file=model_file)
        every = range(lib.vocab_size())
        self.bytes = {int(lib.id_to_piece(i)[1:-1], 16): i for i in every if lib.is_byte(i)}
        if len(self.bytes) < 256 or lib.normalize("ﬁ a") != f"{SPACE}ﬁ{SPACE}a":
            raise ValueError(f"{model_file}: expected byte fallback and unchanged characters")
        plain = [i for i in every if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i))]
        self.ids = {lib.id_to_piece(i): i for i in plain}
        self.scores = {piece: lib.get_score(i) for piece, i in self.ids.items()}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1 and self.merged(piece) == [piece]:
                self.matches.add_word(piece, piece)
        self.matches.make_automaton()
        # Where no piece has a space after another character, words encode independently.
        spaced = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.words = re.compile("(?s).+" if spaced else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known = _Words(self)

    def merged(self, text: str) -> list[str]:
        """The tokens of a short text by plain merging: best score first, then leftmost."""
        parts, scores = list(text), self.scores
        while len(parts) > 1:
            found = [(-scores[pair], i) for i in range(len(parts) - 1) if (pair := parts[i] + parts[i + 1]) in scores]
            if not found:
                break
            at = min(found)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether two tokens stay as they are when their texts are encoded side by side."""
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        fitting = self.pairs[left, right] = self.merged(left + right) == [left, right]
        return fitting

    def encode_run(self, text: str) -> tuple[int, ...]:
        """Token ids of a text whose spaces are already marked."""
        last, pairs = [""] * (len(text) + 1), self.pairs
        for end, piece in self.matches.iter(text):
            end += 1
            if last[end]:
                continue  # only one match fits
            if start := end - len(piece):
                before = last[start] or text[start - 1]
                fitting = pairs.get((before, piece))
                if not (self.fits(before, piece) if fitting is None else fitting):
                    continue
            last[end] = piece
        ids: list[int] = []
        at, known = len(text), self.ids
        while at:
            piece = last[at] or text[at - 1]  # where no longer piece fits, the character stands alone
            at -= len(piece)
            if piece in known:
                ids.append(known[piece])
            else:
                ids.extend(self.bytes[b] for b in reversed(piece.encode()))
        return tuple(ids[::-1])

    def encode(self, text: str) -> list[int]:
        marked = SPACE + text.replace(" ", SPACE) if text else ""
        return list(chain.from_iterable(map(self.known.__getitem__, self.words.findall(marked))))

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


@lru_cache(maxsize=1)
def _codec(model_name: str) -> PieceCodec:
    return PieceCodec(SparkFiles.get(model_name))


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``id``, token ``ids`` and the text ``decoded`` from them.

    Missing texts count as empty and have no tokens. Repeated rows each get
    their own row, and an empty table gives an empty result. ``model_file`` is
    a path on the Spark driver; Spark sends the file to the executors.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = model_file.rstrip("/").rsplit("/", 1)[-1]

    def make():
        codec = _codec(name)

        def work(texts: list[str]) -> tuple:
            encoded = [codec.encode(text) for text in texts]
            ends = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
            flat = np.fromiter(chain.from_iterable(encoded), np.int32, int(ends[-1]))
            return pa.ListArray.from_arrays(ends, flat), [codec.decode(ids) for ids in encoded]

        return work

    return map_texts(docs, make, "ids array<int>, decoded string", id_col, text_col)
