"""Token ids of whole texts, from a word tokenizer that drops white space."""

from __future__ import annotations

import os
import re
import unicodedata
from array import array

from pyspark import Broadcast
from pyspark.sql import SparkSession

ID_BYTES = 4  # ids are written as little-endian unsigned 32-bit numbers
LONGEST_KEPT_WORD = 64
# Marks between an ASCII letter and white space are always a piece of their own, so they may stand apart.
FINAL_MARKS = re.compile(rb"[!-&(-/:-@\[-`{-~](?<=[a-z].)[!-&(-/:-@\[-`{-~]*(?=[ \t-\r])")
LATIN_END = "ɐ"  # letters before this one have the same class and case in every Unicode version


def default_tokenizer() -> str:
    """The word tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def ship_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    """Send the tokenizer's definition (one file of a few MB) to the executors, which need no copy of the file."""
    with open(path or default_tokenizer(), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def _byte_symbols() -> dict[int, str]:
    """The visible character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordIds(dict):
    """Ids of each word, as bytes, computed when first asked for.

    The tokenizer ignores white space between words, so a text's ids are those
    of its words in a row. Words repeat, which makes looking them up many
    times faster than encoding every text. Memory is bounded: after ``most``
    words a new generation starts, and words it asks for move over from the last.
    """

    def __init__(self, definition: str, most: int = 400_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.pieces = self.tokenizer.model.tokenize
        self.symbols = _byte_symbols()
        self.most = most
        self.last: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self.last.get(word)
        if ids is None:
            ids = self.ids_of(word)
        if len(self) >= self.most:
            self.last = dict(self)
            self.clear()
        if len(word) <= LONGEST_KEPT_WORD:
            self[word] = ids
        return ids

    def ids_of(self, word: bytes) -> bytes:
        """A word of one case's letters is one piece, which needs no normalizing or splitting."""
        if len(word) > LONGEST_KEPT_WORD:
            return self.encode(word)
        if word.isalpha() and word.islower():
            return array("I", [p.id for p in self.pieces(word.decode())]).tobytes()
        text = "".join(map(str.lower, unicodedata.normalize("NFC", word.decode("utf-8", "replace"))))
        if text.isalpha() and max(text) < LATIN_END:
            return array("I", [p.id for p in self.pieces("".join(map(self.symbols.get, text.encode())))]).tobytes()
        return self.encode(word)

    def encode(self, word: bytes) -> bytes:
        return array("I", self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids).tobytes()

    def of_text(self, text: bytes | None, end_id: int) -> bytes:
        """Ids of a whole text (null: empty) and ``end_id`` after them."""
        text = text or b""
        if b"<|" not in text:  # else it may hold a special token, which is matched before lower-casing
            text = FINAL_MARKS.sub(rb" \g<0>", text.lower())
        return b"".join(map(self.__getitem__, text.split())) + end_id.to_bytes(ID_BYTES, "little")
