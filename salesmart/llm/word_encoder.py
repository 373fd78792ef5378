"""Token ids of whole texts, word by word, equal to those of the tokenizer library.

The tokenizer drops white space and never merges across it, so the ids of a
text are the ids of its words in order.  Vocabulary strings that the library
encodes alone as one token are found once from the vocabulary file; words that
match one need no merging.  Only the other words go through the merge table,
and what they give is remembered.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct

# The tokenizer's own word pattern, for text of the Latin-1 range: letters, single digits, runs of other marks.
LETTERS, DIGITS = "a-zªµºß-öø-ÿ", "0-9²³¹¼-¾"
WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{DIGITS}]|[^\s{LETTERS}{DIGITS}]+")
# Most stretches: one word and the marks behind it.
MARKED_WORD = re.compile(r"([a-zß-öø-ÿ]+)([,.;:!?|]*)")
REMEMBERED = 75_000
# Words given to the library at once while the table is built: its answers take far more memory than the table.
ENCODED_AT_ONCE = 1000
LONGEST_REMEMBERED = 64


def default_vocabulary() -> str:
    """The word-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + n): byte for n, byte in enumerate(others)}


def whole_tokens(tokenizer) -> dict[str, bytes]:
    """Words that the library encodes as exactly one token, with that token's packed id.

    Each word-final vocabulary string is encoded alone; only those that come
    back as their own single token are kept, so using the table cannot change
    a result.
    """
    vocabulary = tokenizer.get_vocab()
    words = [piece.removesuffix("</w>") for piece in vocabulary if piece.endswith("</w>")]
    words = [word for word in words if word.isascii() and WORDS.fullmatch(word)]
    whole = {}
    for start in range(0, len(words), ENCODED_AT_ONCE):
        some = words[start : start + ENCODED_AT_ONCE]
        for word, one in zip(some, tokenizer.encode_batch_fast(some, add_special_tokens=False)):
            if len(one.ids) == 1 and one.ids[0] == vocabulary[f"{word}</w>"]:
                whole[word] = struct.pack("<I", one.ids[0])
    return whole


def merge_table(definition: dict):
    """The vocabulary's merges as a fast merger of single words, and the id of each of its results.

    The end of a word is written as a zero byte, which is joined to the last
    byte before any other merge.
    """
    import tiktoken

    byte_of = byte_letters()
    vocabulary = definition["model"]["vocab"]

    def in_bytes(piece: str) -> bytes:
        word = piece.removesuffix("</w>")
        return bytes(byte_of[letter] for letter in word) + b"\0" * (word != piece)

    merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in definition["model"]["merges"]]
    pieces = [letter + end for end in ("", "</w>") for letter in byte_of if byte_of[letter]]
    pieces += [left + right for left, right in merges]
    ranks = {b"\0": 0}
    ids = [0]
    for piece in pieces:
        if ranks.setdefault(in_bytes(piece), len(ids)) == len(ids):
            ids.append(vocabulary[piece])
    merger = tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    return merger, ids


class WordEncoder(dict):
    """Maps a blank-free stretch of text to its ids, packed as little-endian 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            definition = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        self.special = re.compile("|".join(re.escape(token["content"]) for token in definition["added_tokens"]))
        self.whole = whole_tokens(self.tokenizer)
        self.merger, self.ids = merge_table(definition)
        self.words = dict(self.whole)

    def encode(self, text: str | None) -> bytes:
        """All ids of a text; none for an empty or missing one."""
        if not text:
            return b""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def __missing__(self, stretch: str) -> bytes:
        if simple := MARKED_WORD.fullmatch(stretch.lower()):
            word, marks = simple.groups()
            ids = self.words.get(word) or self._word(word)
            if marks:
                ids += self.words.get(marks) or self._word(marks)
        elif not stretch:
            ids = b""
        elif max(stretch) <= "\xff" and stretch.isprintable() and not self.special.search(stretch):
            ids = b"".join(self.words.get(word) or self._word(word) for word in WORDS.findall(stretch.lower()))
        else:
            ids = _packed(self.tokenizer.encode(stretch, add_special_tokens=False).ids)
        if len(stretch) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[stretch] = ids
        return ids

    def _word(self, word: str) -> bytes:
        ids = _packed([self.ids[rank] for rank in self.merger.encode_ordinary(word + "\0")])
        if len(word) <= LONGEST_REMEMBERED:
            if len(self.words) >= 2 * REMEMBERED:
                self.words = dict(self.whole)
            self.words[word] = ids
        return ids


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(path)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
