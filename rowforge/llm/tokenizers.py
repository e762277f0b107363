"""Public tokenizer files applied to whole texts, piece by piece where that is exact.

A tokenizer that never joins text across a space gives the same ids for the
parts of a text as for the whole. Each different part is then encoded once per
worker and remembered, and a text of any length needs no more memory than its
ids. Whether a space is such a safe boundary is read from the tokenizer when it
is loaded; where it isn't, whole texts are encoded.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

#: Bytes of different parts and their ids that one worker process remembers; later ones are kept for their batch only.
MAX_REMEMBERED = 128 << 20
#: What an entry takes beside its text and ids.
ENTRY_BYTES = 200
#: Parts handed to the tokenizer in one call.
BATCH_PARTS = 20_000


class PieceModel:
    """A sentencepiece model: a space starts a piece, so texts part before each run of spaces."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.parted = not any("▁" in piece.lstrip("▁") for piece in pieces)
        # a single space at the end of a text is a part without characters, yet has ids
        self.tail = self.encode(["a "])[0][len(self.encode(["a"])[0]) :]

    def encode(self, parts: list[str]) -> list[list[int]]:
        return self.model.encode(parts, num_threads=1)

    def stem(self, part: str) -> tuple[str, str]:
        return part, ""

    def parts(self, text: str) -> list[str]:
        if not self.parted:
            return [text]
        text = text.replace("▁", " ")  # the model itself writes a space as this character
        if "  " not in text and not text.startswith(" "):
            return text.split(" ")
        lead = len(text) - len(text.lstrip(" "))
        found = text[lead:].split(" ")
        merged = [" " * lead + found[0]]
        spaces = 0
        for part in found[1:-1]:
            if part:
                merged.append(" " * spaces + part)
                spaces = 0
            else:
                spaces += 1
        return merged + ([" " * spaces + found[-1]] if len(found) > 1 else [])


class WordModel:
    """A tokenizers file: if white space is dropped before merging, texts part at spaces and line ends."""

    #: Marks that are cut off a word and encoded on their own.
    MARKS = ".,;:!?*#%$&|"

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use all cores
        self.model = Tokenizer.from_file(path)
        probe = "a b\nC.,d"
        seen = self.model.normalizer.normalize_str(probe) if self.model.normalizer else probe
        cut = self.model.pre_tokenizer.pre_tokenize_str(seen) if self.model.pre_tokenizer else []
        self.parted = [piece for piece, _ in cut] == ["a", "b", "c", ".,", "d"]
        self.tail = []

    def stem(self, part: str) -> tuple[str, str]:
        """A word in lower case and the marks after it, which give the same ids apart as together."""
        word = part.rstrip(self.MARKS)
        if not self.parted or not word or not word[-1].lower()[-1].isalnum() or "<" in word:  # "<" may start a special token
            return part, ""
        return word.lower() if word.isascii() else word, part[len(word) :]

    def encode(self, parts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.model.encode_batch_fast(parts, add_special_tokens=False)]

    def parts(self, text: str) -> list[str]:
        return text.replace("\n", " ").split(" ") if self.parted else [text]


@lru_cache(maxsize=4)
def load(path: str) -> PieceModel | WordModel:
    """The tokenizer of a file, once per process: sentencepiece for .model, tokenizers for .json."""
    if path.endswith(".model"):
        return PieceModel(path)
    if path.endswith(".json"):
        return WordModel(path)
    raise ValueError(f"not a .model or .json tokenizer file: {path}")


class Remembered(dict):
    """What ``value`` makes of each part's ids, for the parts met so far; values of joined ids must add up."""

    def __init__(self, model: PieceModel | WordModel, value):
        super().__init__({"": value([])})
        self.model, self.value = model, value
        self.passing: list[str] = []
        self.bytes = 0

    def learn(self, texts: list[list[str]]) -> None:
        """Make sure that all parts of these texts are known until the next call."""
        for part in self.passing:
            del self[part]
        new = {part: self.model.stem(part) for part in set().union(*texts) if part not in self}
        alone = list({piece for pieces in new.values() for piece in pieces if piece not in self})
        for i in range(0, len(alone), BATCH_PARTS):
            batch = alone[i : i + BATCH_PARTS]
            self.update(zip(batch, map(self.value, self.model.encode(batch))))
        whole = {part: self[stem] + self[marks] for part, (stem, marks) in new.items() if marks or stem != part}
        self.update(whole)
        added = {*alone, *whole}
        if self.bytes > MAX_REMEMBERED:
            self.passing = list(added)
        else:
            self.passing = []
            self.bytes += sum(ENTRY_BYTES + len(part) + (len(ids) if isinstance(ids := self[part], bytes) else 0) for part in added)


@lru_cache(maxsize=4)
def remembered_lengths(path: str) -> Remembered:
    return Remembered(load(path), len)


@lru_cache(maxsize=4)
def remembered_ids(path: str) -> Remembered:
    """Ids as little-endian unsigned 32-bit numbers."""
    return Remembered(load(path), lambda ids: np.array(ids, "<u4").tobytes())
