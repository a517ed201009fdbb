"""Token ids of many texts, with the tokenizers library.

Both kinds of byte-pair tokenizer used here first split a text into pieces
(words, numbers, punctuation) and merge bytes only within a piece. Texts repeat
most of their pieces, so each worker keeps the ids of the pieces that it has
met and asks the library only for new ones. Texts with characters beyond
ASCII and the western European letters, where the rules for splitting are less
plain, are encoded by the library as a whole; so are all texts for a tokenizer
of another kind. The ids are those of ``Tokenizer.encode`` in every case.
"""

from __future__ import annotations

import json
import re
from array import array

import numpy as np

from rentalytics.llm.store import runs_in_workers, worker_cache

LETTERS, MARKS = "A-Za-zÀ-ÖØ-öø-ÿ", r"!-/:-@\[-`{-~"
PLAIN_TEXT = rf"[\t\n\r -~{LETTERS}]*"
# The tokenizers' own split patterns for plain text: one keeps spaces, one drops them.
WITH_SPACES = rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[0-9]+| ?[{MARKS}]+|\s+(?!\S)|\s+"
WITHOUT_SPACES = rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[{MARKS}]+"
PIECES_KEPT = 1_000_000


class TextEncoder:
    """Encodes lists of texts; strings that look like special tokens are ordinary text."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.in_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        config = json.loads(tokenizer_json)
        split = json.dumps(config["pre_tokenizer"])
        self.lower = '"Lowercase"' in json.dumps(config["normalizer"])
        if config["model"]["type"] != "BPE":
            pattern = None
        elif config["normalizer"] is None and config["pre_tokenizer"]["type"] == "ByteLevel" and '"use_regex": true' in split:
            pattern = WITH_SPACES
        elif self.lower and r"[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+" in split and '"Removed"' in split:
            pattern = WITHOUT_SPACES
        else:
            pattern = None
        self.pieces = pattern and re.compile(pattern).findall
        self.plain = re.compile(PLAIN_TEXT).fullmatch
        self.forget()

    def forget(self) -> None:
        self.known, self.ids, self.ends = _Known(self), array("I"), array("q", [0])

    def learn(self, piece: str) -> None:
        spelt = piece.replace(" ", "Ġ") if piece.isascii() and piece.isprintable() else self.in_bytes(piece)[0][0]
        self.ids.extend([t.id for t in self.tokenizer.model.tokenize(spelt)])
        self.ends.append(len(self.ids))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit numbers."""
        if len(self.known) > PIECES_KEPT:
            self.forget()
        found: list[np.ndarray | None] = [None] * len(texts)
        places = []
        for i, text in enumerate(texts):
            if self.pieces and self.plain(text):
                pieces = self.pieces(text.lower() if self.lower else text)
                places.append((i, np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))))
            else:
                found[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        ids, ends = np.array(self.ids, np.uint32), np.array(self.ends)
        for i, at in places:
            start, size = ends[at], ends[at + 1] - ends[at]
            stop = np.cumsum(size)
            found[i] = ids[np.repeat(start - stop + size, size) + np.arange(stop[-1] if len(stop) else 0)]
        return found


class _Known(dict):
    """The number of each known piece; a new one is learnt when it is asked for."""

    def __init__(self, encoder: TextEncoder):
        self.encoder = encoder

    def __missing__(self, piece: str) -> int:
        self.encoder.learn(piece)
        self[piece] = number = len(self)
        return number


def text_encoder(tokenizer_json: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file's content."""
    cache, key = worker_cache(), ("tokenizers", hash(tokenizer_json))
    if key not in cache:
        cache[key] = TextEncoder(tokenizer_json)
    return cache[key]


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


runs_in_workers(__name__)
