"""Token ids of whole texts, by a byte-level BPE vocabulary of the ``tokenizers`` library.

Byte-level BPE never merges across the spaces that start a word, so a text's
ids are the ids of its space-led words, one after another.  Each worker process keeps
the ids of the words that it met, from one task to the next; only new words
reach the library.  Where
spaces meet other white space that rule does not hold, and the stretch is
encoded as one piece.
"""

from __future__ import annotations

import os
import re
import struct
from functools import cache

from tokenizers import Tokenizer

TOKENIZER = "byte_bpe_50k.json"
KEPT_WORDS = 500_000
#: Longer words are rare and large, so their ids are not kept.
KEPT_LENGTH = 64

#: Letters that may follow a space in one piece, then ASCII marks other than the apostrophe.
_PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ɏ]+)([!-&(-/:-@\[-`{-~]*)")
#: A line break between two words is a piece of its own.
_BREAK = re.compile(r"(?<=\S)\n(?=\S)")


def default_vocabulary() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _byte_letters() -> dict[int, int]:
    """Byte-level BPE writes a byte as its Latin-1 character if that is visible,
    and else as the next free character from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: 256 + i for i, b in enumerate(hidden)}


class Encoder:
    """``encode(text)`` gives the ids as little-endian unsigned 32-bit integers.

    Special tokens' strings inside a text are ordinary text.
    """

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_file(vocabulary)
        self.library.encode_special_tokens = True
        self.model = self.library.model
        self.letters = _byte_letters()
        self.space, self.line = chr(self.letters[32]), chr(self.letters[10])
        self.known: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        """Ids of a piece that the vocabulary's own splitting rule keeps whole."""
        ids = self.pieces.get(piece)
        if ids is None:
            if piece.isascii():  # of the hidden bytes, only these occur in ASCII pieces
                spelled = piece.replace(" ", self.space).replace("\n", self.line)
            else:
                spelled = piece.encode().decode("latin-1").translate(self.letters)
            ids = _packed([t.id for t in self.model.tokenize(spelled)])
            if len(piece) <= KEPT_LENGTH:
                self.pieces[piece] = ids
        return ids

    def _line(self, text: str) -> bytes:
        plain = _PLAIN.fullmatch(text)
        if plain:
            return self._piece(plain[1]) + (self._piece(plain[2]) if plain[2] else b"")
        return _packed(self.library.encode(text, add_special_tokens=False).ids)

    def _stretch(self, text: str) -> bytes:
        return self._piece("\n").join(map(self._line, _BREAK.split(text)))

    def _by_stretches(self, words: list[str]) -> bytes:
        """A space after white space belongs to the stretch before it."""
        out, now = [], words[0]
        for word in words[1:]:
            if not now or now[-1].isspace():
                now += " " + word
            else:
                out.append(self._stretch(now))
                now = " " + word
        return b"".join([*out, self._stretch(now)])

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if len(self.known) > KEPT_WORDS or len(self.pieces) > KEPT_WORDS:
            self.known.clear()
            self.pieces.clear()
        words = text.split(" ")
        known = self.known
        ids = list(map(known.get, words))
        if None in ids:
            for i, found in enumerate(ids):
                if found is None:
                    word = words[i]
                    if not word or word[-1].isspace():
                        return self._by_stretches(words)
                    ids[i] = known.get(word) or self._stretch(" " + word)
                    if len(word) <= KEPT_LENGTH:
                        known[word] = ids[i]
        ids[0] = self._stretch(words[0])
        return b"".join(ids)


@cache
def encoder(vocabulary: str) -> Encoder:
    """The encoder of this process for a vocabulary file."""
    return Encoder(vocabulary)
