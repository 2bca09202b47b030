"""Subword ids of whole texts with a tokenizer file of the tokenizers library."""

from __future__ import annotations

import functools
import os
import re
import struct

# Words one worker remembers; about 200 MB at most.
REMEMBERED = 1_000_000

# Marks that may follow a word, and letters that no tokenizer step changes.
MARKS = b".,;:!?#$%&*"
LETTERS = re.compile("[a-zß-öø-ÿ]+")

# Byte-level tokenizers write each byte as a visible character: itself if
# Latin-1 prints it, else the next free one from 256 on.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTED)}


def _as_characters(word: bytes) -> str:
    return word.decode() if word.isascii() else word.decode("latin-1").translate(BYTE_CHARACTERS)


class _Known(dict):
    """Ids of each word seen, as bytes; unseen words are encoded when first asked for.

    ``older`` holds words seen earlier, so that frequent ones outlive a renewal.
    """

    def __init__(self, encode, older: dict[bytes, bytes]):
        super().__init__()
        self.encode, self.older = encode, older

    def __missing__(self, word: bytes) -> bytes:
        ids = self[word] = self.older.get(word) or self.encode(word)
        return ids


class WordEncoder:
    """Encodes texts word by word and remembers each word's ids.

    It gives the same ids as encoding the whole text for tokenizers that lower
    capitals, drop white space and never join what it separates. Words repeat,
    so most of a text is dictionary look-ups.
    """

    def __init__(self, tokenizer_json: str, most: int = REMEMBERED):
        from tokenizers import Tokenizer
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.dtype = "<u2" if self.tokenizer.get_vocab_size() <= 2**16 else "<u4"
        self.most = most
        # Special tokens are found in the text as written. In other capitals their letters are plain text, which
        # lower-casing first would hide; such texts are encoded as a whole.
        self.special = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.opening = os.path.commonprefix(self.special)
        self.known = _Known(self._encode, {})
        # Does the tokenizer hand a word of plain letters to its model byte by byte, and the marks
        # after it apart? Then only the letters need the model.
        first, cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        letters = "".join(c for c in map(chr, range(256)) if LETTERS.match(c))
        self.direct = bool(first and cut) and all(
            [piece for piece, _ in cut.pre_tokenize_str(first.normalize_str(letters + marks))]
            == [_as_characters(letters.encode()), marks] for marks in [*map(chr, MARKS), MARKS.decode()])

    def _encode(self, word: bytes) -> bytes:
        if self.direct and word.isalpha():  # ASCII letters only
            return self._packed([t.id for t in self.model.tokenize(word.decode())])
        stem = word.rstrip(MARKS)
        if self.direct and LETTERS.fullmatch(stem.decode()):
            if len(stem) < len(word):
                return self.known[stem] + self.known[word[len(stem):]]
            return self._packed([t.id for t in self.model.tokenize(_as_characters(word))])
        return self._packed(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)

    def _packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.dtype == '<u2' else 'I'}", *ids)

    def words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, as little-endian unsigned integers of type ``dtype``."""
        if len(self.known) > self.most // 2:
            self.known.older = {}
            self.known = _Known(self._encode, self.known)
        return list(map(self.known.__getitem__, words))

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text``, one word after another."""
        small = (text or "").encode().lower()
        if self.special and self.opening in small and any(t in small for t in self.special):
            return self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(self.words(small.split()))


@functools.lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str, most: int = REMEMBERED) -> WordEncoder:
    """The encoder of this process: a worker's later tasks find the words of its earlier ones."""
    return WordEncoder(tokenizer_json, most)
