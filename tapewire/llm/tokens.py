"""Token ids of whole texts, for tokenizers that drop white space.

Such a tokenizer gives each word the same ids wherever it stands, so each Python
worker encodes a word once and then looks it up.
"""

from __future__ import annotations

import functools

from tokenizers import Tokenizer

# Words that a worker remembers before it starts anew.
REMEMBERED = 1_000_000


class _Words(dict):
    """Lower-case UTF-8 word -> its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)

    def encode(self, text: bytes) -> bytes:
        ids = self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids
        return b"".join(i.to_bytes(4, "little") for i in ids)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        if word[-1:] in (b".", b",") and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            ids = self.encode(word)
        self[word] = ids
        return ids


_words = functools.cache(_Words)


def token_ids(text: bytes | None, tokenizer: str) -> bytes:
    """Ids of a UTF-8 text, four bytes each; none for NULL.

    ``tokenizer`` is the path of a tokenizer file that lower-cases texts and
    drops white space.
    """
    words = _words(tokenizer)
    if text and b"<|" in text:  # may hold a special token, which lower-casing could make or break
        return words.encode(text)
    return b"".join(map(words.__getitem__, (text or b"").lower().split()))
