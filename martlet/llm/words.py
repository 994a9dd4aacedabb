"""Encoding whole texts with a public tokenizer file, one word at a time.

The tokenizer splits at white space before anything else, so the ids of a text are the ids of its
words in order. Each distinct word is encoded once per worker and looked up afterwards, which is
several times faster than encoding whole texts that share most of their words.

The tokenizer also parts letters from marks. A word that ends in marks therefore has the ids of what
stands before them, followed by those of the marks, and words of letters alone can be encoded together
without the tokenizer's own splitting.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterable, Sequence

import numpy as np

ID_TYPE = np.dtype("<u2")
SEPARATOR = b"<|endoftext|>"
SPECIAL = b"<|"  # begins the special tokens, which are written in lower case and are not split
MARKS = string.punctuation.encode()
HELD_WORDS = 1_000_000  # remembered by a worker, some 200 bytes each
WORD_END = "</w>"
FIRST_OTHER = "\u0530"  # letters below it, of European alphabets, are letters in every version of Unicode


def all_letters(word: bytes) -> bool:
    """Whether a word stays one run of letters when the tokenizer has lower-cased it."""
    if word.isalpha():
        return True
    text = word.decode()
    return text.isalpha() and text.lower().isalpha() and max(text) < FIRST_OTHER


class WordEncoder:
    """Texts to ids of a white-space-splitting, lower-casing tokenizer with fewer than 65,536 ids.

    ``max_words`` bounds the words remembered; beyond it the memory starts afresh, which changes
    the time taken and never the ids.
    """

    _loaded: dict[tuple[str, int], WordEncoder] = {}

    def __init__(self, path: str, max_words: int = HELD_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer, self.letters, self.plain = (Tokenizer.from_file(path) for _ in range(3))
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), to_bytes])
        self.plain.normalizer, self.plain.pre_tokenizer = None, pre_tokenizers.WhitespaceSplit()
        self.separator_id = self.tokenizer.token_to_id(SEPARATOR.decode())
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.max_words = max_words
        self.ids: dict[bytes, bytes] = {}

    @classmethod
    def of(cls, path: str, max_words: int = HELD_WORDS) -> WordEncoder:
        """The encoder of this worker process for one tokenizer file."""
        if (path, max_words) not in cls._loaded:
            cls._loaded[path, max_words] = cls(path, max_words)
        return cls._loaded[path, max_words]

    def _keep(self, words: Sequence[bytes], ids: np.ndarray, ends: np.ndarray, skipped: int) -> None:
        """Remember the ids of words given together; each ends at its place in ``ends``, ``skipped`` ids before the next."""
        raw, start = ids.tobytes(), 0
        for word, end in zip(words, (ends * ids.itemsize).tolist(), strict=True):
            self.ids[word] = raw[start:end]
            start = end + skipped * ids.itemsize

    def _learn(self, words: Iterable[bytes]) -> None:
        """Encode unseen words, those of one kind together."""
        plain, letters, others = [], [], []
        for word in words:
            if SPECIAL in word:
                ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
                self.ids[word] = np.array(ids, ID_TYPE).tobytes()
            else:
                (plain if word.isalpha() else letters if all_letters(word) else others).append(word)
        for tokenizer, some in ((self.plain, plain), (self.letters, letters)):
            if some:
                ids = np.array(tokenizer.encode_batch_fast([b" ".join(some).decode()], add_special_tokens=False)[0].ids, ID_TYPE)
                self._keep(some, ids, np.flatnonzero(self.ends_word[ids]) + 1, 0)
        if others:
            ids = np.array(self.tokenizer.encode_batch_fast([SEPARATOR.join(others).decode()], add_special_tokens=False)[0].ids, ID_TYPE)
            self._keep(others, ids, np.append(np.flatnonzero(ids == self.separator_id), len(ids)), 1)

    def encode(self, texts: Iterable[bytes | None]) -> list[bytes]:
        """Ids of each UTF-8 text as little-endian unsigned 16-bit integers; none for a null."""
        split = [[w if SPECIAL in w else w.lower() for w in text.split()] if SPECIAL in text else text.lower().split() for text in (t or b"" for t in texts)]
        if len(self.ids) > self.max_words:
            self.ids.clear()
        unseen = set().union(*split).difference(self.ids)
        marked = {}
        for word in unseen:
            if word[-1] in MARKS and (core := word.rstrip(MARKS)) and SPECIAL not in word and all_letters(core):
                marked[word] = core
        parts = {*marked.values(), *(w[len(core):] for w, core in marked.items())}
        self._learn(((unseen - marked.keys()) | parts).difference(self.ids))
        for word, core in marked.items():
            self.ids[word] = self.ids[core] + self.ids[word[len(core):]]
        return [b"".join(map(self.ids.__getitem__, words)) for words in split]
