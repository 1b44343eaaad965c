"""Token ids of texts, remembered word by word.

For tokenizers whose tokens never span white space, a text's ids are the ids of
its words in a row. Texts repeat their words, so each word goes through the
tokenizers library once and is then looked up. Where the tokenizer doesn't care,
letters are lower-cased first and signs cut off the word before them, so that
`Word`, `word,` and `word` are one entry.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np

from stockline.llm.text_arrays import LOWER

#: Words that are remembered at most.
KNOWN_WORDS = 700_000
#: Bytes of text whose words are held at a time.
AT_ONCE = 1 << 20
_PROBE = "It's 12 o'clock, isn't it?  (A\ttab) \nÉté <|x|> x_y--z... 你好  "


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """Definition of a tokenizer, to be sent to the tasks as text."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordMemory(dict):
    """Ids of known words, in two generations.

    When the newer one holds half of `size` words it becomes the older one, and
    the older one is given up. Words that are still in use have been copied over
    by then, so rare words are forgotten and common ones stay. Words that neither
    holds are noted in `unknown` and count as empty.
    """

    def __init__(self, size: int = KNOWN_WORDS) -> None:
        super().__init__()
        self.size, self.older, self.unknown = size, {}, []

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            self.unknown.append(word)
            return b""
        self[word] = ids
        return ids

    def age(self) -> None:
        if len(self) > self.size // 2:
            self.older = dict(self)
            self.clear()


class WordTokens:
    """Ids by the tokenizers library, without added special tokens."""

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use all cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        vocabulary = self.tokenizer.get_vocab()
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.special = [x.content.encode().lower() for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.plain = self._for_plain_words(definition)
        self.folded = LOWER if self.plain else np.arange(256, dtype=np.uint8)
        self.letter = np.isin(np.arange(256), list(string.ascii_letters.encode()))
        self.sign = np.zeros(256, bool)
        self.sign[[ord(x) for x in string.punctuation if self._same(f"ab{x}{x}", f"ab {x}{x}") and self._same(f"ab{x}s", f"ab {x}s")]] = True
        self.known = WordMemory()
        if next(self.encode([_PROBE.encode()])) != self._encode([_PROBE])[0]:
            raise ValueError("this tokenizer's tokens depend on white space; its texts can't be encoded word by word")

    def _same(self, one: str, other: str) -> bool:
        return len(set(self._encode([one, other]))) == 1

    def _for_plain_words(self, definition: str) -> Any:
        """The same model without text clean-up, for lower-case ASCII words; None if ids differ."""
        from tokenizers import Tokenizer

        parts = json.loads(definition) | {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}, "added_tokens": []}
        plain = Tokenizer.from_str(json.dumps(parts))
        probe = "a quick brown foxes jumped overlazydogs xqzjk"
        same = [t.encode(x, add_special_tokens=False).ids for t, x in ((plain, probe), (self.tokenizer, probe.title()))]
        return plain if same[0] == same[1] else None

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in found]

    def _learn(self, words: Iterable[bytes]) -> None:
        """Words of letters are encoded many at a time: each ends in one end-of-word token."""
        plain, accented, other = [], [], []
        for word in words:
            if self.plain and word.isalpha():
                plain.append(word)
            elif word.decode("utf-8", "replace").isalpha():
                accented.append(word)
            else:
                other.append(word)
        for tokenizer, some in ((self.plain, plain), (self.tokenizer, accented)):
            for start in range(0, len(some), 500):
                part = some[start:start + 500]
                ids = np.array(tokenizer.encode_batch_fast([b" ".join(part).decode()], add_special_tokens=False)[0].ids, self.dtype)
                ends = np.flatnonzero(self.ends_word[ids]) + 1
                if len(ends) == len(part) and ends[-1] == len(ids):
                    whole, stops = ids.tobytes(), (ends * self.dtype.itemsize).tolist()
                    self.known.update(zip(part, [whole[a:b] for a, b in pairwise([0, *stops])], strict=True))
                else:
                    other += part
        self.known.update(zip(other, self._encode([x.decode("utf-8", "replace") for x in other]), strict=True))

    def encode(self, texts: Iterable[bytes | None]) -> Iterator[bytes]:
        """Ids of each text as bytes of `dtype`; null is empty."""
        some: list[bytes] = []
        size = 0
        for text in texts:
            some.append(text or b"")
            size += len(some[-1])
            if size > AT_ONCE:
                yield from self._look_up(some)
                some, size = [], 0
        yield from self._look_up(some)

    def _split(self, texts: list[bytes]) -> Iterator[list[bytes]]:
        """Words of each text, lower-cased and without the signs behind them where that changes no id."""
        data = self.folded[np.frombuffer(b"\n".join([*texts, b""]), np.uint8)]
        cuts = np.flatnonzero(self.letter[data[:-1]] & self.sign[data[1:]]) + 1
        ends = np.cumsum([len(x) + 1 for x in texts])
        spaced = np.insert(data, cuts, ord(" ")).tobytes()
        for start, end in pairwise([0, *(ends + np.searchsorted(cuts, ends)).tolist()]):
            yield spaced[start:end].split()

    def _look_up(self, texts: list[bytes]) -> list[bytes]:
        self.known.age()
        found, later = [], []
        for text, words in zip(texts, self._split(texts), strict=True):
            if self.special and any(map(text.lower().__contains__, self.special)):
                found.append(self._encode([text.decode("utf-8", "replace")])[0])
                continue
            before = len(self.known.unknown)
            found.append(b"".join(map(self.known.__getitem__, words)))
            if len(self.known.unknown) > before:
                later.append((len(found) - 1, words))
        if later:
            self._learn(set(self.known.unknown))
            self.known.unknown.clear()
            for k, words in later:
                found[k] = b"".join(map(self.known.__getitem__, words))
        return found


_loaded: dict[int, WordTokens] = {}


def word_tokens(definition: str) -> WordTokens:
    """The encoder of a definition; a worker process keeps it from task to task."""
    key = hash(definition)
    if key not in _loaded:
        _loaded[key] = WordTokens(definition)
    return _loaded[key]
