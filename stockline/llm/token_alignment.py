"""Which tokens of one tokenizer stand where which tokens of another do.

Both tokenizers encode the same bytes. Where tokens of both end at one byte, a
group ends, and every token of a group is linked with every token that the other
tokenizer has there. A link counts by how many documents hold it.

Most groups are one token against one token with the same bytes. A map from the
first vocabulary to the second knows these beforehand, and vectors as long as the
vocabulary count them. Only links of other groups are shuffled as pairs.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from itertools import chain

import numpy as np

#: The memory of known words is emptied when it holds this many.
KNOWN_WORDS = 200_000
MARK = "▁"
_IRREGULAR_SPACES = re.compile(r"\A | \s| \Z")
_CUT = re.compile(r"(?<=[^ ]) (?=\S)")


def _expand(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The positions first, first + 1, ... of each of several stretches, in a row."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of each one's values."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[first], np.add.reduceat(values[order], first) if len(first) else values[:0]


def _differing(words: list[bytes], texts: list[bytes], owner: np.ndarray) -> np.ndarray:
    """For each word whether the tokens that belong to it, put together, are another text than the word."""
    size = np.array(list(map(len, words)), np.int64)
    held = np.array(list(map(len, texts)), np.int64)
    wrong = np.bincount(owner, held, len(words)) != size
    if wrong.any():
        words = [w for w, skip in zip(words, wrong.tolist(), strict=True) if not skip]
        texts = [t for t, skip in zip(texts, wrong[owner].tolist(), strict=True) if not skip]
    one, other = (np.frombuffer(b"".join(x), np.uint8) for x in (words, texts))
    kept = np.flatnonzero(~wrong)
    wrong[kept[np.searchsorted(np.cumsum(size[kept]), np.flatnonzero(one != other), side="right")]] = True
    return wrong


@dataclass
class Alignment:
    """Links of some words; entry k of each array but the last two belongs to word k.

    `good` says whether both tokenizers give the word's bytes back. `counts` has
    the columns tokens of A, tokens of B, groups and links. A word's links are the
    `size` entries of `links` and `times` from `first` on: distinct pairs and how
    often each occurs.
    """

    good: np.ndarray
    counts: np.ndarray
    groups: list[bytes]
    first: np.ndarray
    size: np.ndarray
    links: np.ndarray
    times: np.ndarray


class Aligner:
    """Aligns texts by a byte-level tokenizer A and a SentencePiece model B, word by word.

    Both begin a token at a lone space before a word, so what follows the space
    is aligned once and then looked up. A link is the number `a` if B's token is
    the one that `twin[a]` names for the same bytes, else
    `len(twin) * (b + 1) + a`.
    """

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use all cores
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.a.no_padding()
        self.a.no_truncation()
        self.b = SentencePieceProcessor(model_proto=pieces)
        # Byte-level vocabularies write visible bytes as themselves and number the others from 256.
        visible = set(ByteLevel.alphabet())
        hidden = [i for i in range(256) if chr(i) not in visible]
        value = {chr(i): i for i in range(256) if chr(i) in visible} | {chr(256 + k): i for k, i in enumerate(hidden)}
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(value[c] for c in token) if value.keys() >= set(token) else token.encode()
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(MARK, " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        by_bytes = {x: i for i, x in reversed(list(enumerate(self.b_bytes))) if not self.b.is_control(i)}
        self.twin = np.array([by_bytes.get(x, -1) for x in self.a_bytes])
        #: Links have numbers below this.
        self.links = len(self.a_bytes) * (len(self.b_bytes) + 1)
        self.a_size, self.b_size = (np.array(list(map(len, x))) for x in (self.a_bytes, self.b_bytes))
        # Each id as text, followed by a comma or by what ends its side of a group.
        self.names = [b"%d%b" % (i, end) for end in (b",", b"|") for i in range(len(self.a_bytes))]
        self.names += [b"%d%b" % (i, end) for end in (b",", b";") for i in range(len(self.b_bytes))]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.found = self.align([])

    def _encode_a(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and the number of ids of each word. Plain words go in as running text."""
        sizes = [len(w.encode()) for w in words]
        texts, word = [""], 0
        for w in words:
            if len(texts[-1]) > 20_000 or w[1:2].isspace() or len(w) < 2:
                texts.append("")
            texts[-1] += w
        ids = [np.array(x.ids, np.int64) for x in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate(ids)
        ends = np.cumsum(self.a_size[ids])
        word = np.searchsorted(np.cumsum(sizes), ends)
        return ids, np.bincount(word, minlength=len(words))

    def align(self, words: list[str]) -> Alignment:
        """Align words that each begin with the space before them."""
        a, a_count = self._encode_a(words)
        b = self.b.encode([w[1:] for w in words], num_threads=1)
        b_count = np.array(list(map(len, b)), np.int64)
        b = np.fromiter(chain.from_iterable(b), np.int64, b_count.sum())
        a_word, b_word = np.repeat(np.arange(len(words)), a_count), np.repeat(np.arange(len(words)), b_count)
        own = [w.encode() for w in words]
        good = ~(_differing(own, list(map(self.a_bytes.__getitem__, a.tolist())), a_word)
                 | _differing(own, list(map(self.b_bytes.__getitem__, b.tolist())), b_word))
        a, a_word, b, b_word = a[good[a_word]], a_word[good[a_word]], b[good[b_word]], b_word[good[b_word]]
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        ends = np.intersect1d(a_end, b_end, assume_unique=True)
        a_group, b_group = np.searchsorted(ends, a_end), np.searchsorted(ends, b_end)
        in_a, in_b = np.bincount(a_group, minlength=len(ends)), np.bincount(b_group, minlength=len(ends))
        a_first, b_first = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
        word = a_word[a_first]
        counts = [np.bincount(x, y, len(words)) for x, y in ((a_word, None), (b_word, None), (word, None), (word, in_a * in_b))]

        # Ids in the order A, B of each group, each with what follows it.
        row = np.zeros(len(a) + len(b), np.int64)
        last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        last_a[a_first + in_a - 1] = last_b[b_first + in_b - 1] = True
        row[np.arange(len(a)) + b_first[a_group]] = a + last_a * len(self.a_bytes)
        row[np.arange(len(b)) + (a_first + in_a)[b_group]] = 2 * len(self.a_bytes) + b + last_b * len(self.b_bytes)
        names, stops = list(map(self.names.__getitem__, row.tolist())), np.cumsum(counts[0] + counts[1]).astype(int).tolist()
        groups = [b"".join(names[start:stop]) for start, stop in zip([0, *stops], stops, strict=False)]

        single = (in_a == 1) & (in_b == 1)
        single[single] = self.twin[a[a_first[single]]] == b[b_first[single]]
        other_a, other_b = ~single[a_group], ~single[b_group]
        wide = max(len(self.a_bytes), len(self.b_bytes))
        left, a_times = _sum_by_key(a_group[other_a] * wide + a[other_a], np.ones(other_a.sum(), np.int64))
        right, b_times = _sum_by_key(b_group[other_b] * wide + b[other_b], np.ones(other_b.sum(), np.int64))
        begin = np.searchsorted(right // wide, left // wide)
        size = np.searchsorted(right // wide, left // wide, side="right") - begin
        partner = _expand(begin, size)
        linked_a, linked_b = np.repeat(left % wide, size), right[partner] % wide
        link = np.where(self.twin[linked_a] == linked_b, linked_a, linked_a + len(self.twin) * (linked_b + 1))
        key, times = _sum_by_key(
            np.r_[word[single], np.repeat(word[left // wide], size)] * self.links + np.r_[a[a_first[single]], link],
            np.r_[np.ones(single.sum(), np.int64), np.repeat(a_times, size) * b_times[partner]])
        owner, links = np.divmod(key, self.links)
        size = np.bincount(owner, minlength=len(words))
        return Alignment(good, np.stack(counts, 1).astype(np.int64), groups, np.cumsum(size) - size, size, links, times)

    def _learn(self, words: list[str]) -> None:
        old, new = self.found, self.align([f" {w}" for w in words])
        self.known.update(zip(words, range(len(old.good), len(old.good) + len(words)), strict=True))
        old.groups.extend(new.groups)
        self.found = Alignment(np.r_[old.good, new.good], np.r_[old.counts, new.counts], old.groups,
                               np.r_[old.first, new.first + len(old.links)], np.r_[old.size, new.size],
                               np.r_[old.links, new.links], np.r_[old.times, new.times])

    def align_texts(self, texts: list[str | None]) -> Alignment:
        """Alignment of whole texts. Texts that either tokenizer doesn't give back have no tokens, nor have empty ones."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        words = []
        for text in texts:
            if not text:
                words.append([])
            elif _IRREGULAR_SPACES.search(text):
                head, *rest = _CUT.split(f" {text}")
                words.append([head[1:], *rest])
            else:
                words.append(text.split(" "))
        unknown = set().union(*words) - self.known.keys()
        if unknown:
            self._learn(list(unknown))
        found = self.found
        numbers = [list(map(self.known.__getitem__, x)) for x in words]
        size = np.array(list(map(len, numbers)), np.int64)
        word = np.fromiter(chain.from_iterable(numbers), np.int64, size.sum())
        text = np.repeat(np.arange(len(texts)), size)
        good = (size > 0) & (np.bincount(text, ~found.good[word], len(texts)) == 0)
        word, text = word[good[text]], text[good[text]]
        counts = np.stack([np.bincount(text, column, len(texts)) for column in found.counts[word].T], 1).astype(np.int64)
        groups = [b"".join(map(found.groups.__getitem__, x)) if ok else b"" for x, ok in zip(numbers, good.tolist(), strict=True)]
        # Each word of a text once, then each link of a text once.
        key, often = _sum_by_key(text * len(found.good) + word, np.ones(len(word), np.int64))
        text, word = np.divmod(key, max(1, len(found.good)))
        each = found.size[word]
        place = _expand(found.first[word], each)
        key, times = _sum_by_key(np.repeat(text, each) * self.links + found.links[place], found.times[place] * np.repeat(often, each))
        owner, links = np.divmod(key, self.links)
        size = np.bincount(owner, minlength=len(texts))
        return Alignment(good, counts, groups, np.cumsum(size) - size, size, links, times)
