"""Phrases of two to four words that stand together more often than apart.

Counting every run of up to four words needs the suffixes of all texts, cut at a
depth of four words. They never meet in one place: word pairs are the prefixes by
which suffixes are dealt into groups that each fit a memory budget, and every
group builds its own subtree and reads the counts off its leaves.

1. One pass counts words and pairs. A phrase can't be more frequent than any
   pair in it, so suffixes end where a rare pair begins, and most of them vanish.
2. A second pass deals the remaining suffixes into groups by their first pair. A
   pair too heavy for one group is spread by the words that follow it.
3. Each group sorts its suffixes into a subtree. A node's count is the total of
   the leaves below it.
4. Phrases are scored against the frequencies of their parts and ranked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockline.llm.text_arrays import EXACT_WORDS, LOWER, mix, small_batches, text_bytes, word_hashes
from stockline.session import new_workspace
from stockline.sources.tables import materialize, read_table

#: Most words of a phrase, and how often it must stand in a language's texts.
DEPTH = 4
LEAST = 30
#: Phrases returned for each language.
BEST = 2000
#: Suffixes that one group may hold.
GROUP_SUFFIXES = 1 << 18
#: A pair is spread over groups if it has more than this part of all suffixes.
HEAVY_PART = 1024
#: Bytes of text that a task splits into words at once.
AT_ONCE = 1 << 20
#: 64-bit words of the table that marks frequent pairs. Its size is fixed; a pair
#: marked by mistake costs time but changes no count.
MARKS = 1 << 19

_WORD, _GAP, _END = 0, 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = _GAP
_KIND[list(b".,;:!?\n\v\f\r")] = _END


@dataclass(frozen=True)
class Words:
    """All words of some texts in a row: `names[code]` of `text`; `joined` says whether the next word goes on in the same piece."""

    names: pa.Array
    code: np.ndarray
    text: np.ndarray
    joined: np.ndarray


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Lower-case A-Z, end pieces at `.,;:!?` and line breaks, and split them at spaces and tabs."""
    data, offsets = text_bytes(texts)
    kind = _KIND[data]
    inside = kind == _WORD
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    opens[borders] = inside[borders]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | opens[1:]
    begins = np.flatnonzero(opens)
    ends = np.r_[0, np.cumsum(np.flatnonzero(closes) + 1 - begins)]
    flat = pa.Array.from_buffers(pa.large_string(), len(begins), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(LOWER[data[inside]])])
    words = flat.dictionary_encode()
    piece = np.searchsorted(np.flatnonzero(kind == _END), begins)
    text = np.searchsorted(offsets, begins, side="right") - 1
    joined = np.zeros(len(begins), bool)
    joined[:-1] = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])
    return Words(words.dictionary, words.indices.to_numpy().astype(np.int64), text, joined)


def _pair_hashes(words: Words, langs: pa.DictionaryArray) -> np.ndarray:
    """A number for each word, its follower and their language; only meant where words are joined."""
    own = word_hashes(*text_bytes(words.names), EXACT_WORDS)[0][words.code]
    lang = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little")
                     for x in langs.dictionary.to_pylist()], np.uint64)
    pair = own * np.uint64(0x9E3779B97F4A7C15)
    pair[:-1] += own[1:]
    pair[-1:] = 0
    return mix(pair + lang[langs.indices.to_numpy()][words.text])


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(keys, return_counts=True)


def _in_slices(rows: pa.RecordBatch, size: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, of which Spark holds one at a time."""
    return (rows.slice(start, size) for start in range(0, rows.num_rows, size))


def _count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (lang, word, pair, n): counts of words, of pairs (by hash) and of all words of a language."""
    for batch in small_batches(batches, AT_ONCE):
        words, langs = split_words(batch.column("text")), batch.column("lang").dictionary_encode()
        lang = langs.indices.to_numpy().astype(np.int64)[words.text]
        keys, count = _counted(lang * len(words.names) + words.code)
        pairs, pair_count = _counted(_pair_hashes(words, langs)[words.joined].view(np.int64))
        each = np.bincount(lang, minlength=len(langs.dictionary))
        owner = np.r_[keys // max(1, len(words.names)), np.arange(len(each))]
        nothing = pa.nulls(len(each), pa.large_string())
        rows = pa.RecordBatch.from_arrays(
            [pa.concat_arrays([langs.dictionary.take(pa.array(owner)), pa.nulls(len(pairs), langs.dictionary.type)]),
             pa.concat_arrays([words.names.take(pa.array(keys % max(1, len(words.names)))), nothing, pa.nulls(len(pairs), pa.large_string())]).cast(pa.string()),
             pa.concat_arrays([pa.nulls(len(owner), pa.int64()), pa.array(pairs)]),
             pa.array(np.r_[count, each, pair_count])], names=["lang", "word", "pair", "n"])
        yield from _in_slices(rows)


def _mark(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each pair in the table of marks, and its bit there."""
    pairs = pairs.astype(np.uint64)
    return (pairs >> np.uint64(6)) % np.uint64(MARKS), np.uint64(1) << (pairs & np.uint64(63))


def _marks(pairs: DataFrame) -> np.ndarray:
    """The table of marks for the column `pair`; at most MARKS rows reach the driver."""
    found = pairs.groupBy(F.expr(f"pmod(shiftrightunsigned(pair, 6), {MARKS})").alias("place")).agg(
        F.expr("bit_or(shiftleft(1L, cast(pair & 63 as int)))").alias("bits")).toArrow()
    table = np.zeros(MARKS, np.uint64)
    table[found.column("place").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return table


def _joined_text(names: pa.Array, codes: np.ndarray) -> pa.Array:
    """The words of each row of `codes` with spaces between; -1 is no word."""
    columns = [names.take(pa.array(c, mask=c < 0)) for c in codes.T]
    return pc.binary_join_element_wise(*columns, pa.scalar(" ", names.type), null_handling="skip").cast(pa.string())


def _deal_suffixes(docs: DataFrame, marks: np.ndarray, heavy: np.ndarray, groups: int) -> DataFrame:
    """Suffixes of two to four words that begin with a frequent pair, equal ones of a batch counted together."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, AT_ONCE):
            words, langs = split_words(batch.column("text")), batch.column("lang").dictionary_encode()
            pairs = _pair_hashes(words, langs)
            place, bit = _mark(pairs)
            goes_on = np.r_[words.joined & ((marks[place] & bit) != 0), np.zeros(DEPTH, bool)]
            at = np.flatnonzero(goes_on)
            if not len(at):
                continue
            code = np.r_[words.code, np.full(DEPTH, -1)]
            codes, reach = np.full((len(at), DEPTH), -1), np.ones(len(at), bool)
            codes[:, 0] = code[at]
            for depth in range(1, DEPTH):
                reach = reach & goes_on[at + depth - 1]
                codes[reach, depth] = code[at[reach] + depth]
            # Number the rows step by step, so that equal suffixes get equal numbers.
            number = langs.indices.to_numpy().astype(np.int64)[words.text[at]]
            for column in codes.T:
                number = np.unique(number * (len(words.names) + 1) + column + 1, return_inverse=True)[1]
            _, first, count = np.unique(number, return_index=True, return_counts=True)
            pair, text = pairs[at[first]], _joined_text(words.names, codes[first])
            spread = np.isin(pair, heavy)
            spot = np.where(spread, mix(word_hashes(*text_bytes(pc.replace_substring(text, " ", "\x00")), EXACT_WORDS)[0]), pair)
            yield from _in_slices(pa.RecordBatch.from_arrays(
                [pa.array((spot % np.uint64(groups)).astype(np.int32)), pa.array(~spread),
                 langs.dictionary.take(pa.array(langs.indices.to_numpy()[words.text[at[first]]])), text, pa.array(count)],
                names=["part", "complete", "lang", "suffix", "n"]))

    return docs.mapInArrow(deal, "part int, complete boolean, lang string, suffix string, n long")


def count_subtree(suffixes: pa.Table) -> pa.Table:
    """Nodes of the tree of one group's suffixes, from two words down.

    A node that other groups may hold too is returned with what it has here;
    others only if they are frequent.
    """
    split = pc.split_pattern(suffixes.column("suffix").combine_chunks(), " ")
    words = split.flatten().dictionary_encode()
    ends, code = split.offsets.to_numpy(), words.indices.to_numpy().astype(np.int64)
    codes = np.full((len(split), DEPTH), -1)
    row = np.repeat(np.arange(len(split)), np.diff(ends))
    codes[row, np.arange(len(row)) - ends[row]] = code
    lang = suffixes.column("lang").combine_chunks().dictionary_encode()
    lang_code = lang.indices.to_numpy().astype(np.int64)
    order = np.lexsort((*codes.T[::-1], lang_code))
    codes, lang_code = codes[order], lang_code[order]
    leaf, complete = (suffixes.column(c).to_numpy()[order] for c in ("n", "complete"))
    changed = np.r_[True, lang_code[1:] != lang_code[:-1]]
    found = []
    for depth in range(DEPTH):
        changed[1:] |= codes[1:, depth] != codes[:-1, depth]
        if depth:
            node = np.flatnonzero(changed)
            total = np.add.reduceat(leaf, node)
            keep = (codes[node, depth] >= 0) & ((total >= LEAST) | ~complete[node])
            names = codes[node[keep]].copy()
            names[:, depth + 1:] = -1
            found.append(pa.table([lang.dictionary.take(pa.array(lang_code[node[keep]])), _joined_text(words.dictionary, names),
                                   pa.array(np.full(keep.sum(), depth + 1, np.int32)), pa.array(total[keep])],
                                  names=["lang", "phrase", "words", "n"]))
    return pa.concat_tables(found)


def count_phrases(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases of one to four words, and how many words each language has.

    Returns (lang, phrase, words, n) with every phrase that stands at least LEAST
    times in a language's texts, and (lang, n).
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = materialize(
        texts.mapInArrow(_count_prefixes, "lang string, word string, pair long, n long").groupBy("lang", "word", "pair")
        .agg(F.sum("n").alias("n")).where(f"n >= {LEAST} or (word is null and pair is null)"), new_workspace(spark, "prefixes"))
    pairs = counts.where("pair is not null")
    suffixes = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # Fewer than HEAVY_PART pairs can each have more than that part of the total.
    heavy = pairs.where(F.col("n") > max(GROUP_SUFFIXES // 8, suffixes // HEAVY_PART)).select("pair").toArrow()
    dealt = _deal_suffixes(texts, _marks(pairs), heavy.column("pair").to_numpy().view(np.uint64), 1 + suffixes // GROUP_SUFFIXES)
    nodes = dealt.groupBy("part").applyInArrow(count_subtree, "lang string, phrase string, words int, n long")
    phrases = nodes.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(f"n >= {LEAST}")
    words = counts.where("word is not null").select("lang", F.col("word").alias("phrase"), F.lit(1).alias("words"), "n")
    totals = counts.where("word is null and pair is null").select("lang", "n")
    return materialize(words.union(phrases), new_workspace(spark, "phrases")), totals


def _part(first: str, size: str) -> str:
    return f"array_join(slice(split(phrase, ' '), {first}, {size}), ' ')"


def find_collocations(docs: DataFrame, best: int = BEST) -> DataFrame:
    """The `best` phrases of each language by how strongly their parts belong together.

    `docs` needs `text` and `lang`; a null text is empty and a null language is
    `und`. A phrase is cut in two at its weakest place, where 2000000 times its
    frequency `a`, divided by the sum of its parts' frequencies `l` and `r`, is
    lowest; that is its score. Phrases that nearly always stand inside one longer
    phrase (80 of 100 times or more) are left out. Returns lang, rank, phrase, a,
    l, r, n (words of the language) and score; an empty table gives no rows.
    """
    known, totals = count_phrases(docs)
    candidates = known.where("words > 1")
    inner = candidates.where("words > 2").select(
        "lang", "n", F.explode(F.expr(
            "flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1), at -> "
            + _part("at", "size") + ")))")).alias("phrase"))
    around = inner.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    standing = candidates.join(around, ["lang", "phrase"], "left").where(
        "longer is null or cast(longer as decimal(20)) * 100 < cast(n as decimal(20)) * 80")
    cuts = standing.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr(_part("1", "k")).alias("head"), F.expr(_part("k + 1", f"{DEPTH}")).alias("tail"))
    frequency = known.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    cuts = cuts.join(frequency, ["lang", "head"]).join(frequency.toDF("lang", "tail", "r"), ["lang", "tail"])
    score = F.expr("cast(a as decimal(20)) * 2000000 div (cast(l as decimal(20)) + r)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= best).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of every language in `documents`."""
    return find_collocations(read_table(spark, tables_dir, "documents"))
