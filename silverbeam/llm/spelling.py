"""Grouping the spelling variants of a corpus: which rare words are slips of common ones.

Two words are near if one insertion, deletion or replacement of a letter turns
one into the other. Every word tries its possible edits against Bloom filters of
the vocabulary, one for each word length. The filters are broadcast, as their
size has a fixed bound, and each lookup reads a single 64-bit block. Only edits
that a filter holds are shuffled, to a join with the vocabulary itself, which
removes the false ones. A vocabulary too large for the filters therefore costs
more shuffling, but loses nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverbeam.llm.words import BASE, BASE_INVERSE, mix, powers
from silverbeam.workspace import checkpoint_root

LETTERS = "A-Za-zÀ-ÿ"
#: The letters that lower-cased words are made of (only A to Z change case).
ALPHABET = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint64)

#: Words of this length or more share a filter.
LONG = 64
FILTER_BYTES = 64 << 20
#: Filter blocks of 64 bits for each word, as far as FILTER_BYTES allows, and the least for each length.
BLOCKS_PER_WORD, LEAST_BLOCKS = 0.5, 1024
#: Edits looked up at once.
AT_ONCE = 1 << 20


def count_words(docs: DataFrame, text: str = "text", shortest: int = 7) -> DataFrame:
    """(word, n): how often each run of letters, A to Z lower-cased, occurs in the texts.

    Runs shorter than ``shortest`` are left out; null and empty texts have none.
    """
    runs = F.regexp_extract_all(F.col(text), F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    found = docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count("*").alias("n"))
    return found.groupBy(F.translate("run", upper, upper.lower()).alias("word")).agg(F.sum("n").alias("n"))


class Filters:
    """Where the filter of each word length lies in one array of 64-bit blocks."""

    def __init__(self, words: dict[int, int]) -> None:
        """``words`` tells how many words there are of each length (LONG and more together)."""
        blocks = np.zeros(LONG + 1, np.int64)
        room = FILTER_BYTES // 8 - LEAST_BLOCKS * len(words)
        share = min(BLOCKS_PER_WORD, room / max(sum(words.values()), 1))
        for length, n in words.items():
            blocks[length] = LEAST_BLOCKS + int(n * share)
        self.blocks = blocks.astype(np.uint64)
        self.first = (np.cumsum(blocks) - blocks).astype(np.uint64)
        self.bits = np.zeros(int(blocks.sum()), np.uint64)

    def places(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Block and the four bits in it for hashes of strings of one length; the length must have a filter."""
        keys = mix(hashes)
        six = np.uint64(63)
        bits = np.left_shift(np.uint64(1), keys & six)
        for shift in (6, 12, 18):
            bits |= np.left_shift(np.uint64(1), (keys >> np.uint64(shift)) & six)
        length = min(length, LONG)
        return self.first[length] + (keys >> np.uint64(24)) % self.blocks[length], bits

    def holds(self, hashes: np.ndarray, length: int) -> np.ndarray:
        if length < 1 or not self.blocks[min(length, LONG)]:
            return np.zeros(hashes.shape, bool)
        block, bits = self.places(hashes, length)
        return self.bits[block] & bits == bits


def letters_of(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places in ``words``, code points as rows) for the words of each length."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths).tolist():
        places = np.flatnonzero(lengths == length)
        step = max(AT_ONCE // length, 1)
        for i in range(0, len(places), step):
            some = places[i:i + step]
            rows = np.array([words[p] for p in some.tolist()], f"<U{length}").view(np.uint32).reshape(-1, length)
            yield some, rows.astype(np.uint64)


def likely_edits(words: list[str], filters: Filters) -> Iterator[tuple[int, str]]:
    """(place in ``words``, edit): edits that the filters hold.

    Deletions and replacements by a later letter are enough: the other word of a
    pair sees the rest. No edit is given twice for one word.
    """
    for places, letters in letters_of(words):
        n, length = letters.shape
        weights = powers(BASE, length)
        sums = np.cumsum(letters * weights, axis=1)
        whole = sums[:, -1:]
        shorter = (sums - letters * weights) + (whole - sums) * np.uint64(BASE_INVERSE)
        found = filters.holds(shorter, length - 1)
        found[:, :-1] &= letters[:, :-1] != letters[:, 1:]
        for row, i in np.argwhere(found).tolist():
            word = words[places[row]]
            yield places[row], word[:i] + word[i + 1:]
        rows = max(AT_ONCE // (length * len(ALPHABET)), 1)
        columns = max(AT_ONCE // (rows * len(ALPHABET)), 1)
        for top in range(0, n, rows):
            for left in range(0, length, columns):
                old = letters[top:top + rows, left:left + columns, None]
                row, i, new = np.nonzero(ALPHABET > old)
                change = (ALPHABET[new] - old[row, i, 0]) * weights[left + i]
                hits = np.flatnonzero(filters.holds(whole[top + row, 0] + change, length))
                for r, at, letter in zip((top + row[hits]).tolist(), (left + i[hits]).tolist(), ALPHABET[new[hits]].tolist()):
                    word = words[places[r]]
                    yield places[r], word[:at] + chr(letter) + word[at + 1:]


def vocabulary_filters(words: DataFrame) -> Filters:
    """Bloom filters of the column ``word``, never larger than FILTER_BYTES."""
    lengths = words.groupBy(F.least(F.length("word"), F.lit(LONG)).alias("length")).agg(F.count("*").alias("n"))
    filters = Filters({row.length: row.n for row in lengths.collect()})

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in letters_of(batch.column(0).to_pylist()):
                hashes = (letters * powers(BASE, letters.shape[1])).sum(axis=1, dtype=np.uint64)
                block, bits = filters.places(hashes, letters.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(block.view(np.int64)), pa.array(bits.view(np.int64))], ["block", "bits"])

    set_bits = words.select("word").mapInArrow(blocks, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits"))
    table = set_bits.toArrow()
    filters.bits[table["block"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return filters


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n): every pair of near words of ``words`` (word, n), once in each direction."""
    filters = words.sparkSession.sparkContext.broadcast(vocabulary_filters(words))

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(places: list[int], others: list[str]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*(c.take(pa.array(places)) for c in batch.columns), pa.array(others)], names)

        names = ["word", "n", "other"]
        for batch in batches:
            places, others, size = [], [], 0
            for place, other in likely_edits(batch.column(0).to_pylist(), filters.value):
                places.append(place)
                others.append(other)
                size += len(other)
                if size > 4 << 20:
                    yield batch_of(places, others)
                    places, others, size = [], [], 0
            if places:
                yield batch_of(places, others)

    likely = words.select("word", "n").mapInArrow(edits, "word string, n long, other string")
    pairs = likely.join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    both = F.array(F.struct("word", "n", "other", "other_n"), F.struct(
        F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    return pairs.select(F.inline(both))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form) without rings: the last word on the way from form to form.

    Each round doubles the steps taken, so it ends after the logarithm of the longest way.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        if roots.where("next IS NOT NULL").isEmpty():
            return roots.drop("next")
        roots = roots.drop("next")


def spelling_variants(words: DataFrame, least: int = 2, times: int = 10) -> DataFrame:
    """Group the spellings of ``words`` (word, n), as :func:`count_words` gives them.

    Words with fewer than ``least`` occurrences take no part. The ``form`` of a
    word is its most frequent near word (of equals the first in code-point
    order), if that is at least ``times`` as frequent, else null; ``root`` is the
    last word on the way from form to form. Returns word, form, root, n,
    ``n_near`` (how many near words it has) and ``form_n``. Every word has one
    row; an empty table gives none.
    """
    checkpoint_root(words.sparkSession)
    words = words.where(F.col("n") >= least).select("word", "n").checkpoint()
    best = F.min(F.when(F.col("other").isNotNull(), F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"))))
    judged = near_words(words).unionByName(words, allowMissingColumns=True).groupBy("word").agg(
        F.max("n").alias("n"), F.count("other").alias("n_near"), best.alias("best")
    )
    common = -F.col("best.less") >= times * F.col("n")
    judged = judged.select(
        "word", "n", "n_near", F.when(common, F.col("best.form")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n")
    ).checkpoint()
    roots = follow_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
