"""Token ids of a corpus in a compact, word-aligned binary format.

Ids are packed by Simple-8b coding: the top four bits of every 64-bit word name
a selector, which says how many ids of how many bits the other sixty hold. An
id of more than sixty bits is an escape: its word points into a list of whole
ids. Packing starts anew every ``BLOCK`` ids and the word at which each block
begins is stored, so any stretch of ids is decoded without what comes before
it, and all words of a selector are unpacked in one array operation.

A dataset is a folder of Parquet part files. Each row holds a run of whole
documents in ascending order of their ids. Spark commits the files, so a lost
executor leaves no half-written ones and any storage that Spark knows will do.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import accumulate, chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverbeam.workspace import scratch_folder

#: (ids per word, bits per id) of selectors 1 to 14; selector 0 is an escape.
SELECTORS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))
COUNTS = np.array([1] + [n for n, _ in SELECTORS])
BLOCK = 4096
#: Bytes of text in a stored run of documents, and pieces of text whose ids a worker remembers.
RUN_BYTES, REMEMBERED = 1 << 23, 2_000_000
#: Latin letters at the start of a piece, if another ASCII character follows them.
LETTERS = re.compile(r"[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]++(?=[\x00-@\[-`{-\x7f])|")
RUNS = "part int, first long, doc_ids array<bigint>, lengths array<int>, words binary, blocks binary, escapes binary"


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, first word of every block, escaped ids) of unsigned 64-bit ids."""
    n = len(ids)
    rows = -(-n // BLOCK)
    # How many selectors are too narrow for each id; past the end of a block no selector will do.
    width = np.full(rows * BLOCK, len(SELECTORS) + 1, np.uint8)
    width[:n] = 0
    top = int(ids.max(initial=0)).bit_length()
    for bits in (bits for _, bits in SELECTORS if bits < top):
        width[:n] += ids >= np.uint64(1 << bits)
    widest = {1: np.pad(width.reshape(rows, BLOCK), ((0, 0), (0, SELECTORS[0][0])), constant_values=len(SELECTORS) + 1)}
    chosen = np.zeros((rows, BLOCK), np.uint8)
    for selector in range(len(SELECTORS), 0, -1):  # the densest that fits wins
        count, reach = SELECTORS[selector - 1][0], max(widest)
        while 2 * reach <= count:
            widest[2 * reach] = np.maximum(widest[reach][:, :-reach], widest[reach][:, reach:])
            reach *= 2
        span = widest[reach]
        fits = np.maximum(span[:, :BLOCK], span[:, count - reach:][:, :BLOCK]) < selector
        if not fits.any():
            break
        chosen[fits] = selector
    # Follow the words of all blocks side by side.
    chosen = chosen.ravel()
    after = COUNTS[chosen]
    begins = np.zeros(rows * BLOCK, bool)
    at = np.arange(0, n, BLOCK)
    ends = np.minimum(at + BLOCK, n)
    while len(at):
        begins[at] = True
        at = at + after[at]
        left = at < ends
        if not left.all():
            at, ends = at[left], ends[left]
    starts = np.flatnonzero(begins)
    kinds = chosen[starts]
    words = kinds.astype(np.uint64) << np.uint64(60)
    for selector, (count, bits) in enumerate(SELECTORS, 1):
        own = np.flatnonzero(kinds == selector)
        first = starts[own]
        packed = words[own]
        for k in range(count if len(own) else 0):
            packed |= ids[first + k] << np.uint64(k * bits)
        words[own] = packed
    escapes = np.flatnonzero(kinds == 0)
    words[escapes] = np.arange(len(escapes), dtype=np.uint64)
    return words, np.searchsorted(starts, np.arange(0, n, BLOCK)), ids[starts[escapes]]


def unpack(words: np.ndarray, blocks: np.ndarray, escapes: np.ndarray, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids ``first`` to ``last`` (exclusive; the end by default), reading only the blocks that hold them."""
    low = first // BLOCK
    high = len(blocks) if last is None else -(-last // BLOCK)
    words = words[blocks[low] if low < len(blocks) else len(words):blocks[high] if high < len(blocks) else len(words)]
    kinds = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[kinds])
    ids = np.empty(int(ends[-1]) if len(ends) else 0, dtype=np.uint64)
    begins = ends - COUNTS[kinds]
    for selector, (count, bits) in enumerate(SELECTORS, 1):
        own = np.flatnonzero(kinds == selector)
        for k in range(count if len(own) else 0):
            ids[begins[own] + k] = words[own] >> np.uint64(k * bits) & np.uint64((1 << bits) - 1)
    own = np.flatnonzero(kinds == 0)
    ids[begins[own]] = escapes[words[own].astype(np.int64)]
    return ids[first - low * BLOCK:None if last is None else last - low * BLOCK]


class Encoder:
    """Ids of texts from a tokenizers file, remembering those of pieces between spaces.

    For byte-level tokenizers that split before a space, a text may be cut
    there as long as no other white space is next to it. Texts where one is
    are encoded in one go.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True  # byte-level sign of a space
        self.forget()

    def forget(self) -> None:
        """Remember nothing but the number 0 of all pieces at which no text may be cut, an empty list of ids."""
        self.known: dict[str, int] = {}
        self.tails: dict[str, int] = {"": 0}
        self.ids, self.ends, self.size = np.zeros(1 << 20, np.uint32), np.zeros(1 << 18, np.int32), 1

    def add(self, ids: np.ndarray, counts: np.ndarray) -> None:
        """Put more lists of ids behind those remembered."""
        low, last = self.ends[self.size - 1], self.size + len(counts)
        while low + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while last > len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ids[low:low + len(ids)] = ids
        self.ends[self.size:last] = low + np.cumsum(counts)
        self.size = last

    def whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, how many each has), every text encoded in one go."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def learn(self, pieces: list[str]) -> np.ndarray:
        """Remember the ids of new ``pieces``, each with a space before it; return their numbers.

        Letters at the start of a piece and what stands behind them are encoded
        apart, as any such tokenizer splits there: many pieces share either.
        """
        # Pieces that are empty or have white space at an edge keep the number 0.
        plain = [i for i, piece in enumerate(pieces) if piece and piece == piece.strip()]
        cuts = [LETTERS.match(pieces[i]).end() or len(pieces[i]) for i in plain]
        heads = [pieces[i][:cut] for i, cut in zip(plain, cuts)]
        tails = [pieces[i][cut:] for i, cut in zip(plain, cuts)]
        new = [head for head in dict.fromkeys(heads) if head not in self.known]
        self.known.update(zip(new, range(self.size, self.size + len(new))))
        for low in range(0, len(new), 4096):
            some = new[low:low + 4096]
            ids, _ = self.whole([" " + " ".join(some)])
            counts = np.diff(np.append(np.flatnonzero(self.opens[ids]), len(ids)))
            if len(counts) != len(some):
                ids, counts = self.whole([" " + p for p in some])
            self.add(ids, counts)
        new = [tail for tail in dict.fromkeys(tails) if tail not in self.tails]
        self.tails.update(zip(new, range(self.size, self.size + len(new))))
        self.add(*self.whole(new))
        numbers = np.zeros(len(pieces), np.int64)
        first = np.fromiter(map(self.known.__getitem__, heads), np.int64, len(heads))
        second = np.fromiter(map(self.tails.__getitem__, tails), np.int64, len(tails))
        joined = np.flatnonzero(second)
        ids, counts = self.lists(np.column_stack([first[joined], second[joined]]).ravel())
        first[joined] = np.arange(self.size, self.size + len(joined))
        self.add(ids, counts[::2] + counts[1::2])
        numbers[plain] = first
        self.known.update(zip(pieces, numbers.tolist()))
        return numbers

    def lists(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of the remembered lists with these numbers, how many each has)."""
        # List i of the remembered ids lies between ends i - 1 and i.
        ends = np.append(np.int32(0), self.ends[:self.size])
        found = pa.ListArray.from_arrays(ends, self.ids[:ends[-1]]).take(pa.array(numbers))
        return found.flatten().to_numpy(), np.diff(found.offsets.to_numpy())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, how many each has); no text may be null."""
        cut = pc.split_pattern(texts.cast(pa.large_string()), " ")
        pieces = cut.flatten().dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED:
            self.forget()
        numbers = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(numbers < 0)
        numbers[new] = self.learn([distinct[i] for i in new.tolist()])
        numbers = numbers[pieces.indices.to_numpy()]
        # A text's first piece has no space before it; where a text may not be cut, the whole text stands in for it.
        firsts = np.cumsum(sizes := pc.list_value_length(cut).to_numpy()) - sizes
        uncut = np.logical_or.reduceat(numbers == 0, firsts)
        numbers[np.repeat(uncut, sizes)] = 0
        ids, lengths = self.whole([
            texts[i].as_py() if odd else distinct[code]
            for i, (odd, code) in enumerate(zip(uncut, pieces.indices.to_numpy()[firsts]))
        ])
        remembered = self.size
        self.add(ids, lengths)
        numbers[firsts] = np.arange(remembered, self.size)
        found, counts = self.lists(numbers)
        self.size = remembered
        return found, np.add.reduceat(counts, firsts)


ENCODERS: dict[str, Encoder] = {}


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode every whole text, add ``end_id`` to each, and store the ids at ``path`` in ascending order of document id.

    A null text counts as empty. Rows with a null id come first; rows that
    share an id are ordered by a hash of their text. ``tokenizer_file`` must
    be readable at the same path on every executor.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_file not in ENCODERS:
            ENCODERS[tokenizer_file] = Encoder(tokenizer_file)
        encoder, part, first = ENCODERS[tokenizer_file], TaskContext.get().partitionId(), 0
        for batch in batches:
            names, texts = batch.column(0), batch.column(1).fill_null("")
            ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64))
            low = 0
            while low < len(names):
                # As many texts as fit the run, or one that is longer.
                high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + RUN_BYTES, side="right")))
                ids, lengths = encoder.encode(texts[low:high])
                ids = np.insert(ids, np.cumsum(lengths), end_id).astype(np.uint64)
                words, blocks, escapes = pack(ids)
                row = (part, first, names[low:high].to_pylist(), lengths + 1,
                       words.tobytes(), blocks.astype("<i8").tobytes(), escapes.tobytes())
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, RUN_TYPES)], RUN_NAMES)
                first += len(ids)
                low = high

    order = [F.col("id"), F.xxhash64("text")]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(runs, RUNS).write.parquet(path)


RUN_NAMES = [c.split()[0] for c in RUNS.split(", ")]
RUN_TYPES = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.binary()]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document; ``ids`` are little-endian unsigned 32-bit integers.

    ``start`` counts the ids of all documents before it. Only one total per
    part file reaches the driver.
    """
    stored = spark.read.schema(RUNS).parquet(path)
    length = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    totals = dict(stored.groupBy("part").agg(F.sum(length)).collect())
    parts = sorted(totals)
    before = dict(zip(parts, accumulate((totals[p] for p in parts), initial=0)))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, first, names, lengths, words, blocks, escapes in zip(*(c.to_pylist() for c in batch.columns)):
                ids = unpack(np.frombuffer(words, "<u8"), np.frombuffer(blocks, "<i8"), np.frombuffer(escapes, "<u8"))
                data = ids.astype("<u4").tobytes()
                edges = np.concatenate([[0], np.cumsum(lengths)])
                yield pa.RecordBatch.from_arrays([
                    pa.array(names, pa.int64()), pa.array(edges[:-1] + before[part] + first), pa.array(np.diff(edges)),
                    pa.array([data[4 * a:4 * b] for a, b in zip(edges[:-1], edges[1:])], pa.binary()),
                ], ["doc_id", "start", "n_tokens", "ids"])

    return stored.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def tokenized_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Store the token ids of all documents, read them back, and give a checksum per document.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; by default the folder in TOKENIZER_DIR.
    """
    path = scratch_folder(spark, "tokens") + "/ids"
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, file)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
