"""Remove every passage of ``length`` bytes that already stood earlier in the corpus.

The test for a repeat is the longest-previous-factor array of a suffix array:
for a suffix, the nearest suffixes before and after it in suffix order that
begin earlier in the corpus (previous and next smaller position) share the
longest text with it that any earlier suffix does.

No machine could sort all suffixes of a large corpus, and few need sorting:

1. Every window of ``length`` bytes has an anchor, the string of ``GRAM`` bytes in
   it with the smallest hash. Equal windows have equal anchors. Neighbouring
   windows with one anchor form a block, about one for every 39 bytes.
2. Blocks meet by anchor. A block equal to an earlier one is a repeat as a
   whole. A block that is alone with its anchor has no repeat in it.
3. Only where different blocks share an anchor, at the edges of repeated
   passages, are suffixes sorted and their longest previous factors found.
4. An anchor may stand at the edge of a passage that very many documents share.
   Its blocks would not fit one task, so their windows meet by content instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverbeam.llm.words import BASE, BASE_INVERSE, mix, powers, span_hashes, text_slices
from silverbeam.workspace import checkpoint_root

GRAM = 24
#: A block is stored as start * SPAN + number of windows.
SPAN = 1 << 10
#: Blocks looked at together before they are sent, and suffixes sorted at once; both bound a task's memory.
HELD_BLOCKS, SORTED = 1 << 20, 1 << 18
#: Blocks with one anchor that one task may get.
CROWD = 1 << 13


def anchored_blocks(offsets: np.ndarray, data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(row, start, windows, anchor hash, content hash) of every block of the texts; ``start`` counts from the first text."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none, none
    n = len(data) - GRAM + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * powers(BASE_INVERSE, n))
    # Place of the leftmost smallest gram of each window, over spans that double in width.
    best, width, wanted = np.arange(n, dtype=np.int32), 1, length - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        left, right = best[:-step], best[step:]
        best = np.where(grams[left] <= grams[right], left, right)
        width += step
    fits = np.zeros(len(best) + 1, dtype=np.int32)
    long = np.diff(offsets) >= length
    np.add.at(fits, offsets[:-1][long], 1)
    np.add.at(fits, offsets[1:][long] - length + 1, -1)
    windows = np.flatnonzero(np.cumsum(fits[:-1]))
    if not len(windows):
        return none, none, none, none, none
    anchors = best[windows]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(anchors) != 0) | (np.diff(windows) != 1)]))
    starts, counts = windows[new], np.diff(np.append(new, len(windows)))
    rows = np.searchsorted(offsets, starts, side="right") - 1
    content = span_hashes(data, starts, starts + counts + length - 1)
    return rows, starts, counts, grams[anchors[new]].view(np.int64), content.view(np.int64)


def longest_previous_factors(order: np.ndarray, common: np.ndarray, place: np.ndarray) -> np.ndarray:
    """For every suffix the longest text it shares with a suffix at a smaller ``place``.

    ``order`` lists the suffixes in suffix order and ``common[i]`` is what the
    ``i``-th shares with the one before it.
    """
    places = place[order]
    longest = np.zeros(len(order), dtype=np.int64)
    for flipped in (False, True):
        p = places[::-1] if flipped else places
        shared = np.append(0, common[1:][::-1]) if flipped else np.append(0, common[1:])
        # Step from each suffix to the nearest one before it that has a smaller place; steps join up and double.
        near = np.arange(len(p)) - 1
        while len(still := np.flatnonzero((near >= 0) & (p[near] >= p))):
            via = near[still]
            shared[still] = np.minimum(shared[still], shared[via])
            near[still] = near[via]
        shared[near < 0] = 0
        longest = np.maximum(longest, shared[::-1] if flipped else shared)
    result = np.empty_like(longest)
    result[order] = longest
    return result


def repeated_windows(texts: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which rows of ``texts`` (bytes, all of one length) equal a row at a smaller ``place``."""
    length = texts.shape[1]
    order = np.lexsort((place, np.ascontiguousarray(texts).view(f"S{length}").ravel()))
    ordered = texts[order]
    differs = ordered[1:] != ordered[:-1]
    common = np.append(0, np.where(differs.any(axis=1), differs.argmax(axis=1), length))
    return longest_previous_factors(order, common, place) >= length


def merged(held: list[tuple]) -> pa.RecordBatch:
    """(anchor, content, id, row, block, sure) of the blocks held in one task.

    Of equal blocks only the first takes part in the search; the others are
    sure repeats and get an anchor of their own, which spreads them.
    """
    anchor, content, ids, rows, block = (np.concatenate(c) for c in zip(*held))
    order = np.lexsort((block, rows, ids, content, anchor))
    anchor, content, ids, rows, block = (c[order] for c in (anchor, content, ids, rows, block))
    sure = np.append(False, (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1])
                     & ((ids[1:] != ids[:-1]) | (rows[1:] != rows[:-1]) | (block[1:] != block[:-1])))
    same = np.append(False, (ids[1:] == ids[:-1]) & (rows[1:] == rows[:-1]) & (block[1:] == block[:-1])
                     & (anchor[1:] == anchor[:-1]))
    anchor = np.where(sure, mix((ids ^ block).view(np.uint64)).view(np.int64), anchor)
    columns = [pa.array(c[~same]) for c in (anchor, content, ids, rows, block, sure)]
    return pa.RecordBatch.from_arrays(columns, ["anchor", "content", "id", "row", "block", "sure"])


def _find_blocks(docs: DataFrame, length: int) -> DataFrame:
    """(anchor, content, id, row, block, sure) of all blocks of ``docs`` (id, row, text)."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in source:
            ids, rows = (batch.column(i).to_numpy() for i in (0, 1))
            for first, offsets, data in text_slices(batch.column(2), 2 << 20):
                row, start, count, anchor, content = anchored_blocks(offsets, data, length)
                held.append((anchor, content, ids[first + row], rows[first + row], (start - offsets[row]) * SPAN + count))
                if sum(len(h[0]) for h in held) > HELD_BLOCKS:
                    yield merged(held)
                    held = []
        if held:
            yield merged(held)

    return docs.select("id", "row", "text").mapInArrow(
        batches, "anchor long, content long, id long, row int, block long, sure boolean"
    )


def _crowded_windows(docs: DataFrame, unsure: DataFrame, length: int) -> DataFrame:
    """(id, row, block): the repeated ones among the single windows of all unsure blocks.

    Windows meet by their own content, not by anchor, so the blocks of one
    anchor spread over all tasks. Equal windows are reduced within each task first.
    """
    listed = unsure.groupBy("id", "row").agg(F.collect_list(F.struct("anchor", "block")).alias("b"))

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in source:
            for i in range(batch.num_rows):
                text = np.frombuffer((batch.column(2)[i].as_py() or "").encode("utf-8", "surrogatepass"), np.uint8)
                anchors, blocks = (batch.column(c)[i].values.to_numpy() for c in (3, 4))
                counts = blocks % SPAN
                block = np.repeat(np.arange(len(blocks)), counts)
                at = (blocks // SPAN)[block] + np.arange(len(block)) - np.repeat(np.cumsum(counts) - counts, counts)
                content = span_hashes(text, at, at + length).view(np.int64)
                named = np.full(len(at), batch.column(0)[i].as_py()), np.full(len(at), batch.column(1)[i].as_py(), np.int32)
                held.append((anchors[block], content, *named, at * SPAN + 1))
                size += len(at)
                if size > HELD_BLOCKS:
                    yield merged(held)
                    held, size = [], 0
        if held:
            yield merged(held)

    windows = docs.join(listed, ["id", "row"]).select("id", "row", "text", "b.anchor", "b.block", "unnamed").mapInArrow(
        batches, "anchor long, content long, id long, row int, block long, sure boolean"
    )
    copy = F.row_number().over(Window.partitionBy("anchor", "content").orderBy("id", "row", "block"))
    return windows.withColumn("copy", copy).where("sure OR copy > 1").select("id", "row", "block")


def _edge_pieces(docs: DataFrame, unsure: DataFrame, length: int) -> DataFrame:
    """(anchor, id, row, start, piece): the bytes of every unsure block.

    Reads all columns of ``docs``, so Spark can use the same shuffled documents again for the final cut.
    """
    listed = unsure.groupBy("id", "row").agg(F.collect_list(F.struct("anchor", "block")).alias("b"))

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for i in range(batch.num_rows):
                text = (batch.column(2)[i].as_py() or "").encode("utf-8", "surrogatepass")
                anchors, blocks = (batch.column(c)[i].values.to_numpy() for c in (3, 4))
                starts, counts = blocks // SPAN, blocks % SPAN
                pieces = [text[a:a + c + length - 1] for a, c in zip(starts.tolist(), counts.tolist())]
                n = len(pieces)
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchors), pa.array(np.full(n, batch.column(0)[i].as_py())),
                    pa.array(np.full(n, batch.column(1)[i].as_py(), np.int32)), pa.array(starts), pa.array(pieces, pa.binary()),
                ], ["anchor", "id", "row", "start", "piece"])

    return docs.join(listed, ["id", "row"]).select("id", "row", "text", "b.anchor", "b.block", "unnamed").mapInArrow(
        batches, "anchor long, id long, row int, start long, piece binary"
    )


def _edge_repeats(pieces: DataFrame, length: int) -> DataFrame:
    """(id, row, block): the windows of the pieces whose longest previous factor has the full length."""

    def search(ids: np.ndarray, rows: np.ndarray, starts: np.ndarray, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        data = np.frombuffer(b"".join(texts), np.uint8)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        counts = sizes - length + 1
        piece = np.repeat(np.arange(len(texts)), counts)
        shift = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = (np.cumsum(sizes) - sizes)[piece] + shift
        place = np.empty(len(piece), np.int64)
        place[np.lexsort((starts[piece] + shift, rows[piece], ids[piece]))] = np.arange(len(piece))
        share = span_hashes(data, at, at + length) % np.uint64(-(-len(piece) // SORTED) or 1)
        windows = np.lib.stride_tricks.sliding_window_view(data, length)
        for part in range(-(-len(piece) // SORTED)):
            own = np.flatnonzero(share == part)
            if len(own):
                found = own[repeated_windows(windows[at[own]], place[own])]
                block = (starts[piece[found]] + shift[found]) * SPAN + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[piece[found]]), pa.array(rows[piece[found]]), pa.array(block)], ["id", "row", "block"]
                )

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in source:
            if not batch.num_rows:
                continue
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            kept = columns if kept is None else [np.concatenate(pair) for pair in zip(kept, columns)]
            cut = int(np.searchsorted(kept[0], kept[0][-1]))
            if cut >= 4096:
                yield from search(*(k[:cut] for k in kept[1:4]), kept[4][:cut].tolist())
                kept = [k[cut:] for k in kept]
        if kept is not None:
            yield from search(*kept[1:4], kept[4].tolist())

    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = pieces.repartition(parts, "anchor").sortWithinPartitions("anchor")
    return grouped.mapInArrow(batches, "id long, row int, block long")


def cut_repeats(text: bytes, blocks: np.ndarray, length: int) -> tuple[bytes, int]:
    """The text without the bytes that ``blocks`` cover, and how many runs were cut."""
    edges = np.zeros(len(text) + 1, np.int64)
    np.add.at(edges, blocks // SPAN, 1)
    np.add.at(edges, blocks // SPAN + blocks % SPAN + length - 1, -1)
    covered = np.cumsum(edges[:-1]) > 0
    spans = int(np.count_nonzero(covered[1:] & ~covered[:-1]) + covered[:1].sum())
    return np.frombuffer(text, np.uint8)[~covered].tobytes(), spans


def remove_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 100,
    crowd: int = CROWD,
) -> DataFrame:
    """(id column, kept, n_bytes, n_spans) for every row of ``docs``.

    ``kept`` holds the UTF-8 bytes that no string of ``length`` bytes covers
    which also starts earlier, in a document with a smaller id or further up
    in the same one. Matches never cross documents. Cut bytes still count as
    earlier text for others. Null texts count as empty. A null id is the
    smallest; rows that share an id are ordered by a hash of their text, and
    rows equal in both count as one document. Other columns are not read.
    No task gets more than ``crowd`` blocks of one anchor; the result does not depend on it.
    """
    checkpoint_root(docs.sparkSession)
    source = docs.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63))).alias("id"),
        F.shiftright(F.xxhash64(F.col(id_column), F.col(text_column)), 33).cast("int").alias("row"),
        F.col(text_column).alias("text"), F.col(id_column).isNull().alias("unnamed"),
    )
    within = Window.partitionBy("anchor")
    before = F.lag("content").over(within.orderBy("content", "id", "row", "block"))
    met = _find_blocks(source, length)
    judged = met.select(
        "anchor", "id", "row", "block", (F.col("sure") | F.coalesce(before == F.col("content"), F.lit(False))).alias("sure"),
        (F.min("content").over(within) != F.max("content").over(within)).alias("mixed"),
        (F.count("*").over(within) > crowd).alias("crowded"),
    ).where("sure OR mixed").checkpoint()
    edges = _edge_repeats(_edge_pieces(source, judged.where("NOT sure AND NOT crowded"), length), length)
    crowded = _crowded_windows(source, judged.where("NOT sure AND crowded"), length)
    repeats = judged.where("sure").select("id", "row", "block").unionByName(edges).unionByName(crowded)
    listed = repeats.groupBy("id", "row").agg(F.collect_list("block").alias("blocks"))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            made = []
            for i in range(batch.num_rows):
                text = (batch.column(1)[i].as_py() or "").encode("utf-8", "surrogatepass")
                blocks = batch.column(2)[i].values
                kept, spans = cut_repeats(text, blocks.to_numpy(), length) if blocks is not None else (text, 0)
                made.append((kept, len(text), spans))
            kept, sizes, spans = zip(*made) if made else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(spans, pa.int64())],
                [id_column, "kept", "n_bytes", "n_spans"],
            )

    return source.join(listed, ["id", "row"], "left").select(
        F.when(~F.col("unnamed"), F.col("id")).alias(id_column), "text", "blocks"
    ).mapInArrow(batches, f"{id_column} long, kept binary, n_bytes long, n_spans long")


def documents_without_repeats(spark, tables_dir: str) -> DataFrame:
    """Cut repeated passages of 100 bytes from all documents, keeping the first of each."""
    return remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
