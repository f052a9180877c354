"""Pack tokenised documents into as few fixed-length sequences as best-fit finds.

The plan is made over the histogram of lengths, not over documents. Lengths go from long
to short; each goes to the open sequences with the least room that still holds it. All
sequences with the same room are handled as one run, so planning takes time and memory by
the number of distinct lengths (at most the capacity), whatever the number of documents.
Documents then take the planned slots by joining on their rank within their length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradelens.llm.tables import keep_in_worker, own_stages, stage

CAPACITY = 4096
END_OF_DOCUMENT = 1
CACHED_WORDS = 600_000
RANK_ROWS = 2000
CLOSING_MARKS = '.,;:!?)"*#&%$'
_PIECE_TYPE = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokens(dict):
    """Token ids of words as little-endian 32-bit bytes, for a tokenizer that treats words
    between white space independently. At most ``CACHED_WORDS`` are kept at a time."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        # The tokenizer ignores case and parts letters from marks, so these share an entry. The
        # small form of some capitals ends in a combining dot, which it doesn't part from a mark.
        core = word.rstrip(CLOSING_MARKS)
        if core != word and core[-1:].lower().isalpha():
            return self[core] + self[word[len(core) :]]
        if word.isascii() and word.isalpha() and not word.islower():
            return self[word.lower()]
        if len(self) >= CACHED_WORDS:
            for old in list(islice(self, CACHED_WORDS // 2)):
                del self[old]
        ids = np.asarray(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if len(word) <= 64:
            self[word] = ids
        return ids


def word_tokens(vocabulary: str) -> WordTokens:
    """The words seen by this Python worker, kept from task to task while it packs."""
    return keep_in_worker(("tokens", vocabulary), lambda: WordTokens(Tokenizer.from_str(vocabulary)))


def _pieces(vocabulary: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(vocabulary)
        end = np.asarray([END_OF_DOCUMENT], dtype="<u4").tobytes()
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = b"".join(map(tokens.__getitem__, (text.as_py() or "").replace("\n", " ").split(" "))) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    out.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*out, strict=True)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Returns runs (length, first_rank, last_rank, first_sequence, per_sequence, offset): the
    pieces of that length ranked first_rank to last_rank fill consecutive sequences from
    first_sequence on, per_sequence in each, side by side from offset.
    """
    slots: list[tuple[int, int, int, int, int, int]] = []
    open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room: (first sequence, sequences)
    sequences = 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        rooms: list[int] = []
        for room, runs in open_runs.items():
            if room >= length and runs:
                heappush(rooms, room)
        while left:
            if rooms:
                room = rooms[0]
                if not open_runs[room]:
                    heappop(rooms)
                    continue
                first, n = open_runs[room].pop()
            else:
                room, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            each = min(room // length, left)
            used = min(n, left // each)
            placed = used * each
            slots.append((length, rank, rank + placed - 1, first, each, capacity - room))
            open_runs[room - each * length].append((first, used))
            if used < n:
                open_runs[room].append((first + used, n - used))
                if room not in rooms:
                    heappush(rooms, room)
            left, rank = left - placed, rank + placed
    return slots


def rank_within(df: DataFrame, key: str, rank: str) -> DataFrame:
    """Number the rows of each ``key`` from 0 in column ``rank``, without ever holding the
    rows of one key in one task: rows are numbered inside chunks of about RANK_ROWS, and
    the chunks' sizes are summed. ``df`` must be a written table."""
    numbered = df.withColumn("_row", F.monotonically_increasing_id())
    chunks = df.groupBy(key).agg(F.ceil(F.count("*") / RANK_ROWS).alias("_chunks"))
    dealt = numbered.join(stage(chunks, "chunks"), key).withColumn("_chunk", F.pmod(F.xxhash64("_row"), "_chunks")).drop("_chunks")
    dealt = stage(dealt, "dealt")
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(key, "_chunk").agg(F.count("*").alias("_n"))
    sizes = stage(sizes.select(key, "_chunk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")), "sizes")
    inside = F.row_number().over(Window.partitionBy(key, "_chunk").orderBy("_row")) - 1
    return dealt.withColumn("_inside", inside).join(sizes, [key, "_chunk"]).withColumn(rank, F.col("_before") + F.col("_inside")).drop(
        "_row", "_chunk", "_before", "_inside"
    )


@own_stages
def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Place every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    A document is its text's token ids and an end mark; NULL and empty texts are the mark
    alone. Documents longer than ``capacity`` are cut into pieces of that length, the last
    one shorter. Returns for each piece ``doc_id``, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit
    integers), ``sequence_id`` and ``offset`` (its place there; no gaps). Repeated rows are
    packed as often as they come. ``tokenizer_file`` defaults to word_bpe_49k.json in the
    folder TOKENIZER_DIR; it is read once and sent to the tasks.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = stage(rows.mapInArrow(_pieces(vocabulary, capacity), _PIECE_TYPE), "pieces")
    # At most ``capacity`` rows, whatever the input.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = docs.sparkSession.createDataFrame(
        plan_slots(counts, capacity),
        "length long, first_rank long, last_rank long, first_sequence long, per_sequence long, first_offset long",
    )
    ranked = stage(rank_within(pieces, "length", "rank"), "ranked")
    place = F.col("rank") - F.col("first_rank")
    return ranked.join(slots, (ranked["length"] == slots["length"]) & F.col("rank").between(F.col("first_rank"), F.col("last_rank"))).select(
        "doc_id", "piece", "start", ranked["length"], "ids_crc32",
        (F.col("first_sequence") + F.floor(place / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + place % F.col("per_sequence") * ranked["length"]).alias("offset"),
    )
