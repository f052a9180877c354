"""Remove passages that occur more than once, by suffix arrays over shards.

A string of LENGTH bytes that starts at two places has the same smallest hashed gram at
both. Every text is therefore cut into slices that each hold the string starts with one
such gram; equal strings always stand in slices with the same gram, so slices are dealt to
shards by it and a gram that occurs once needs no further look. Slices that are equal as a
whole repeat in all their strings. The different ones of a gram go through the suffix
array of their shard, made by induced sorting, and its permuted common prefixes show which
strings repeat.

A gram that very many slices share is dealt to several shards. The distinct strings of
these slices then meet by hash, packed into a few rows per shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.shingles import mix, powers
from tradelens.llm.suffixes import common_prefixes, suffix_array
from tradelens.llm.tables import own_stages, stage

LENGTH = 400
GRAM = 64
SHARD_SLICES = 1500
PACKED_STRINGS = 200_000
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 2**64)


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position on."""
    if len(data) < length:
        return np.empty(0, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    n = len(data) - length + 1
    return mix((sums[length:] - sums[:n]) * powers(_INVERSE, len(data))[:n])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[: n - width + 1], left[width - 1 : n])


def slices(data: np.ndarray, length: int) -> Iterator[tuple[int, int, int, int]]:
    """(gram, first start, last start, times the gram occurs there) of each slice."""
    if len(data) < length:
        return
    grams, width = string_hashes(data, min(GRAM, length)), length - min(GRAM, length) + 1
    least = sliding_minimum(grams, width)
    cuts = np.flatnonzero(np.diff(least)) + 1
    for lo, hi in zip(np.r_[0, cuts], np.r_[cuts, len(least)], strict=True):
        for at in range(int(lo), int(hi), width):
            last = min(at + width, int(hi)) - 1
            times = int(np.count_nonzero(grams[at : last + width] == least[at]))
            yield int(least[at].astype(np.int64)), at, last, times


def _bytes(text: pa.Scalar) -> bytes:
    return text.as_buffer().to_pybytes() if text.is_valid else b""


def _measure(length: int):
    """Size and checksum of each text, and the grams of its slices."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_bytes(text) for text in batch.column("text")]
            found = [list(slices(np.frombuffer(t, dtype=np.uint8), length)) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_hash"), batch.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([hashlib.sha256(t).hexdigest() for t in texts]),
                 pa.array([[s[0] for s in f] for f in found], pa.list_(pa.int64())), pa.array([[s[3] for s in f] for f in found], pa.list_(pa.int64()))],
                ["row_hash", "doc_id", "n_bytes", "checksum", "grams", "times"],
            )

    return run


def _cut(length: int):
    """The slices of each text whose grams are wanted."""
    names = ["row_hash", "gram", "lo", "hi", "times", "content", "piece"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, text, wanted in zip(batch.column("row_hash").to_pylist(), batch.column("text"), batch.column("wanted").to_pylist(), strict=True):
                data, wanted = _bytes(text), set(wanted)
                for gram, lo, hi, times in slices(np.frombuffer(data, dtype=np.uint8), length):
                    if gram in wanted:
                        piece = data[lo : hi + length]
                        out.append((row, gram, lo, hi, times, hashlib.blake2b(piece, digest_size=16).digest(), piece))
            types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary())
            columns = list(zip(*out, strict=True)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return run


def _runs(starts: np.ndarray) -> list[tuple[int, int]]:
    """Consecutive numbers as (first, last)."""
    cuts = np.flatnonzero(np.diff(starts) > 1) + 1
    return [(int(part[0]), int(part[-1])) for part in np.split(starts, cuts) if len(part)]


def _compare(length: int, parts: int):
    """Repeated strings of a shard's slices, and the packed hashes of the strings of slices
    whose gram other shards hold too."""

    def run(shard: pa.Table) -> pa.Table:
        ids, spread = shard["slice"].to_numpy(), shard["spread"].to_numpy(zero_copy_only=False)
        pieces = [np.frombuffer(p.as_buffer(), dtype=np.uint8) for p in shard["piece"]]
        text, sizes = np.concatenate(pieces), np.array([len(p) for p in pieces])
        ends = np.cumsum(sizes)
        begins = ends - sizes
        order = suffix_array(text)
        prefixes = common_prefixes(text, order, begins, length + int(sizes.max()))
        owner = np.repeat(np.arange(len(pieces)), sizes)
        valid = np.arange(len(text)) + length <= ends[owner]
        group = np.empty(len(text), dtype=np.int64)
        group[order] = np.cumsum(prefixes[order] < length)
        members = np.bincount(group[valid], minlength=int(group.max()) + 1)
        repeated = valid & (members[group] > 1)
        rows = [(int(ids[k]), lo, hi, None, None, None) for k in np.unique(owner[repeated])
                for lo, hi in _runs(np.flatnonzero(repeated[begins[k] : ends[k]]))]
        open_starts = np.flatnonzero(valid & spread[owner])
        if len(open_starts):
            once = open_starts[np.unique(group[open_starts], return_index=True)[1]]
            hashes = string_hashes(text, length)[once]
            part = (hashes % np.uint64(parts)).astype(np.int64)
            places = np.stack([ids[owner[once]], once - begins[owner[once]]], axis=1)
            for p in np.unique(part):
                rows.append((None, None, None, int(p), hashes[part == p].tobytes(), places[part == p].tobytes()))
        types = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary())
        return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["slice", "lo", "hi", "part", "hashes", "places"])

    return run


def _meet(packed: pa.Table) -> pa.Table:
    """Strings whose hashes come from more than one shard."""
    hashes = np.concatenate([np.frombuffer(h.as_buffer(), dtype=np.uint64) for h in packed["hashes"]])
    places = np.concatenate([np.frombuffer(p.as_buffer(), dtype=np.int64) for p in packed["places"]]).reshape(-1, 2)
    _, which, times = np.unique(hashes, return_inverse=True, return_counts=True)
    places = places[times[which] > 1]
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    rows = [(int(own[0, 0]), lo, hi) for own in np.split(places, np.flatnonzero(np.diff(places[:, 0])) + 1) if len(own) for lo, hi in _runs(own[:, 1])]
    return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int32(), pa.int32()))], ["slice", "lo", "hi"])


def _remove(length: int, with_text: bool):
    """Counts and checksum of what is left of each text, and on request its whole characters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, spans, sums, left = [], [], [], []
            for text, starts in zip(batch.column("text"), batch.column("starts").to_pylist(), strict=True):
                data = np.frombuffer(_bytes(text), dtype=np.uint8)
                change = np.zeros(len(data) + 1, dtype=np.int64)
                for s in starts:
                    change[s["lo"]] += 1
                    change[s["hi"] + length] -= 1
                gone = np.cumsum(change[:-1]) > 0
                removed.append(int(gone.sum()))
                spans.append(int(np.count_nonzero(np.diff(gone, prepend=False) & gone)))
                kept = data[~gone].tobytes()
                sums.append(hashlib.sha256(kept).hexdigest())
                left.append(kept.decode("utf-8", "ignore") if with_text else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_hash"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(sums), pa.array(left, pa.string())],
                ["row_hash", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    return run


def _outcomes(docs: DataFrame, length: int, with_text: bool = False) -> tuple[DataFrame, DataFrame]:
    """Size and checksum of each row, and what is left of each distinct text by its checksum.
    A text that other rows repeat as a whole has ``copies`` above 1."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = rows.withColumn("row_hash", F.xxhash64("doc_id", "text"))
    kinds = "row_hash long, doc_id long, n_bytes long, checksum string, grams array<long>, times array<long>"
    measured = stage(rows.mapInArrow(_measure(length), kinds), "measured")

    # Of equal texts, one stands for all.
    texts = measured.groupBy("checksum").agg(F.count("*").alias("copies"), F.min("row_hash").alias("row_hash"))
    texts = stage(texts, "texts")
    single = measured.join(texts.select("row_hash"), "row_hash", "left_semi").dropDuplicates(["row_hash"])
    grams = single.select("row_hash", F.explode(F.arrays_zip("grams", "times")).alias("g")).select("row_hash", "g.grams", "g.times")
    grams = stage(grams.toDF("row_hash", "gram", "times"), "grams")
    common = stage(grams.groupBy("gram").agg(F.sum("times").alias("n")).where("n > 1").select("gram"), "common")
    wanted = grams.join(common, "gram").groupBy("row_hash").agg(F.collect_set("gram").alias("wanted"))
    held = rows.select("row_hash", "text").join(stage(wanted, "wanted"), "row_hash").dropDuplicates(["row_hash"])
    held = stage(held, "held")

    kinds = "row_hash long, gram long, lo int, hi int, times long, content binary, piece binary"
    cut = stage(held.mapInArrow(_cut(length), kinds).withColumn("slice", F.monotonically_increasing_id()), "slices")
    contents = cut.groupBy("gram", "content").agg(F.count("*").alias("n"), F.min("slice").alias("slice"), F.max("times").alias("times"))
    contents = stage(contents, "contents")
    kinds_of = contents.groupBy("gram").agg(F.count("*").alias("contents"), F.max("times").alias("most"))
    compared = contents.join(stage(kinds_of.where("contents > 1 OR most > 1"), "kinds"), "gram")
    salts = F.ceil(F.col("contents") / SHARD_SLICES)
    compared = stage(
        compared.select("slice", "gram", (salts > 1).alias("spread"), F.pmod(F.xxhash64("content"), salts).alias("salt"), "contents"), "compared"
    )
    total = compared.agg(F.count("*").alias("n"), F.count_if("spread").alias("spread")).first()
    shard = F.pmod(F.xxhash64("gram", "salt"), F.lit(total["n"] // SHARD_SLICES + 1)).alias("shard")
    parts = total["spread"] * length // PACKED_STRINGS + 1
    sharded = cut.select("slice", "piece").join(compared.select("slice", "spread", shard), "slice")
    found = sharded.groupBy("shard").applyInArrow(_compare(length, parts), "slice long, lo int, hi int, part long, hashes binary, places binary")
    found = stage(found, "found")
    met = found.where("part IS NOT NULL").groupBy("part").applyInArrow(_meet, "slice long, lo int, hi int")
    inside = found.where("part IS NULL").select("slice", "lo", "hi").unionByName(met)

    copied = contents.where("n > 1").select("gram", "content")
    places = cut.select("row_hash", "slice", "gram", "content", F.col("lo").alias("at"), F.col("hi").alias("until"))
    starts = places.join(copied, ["gram", "content"]).select("row_hash", F.col("at").alias("lo"), F.col("until").alias("hi")).unionByName(
        places.join(inside, "slice").select("row_hash", (F.col("at") + F.col("lo")).alias("lo"), (F.col("at") + F.col("hi")).alias("hi"))
    )
    starts = stage(starts.groupBy("row_hash").agg(F.collect_list(F.struct("lo", "hi")).alias("starts")), "starts")
    kinds = "row_hash long, n_removed long, n_spans long, kept_sha256 string, kept string"
    cleaned = stage(held.select("row_hash", "text").join(starts, "row_hash").mapInArrow(_remove(length, with_text), kinds), "cleaned")
    return measured, stage(texts.join(cleaned, "row_hash", "left").drop("row_hash"), "outcome")


@own_stages
def repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left of every row of ``docs`` (``doc_id``, ``text``; other columns are ignored)
    without the bytes of strings of ``length`` bytes that start at another place too.

    Texts count as UTF-8 bytes and strings never cross rows. All places of a repeated
    string are removed. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken
    removed runs) and ``kept_sha256`` (of the remaining bytes). NULL and empty texts have 0
    bytes; equal texts, repeated rows included, lose everything if they are long enough.
    """
    measured, outcome = _outcomes(docs, length)
    whole = (F.col("copies") > 1) & (F.col("n_bytes") >= length)
    return measured.select("doc_id", "n_bytes", "checksum").join(outcome, "checksum").select(
        "doc_id", "n_bytes",
        F.when(whole, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(whole, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(whole, F.lit(hashlib.sha256(b"").hexdigest())).otherwise(F.coalesce("kept_sha256", "checksum")).alias("kept_sha256"),
    )


@own_stages
def without_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with the repeated passages taken out of ``text``; rows and columns are otherwise
    unchanged. A character of which a passage covers some bytes goes as a whole. Texts that
    other rows repeat become empty if they are long enough; NULL stays NULL."""
    _, outcome = _outcomes(docs, length, with_text=True)
    left = outcome.select(F.col("checksum").alias("_checksum"), F.col("copies").alias("_copies"), F.col("kept").alias("_kept"))
    text = F.col("text").cast("string")
    joined = docs.withColumn("_checksum", F.sha2(text.cast("binary"), 256)).join(left, "_checksum", "left")
    whole = (F.col("_copies") > 1) & (F.octet_length(text) >= length)
    return joined.withColumn("text", F.when(whole, "").otherwise(F.coalesce("_kept", text))).select(*docs.columns)
