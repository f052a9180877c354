"""Shards: equal counts, gapless slots and the same mix of sources everywhere."""

import tempfile
import zlib
from collections import Counter

from tradelens.llm.sharding import deal_to_shards, shard_report, write_shards

SCHEMA = "doc_id long, text string, source string, shard string, slot string, range long, rank int"


def documents(spark):
    """A source with most rows, small ones, one without a name, and odd rows."""
    rows = [(k, f"text {k}", "big" if k % 3 else f"s{k % 7}" if k % 2 else None) for k in range(3001)]
    rows += [(5000, None, "big"), (5001, "", ""), (5002, "é" * 20_000, ""), (None, None, None), (7, "text 7", "big"), (7, "text 7", "big")]
    return rows, spark.createDataFrame([(*r, "x", "y", 1, 2) for r in rows], SCHEMA)


def test_every_shard_has_the_mix_of_the_whole(spark):
    rows, table = documents(spark)
    for shards in (8, 3, 1):
        found = deal_to_shards(table, shards).collect()
        assert Counter((r.doc_id, r.text, r.source) for r in found) == Counter(rows)
        sizes = Counter(r.shard for r in found)
        assert set(sizes) == set(range(shards)) and max(sizes.values()) - min(sizes.values()) <= 1
        assert {(r.shard, r.slot) for r in found} == {(s, k) for s, n in sizes.items() for k in range(n)}
        sources = Counter(r.source for r in found)
        for (_, source), n in Counter((r.shard, r.source) for r in found).items():
            assert abs(n - sources[source] / shards) <= len(sources)
        # Any run of slots has the mix too, not only whole shards.
        half = Counter(r.source for r in found if r.shard == 0 and r.slot < sizes[0] / 2)
        assert abs(half["big"] - sources["big"] / shards / 2) <= len(sources)


def test_reruns_agree_and_seeds_differ(spark):
    _, table = documents(spark)
    places = lambda df, **options: Counter((r.doc_id, r.shard, r.slot) for r in deal_to_shards(df, **options).collect())
    assert places(table) == places(table.repartition(7)) != places(table, seed=1)


def test_few_and_no_documents(spark):
    _, table = documents(spark)
    assert sorted((r.shard, r.slot) for r in deal_to_shards(table.where("doc_id < 3")).collect()) == [(0, 0), (2, 0), (5, 0)]
    assert deal_to_shards(table.limit(0)).count() == 0


def test_report_and_files(spark):
    rows, table = documents(spark)
    found = shard_report(table).collect()
    sizes = {(r.doc_id, r.size, r.text_crc32, r.law, r.grown_shard) for r in found}
    assert sizes == {(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), "rows", None) for i, t, _ in rows}
    target = tempfile.mkdtemp(prefix="shards-") + "/out"
    write_shards(table, target)
    written = spark.read.parquet(target)
    assert Counter((r.doc_id, int(r.shard), r.slot) for r in written.collect()) == Counter((r.doc_id, r.shard, r.slot) for r in deal_to_shards(table).collect())
