"""The pipeline from documents to packed sequences, on small invented tables."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import corpus_pipeline
from tradelens.llm.tables import own_stages, stage

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, size string, row_hash long, copies int"
LABELS = "doc_id long, quality int, toxic int"


def write(spark, folder, rows, labels):
    full = [(i, t, "en", s, len(t or ""), 0.5, "x", 7, 3) for i, t, s in rows]
    spark.createDataFrame(full, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    rng = random.Random(9)
    words = [f"{a}{b}" for a in ("river", "stone", "garden", "paper", "table") for b in ("s", "ed", "ing", "er", "ly", "let")]
    rows = [(k, " ".join(rng.choices(words, k=40)), f"s{k % 3}") for k in range(240)]
    # An invented word stands for an insult, and the password is made up.
    rows = [(i, f"{t} grobnik" if i % 5 == 0 else t, s) for i, t, s in rows]
    rows += [(1000, rows[1][1], "s0"), (1000, rows[1][1], "s0"), (1001, f"{rows[2][1]} more", "s1"), (1002, "password = hunter2hunter2 here", None)]
    rows += [(1003, None, "s0"), (1004, "", None), (None, "words without an id", "s2"), (None, None, None)]
    folder = write(spark, f"file:{tmp_path}", rows, [(k, 1, int(k % 5 == 0)) for k in range(240)] + [(None, None, None)])

    docs, kept = corpus_pipeline.read_table(spark, folder, "documents"), {}
    for name, step in corpus_pipeline.STAGES:
        given, docs = docs, stage(step(spark, docs, folder), "step")
        kept[name] = docs.collect()
        assert name == "packing" or docs.schema.names == given.schema.names
    clean = Counter(r[0] for r in rows if not (r[0] is not None and r[0] < 240 and r[0] % 5 == 0))
    assert Counter(r.doc_id for r in kept["toxicity"]) == clean
    ids = Counter(r.doc_id for r in kept["near duplicates"])
    assert ids[1] + ids[1000] == 1 and ids[2] + ids[1001] == 1
    assert ids[None] == 2 and set(clean) - set(ids) <= {1, 2, 1000, 1001}
    assert len(kept["secrets"]) == len(kept["near duplicates"]) and not any("hunter2" in (r.text or "") for r in kept["secrets"])
    mixed = {(r.doc_id, r.text) for r in kept["source mix"]}
    assert mixed <= {(r.doc_id, r.text) for r in kept["secrets"]}
    filled = Counter()
    for r in sorted(kept["packing"], key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert sum(r.piece == 0 for r in kept["packing"]) == len(kept["source mix"]) and max(filled.values()) <= 4096


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, f"file:{tmp_path}", [], [])).count() == 0


def test_operators_in_two_threads_keep_their_own_tables(spark):
    @own_stages
    def doubled(n):
        rows = spark.range(n)
        for _ in range(3):
            rows = stage(rows.selectExpr("id * 2 AS id"), "doubled")
        return rows

    with ThreadPoolExecutor(4) as pool:
        sums = list(pool.map(lambda n: doubled(n).selectExpr("sum(id)").first()[0], range(2, 10)))
    assert sums == [8 * n * (n - 1) // 2 for n in range(2, 10)]
