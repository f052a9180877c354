"""Document operators against brute-force versions, on small rows made for the tests."""

import hashlib
import os
import random
import re
import weakref
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from tradelens.llm import mixing, near_duplicates, packing, personal_data, repeated_passages, secrets, toxicity
from tradelens.llm.suffixes import common_prefixes, suffix_array
from tradelens.llm.trigrams import trigram_query

SCHEMA = "doc_id long, text string, source string, n_chars long, score string, label string, v long, size string"


def table(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, len(t or ""), "x", "y", 7, "z") for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, near copies, a shared passage, and odd rows."""
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    base = [" ".join(rng.choices(words, k=rng.randint(3, 120))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=110))
    rows = list(enumerate(base))
    for k in range(100, 160):
        near = rng.choice(base).split()
        near[rng.randrange(len(near))] = "changed"
        rows.append((k, " ".join(near)))
    rows += [(200 + k, f"{rng.choice(base)} {passage} end{k}") for k in range(10)]
    rows += [(300, base[0]), (300, base[0]), (301, None), (302, ""), (303, " \n\t"), (None, base[1]), (304, "One two"), (305, "one TWO"), (306, "a" * 3000)]
    return [(i, t, None if k % 9 == 0 else f"s{k % 4}") for k, (i, t) in enumerate(rows)]


def shingles(text):
    words = (text or "").encode().lower().split()
    n = min(5, len(words))
    return {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if n else set()


def components(rows):
    sets = [shingles(t) for _, t, _ in rows]
    parent = list(range(len(rows)))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                parent[root(a)] = root(b)
    least = defaultdict(list)
    for k, (i, _, _) in enumerate(rows):
        least[root(k)].append(i)
    return Counter((i, len(sets[k]), min((x for x in least[root(k)] if x is not None), default=None)) for k, (i, _, _) in enumerate(rows))


def test_near_duplicates_match_all_pairs(spark, texts, monkeypatch):
    expected = components(texts)
    for leaf in (near_duplicates.LEAF_SIZE, 4):  # small nodes, then branching and blocks
        monkeypatch.setattr(near_duplicates, "LEAF_SIZE", leaf)
        found = near_duplicates.near_duplicates(table(spark, texts)).collect()
        assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected
    kept = near_duplicates.without_near_duplicates(table(spark, texts))
    assert kept.columns == table(spark, texts).columns
    groups = {c for i, n, c in expected if n}
    assert kept.count() == len(groups) + 3  # and the rows without words


@pytest.mark.parametrize("passage_words", [130, 158])
def test_pairs_at_the_threshold_around_a_common_passage(spark, monkeypatch, passage_words):
    """Of pairs at exactly 0.75, at least 99 % are found though one passage fills most of every
    text and their nodes have to branch."""
    fresh = (f"u{k}" for k in range(10**6))

    def words(n):
        return [next(fresh) for _ in range(n)]

    passage, rows = words(passage_words), []
    for k in range(400):
        shared = words(172 - passage_words)  # 168 shingles in common, and 28 on either side
        rows += [(2 * k + side, " ".join([*passage, *shared, *words(28)]), "s") for side in (0, 1)]
    assert 100 * len(shingles(rows[0][1]) & shingles(rows[1][1])) == 75 * len(shingles(rows[0][1]) | shingles(rows[1][1]))
    monkeypatch.setattr(near_duplicates, "LEAF_SIZE", 16)
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(table(spark, rows)).collect()}
    assert all(c in (i, i - i % 2) for i, c in found.items())  # nothing else is linked
    assert sum(found[2 * k + 1] == 2 * k for k in range(400)) >= 396


def test_sets_that_share_many_nodes_are_paired_once(spark):
    sets, nodes = range(20), range(30)
    leaves = spark.createDataFrame([(n, v, v, 20) for n in nodes for v in sets], "node long, v long, label long, size long")
    bits = [0] * (near_duplicates.SKETCH_BITS // 64)
    sketches = spark.createDataFrame([(v, (9, bits)) for v in sets], "v long, me struct<n: long, bits: array<long>>")
    pairs = near_duplicates._cross_pairs(leaves, sketches, 75)
    assert Counter(map(tuple, pairs.collect())) == Counter((a, b) for a in sets for b in range(a + 1, 20))

    def last_join(plan):
        if plan.nodeName().endswith("Join"):
            return plan
        stage = plan.getClass().getSimpleName().endswith("QueryStageExec")
        return last_join(plan.plan() if stage else plan.children().head())

    join = last_join(pairs._jdf.queryExecution().executedPlan().executedPlan())
    assert join.metrics().apply("numOutputRows").value() == 190


def test_different_texts_stay_where_ids_are_missing_or_repeated(spark):
    rows = [(None, "one two three", "s"), (None, "four five six", "s"), (7, "red green blue", "s"), (7, "north south east", "s"), (8, "red green blue", "s")]
    kept = near_duplicates.without_near_duplicates(table(spark, rows)).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter((i, t) for i, t, _ in rows[:4])


def test_repeated_passages_match_counted_strings(spark, texts, monkeypatch):
    length = 120
    data = [(i, (t or "").encode()) for i, t, _ in texts]
    seen = Counter(b[k : k + length] for _, b in data for k in range(len(b) - length + 1))
    expected = Counter()
    for i, b in data:
        gone = np.zeros(len(b), dtype=bool)
        for k in range(len(b) - length + 1):
            if seen[b[k : k + length]] > 1:
                gone[k : k + length] = True
        kept = bytes(np.frombuffer(b, dtype=np.uint8)[~gone])
        expected[i, len(b), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()), hashlib.sha256(kept).hexdigest()] += 1
    for slices in (repeated_passages.SHARD_SLICES, 3):  # one shard for each gram, then several
        monkeypatch.setattr(repeated_passages, "SHARD_SLICES", slices)
        assert Counter(map(tuple, repeated_passages.repeated_passages(table(spark, texts), length).collect())) == expected
    cleaned = repeated_passages.without_repeated_passages(table(spark, texts), length)
    assert cleaned.columns == table(spark, texts).columns
    left = Counter((r.doc_id, hashlib.sha256((r.text or "").encode()).hexdigest()) for r in cleaned.collect())
    assert left == Counter((i, digest) for i, *_, digest in expected.elements())


def test_suffix_arrays_match_sorting():
    rng = random.Random(1)
    for turn in range(500):
        text = bytes(rng.choice(b"ab" if turn % 2 else b"abcd") for _ in range(rng.randint(1, 50)))
        array = np.frombuffer(text, dtype=np.uint8)
        order = suffix_array(array)
        assert order.tolist() == sorted(range(len(text)), key=lambda k: text[k:])
        prefixes = common_prefixes(array, order, np.array([0]), 100)
        for a, b in zip(order[:-1], order[1:], strict=True):
            n = int(prefixes[b])
            assert text[a : a + n] == text[b : b + n] and (text[a + n : a + n + 1] != text[b + n : b + n + 1] or max(a, b) + n == len(text))


def test_personal_data_matches_expressions(spark):
    def plain(text):
        found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
        for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
            digits = re.sub("[^0-9]", "", m[0])
            if 13 <= len(digits) <= 19 and personal_data.luhn(digits):
                found.append(("card", *m.span()))
        return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]

    # Made-up addresses and numbers.
    parts = ["a", "@", ".", "1", "29", "+", " ", "-", "(", "é", "a.b", "@x.y", "123.45.6.7", "4111 1111 1111 1111", "+1 234 567 89", "\n"]
    rng = random.Random(2)
    rows = [(k, "".join(rng.choices(parts, k=rng.randint(0, 14))), "s") for k in range(3000)] + [(-1, None, "s"), (-2, "1" * 50_000, "s")]
    given = {i: t or "" for i, t, _ in rows}
    for r in personal_data.find_personal_data(table(spark, rows)).collect():
        assert [(s.kind, s.start, s.end) for s in r.found if s.kind in personal_data.BASE_KINDS] == plain(given[r.doc_id])


def test_account_numbers_after_cues_in_any_case():
    anchors = personal_data._automaton()
    # Made-up numbers.
    cues = ["Account Number: ", "ACCOUNT NUMBER ", "account number ", "Account No. ", "Acct No ", "ACCOUNT NO: ", "Account Nr. ", "Customer ID: ", "User Id ", "\u0130 Customer ID #"]
    for cue in cues:
        assert ("account", len(cue), len(cue) + 8, "12345678") in personal_data.find_spans(f"{cue}12345678", anchors), cue
    assert ("account", 5, 20, "NO9386011117947") in personal_data.find_spans("IBAN NO9386011117947", anchors)


def test_secrets_match_expressions_and_are_redacted(spark):
    # Made-up credentials.
    parts = ["token", "Secret", "api_key", " = ", ":", '"', "abcdef123", "AKIA", "A1B2C3D4E5F6G7H8", "é", " ", "deadbeef" * 3, "x", "0f"]
    rng = random.Random(3)
    rows = [(k, "".join(rng.choices(parts, k=rng.randint(0, 9))), "s") for k in range(2000)] + [(-1, None, "s")]

    def plain(text):
        assign = r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 6]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])

    given = {i: t or "" for i, t, _ in rows}
    for r in secrets.find_secrets(table(spark, rows)).collect():
        assert [(s.start, s.order, s.end) for s in r.secrets if s.order < 3] == plain(given[r.doc_id])
    clean = {r.doc_id: r.text for r in secrets.redacted_documents(table(spark, rows)).collect()}
    assert clean[-1] is None and all(clean[i] == t for i, t in given.items() if i >= 0 and not plain(t))
    assert not any(plain(t) for t in clean.values() if t and secrets.REDACTED not in t)


def test_private_keys_are_redacted_whole(spark):
    # Made-up keys: random letters in the usual frame.
    rng = random.Random(8)
    lines = ["".join(rng.choices("ABCDEFGHabcdefgh01234567+/", k=64)) for _ in range(400)] + ["Zm9vYmE="]
    head, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    locked = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0123456789ABCDEF\n"
    body = "\n".join(lines)
    keys = [
        f"{head}\n{body}\n{end}", f"{head}\r\n{body}\r\n{end}".replace("\n", "\r\n"), f"{head}\n{locked}\n{body}\n{end}",
        f"{head}\\n" + "\\n".join(lines) + f"\\n{end}", f"{head} {' '.join(lines)} {end}",
        f"{head}\n{body}", f"{head}\n{locked}\n{body}", f"{head}\\n" + "\\n".join(lines), f"{head} {' '.join(lines)}",
    ]
    rows = [(k, f"before {key}\nafter it all", "s") for k, key in enumerate(keys)] + [(90, f"{head}\n{lines[0]}\n{lines[1][:9]}", "s")]
    clean = {r.doc_id: r.text for r in secrets.redacted_documents(table(spark, rows)).collect()}
    assert clean.pop(90) == secrets.REDACTED
    assert set(clean.values()) == {f"before {secrets.REDACTED}\nafter it all"}


def test_trigram_queries():
    assert trigram_query("[0-9a-f]{24,}") == []
    assert trigram_query("AKIA[A-Z0-9]+") == [[frozenset({"aki", "kia"})]]


def test_mix_reaches_targets(spark, texts):
    found = mixing.mix_sources(table(spark, texts)).collect()
    assert len(found) == len(texts) and found and all(r.taken <= 3 * r.size for r in found)
    sizes, taken, target = Counter(), Counter(), {}
    for r in found:
        sizes[r.target] += r.size
        taken[r.target] += r.taken
    largest = max(r.size for r in found)
    for t, n in Counter(r.target for r in {(x.source_size, x.target): x for x in found}.values()).items():
        assert abs(taken[t] - n * t) <= n * largest
    again = mixing.mix_sources(table(spark, texts)).collect()
    assert Counter((r.row_hash, r.copies) for r in again) == Counter((r.row_hash, r.copies) for r in found)


def test_targets_share_what_is_above_the_limit(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 100), ("c", 10), (None, 90)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 67.5, "b": 135.0, "c": 30.0, None: 67.5})


def test_tokens_of_words_match_those_of_whole_texts():
    """Random words of letters with odd small forms, digits and marks, with the real vocabulary."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng, words = random.Random(8), packing.WordTokens(tokenizer)
    for _ in range(3000):
        text = " ".join("".join(rng.choices("aBİıßéÉñǅΣ7.,!)\"*#&$%-'̇", k=rng.randint(1, 7))) for _ in range(4))
        ids = np.asarray(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        assert b"".join(words[w] for w in text.split(" ")) == ids, text


def test_packing_leaves_no_words_in_workers_that_go_on_to_other_work():
    vocabulary = Tokenizer(models.WordLevel({"one": 5, "?": 0}, unk_token="?")).to_str()
    words = packing.word_tokens(vocabulary)
    assert words["one"] and packing.word_tokens(vocabulary) is words
    for task in (toxicity._trigrams, near_duplicates._sketch(5)):
        kept = weakref.ref(packing.word_tokens(vocabulary))
        words = None
        list(task(iter([])))
        assert kept() is None


def test_packing_is_gapless_and_whole(spark, tmp_path):
    names = ["[unk]", "[end]", *"abc", "ab", "!"]
    tokenizer = Tokenizer(models.BPE(vocab={w: k for k, w in enumerate(names)}, merges=[("a", "b")], unk_token="[unk]"))
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Punctuation()])
    tokenizer.save(str(tmp_path / "words.json"))
    rng = random.Random(4)
    rows = [(k, " ".join(rng.choices(["ab", "Cab!", "a", "abc\nc"], k=rng.randint(0, 30))), "s") for k in range(200)] + [(900, None, "s")]
    found = packing.pack_documents(table(spark, rows), str(tmp_path / "words.json"), capacity=16).collect()
    for i, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in found if r.doc_id == i)
        assert pieces == [(k, at, len(ids[at : at + 16]), zlib.crc32(np.asarray(ids[at : at + 16], dtype="<u4").tobytes())) for k, at in enumerate(range(0, len(ids), 16))]
    filled = Counter()
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 16 and len(filled) <= sum(filled.values()) / 16 * 1.1 + 1


def test_toxicity_is_learned_and_sees_through_spelling(spark):
    # Invented words stand for insults.
    rng = random.Random(6)
    words = ["river", "stone", "garden", "window", "paper", "yellow", "morning", "table", "coffee", "letter"]
    rows = [(k, " ".join([*rng.choices(words, k=12), *(["grobnik"] if k % 5 == 0 else [])]), "s") for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(300)] + [(301, None)], "doc_id long, toxic int")
    odd = [(900, "stone gr0bn1k garden"), (901, "stone g r o b n i k garden"), (902, "stone groooobnik"), (903, "stone garden"), (904, None), (905, "")]
    found = {r.doc_id: r.predicted for r in toxicity.score_documents(table(spark, rows + [(i, t, "s") for i, t in odd]), labels).collect()}
    assert all(found[k] == int(k % 5 == 0) for k in range(300, 400))
    assert [found[i] for i, _ in odd] == [1, 1, 1, 0, 0, 0]


@pytest.mark.parametrize("disguise", ["t o t o", "t-o-t-o", "8o6o+i1", "8090+!1", "80g0+!|", "bogottil", "BOGOOTIL", "b.o.g.o.t.i.l", "bogo*il"])
def test_each_disguise_is_restored(disguise):
    # Invented words stand for insults, among invented text.
    rng = random.Random(7)
    words = ["river", "stone", "garden", "window", "paper", "yellow", "morning", "bogotil", "toto"]
    docs = [" ".join(rng.choices(words, k=50)).encode() for _ in range(50)]
    found = next(toxicity._trigrams(iter([pa.RecordBatch.from_pydict({"text": [d.decode() for d in docs]})])))
    counts = np.zeros(toxicity._SYMBOLS**3)
    counts[found.column(0).to_numpy()] = found.column(1).to_numpy()
    speller = toxicity.Speller(toxicity.costs_of(counts))
    restored = {w for t in toxicity.tokens_of(f"river {disguise} stone") for w in speller.words(t)}
    assert {"bogotil", "toto"} & restored
    assert speller.words("yellow") == ["yellow"] and speller.words("$1,000.50") == speller.words("2021") == []


def test_empty_tables(spark):
    none = table(spark, [(1, "x", "s")]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (near_duplicates.near_duplicates(none), repeated_passages.repeated_passages(none), mixing.mix_sources(none),
                   personal_data.find_personal_data(none), secrets.find_secrets(none), toxicity.score_documents(none, labels),
                   packing.pack_documents(none)):
        assert result.count() == 0
