"""Operators over small made-up texts, checked against plain versions of what they compute."""

import hashlib
import os
import random
import time
import zlib
from collections import Counter
from functools import cache
from math import log, log10
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rowforge.llm import (
    decontamination,
    frames,
    line_cleaning,
    packing,
    personal_data,
    quality,
    repeats,
    simhash,
    suffix_tree,
    token_counts,
    tokenizers,
    toxicity,
)
from rowforge.session import shared_root

DOCUMENTS = "doc_id long, text string, row_key string, score double"


@pytest.fixture()
def documents(spark, scratch):
    """Store rows of (doc_id, text) as a table that also has columns named like the operators' own."""

    def make(rows):
        path = f"{scratch}/documents-{len(rows)}"
        spark.createDataFrame([(i, t, "kept", 0.5) for i, t in rows], DOCUMENTS).write.parquet(path)
        return spark.read.parquet(path)

    return make


LETTERS = "abcdefgh"


def words(rng, count, letters=LETTERS):
    return [rng.choice(letters) + rng.choice(letters) for _ in range(count)]


def odd_rows():
    """Nulls, empty and repeated rows, a text without words, and a long one."""
    text = " ".join(words(random.Random(1), 80))
    return [(None, None), (None, text), (1, ""), (2, " \t\n"), (3, text), (3, text), (4, text + " end"), (5, "x " * 30_000)]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"])
def test_parts_of_a_text_give_the_ids_of_the_whole(name):
    rng = random.Random(2)
    bits = [" ", "  ", "\n", "\t", "a", "The", "'s", "▁", "<s>", "<|endoftext|>", "é", "́", "İ", "Σ", "　", "1", "!", ".", "\r\n"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    whole = tokenizers.load(tokenizer(name)).encode(texts)
    assert token_counts.token_lengths(texts, tokenizer(name)) == [len(ids) for ids in whole]


def test_token_counts_of_odd_rows(documents):
    got = token_counts.with_token_counts(documents(odd_rows()), tokenizer("piece_bpe_32k.model")).collect()
    assert sorted((r["n_bytes"], r["n_tokens"]) for r in got)[:2] == [(0, 0), (0, 0)]
    assert len(got) == 8 and {r["row_key"] for r in got} == {"kept"}


def test_certain_personal_data():
    # made-up contact data
    text = "a.b@c.example.org, 10.0.0.255 and 10.0.0.256; 4111 1111-1111 1111 but not 4111111111111112; +1 (555) 010-9999"
    found = [(kind, text[a:b]) for kind, a, b in personal_data.certain_spans(text)]
    assert found == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]


def test_personal_data_is_masked_and_other_text_stays(documents):
    # made-up secrets and addresses
    rows = [(i, f"see token = \"f3{i:02}42922ed182bdea6e\" or mail x{i}@y.example.com now") for i in range(30)]
    docs = documents([*rows, (98, "nothing here = ordinarywords"), (99, None)])
    model = personal_data.fit_spans(docs)
    got = {r["doc_id"]: r["text"] for r in personal_data.without_personal_data(docs, model).collect()}
    assert got[3] == 'see token = "<secret>" or mail <email> now'
    assert got[98] == "nothing here = ordinarywords" and got[99] is None


def test_a_long_secret_is_masked_to_its_end(documents):
    # made-up secrets: most are short, one is as long as a signed web token
    digits = hashlib.sha256(b"made up").hexdigest()[:20]
    long = "eyJh." + "".join(f"{digits[i % 20]}xY" for i in range(300))
    docs = documents([*[(i, f'see token = "f3{i:02}{digits}" now') for i in range(30)], (99, f"see token={long} now")])
    got = personal_data.without_personal_data(docs, personal_data.fit_spans(docs)).where("doc_id = 99").first()
    assert got["text"] == "see token=<secret> now"


def test_line_measures_equal_a_plain_count(documents):
    rng = random.Random(3)
    rows = [(i, "\n".join(" ".join(words(rng, rng.randint(0, 9), "ab#")) for _ in range(rng.randint(0, 12)))) for i in range(60)]
    for r in line_cleaning.line_cleaned(documents(rows)).collect():
        split = r["text"].split()
        lines = [line for line in r["text"].split("\n") if line.strip()]
        seen = Counter(zip(split, split[1:], split[2:]))
        again = {i + k for i in range(len(split) - 2) if seen[tuple(split[i : i + 3])] > 1 for k in range(3)}
        assert (r["n_words"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(split), r["text"].count("#"), len(lines) - len(set(lines)), len(again),
        )


def test_failing_lines_go_and_documents_of_them_are_rejected(documents):
    prose = " ".join(f"word{i}" for i in range(60)) + "."
    menu = "Home | Shop | News | Help"
    got = {r["doc_id"]: r for r in line_cleaning.line_cleaned(documents([(1, f"{menu}\n{prose}"), (2, "\n".join([menu] * 20)), (3, None)])).collect()}
    assert got[1]["clean_text"] == prose and got[1]["kept"]
    assert not got[2]["kept"] and not got[3]["kept"]


def test_items_are_found_inside_long_documents(spark, documents):
    rng = random.Random(4)
    items = [" ".join(f"w{rng.randint(0, 10**6)}" for _ in range(n)) for n in (6, 25, 60, 200)]
    rows = [(i, " ".join([*words(rng, rng.randint(0, 4000)), item.upper(), *words(rng, 3000)])) for i, item in enumerate(items)]
    docs = documents([*rows, *[(i + 10, t) for i, t in odd_rows() if i]])
    table = spark.createDataFrame([*enumerate(items), (8, ""), (9, None)], "item_id long, text string")
    found = decontamination.contained_items(docs, table, "doc_id").collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 0), (1, 1), (2, 2), (3, 3)]
    assert decontamination.without_test_items(docs, table).count() == docs.count() - 4


def plain_tree(training):
    """Chance of a word after a context, from the longest context of up to two words worth holding."""
    seen = [[*text.split(), None] for text in training]
    grams = Counter(tuple(w[i : i + k]) for w in seen for k in (1, 2, 3) for i in range(len(w) - k + 1))
    vocabulary = [g[0] for g in grams if len(g) == 1]
    scale = sum(map(len, seen)) + 0.5 * (len(vocabulary) + 1)

    @cache
    def judged(context):
        after = {g[-1]: n for g, n in grams.items() if n >= suffix_tree.MIN_COUNT and len(g) > 1 and g[:-1] == context}
        total, known = grams[context] + suffix_tree.PRIOR, sum(after.values())
        back = (total - known) / total
        changed = {w: n / total + back * chance(context[1:], w) for w, n in after.items()}
        gain = sum(n * log(changed[w] / chance(context[1:], w)) for w, n in after.items()) + (grams[context] - known) * log(back)
        return (changed, back) if after and gain >= suffix_tree.MIN_GAIN else ({}, 1.0)

    def chance(context, word):
        if not context:
            return (grams[(word,)] + 0.5) / scale
        changed, back = judged(context)
        return changed[word] if word in changed else back * chance(context[1:], word)

    return chance, vocabulary


@pytest.mark.parametrize("common", [suffix_tree.MAX_COMMON_RUNS, 12])
def test_tree_scores_equal_a_plain_tree(documents, common, monkeypatch):
    monkeypatch.setattr(suffix_tree, "MAX_COMMON_RUNS", common)
    rng = random.Random(21)
    vocabulary = words(rng, 9)
    rows = [(i, " ".join(rng.choices(vocabulary, range(1, 10), k=rng.randrange(12)))) for i in range(60)]
    rows += [(i, " ".join([*vocabulary, f"only{i // 2}", *vocabulary[::-1]])) for i in range(60, 70)]
    docs = documents([*rows, (99, f"unseen {vocabulary[0]} {vocabulary[1]} unseen"), (100, None)]).select("doc_id", "text")
    chance, known = plain_tree([text for _, text in rows])
    contexts = [(), *((w,) for w in vocabulary), tuple(vocabulary[:2])]
    assert all(abs(sum(chance(c, w) for w in known) + chance(c, "unseen") - 1) < 1e-9 for c in contexts)
    for row in suffix_tree.with_scores(docs, docs.where("doc_id < 99")).collect():
        text = [*dict(rows).get(row["doc_id"], f"unseen {vocabulary[0]} {vocabulary[1]} unseen" if row["doc_id"] == 99 else "").split(), None]
        plain = sum(log10(chance(tuple(text[max(0, i - 2) : i]), word)) for i, word in enumerate(text))
        assert abs(row["score"] - plain) < 1e-6, row


def test_the_tree_grows_with_the_texts_and_knows_what_it_read_twice(documents):
    rng = random.Random(22)
    texts = [" ".join(words(rng, 60)) for _ in range(40)]
    docs = documents([*enumerate(texts), (50, texts[0]), (51, texts[1])]).select("doc_id", "text")
    got = {r["doc_id"]: r["score"] / r["n_tokens"] for r in suffix_tree.with_scores(docs, docs).collect()}
    assert min(got[i] for i in (0, 1, 50, 51)) > max(got[i] for i in range(2, 40)) + 0.5


def test_steps_leave_neither_tables_nor_shuffle_files(spark, documents):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("\n").split("\n") if "shuffle_" in name}

    before = shuffled()
    frames.saved(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count(), "counted")
    deadline = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < deadline:  # Spark removes them in the background
        time.sleep(0.1)
    assert not shuffled() - before

    docs = documents([(i, "a b c a b c") for i in range(9)]).select("doc_id", "text")
    counts = suffix_tree.word_counts(docs)
    assert suffix_tree.fit_tree(docs, counts, 9, 60.0).count()
    steps = Path(shared_root(spark).removeprefix("file:")) / "rowforge-runs" / "suffix_tree_steps"
    assert not list(steps.rglob("*.parquet"))


def test_runs_are_taken_from_few_texts_at_a_time(monkeypatch):
    taken = []
    monkeypatch.setattr(suffix_tree, "utf8_texts", lambda column, plain=suffix_tree.utf8_texts: taken.append(len(column)) or plain(column))
    texts = pa.RecordBatch.from_pydict({"text": [f"word {i} and more" for i in range(3000)]})
    runs = list(suffix_tree._runs(iter([texts])))
    assert sum(inside.sum() for _, inside in runs) == 12_000 and sum(taken) == 3000 and max(taken) <= 500


def test_scores_of_odd_rows_and_without_training_texts(documents):
    docs = documents(odd_rows()).drop("score")
    assert suffix_tree.with_scores(docs, docs).count() == 8
    bare = suffix_tree.with_scores(docs, docs.where("false")).where("doc_id = 1").first()
    assert (bare["n_tokens"], bare["n_known"], bare["train_tokens"], bare["base_score"]) == (1, 0, 0, 0.0)


def test_toxic_words_are_learned_from_neighbours(spark, documents):
    rng = random.Random(6)
    rows = [(i, " ".join(words(rng, 40) + ["nastyword"] * (i % 4 == 0))) for i in range(400)]  # made-up insult
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    docs = documents([*rows, (900, None)]).drop("score")
    got = {r["doc_id"]: r["score"] for r in toxicity.with_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()}
    assert all((got[i] >= toxicity.TOXIC) == (i % 4 == 0) for i in range(400)) and got[900] < toxicity.TOXIC


def test_rare_insults_count_and_every_text_has_evidence(spark, documents):
    rng = random.Random(12)
    # made-up insult that only a few labelled texts hold
    rows = [(i, " ".join(words(rng, 40) + ["nastyword"] * (i % 4 == 0) + ["rareslur"] * (i % 80 == 1))) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0 or i % 80 == 1)) for i in range(400)], "doc_id long, toxic int")
    docs = documents([*rows, (900, " ".join([*words(rng, 40), "rareslur"]))]).drop("score")
    got = {r["doc_id"]: r for r in toxicity.with_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()}
    assert all(r["evidence"] for r in got.values()) and got[900]["score"] >= toxicity.TOXIC


def test_nearest_examples_equal_a_full_search():
    rng = np.random.default_rng(7)
    terms = [f"t{i}" for i in range(30)]
    examples = [{terms[t]: int(rng.integers(1, 4)) for t in rng.choice(30, 3, replace=False)} for _ in range(500)]
    index = toxicity.Index(terms, rng.random(30) + 1, examples, list(range(500)), rng.random(500) < 0.5)
    for query in examples[:40]:
        vector = index.vector(query)
        _, near = index.nearest(vector)
        every = sorted((sum(w * index.vector(e).get(t, 0) for t, w in vector.items()) for e in examples), reverse=True)
        assert np.allclose(near, every[: toxicity.NEIGHBOURS])


def test_texts_are_taken_as_they_are_searched_for():
    index = toxicity.Index(["a", "b"], np.ones(2), [{"a": 1}, {"b": 1}], [1, 2], np.array([True, False]))
    taken = []
    texts = (taken.append(i) or {"a": 1} for i in range(10 * toxicity.BATCH))
    scores = index.scores(texts)
    next(scores)
    assert len(taken) == toxicity.BATCH and len(list(scores)) == 10 * toxicity.BATCH - 1


def test_words_are_taken_apart_once_and_texts_searched_for_by_number(monkeypatch):
    taken = []
    monkeypatch.setattr(toxicity, "word_terms", lambda word, plain=toxicity.word_terms: taken.append(word) or plain(word))
    monkeypatch.setattr(toxicity, "COMMON_TERMS", 2)
    terms = ["same", "plain", "nasty", "nast*", "words", "word*", "plai*"]
    examples = [{"same": 1, "plain": 2}, {"same": 1, "nasty": 1, "nast*": 1}, {"words": 3, "word*": 3}]
    index = toxicity.Index(terms, np.arange(1.0, 8.0), examples, [1, 2, 3], np.array([False, True, False]))
    numbered = [index.words.counts(text) for text in [b"Same, nasty nasty unknown", b"plain words"] * 50]
    assert sorted(taken) == [b"Same,", b"nasty", b"plain", b"unknown", b"words"]
    named = [{"same": 1, "nasty": 2, "nast*": 2}, {"plain": 1, "plai*": 1, "words": 1, "word*": 1}] * 50
    (chances, evidence), (plain_chances, plain_evidence) = (zip(*index.scores(texts)) for texts in (numbered, named))
    assert np.allclose(chances, plain_chances) and evidence == plain_evidence


@pytest.mark.parametrize("large_bucket", [simhash.LARGE_BUCKET, 1])
def test_links_connect_all_fingerprints_within_the_distance(spark, large_bucket):
    rng = random.Random(8)
    values = {0}
    while len(values) < 120:
        values.add(rng.choice(sorted(values)) ^ sum(1 << rng.randrange(64) for _ in range(rng.choice([1, 2, 4, 5, 9]))) & (1 << 64) - 1)
    prints = np.array(sorted(values), np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 4
    group = np.arange(len(prints))
    while not (lower := np.where(near, group, 999).min(1)).tolist() == group.tolist():
        group = lower
    frame = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    links = simhash.fingerprint_links(frame, large_bucket=large_bucket)
    roots = {r["node"]: r["root"] for r in simhash.components(links).collect()}
    found = [roots.get(p, p) for p in prints.view(np.int64).tolist()]
    assert len(set(zip(found, group.tolist()))) == len(set(found)) == len(set(group.tolist()))


@pytest.mark.parametrize("large_bucket", [simhash.LARGE_BUCKET, 1])
def test_fingerprints_are_not_linked_by_broadcast(spark, capsys, large_bucket):
    prints = frames.saved(spark.range(3000).selectExpr("xxhash64(id div 2) ^ id % 2 as fingerprint"), "prints")
    simhash.fingerprint_links(prints, large_bucket=large_bucket).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line and "Inner" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_rows_keep_their_key_when_files_are_dealt_anew(spark, scratch):
    spark.range(1200).repartition(12).write.parquet(f"{scratch}/rows")
    keyed, key = frames.with_row_key(spark.read.parquet(f"{scratch}/rows"))
    passes = []
    try:
        for size in ("128m", "1k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            passes.append({r["id"]: r[key] for r in keyed.select("id", key).collect()})
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert passes[0] == passes[1] and len(set(passes[0].values())) == 1200


def test_one_document_of_each_group_stays(documents):
    kept = simhash.one_per_group(documents(odd_rows()))
    rows = [(r["doc_id"], len((r["text"] or "").split())) for r in kept.collect()]
    assert (1, 0) in rows and sum(n == 0 for _, n in rows) == 1
    assert sum(n == 80 for _, n in rows) == 1 and kept.columns == ["doc_id", "text", "row_key", "score"]


def test_repeated_windows_are_removed_exactly(documents):
    rng = random.Random(9)
    passages = [words(rng, rng.randint(40, 120), "abc") for _ in range(12)] + [["a"] * 60, ["a", "b"] * 40]
    rows = []
    for i in range(150):
        text = []
        for _ in range(rng.randint(0, 4)):
            passage = rng.choice(passages)
            text += passage[rng.randint(0, len(passage)) :] + words(rng, rng.randint(0, 20), "abc")
        rows.append((i, " ".join(text)))
    first = {}
    for i, text in rows:
        split = text.split()
        for k in range(len(split) - 49):
            first.setdefault(tuple(split[k : k + 50]), i)
    got = {r["doc_id"]: r for r in repeats.without_repeats(documents(rows)).collect()}
    for i, text in rows:
        split = text.split()
        gone = {k + j for k in range(len(split) - 49) if first[tuple(split[k : k + 50])] < i for j in range(50)}
        assert got[i]["text"] == " ".join(w for k, w in enumerate(split) if k not in gone)
        assert got[i]["n_removed"] == len(gone)


def test_ranking_tells_held_out_quality(spark, documents):
    rng = random.Random(10)
    rows = [(i, " ".join(words(rng, 90)) + "." if i % 3 else "*** ".join(words(rng, 90))) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    docs = documents([*rows, (900, None)]).drop("score")
    scored = quality.with_quality(docs, quality.learn_quality(docs, labels)).collect()
    assert all((r["score"] >= quality.GOOD) == (r["doc_id"] % 3 > 0) for r in scored if r["doc_id"] < 900)


def test_ranking_weighs_every_match_of_a_good_with_a_bad_document(spark, documents):
    rng = random.Random(12)
    rows = [(i, "! ".join(words(rng, rng.randint(5, 90))) + "|" * rng.randint(0, 9)) for i in range(160)]
    good = {i: rng.random() < 0.3 + 0.5 * (len(text) > 250) for i, text in rows}
    labels = spark.createDataFrame([(i, int(g)) for i, g in good.items()], "doc_id long, quality int")
    ranking = quality.learn_quality(documents(rows), labels)
    learned = [(i, text) for i, text in rows if zlib.crc32(str(i).encode()) % 4 != 2]
    x = np.array([quality.text_features(text.encode()) for _, text in learned])
    x = (np.hstack([x, np.sqrt(x)]) - ranking.middle) / ranking.spread
    side = np.array([good[i] for i, _ in learned])
    strength = x @ ranking.weights
    lose = 1 / (1 + np.exp(strength[side][:, None] - strength[~side]))
    slope = (lose[..., None] * (x[side][:, None] - x[~side])).mean((0, 1)) - 1e-3 * ranking.weights
    assert abs(slope).max() < 5e-4  # the loss over all matches is at its least
    assert np.isclose(ranking.threshold, np.sort(strength)[(~side).sum() - 1 :][:2].mean())


def test_packed_pieces_hold_every_id_once_and_fit(documents):
    rng = random.Random(11)
    docs = documents([*odd_rows(), *[(i, " ".join(words(rng, rng.randint(0, 900)))) for i in range(100, 400)]])
    path = tokenizer("word_bpe_49k.json")
    pieces = packing.token_pieces(docs.where("doc_id >= 100").select("doc_id", "text"), path).collect()
    model = tokenizers.load(path)
    texts = {r["doc_id"]: r["text"] for r in docs.where("doc_id >= 100").collect()}
    for i, text in texts.items():
        own = sorted((p["start"], bytes(p["ids"])) for p in pieces if p["doc_id"] == i)
        assert np.frombuffer(b"".join(ids for _, ids in own), "<u4").tolist() == [*model.encode([text])[0], packing.END_ID]
    packed = packing.packed_documents(docs, path).collect()
    fill = Counter()
    for p in sorted(packed, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == fill[p["sequence_id"]]
        fill[p["sequence_id"]] += p["length"]
    assert max(fill.values()) <= 4096 and sum(fill.values()) > 0.9 * 4096 * len(fill)


def test_empty_tables_give_empty_results(spark, documents):
    docs = documents([(1, "x")]).where("false").drop("score")
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    path = tokenizer("word_bpe_49k.json")
    for found in (
        simhash.one_per_group(docs),
        repeats.without_repeats(docs),
        decontamination.without_test_items(docs, items),
        personal_data.without_personal_data(docs, personal_data.fit_spans(docs)),
        quality.with_quality(docs, quality.learn_quality(docs, labels)),
        toxicity.with_toxicity(docs, toxicity.learn_toxicity(docs, labels)),
        suffix_tree.with_scores(docs, docs),
        line_cleaning.line_cleaned(docs),
        packing.packed_documents(docs, path),
    ):
        assert found.count() == 0


def test_checksums_do_not_depend_on_spacing(documents):
    got = repeats.without_repeats(documents([(1, " a \n b\t")])).first()
    assert hashlib.sha256(got["text"].encode()).hexdigest() == hashlib.sha256(b"a b").hexdigest()
