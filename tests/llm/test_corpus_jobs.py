"""Near duplicates by overlap, lexical search and token alignment against plain versions, and clashing columns in all operators."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from rowforge.llm import (
    decontamination,
    lexical_search,
    line_cleaning,
    packing,
    personal_data,
    quality,
    repeats,
    set_overlap,
    simhash,
    suffix_tree,
    token_alignment,
    token_counts,
    toxicity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture()
def stored(spark, scratch):
    def make(rows, name="documents", schema="doc_id long, text string"):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
        return spark.read.parquet(f"{scratch}/{name}.parquet")

    return make


def varied(rng, text, changes):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def overlap_rows():
    rng = random.Random(11)
    base = [" ".join(f"w{rng.randrange(5000)}" for _ in range(rng.randint(5, 200))) for _ in range(12)]
    rows = [varied(rng, rng.choice(base), rng.randint(0, 3)) for _ in range(150)] + base
    odd = [None, "", " \t\n", "one", "ONE", "two words", "x y z", "a b c d", "x " * 30_000, "x " * 20_000]
    return [(i, text) for i, text in enumerate([*odd, *rows, *rows[:20]], 100)] + [(None, rows[0]), (103, "one")]


def plain_groups(rows):
    """Smallest id reachable over links between sets of four-word shingles."""
    sets = []
    for _, text in rows:
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                group[root(i)] = root(j)
    ids = defaultdict(list)
    for i, (id_, _) in enumerate(rows):
        ids[root(i)].append(id_)
    least = {k: min((x for x in v if x is not None), default=None) for k, v in ids.items()}
    return Counter((id_, len(sets[i]), least[root(i)]) for i, (id_, _) in enumerate(rows))


@pytest.mark.parametrize("large_band", [2, 1000])
def test_overlap_groups_equal_a_comparison_of_all_pairs(stored, large_band, monkeypatch):
    links = set_overlap.set_links
    monkeypatch.setattr(set_overlap, "set_links", lambda sets, rows: links(sets, rows, large_band))
    rows = overlap_rows()
    got = set_overlap.with_overlap_groups(stored(rows)).collect()
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == plain_groups(rows)
    assert all(r["kept"] == (r["doc_id"] is not None and r["doc_id"] == r["component_id"]) for r in got)


def plain_ranking(docs, items):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = {c: c + 32 for c in range(65, 91)}
    held = [(i, Counter(term.findall((t or "").translate(lower)))) for i, t in docs]
    size, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc, counts in held:
            m = 10 + 90 * sum(counts.values()) * size // total
            score = 0
            for t in set(term.findall((text or "").translate(lower))) & set(counts):
                weight = math.floor(1000 * math.log((2 * size + 2) / (2 * df[t] + 1)))
                score += weight * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * m))
            if score > 0:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10], 1)]
    return found


def test_near_copies_that_overlap_too_little_are_hardly_compared(stored, monkeypatch):
    rng, compared = random.Random(31), {}
    base = [f"w{i}" for i in range(150)]
    # made-up texts that each change a few words of the same one, and thus share about 60 to 75 % of their shingles
    rows = [(n, " ".join(f"{w}x{n}" if rng.random() < 0.05 else w for w in base)) for n in range(200)]
    links, saved = set_overlap.set_links, set_overlap.saved

    def counted(df, job):
        table = saved(df, job)
        compared[job] = table.count()
        return table

    monkeypatch.setattr(set_overlap, "set_links", lambda sets, rows: links(sets, rows, 8))
    monkeypatch.setattr(set_overlap, "saved", counted)
    assert set_overlap.with_overlap_groups(stored(rows)).count() == 200
    assert compared["grouped_members"] > 1000 and compared["remaining_pairs"] < 1000


def test_lexical_search_equals_scoring_everything(spark, stored):
    rng = random.Random(12)
    words = ["the", "The", "café", "a-b", "x1", *[f"t{i}" for i in range(300)]]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=rng.randint(1, 120))) for _ in range(400)]
    docs = [*enumerate([*texts, *texts[:30], None, "", "!?", "the " * 5000])]
    items = [(i, " ".join(rng.choices(words, k=8))) for i in range(40)] + [(90, None), (91, ""), (92, "unheard of"), (93, "the the")]
    stored(docs)
    table = spark.createDataFrame(items, "item_id long, text string")
    frame = stored(docs, "again")
    got = sorted(tuple(r) for r in lexical_search.best_documents(frame, table).collect())
    assert got == sorted(plain_ranking(docs, items))


def plain_alignment(rows, a_path, b_path):
    a_model, b_model = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
    a_model.encode_special_tokens = True  # their strings are plain text here
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]  # the byte-level alphabet: these stand for themselves
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}

    def tokens(text):
        ids = a_model.encode(" " + text, add_special_tokens=False).ids
        a = [(i, bytes(byte_of[c] for c in a_model.id_to_token(i))) for i in ids]
        b = []
        for i in b_model.encode(text):
            piece = b_model.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()))
        whole = (" " + text).encode()
        return (a, b) if text and b"".join(x for _, x in a) == whole == b"".join(x for _, x in b) else ([], [])

    def placed(side):
        at, found = 0, []
        for i, data in side:
            found.append((i, at, at + len(data)))
            at += len(data)
        return found

    texts = [tuple(map(placed, tokens(text or ""))) for _, text in rows]
    links = [[(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] for a, b in texts]
    counts = Counter(pair for own in links for pair in own)
    most = defaultdict(int)
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    found = []
    for (id_, _), (a, b), own in zip(rows, texts, links):
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = []
        for start, end in zip([0, *cuts], cuts):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)))
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        best = sum(counts[pair] == most[pair[1]] for pair in own)
        found.append((id_, len(a), len(b), len(groups), len(own), best, sum(counts[pair] for pair in own), digest))
    return found


def test_alignment_equals_a_plain_one(stored):
    rng = random.Random(13)
    letters = "abcdefgh é中▁\n.,<>0123"
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(80)]
    texts += [None, "", " ", "  two  spaces ", "plain words of a text", "plain words of a text", "<|endoftext|> <s> a", "\U0001f600 end", "word " * 3000]
    rows = [*enumerate(texts)]
    paths = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    got = token_alignment.with_token_alignment(stored(rows), *paths)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(tuple(r) for r in got.select(columns).collect()) == plain_alignment(rows, *paths)


def test_short_items_are_found_inside_longer_texts(spark, stored):
    rng = random.Random(14)
    runs = [" ".join(f"q{rng.randrange(10**6)}" for _ in range(n)) for n in [1, 2, 3, 4, 5, 6, 9, 12] * 25]
    filler = [f"f{i}" for i in range(300)]
    docs = stored([(i, " ".join([*rng.choices(filler, k=200), run.upper(), *rng.choices(filler, k=200)])) for i, run in enumerate(runs)])
    items = spark.createDataFrame([*enumerate(runs)], "item_id long, text string")
    found = decontamination.contained_items(docs, items, "doc_id").collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, i) for i in range(len(runs))]


def test_a_long_line_of_prose_may_mention_a_notice(stored):
    prose = " ".join(f"word{i}" for i in range(801)) + " cookie."
    notice = "This site uses cookies. Read more in our privacy policy."
    got = {r["doc_id"]: r for r in line_cleaning.line_cleaned(stored([(1, prose), (2, f"{prose}\n{notice}")])).collect()}
    assert got[1]["clean_text"] == got[2]["clean_text"] == prose and got[1]["kept"]


def test_columns_that_bear_an_added_name_are_replaced(spark, stored):
    rows = [(i, " ".join(f"w{(i * k) % 50}" for k in range(80))) for i in range(1, 9)]
    docs = stored(rows)
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(1, 9)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, "no such text")], "item_id long, text string")
    jobs = {
        "token counts": lambda d: token_counts.with_token_counts(d, tokenizer("piece_bpe_32k.model")),
        "pieces": lambda d: packing.token_pieces(d, tokenizer("word_bpe_49k.json")),
        "lines": line_cleaning.line_cleaned,
        "quality": lambda d: quality.with_quality(d, quality.learn_quality(docs, labels)),
        "toxicity": lambda d: toxicity.with_toxicity(d, toxicity.learn_toxicity(docs, labels)),
        "scores": lambda d: suffix_tree.with_scores(d, docs),
        "spans": lambda d: personal_data.with_spans(d, personal_data.fit_spans(docs)),
        "repeats": repeats.without_repeats,
        "fingerprints": simhash.fingerprints,
        "overlap": set_overlap.with_overlap_groups,
        "alignment": lambda d: token_alignment.with_token_alignment(d, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")),
        "one per group": simhash.one_per_group,
        "without items": lambda d: decontamination.without_test_items(d, items),
    }
    for name, job in jobs.items():
        once = job(docs)
        added = [c for c in once.columns if c not in docs.columns]
        clashing = docs.selectExpr("*", *[f"'old' AS {c}" for c in {*added, "_words", "_doc", "row", "id", "size"}])
        clashing.write.parquet(f"{os.path.dirname(docs.inputFiles()[0])[7:]}-{name}")
        again = job(spark.read.parquet(f"{os.path.dirname(docs.inputFiles()[0])[7:]}-{name}"))
        assert len(set(again.columns)) == len(again.columns), name
        columns = [c for c in once.columns if c != "sequence_id"]
        assert sorted(map(str, again.select(columns).collect())) == sorted(map(str, once.collect())), name


def test_new_operators_on_empty_tables(spark, stored):
    docs = stored([(1, "x")]).where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    assert set_overlap.with_overlap_groups(docs).count() == 0
    assert lexical_search.best_documents(docs, items).count() == 0
    assert lexical_search.best_documents(docs, spark.createDataFrame([(1, "a")], items.schema)).count() == 0
    assert token_alignment.with_token_alignment(docs, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")).count() == 0
    assert token_counts.with_token_counts(docs, tokenizer("piece_bpe_32k.model")).count() == 0
