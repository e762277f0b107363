"""Score texts with a probabilistic suffix tree of words.

The tree predicts each word of a text, and its end, from the longest context it
knows, of up to two words. It holds every context after which words come
repeatedly and differently enough from what the shorter context foretells; there
is no bound on their number, so the tree grows with the corpus. Each distribution
is smoothed towards the shorter context's, down to the counts of single words.

The tree is a Spark table. A context changes a word's log probability by an amount
that depends only on the run of words concerned, so a text's score is that of its
words on their own plus one amount for each run that the table holds. Tasks know
the most frequent runs; the others are looked up by a join.

Words are told apart by 32 bits of a hash. The few that share them are counted as
one word here, but not in the base score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.llm.frames import free_name, passing_folder, saved, without_named
from rowforge.llm.screen import key_screen, passes
from rowforge.llm.words import byte_balanced, folded_word_hashes, mixed, utf8_texts
from rowforge.session import table

#: Times that a run of words must occur to be held.
MIN_COUNT = 2
#: Nats that a context must save over the shorter one, on all its occurrences together.
MIN_GAIN = 3.0
#: Occurrences that the shorter context's distribution counts for.
PRIOR = 1.0
CODE_BITS = 32
CODE = (1 << CODE_BITS) - 1
#: Stands for the end of a text.
END = CODE
BATCH_BYTES = 1 << 20
#: Words whose runs are counted together before they are shuffled.
RUN_WORDS = 500_000
#: Texts taken out of an Arrow batch at once.
TEXTS = 500
#: Rows that each share of the runs travels in, and rows sent together: long ones take much room in the JVM.
SPLITS, SENT_ROWS = 16, 64
#: Words and runs whose values every worker holds, at most; the others are looked up by a join.
MAX_COMMON_WORDS = 300_000
MAX_COMMON_RUNS = 1_000_000
FLUSH_WORDS = 200_000


def word_codes(words: list[bytes]) -> np.ndarray:
    return folded_word_hashes(b"\n".join(words))[0] & np.uint64(CODE)


def coded(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words in a row, with an end after each text, and which of them are words."""
    hashes, starts = folded_word_hashes(b"\n".join(texts))
    bounds = np.cumsum([len(text) + 1 for text in texts])
    ends = np.searchsorted(starts, bounds) + np.arange(len(texts))
    inside = np.ones(len(hashes) + len(texts), bool)
    inside[ends] = False
    codes = np.full(len(inside), END, np.uint64)
    codes[inside] = hashes & np.uint64(CODE)
    return codes, inside


def pairs_of(codes: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word with the code after it, packed into one number, and where both belong to one text."""
    return codes[:-1] << np.uint64(CODE_BITS) | codes[1:], inside[:-1]


def triple_keys(pairs: np.ndarray, following: np.ndarray) -> np.ndarray:
    return mixed(mixed(pairs) ^ following * np.uint64(0x9E3779B97F4A7C15))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The codes of whole texts, about RUN_WORDS at a time."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        for start in range(0, len(batch), TEXTS):
            texts = utf8_texts(batch.column(0).slice(start, TEXTS))
            for part in byte_balanced(texts, BATCH_BYTES):
                held.append(coded(texts[part]))
                if sum(len(codes) for codes, _ in held) >= RUN_WORDS:
                    runs, held = tuple(map(np.concatenate, zip(*held))), []
                    yield runs
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def _batches(columns: dict[str, np.ndarray], rows: int = 100_000) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(next(iter(columns.values()))), rows):
        yield pa.RecordBatch.from_pydict({name: pa.array(values[i : i + rows].view(np.int64)) for name, values in columns.items()})


def run_keys(pairs: np.ndarray, following: np.ndarray | None = None) -> np.ndarray:
    return mixed(pairs) if following is None else triple_keys(pairs, following)


def _grouped(keys: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A place of each different key, in the order of the keys, and how often it occurs or the sum of its ``n``."""
    order = np.argsort(keys)
    new = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    return order[new], np.diff(new, append=len(keys)) if n is None else np.add.reduceat(n[order], new)


def repeated_runs(texts: DataFrame, columns: list[str], found: Callable[..., list[np.ndarray]]) -> DataFrame:
    """Count the runs that ``found`` takes from the codes of whole texts, and return those that occur repeatedly.

    Most runs occur once, so they travel as arrays, one for each task that
    counts a share of them, and not as rows.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = [*columns, "n"]
    # a pair has two codes, anything else fits in half of that
    kinds = {name: np.int64 if name == "pair" else np.int32 for name in names}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, inside in _runs(batches):
            runs = found(codes, inside)
            keys = run_keys(*runs)
            first, n = _grouped(keys)
            places = (keys[first] >> np.uint64(32)) * np.uint64(parts * SPLITS) >> np.uint64(32)
            bounds = np.searchsorted(places, np.arange(parts * SPLITS + 1, dtype=np.uint64))
            some = np.flatnonzero(np.diff(bounds))
            offsets = pa.array(np.append(bounds[some], bounds[-1]), pa.int32())
            values = {name: column.astype(kinds[name]) for name, column in zip(names, (*(r[first] for r in runs), n))}
            lists = [pa.ListArray.from_arrays(offsets, pa.array(column)) for column in values.values()]
            dealt = pa.RecordBatch.from_arrays([pa.array(some // SPLITS, pa.int32()), *lists], ["part", *names])
            yield from (dealt.slice(i, SENT_ROWS) for i in range(0, len(some), SENT_ROWS))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[batch.column(name).flatten().to_numpy() for name in names] for batch in batches if batch.num_rows]
        if held:
            *runs, n = map(np.concatenate, zip(*held))
            runs = [r.view(f"u{r.itemsize}").astype(np.uint64) for r in runs]
            first, n = _grouped(run_keys(*runs), n.astype(np.int64))
            often = n >= MIN_COUNT
            yield from _batches({name: values[often] for name, values in zip(names, (*(r[first] for r in runs), n))})

    lists = ", ".join(f"{name} array<{'long' if kind == np.int64 else 'int'}>" for name, kind in kinds.items())
    dealt = texts.mapInArrow(deal, f"part int, {lists}")
    return dealt.repartitionById(parts, F.col("part")).select(*names).mapInArrow(add, ", ".join(f"{name} long" for name in names))


def pair_counts(texts: DataFrame, folder: str) -> DataFrame:
    """Stored counts of all pairs of adjacent words that occur repeatedly."""

    def found(codes: np.ndarray, inside: np.ndarray) -> list[np.ndarray]:
        pairs, whole = pairs_of(codes, inside)
        return [pairs[whole]]

    return saved(repeated_runs(texts, ["pair"], found), "word_pairs", folder)


def triple_counts(texts: DataFrame, pairs: DataFrame, folder: str) -> DataFrame:
    """Stored counts of all runs of three words that occur repeatedly; both their pairs then do so too."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _batches({"key": mixed(batch.column(0).to_numpy().view(np.uint64))})

    screen = texts.sparkSession.sparkContext.broadcast(key_screen(pairs.select("pair").mapInArrow(keys, "key long"), pairs.count()))

    def found(codes: np.ndarray, inside: np.ndarray) -> list[np.ndarray]:
        pairs, whole = pairs_of(codes, inside)
        whole[whole] = passes(screen.value, mixed(pairs[whole]))
        at = np.flatnonzero(whole[:-1] & whole[1:])
        return [pairs[at], codes[at + 2]]

    return saved(repeated_runs(texts, ["pair", "next"], found), "word_triples", folder)


def judged(edges: DataFrame, contexts: DataFrame, context: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Judge contexts by what follows them; return ``edges`` with their chances, and the retained contexts.

    An edge is a word after a context: it has its count ``n`` and its chance
    ``lower`` after the shorter context. ``contexts`` have their count ``all``
    and that of their edges, ``known``. What a context is not known to be
    followed by keeps the shorter context's proportions, times ``back``.
    ``change`` is by how much the log10 probability of an edge departs from that.
    """
    back = (F.col("all") - F.col("known") + PRIOR) / (F.col("all") + PRIOR)
    chance = F.col("n") / (F.col("all") + PRIOR) + back * F.col("lower")
    found = saved(edges.join(contexts, context), "word_edges", folder)
    gain = F.sum(F.col("n") * F.log(chance / F.col("lower"))) + F.max((F.col("all") - F.col("known")) * F.log(back))
    retained = found.groupBy(context).agg(gain.alias("_gain"), F.max(F.log10(back)).alias("back"), F.max("all").alias("all"))
    retained = saved(retained.where(F.col("_gain") >= MIN_GAIN).drop("_gain"), "word_contexts", folder)
    kept = F.col("_kept").isNotNull()
    after = found.join(retained.select(context, F.lit(True).alias("_kept")), context, "left").select(
        *edges.drop("lower").columns,
        F.when(kept, chance).otherwise(F.col("lower")).alias("chance"),
        F.when(kept, F.log10(chance / F.col("lower")) - F.log10(back)).otherwise(0.0).alias("change"),
    )
    return after, retained


def fit_tree(training: DataFrame, counts: DataFrame, ends: int, scale: float, text_col: str = "text") -> DataFrame:
    """The tree as a stored table: for each run of words its ``key``, count ``n`` and ``value``.

    ``counts`` are those of single words, whose smoothed chances are the root.
    ``value`` is what each occurrence of the run adds to a text's log10 probability.
    """

    with passing_folder(training.sparkSession, "suffix_tree_steps") as folder:
        return saved(_tree_values(training.select(text_col), counts, ends, scale, folder), "suffix_tree")


def _tree_values(texts: DataFrame, counts: DataFrame, ends: int, scale: float, folder: str) -> DataFrame:
    """The rows of the tree, from tables stored in ``folder``."""
    end = texts.sparkSession.range(1).select(F.lit(END).cast("long").alias("code"), F.lit(ends).cast("long").alias("n"))
    words = counts.select("code", "n").unionByName(end)
    words = saved(words.groupBy("code").agg(F.sum("n").alias("n")), "word_codes", folder)
    pairs = pair_counts(texts, folder)
    triples = triple_counts(texts, pairs, folder)

    first, second = F.shiftrightunsigned("pair", CODE_BITS), F.col("pair").bitwiseAND(F.lit(CODE))
    known = pairs.groupBy(first.alias("first")).agg(F.sum("n").alias("known"))
    contexts = words.select(F.col("code").alias("first"), F.col("n").alias("all")).join(known, "first")
    lower = words.select(F.col("code").alias("second"), ((F.col("n") + 0.5) / scale).alias("lower"))
    edges = pairs.select("pair", "n", first.alias("first"), second.alias("second")).join(lower, "second").drop("second")
    after_one, ones = judged(edges, contexts, "first", folder)
    after_one = saved(after_one.select("pair", "n", "chance", "change"), "word_pair_chances", folder)

    known = triples.groupBy("pair").agg(F.sum("n").alias("known"))
    contexts = pairs.select("pair", F.col("n").alias("all")).join(known, "pair")
    shorter = F.shiftleft("pair", CODE_BITS).bitwiseOR(F.col("next"))
    lower = after_one.select(F.col("pair").alias("shorter"), F.col("chance").alias("lower"))
    after_two, twos = judged(triples.withColumn("shorter", shorter).join(lower, "shorter").drop("shorter"), contexts, "pair", folder)

    def rows(df: DataFrame, low: Column, high: Column, value: Column | str) -> DataFrame:
        return df.select(low.cast("long").alias("low"), high.cast("long").alias("high"), F.col("n"), F.col(value).alias("value"))

    none = F.lit(None)
    of_pairs = after_one.join(twos.select("pair", "back"), "pair", "left").withColumn("change", F.col("change") + F.coalesce("back", F.lit(0.0)))
    values = (
        rows(ones.withColumnRenamed("all", "n"), F.col("first"), none, "back")
        .unionByName(rows(of_pairs, F.col("pair"), none, "change"))
        .unionByName(rows(after_two, F.col("pair"), F.col("next"), "change"))
    )

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = batch.column("low").to_numpy().view(np.uint64)
            short = batch.column("high").is_null().to_numpy(zero_copy_only=False)
            high = batch.column("high").fill_null(0).to_numpy().view(np.uint64)
            keys = np.where(short, mixed(low), triple_keys(low, high)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), batch.column("n"), batch.column("value")], ["key", "n", "value"])

    return values.where("value != 0").mapInArrow(keyed, "key long, n long, value double")


def text_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words, pairs and runs of three in ``texts``, and the text that each belongs to."""
    codes, inside = coded(texts)
    owner = np.cumsum(~inside) - ~inside
    pairs, whole = pairs_of(codes, inside)
    at = np.flatnonzero(whole[:-1] & whole[1:])
    keys = np.concatenate([mixed(codes[inside]), mixed(pairs[whole]), triple_keys(pairs[at], codes[at + 2])])
    return keys, np.concatenate([owner[inside], owner[:-1][whole], owner[at]])


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Stored counts of lower-case words, with their codes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def out() -> pa.RecordBatch:
            words = list(counts)
            columns = [pa.array(words, pa.binary()), pa.array(word_codes(words).view(np.int64)), pa.array(counts.values(), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["word", "code", "n"])

        for batch in batches:
            for text in utf8_texts(batch.column(0)):
                counts.update(text.lower().split())
                if len(counts) > FLUSH_WORDS:
                    yield out()
                    counts.clear()
        yield out()

    counted = docs.select(text_col).mapInArrow(run, "word binary, code long, n long").groupBy("word", "code")
    return saved(counted.agg(F.sum("n").alias("n")), "word_counts")


def most_frequent(counted: DataFrame, limit: int) -> tuple[pa.Table, int | None]:
    """The rows with the highest ``n``, as many whole frequency levels as fit the limit, and the least ``n`` of them."""
    levels = counted.groupBy("n").agg(F.count("*").alias("rows")).orderBy(F.desc("n")).limit(limit).toArrow()
    fitting = np.flatnonzero(np.cumsum(levels["rows"].to_numpy()) <= limit)
    least = levels["n"][int(fitting[-1])].as_py() if len(fitting) else None
    return counted.where(F.col("n") >= least if least is not None else F.lit(False)).toArrow(), least


def with_scores(docs: DataFrame, training: DataFrame, text_col: str = "text") -> DataFrame:
    """Add to ``docs``, in place of the text, its probability under a tree learned from ``training``.

    ``score`` is the tree's log10 probability; ``base_score`` that of the
    words on their own, from smoothed counts. ``n_tokens`` counts the words
    and one end, ``n_known`` those met in training, ``train_tokens`` all
    training tokens. A null text counts as empty: only its end is scored.
    Columns of ``docs`` that bear one of these names are replaced.
    """
    made = ("n_tokens", "n_known", "train_tokens", "base_score", "score", "_base", "_known", "_words", "_value", "_runs", "_log", "_met", "_more")
    docs = without_named(docs, *made, but=text_col)
    counts = word_counts(training, text_col)
    ends = training.count()
    distinct, words = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    total = words + ends
    scale = float(total + 0.5 * (distinct + (ends > 0) + 1))
    tree = fit_tree(training, counts, ends, scale, text_col)
    common_words, _ = most_frequent(counts.select("word", "n"), MAX_COMMON_WORDS)
    common_runs, least = most_frequent(tree, MAX_COMMON_RUNS)
    rare_runs = tree.where(F.col("n") < least) if least is not None else tree
    common_runs = common_runs.sort_by("key")
    context = docs.sparkSession.sparkContext
    logs = np.log10((common_words["n"].to_numpy() + 0.5) / scale)
    shared_words = context.broadcast(dict(zip(common_words["word"].to_pylist(), logs.tolist())))
    shared_runs = context.broadcast(
        (common_runs["key"].to_numpy(), common_runs["value"].to_numpy(), key_screen(rare_runs.select("key"), rare_runs.count()))
    )
    key = free_name(docs, "row_key")
    keyed = docs.withColumn(key, F.monotonically_increasing_id())  # read once, and stored with the scores
    kept = [c for c in keyed.columns if c != text_col]

    def changes(texts: list[bytes]) -> tuple[np.ndarray, Iterable[np.ndarray]]:
        """What the frequent runs of each text add to its score, and the keys of runs to look up."""
        known, values, screen = shared_runs.value
        keys, owner = text_runs(texts)
        order = np.argsort(keys.view(np.int64))  # neighbours are found near each other, which is faster
        keys, owner = keys[order], owner[order]
        at = np.searchsorted(known, keys.view(np.int64))
        hit = np.zeros(len(keys), bool)
        some = at < len(known)
        hit[some] = known[at[some]] == keys[some].view(np.int64)
        rest = np.flatnonzero(~hit)
        rest = rest[passes(screen, keys[rest])]
        rest = rest[np.argsort(owner[rest], kind="stable")]
        bounds = np.searchsorted(owner[rest], np.arange(1, len(texts)))
        return np.bincount(owner[hit], values[at[hit]], len(texts)), np.split(keys[rest].view(np.int64), bounds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = shared_words.value
        end = float(np.log10((ends + 0.5) / scale))
        for batch in batches:
            texts = utf8_texts(batch.column(len(kept)))
            added, runs = [], []
            for part in byte_balanced(texts, BATCH_BYTES):
                values, keys = changes(texts[part])
                added.extend(values)
                runs.extend(keys)
            base, tokens, known, rest = [], [], [], []
            for text in texts:
                split = text.lower().split()
                found = [x for x in map(logs.get, split) if x is not None]
                rest.append([w for w in split if w not in logs] if len(found) < len(split) else [])
                base.append(sum(found) + end)
                tokens.append(len(split) + 1)
                known.append(len(found) + (ends > 0))
            columns = [
                pa.array(base, pa.float64()), pa.array(tokens, pa.int64()), pa.array(known, pa.int64()),
                pa.array(rest, pa.list_(pa.binary())), pa.array(added, pa.float64()), pa.array(runs, pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*kept, "_base", "n_tokens", "_known", "_words", "_value", "_runs"])

    schema = ", ".join(f"`{c}` {keyed.schema[c].dataType.simpleString()}" for c in kept)
    added = "_base double, n_tokens long, _known long, _words array<binary>, _value double, _runs array<long>"
    scored = saved(keyed.select(*kept, text_col).mapInArrow(run, f"{schema}, {added}"), "scored_texts")
    rare = scored.select(key, F.explode("_words").alias("word")).join(counts, "word", "left")
    log = F.log10((F.coalesce("n", F.lit(0)) + 0.5) / scale)
    looked_up = rare.groupBy(key).agg(F.sum(log).alias("_log"), F.count("n").alias("_met"))
    met = scored.select(key, F.explode("_runs").alias("key_")).join(rare_runs.select(F.col("key").alias("key_"), "value"), "key_")
    more = met.groupBy(key).agg(F.sum("value").alias("_more"))
    base = F.col("_base") + F.coalesce("_log", F.lit(0.0))
    return scored.join(looked_up, key, "left").join(more, key, "left").select(
        *[c for c in kept if c != key],
        "n_tokens",
        (F.col("_known") + F.coalesce("_met", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (base + F.col("_value") + F.coalesce("_more", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document, learned from the four fifths of them that are not held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    docs = table(spark, tables_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return with_scores(docs, docs.where(~F.coalesce("held_out", F.lit(False))))
