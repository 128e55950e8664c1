"""A Katz backoff language model and text scores by it.

Runs of up to ``order`` words are counted and their counts Good-Turing discounted.
What a context gives up goes to the words never seen after it, in proportion to their
probability after the shorter context, so that each context's probabilities sum to one
exactly.

All that the recursion asks of a word, except how common it is by itself, concerns runs
with the same word before it.  So the places in all texts are grouped by the word before
them.  Each group counts its runs, weighs them and adds up what they give to each text;
no table of runs is kept.  Groups of a word too common for one task are cut by the word
before that, and are told the counts of their word pairs.  These come from the one count of all
pairs that the discounts need, so that counting takes the same work per text however many
words are that common.  The groups are worked through in a few shares, so that only one
share of the places is on disk at a time.  Words are told apart by 64-bit hashes, however
many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalink.llm.frames import remainder, table
from stratalink.llm.texts import SPACED, Words, mix, slices
from stratalink.sinks.lake import materialize

ORDER = 3
START, END = np.uint64(2), np.uint64(1)
SLICE = 12 << 20
DISCOUNTED = 5
#: Counts of the commonest words that tasks carry, so that these are not looked up for
#: every group.  Where a count is kept does not change it.
CARRIED = 1 << 18
#: Mask of the bits of a hash that choose a carried word's slot.
SLOTS = np.uint64((1 << 20) - 1)
#: Places in texts that one group holds, about.
GROUP = 1 << 19
#: Fewer shares read the texts less often, more of them need less disk.
SHARES = 3


def extended(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Key of a run of words: that of its context, continued by its last word."""
    return mix(context * np.uint64(0x9E3779B97F4A7C15) + word)


def run_keys(words: list[np.ndarray]) -> np.ndarray:
    """Keys of the runs made of these words, the last word first."""
    keys = np.zeros(len(words[0]), np.uint64)
    for word in reversed(words):
        keys = extended(keys, word)
    return keys


def places(column: pa.Array, back: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Tokens per text (words and an end mark); for each token its hash and those of the
    ``back`` tokens before it, with start marks before a text."""
    words = Words(column, SPACED)
    tokens, sizes = np.insert(words.hashes(), words.first[1:], END), words.counts() + 1
    first, found = np.cumsum(sizes) - sizes, [tokens]
    for _ in range(back):
        before = np.roll(found[-1], 1)
        before[first] = START
        found.append(before)
    return sizes, found


def signed(keys: np.ndarray) -> pa.Array:
    return pa.array(keys.view(np.int64))


def lists(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """One list for each stretch between ``cuts``."""
    return pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(values))


def flat(column: pa.ChunkedArray) -> np.ndarray:
    """The values of all lists of a column."""
    return np.concatenate([np.zeros(0, column.type.value_type.to_pandas_dtype()), *[chunk.flatten().to_numpy(zero_copy_only=False) for chunk in column.chunks]])


def found_in(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` stand in the sorted ``keys``, and whether they do."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def in_slots(slots: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slot of each word, and whether the word is the one in it."""
    at = (words & SLOTS).astype(np.int32)
    return at, slots[at] == words


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within it, a finished query leaves no shuffle files."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def discounts(count_of: dict[int, int]) -> list[float]:
    """Good-Turing factor for the counts from 1 to ``DISCOUNTED``; larger counts keep all.

    Where the counts of counts are too few or too uneven for it, one absolute
    discount serves instead."""
    n = np.array([float(count_of.get(r, 0)) for r in range(1, DISCOUNTED + 2)])
    r = np.arange(1, DISCOUNTED + 1)
    with np.errstate(all="ignore"):
        rest = (DISCOUNTED + 1) * n[-1] / n[0]
        factor = ((r + 1) * n[1:] / (r * n[:-1]) - rest) / (1 - rest)
    if not (np.isfinite(factor) & (factor > 0) & (factor < 1)).all():
        factor = 1 - n[0] / (n[0] + 2 * n[1]) / r if n[0] and n[1] else 1 - 0.5 / r
    return factor.tolist()


def kept(n: np.ndarray, factors: list[float]) -> np.ndarray:
    """Discounted counts."""
    return n * np.array([0.0, *factors, 1.0])[np.minimum(n, DISCOUNTED + 1).astype(np.int64)]


def context_weights(n: np.ndarray, mass: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per context, the factor of its discounted counts and its backoff weight, from the sums over
    the words seen after it: counts, discounted counts, probabilities after the shorter context."""
    full = before > 1 - 1e-12  # every word was seen here: nothing to back off to
    with np.errstate(all="ignore"):
        share = np.where(full, 1.0, np.minimum(mass / n, n / (n + 1)))
        return np.where(n > 0, share / mass, 0.0), np.where(full | (n == 0), 1.0, (1 - share) / (1 - before))


@dataclass
class Katz:
    """What every group needs to know: how many ``groups`` there are, ``total`` and ``distinct`` training tokens, discount
    ``factors`` by run length, the commonest words (``common``, each in the slot of its hash) with
    their counts (``common_n``) and, of words too common for one group (``hot``, sorted), the number of groups
    (``spread``) and the weights as a context."""

    order: int
    groups: int
    total: int
    distinct: int
    scale: float
    unknown: float
    factors: dict[int, list[float]]
    common: np.ndarray
    common_n: np.ndarray
    hot: np.ndarray
    spread: np.ndarray
    hot_weights: tuple[np.ndarray, np.ndarray] = field(default_factory=lambda: (np.zeros(0), np.zeros(0)))

    def group_of(self, words: list[np.ndarray]) -> np.ndarray:
        group = mix(words[1]) % np.uint64(self.groups)
        at, hot = found_in(self.hot, words[1])
        # pairs of a common word are counted beforehand, longer runs share the word before it
        group[hot] += mix(words[2 if self.order > 2 else 0][hot]) % self.spread[at[hot]]
        return (group % np.uint64(self.groups)).astype(np.int64)

    def word_chance(self, n: np.ndarray) -> np.ndarray:
        return np.where(n > 0, kept(n, self.factors[1]) * self.scale, self.unknown)

    def word_counts(self, words: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often words were learnt; ``keys`` and ``counts`` are of the rare ones."""
        n = np.zeros(len(words))
        at, held = in_slots(self.common, words)
        n[held] = self.common_n[at[held]]
        rare = np.flatnonzero(~held)
        at, held = found_in(keys, words[rare])
        n[rare[held]] = counts[at[held]]
        return n

    def chances(self, words: list[np.ndarray], n: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count of the last word, and its probability after the others, for distinct runs that
        were learnt ``n`` times.  ``keys`` and ``counts`` are of rare words and pairs of hot ones."""
        word_n = self.word_counts(words[0], keys, counts)
        chance = self.word_chance(word_n)
        for size in range(2, self.order + 1):
            runs, first, of_run = np.unique(run_keys(words[:size]), return_index=True, return_inverse=True)
            times, before = np.bincount(of_run, weights=n, minlength=len(runs)), chance[first]
            previous = [word[first] for word in words[1:size]]
            if size == 2:
                hot_at, hot = found_in(self.hot, previous[0])
                at, held = found_in(keys, runs)
                times[hot] = np.where(held, counts[at] if len(keys) else 0, 0)[hot]
            mass = kept(times, self.factors[size])
            _, of_context = np.unique(run_keys(previous), return_inverse=True)
            sums = [np.bincount(of_context, weights=value) for value in (times, mass, before * (times > 0))]
            scale, backoff = (weight[of_context] for weight in context_weights(*sums))
            if size == 2:
                scale[hot], backoff[hot] = (weight[hot_at[hot]] for weight in self.hot_weights)
            chance = np.where(times > 0, mass * scale, backoff * before)[of_run]
        return word_n, chance


def count_words(texts: DataFrame) -> DataFrame:
    """``key`` and count ``n`` of every word and the end mark."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", SLICE)):
            keys, n = np.unique(places(batch.column("text"), 0)[1][0], return_counts=True)
            yield pa.RecordBatch.from_arrays([signed(keys), pa.array(n)], names=["key", "n"])

    return texts.select("text").mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def counts_of_counts(texts: DataFrame, size: int, groups: int) -> dict[int, int]:
    """How many runs of ``size`` words occur once, twice and so on."""
    edges = np.arange(groups, dtype=np.uint64) * np.uint64((1 << 64) // groups if groups > 1 else 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", SLICE)):
            keys, n = np.unique(run_keys(places(batch.column("text"), size - 1)[1]), return_counts=True)
            cuts = np.append(np.searchsorted(keys, edges), len(keys))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(groups)), lists(keys.view(np.int64), cuts), lists(n.astype(np.int32), cuts)], names=["group", "keys", "n"])

    def add(rows: pa.Table) -> pa.Table:
        _, of_key = np.unique(flat(rows["keys"]), return_inverse=True)
        n = np.bincount(of_key, weights=flat(rows["n"])).astype(np.int64)
        return pa.table({"n": pa.array(np.arange(1, DISCOUNTED + 2)), "runs": pa.array(np.bincount(n[n <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)[1:])})

    found = texts.select("text").mapInArrow(count, "group bigint, keys array<bigint>, n array<int>")
    added = found.groupBy("group").applyInArrow(add, "n bigint, runs bigint")
    return {r["n"]: r["runs"] for r in added.groupBy("n").agg(F.sum("runs").alias("runs")).collect()}


def commonest(words: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The commonest words, ``most`` at most, in the slots of their hashes, and their counts.
    Of words that share a slot the commonest has it."""
    level = F.floor(4 * F.log2("n")).cast("int")
    left, least = most, None
    for row in words.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        left -= row["count"]
        if left < 0:
            break
        least = row["level"]
    rows = words.filter(level >= least if least is not None else F.lit(False)).toPandas()
    keys, n = rows["key"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy(np.float64)
    order = np.argsort(n, kind="stable")
    slots, counts = np.zeros(int(SLOTS) + 1, np.uint64), np.zeros(int(SLOTS) + 1)
    at = (keys[order] & SLOTS).astype(np.int64)
    slots[at], counts[at] = keys[order], n[order]
    return slots, counts


def learn(texts: DataFrame, order: int) -> tuple[Katz, DataFrame]:
    """The model, but for what ``add_pairs`` learns, and a table of ``key`` and ``n`` of all words."""
    words = materialize(count_words(texts), "words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    groups = total // GROUP + 1
    counted = {r["n"]: r["count"] for r in words.filter(F.col("n") <= DISCOUNTED + 1).groupBy("n").count().collect()}
    factors = {1: discounts(counted)} | {size: discounts(counts_of_counts(texts, size, groups)) for size in range(3, order + 1)}
    mass = total - sum(n * counted.get(n, 0) * (1 - factor) for n, factor in enumerate(factors[1], 1))
    # something always remains for words never seen
    scale = min(1.0, total / (total + 1) * total / mass) / total if total else 1.0
    # a text has one end mark and one start
    hot = sorted((int(START) if r["key"] == int(END) else r["key"] % (1 << 64), r["n"] // GROUP + 1) for r in words.filter(F.col("n") > GROUP).collect())
    hot_keys, spread = (np.array([row[i] for row in hot], np.uint64) for i in (0, 1))
    return Katz(order, groups, total, distinct, scale, 1 - mass * scale, factors, *commonest(words, CARRIED), hot_keys, spread), words


def asked_counts(rows: DataFrame, model: Katz, blocks: int) -> DataFrame:
    """What some texts tell and ask each of the ``blocks`` that add up counts.

    Per entry: the ``groups`` that asks, the ``contexts`` and the ``times`` it was learnt.  The
    context is 0 for a pair that no group asks for, -1 for a rare word, and i for a pair that
    begins with the i-th hot word.  ``keys`` holds the pair's key, or else the (last) word."""
    carried = rows.sparkSession.sparkContext.broadcast(model)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = carried.value
        for batch in (part for whole in batches for part in slices(whole, "text", SLICE // 2)):
            sizes, words = places(batch.column("text"), max(model.order - 1, 1))
            learnt = np.repeat(batch.column("learnt").to_numpy(zero_copy_only=False), sizes)
            common, (at, hot) = in_slots(model.common, words[0])[1], found_in(model.hot, words[1])
            pairs = model.order > 1
            plain, plain_n = np.unique(run_keys([word[learnt & ~hot & pairs] for word in words[:2]]), return_counts=True)
            rare, hot = np.flatnonzero(~common), np.flatnonzero(hot & pairs)
            chosen, context = np.append(rare, hot), np.append(np.full(len(rare), -1), at[hot] + 1)
            words = [word[chosen] for word in words]
            keys, group = words[0].copy(), model.group_of(words)
            keys[len(rare) :] = run_keys([word[len(rare) :] for word in words[:2]])
            # a rare word's pairs go where its count is, those of a common word are spread
            block = np.where(common[chosen], keys, words[0])
            _, first, of_key = np.unique(extended(keys, group.astype(np.uint64)), return_index=True, return_inverse=True)
            times = np.bincount(of_key, weights=learnt[chosen], minlength=len(first))
            block = np.append(plain, block[first]).view(np.int64) % blocks
            order = np.argsort(block.astype(np.int16 if blocks < 1 << 15 else np.int32), kind="stable")
            cuts = np.searchsorted(block[order], np.arange(blocks + 1))
            none = np.zeros(len(plain), np.int32)
            asked = [np.append(none, group[first]), np.append(none, context[first]), np.append(plain, words[0][first]).view(np.int64), np.append(plain_n, times)]
            asked = [lists(values[order].astype(kind), cuts) for values, kind in zip(asked, (np.int32, np.int32, np.int64, np.int32))]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(blocks)), *asked], names=["block", "groups", "contexts", "keys", "times"])

    return rows.select("text", "learnt").mapInArrow(ask, "block bigint, groups array<int>, contexts array<int>, keys array<bigint>, times array<int>")


def add_pairs(rows: DataFrame, model: Katz, words: DataFrame) -> DataFrame:
    """Counts all word pairs and completes the model by their discounts and the weights of hot words.

    Returns ``keys`` and counts ``n`` that each ``group`` must be told: of rare words, and of pairs
    that begin with a hot word."""
    spark, blocks, most = rows.sparkSession, model.groups // 2 + 1, DISCOUNTED + 1
    carried = spark.sparkContext.broadcast(model)

    def add(asked: pa.Table, counted: pa.Table) -> pa.Table:
        model = carried.value
        group, context, word, times = (flat(asked[name]) for name in ("groups", "contexts", "keys", "times"))
        keys, hot = word.view(np.uint64).copy(), context > 0
        keys[hot] = run_keys([keys[hot], model.hot[context[hot] - 1]])
        keys, first, of_key = np.unique(keys, return_index=True, return_inverse=True)
        n, context = np.bincount(of_key, weights=times, minlength=len(keys)).astype(np.float64), context[first]
        known, known_n = counted["key"].to_numpy().view(np.uint64), counted["n"].to_numpy()
        order, told = np.argsort(known), np.flatnonzero(context)
        word_n = np.zeros(len(keys))
        word_n[told] = model.word_counts(word[first[told]].view(np.uint64), known[order], known_n[order])
        # per context: how many pairs occur once, twice and so on; their counts and their last words' probabilities
        seen = np.flatnonzero((context >= 0) & (n > 0))
        of, size = context[seen], len(model.hot) + 1
        sums = [np.bincount(of[n[seen] == r], minlength=size) for r in range(1, most + 1)]
        sums += [np.bincount(of, weights=value[seen], minlength=size) for value in (n, model.word_chance(word_n))]
        sums = np.stack(sums, axis=1, dtype=np.float64)
        n = np.where(context < 0, word_n, n)
        # every group is told a key once
        asks = np.flatnonzero(context[of_key])
        group, of_key = np.divmod(np.unique(group[asks] * np.int64(len(keys)) + of_key[asks]), max(len(keys), 1))
        opens, held = np.flatnonzero(np.diff(group, prepend=-1)), np.flatnonzero(sums[:, most])
        cuts = np.append(opens, len(group))
        answers = [group[opens], lists(keys[of_key].view(np.int64), cuts), lists(n[of_key], cuts)]
        summed = [-1 - held, lists(np.zeros(0, np.int64), np.zeros(len(held) + 1)), lists(sums[held].ravel(), (most + 2) * np.arange(len(held) + 1))]
        return pa.concat_tables(pa.table(dict(zip(["group", "keys", "n"], columns))) for columns in (answers, summed))

    counted = words.withColumn("block", F.pmod("key", F.lit(blocks)))
    added = asked_counts(rows, model, blocks).groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(add, "group bigint, keys array<bigint>, n array<double>")
    told = materialize(added, "told")
    sums = np.zeros((len(model.hot) + 1, most + 2))
    for group, at, value in told.filter("group < 0").select("group", F.posexplode("n")).groupBy("group", "pos").agg(F.sum("col")).collect():
        sums[-1 - group, at] = value
    model.factors[2] = discounts(dict(enumerate(sums[:, :most].sum(axis=0), 1)))
    r, (n, before) = np.arange(1, most), sums[1:, most:].T
    model.hot_weights = context_weights(n, n - sums[1:, : most - 1] @ (r - kept(r, model.factors[2])), before)
    return told.filter("group >= 0")


SUMS = ["n_tokens", "n_known", "texts", "base", "score"]


def score_texts(rows: DataFrame, model: Katz, words: DataFrame) -> DataFrame:
    """Sums over the tokens of the texts of each ``row``: how many, how many known, how many ends,
    and the log10 probabilities."""
    groups, back = model.groups, max(model.order - 1, 1)
    known = add_pairs(rows, model, words)
    carried = rows.sparkSession.sparkContext.broadcast(model)
    columns = [f"word{i}" for i in range(back + 1)]
    parts = pa.schema([("slice", pa.int64()), *[(name, pa.list_(kind)) for name, kind in zip(["rows", *SUMS], [pa.int64(), *[pa.int32()] * 3, *[pa.float64()] * 2])]])

    def deal(share: int, shares: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = carried.value
            for batch in (part for whole in batches for part in slices(whole, "text", SLICE // 2)):
                sizes, words = places(batch.column("text"), back)
                learnt = np.repeat(batch.column("learnt").to_numpy(zero_copy_only=False), sizes)
                owner = np.repeat(batch.column("row").to_numpy(), sizes)
                group = model.group_of(words)
                chosen = np.flatnonzero(group % shares == share)
                slot = (group[chosen] * 2 + learnt[chosen]).astype(np.int32 if groups > 1 << 14 else np.int16)
                order = np.argsort(slot, kind="stable")
                chosen, slot = chosen[order], slot[order]
                cuts = np.flatnonzero(np.diff(slot, prepend=-1))
                opened, cuts = slot[cuts].astype(np.int64), np.append(cuts, len(slot))
                of_slice = pa.array(np.repeat(owner[:1], len(opened)))  # known by its first text
                yield pa.RecordBatch.from_arrays([pa.array(opened // 2), of_slice, pa.array(opened % 2 == 1), lists(owner[chosen], cuts), *[lists(word[chosen].view(np.int64), cuts) for word in words]], names=["group", "slice", "learnt", "rows", *columns])

        return run

    def weigh(places: pa.Table, known: pa.Table) -> pa.Table:
        model = carried.value
        if not places.num_rows:
            return parts.empty_table()
        words = [flat(places[name]).view(np.uint64) for name in columns]
        lengths = places["rows"].combine_chunks().value_lengths().to_numpy()
        learnt = np.repeat(places["learnt"].to_numpy(), lengths)
        keys, n = flat(known["keys"]).view(np.uint64), flat(known["n"])
        order = np.argsort(keys)
        _, first, of_run = np.unique(run_keys(words), return_index=True, return_inverse=True)
        ends, words = words[0] == END, [word[first] for word in words]
        word_n, chance = model.chances(words, np.bincount(of_run, weights=learnt), keys[order], n[order])
        owner = flat(places["rows"])
        starts = np.cumsum(lengths) - lengths
        opened = np.append(True, owner[1:] != owner[:-1])
        opened[starts] = True
        opens = np.flatnonzero(opened)
        add = lambda values: np.add.reduceat(values, opens)
        base = np.log10((word_n + 1) / (model.total + model.distinct + 1))
        whole = [np.diff(np.append(opens, len(owner))), add((word_n > 0)[of_run].astype(np.int64)), add(ends.astype(np.int64))]
        sums = [*[values.astype(np.int32) for values in whole], add(base[of_run]), add(np.log10(chance)[of_run])]
        cuts = np.append(np.searchsorted(opens, starts), len(opens))
        return pa.table([places["slice"], *[lists(values, cuts) for values in (owner[opens], *sums)]], names=parts.names)

    def add_up(parts: pa.Table) -> pa.Table:
        """Sums per text of one slice."""
        rows, of_row = np.unique(flat(parts["rows"]), return_inverse=True)
        sums = [np.bincount(of_row, weights=flat(parts[name])) for name in SUMS]
        return pa.table([rows, *[values.astype(np.int64) for values in sums[:3]], *sums[3:]], names=["row", *SUMS])

    schema = "row bigint, n_tokens bigint, n_known bigint, texts bigint, base double, score double"
    weighed = "slice bigint, rows array<bigint>, n_tokens array<int>, n_known array<int>, texts array<int>, base array<double>, score array<double>"
    dealt = "group bigint, slice bigint, learnt boolean, rows array<bigint>, " + ", ".join(f"{name} array<bigint>" for name in columns)
    total, shares = None, min(SHARES, groups)
    for share in range(shares):
        held = rows.mapInArrow(deal(share, shares), dealt).groupBy("group").cogroup(known.filter(F.col("group") % shares == share).groupBy("group"))
        part = materialize(held.applyInArrow(weigh, weighed).groupBy("slice").applyInArrow(add_up, schema), "sums")
        total = part if total is None else total.unionByName(part)
    return total.groupBy("row").agg(*[F.sum(name).alias(name) for name in SUMS])


def learn_and_score(docs: DataFrame, training: Column, order: int = ORDER) -> DataFrame:
    """Learn from the rows where ``training`` holds and score all rows.

    Columns: ``doc_id``, ``n_tokens`` (words and one end mark), ``n_known`` (seen in
    training), ``train_tokens``, ``base_score`` (add-one word probabilities) and
    ``score`` (the model), both log10 of the text's probability.  Null and empty
    texts are an end mark only.  Repeated rows are scored, and counted, each.
    """
    doc_id, text = F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit(""))
    row = F.xxhash64(doc_id.isNull(), doc_id, text).alias("row")
    texts = docs.select(row, text.alias("text"), F.coalesce(training, F.lit(False)).alias("learnt"))
    with shuffles_removed(docs.sparkSession):
        model, words = learn(texts.filter("learnt"), order)
        sums = score_texts(texts, model, words)
    # equal rows were added up
    each = [(F.col(name) / F.col("texts")).cast("bigint").alias(name) for name in ("n_tokens", "n_known")]
    scores = [(F.col(name) / F.col("texts")).alias(to) for name, to in (("base", "base_score"), ("score", "score"))]
    return docs.select(doc_id.alias("doc_id"), row).join(sums, "row").select("doc_id", *each, *scores, F.lit(model.total).cast("bigint").alias("train_tokens"))


def document_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model score of every document; a seventh of them is held out from learning."""
    held_out = remainder("doc_id", 7) == 2
    scored = learn_and_score(table(spark, tables_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
