"""The methods against brute force, exact round trips and known sums, on made-up texts."""

import collections
import math
import pathlib
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stratalink.llm import components, decontaminate, language_id, mixing, near_copies, ngram_model, pseudonyms, signatures, token_counts, toxicity
from stratalink.llm.texts import SPACED, Words
from stratalink.sinks.lake import shared_dir


def made_up(seed: int, words: int, kinds: int = 40) -> str:
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(kinds)}" for _ in range(words))


def test_words_and_hashes():
    words = Words(pa.array(["ab  AB", None, "ab", "é É"]), SPACED)
    h = words.hashes()
    assert words.counts().tolist() == [2, 0, 1, 2] and h[0] == h[1] == h[2] and len(set(h.tolist())) == 3


def test_segments_are_the_best_ones():
    """The first found segment's score is the largest sum of any word range."""
    r = random.Random(1)
    for _ in range(300):
        scores = [r.choice([0, 0, 0, 1.0, 2.5]) for _ in range(15)]
        places = [i for i, s in enumerate(scores) if s]
        full = [s or -0.7 for s in scores]
        best = max(sum(full[i:j]) for i in range(15) for j in range(i + 1, 16))
        found = toxicity.segments(places, [scores[i] for i in places], 0.7)
        if places:
            assert max(s for s, _, _ in found) == pytest.approx(best)
            assert all(a[2] < b[1] for a, b in zip(found, found[1:]))
        for score, first, last in found:
            assert score == pytest.approx(sum(full[first : last + 1]))


def test_every_insult_counts():
    """One insult spread over several sentences weighs more than a single one."""
    model = toxicity.ToxicWords(np.sort(Words(pa.array(["blockhead"]), toxicity.ALPHA).hashes()), np.array([3.0]), 0.05, 1.0, 0.01, 0.1)
    rest = "and then they walked home along the river"
    once, often = f"You blockhead {rest}. " + f"You there {rest}. " * 5, f"You blockhead {rest}. " * 6
    score, predicted, *_ = toxicity.score_texts(model, pa.array([once, often]))
    assert score[0] < 0.7 <= score[1] and predicted.tolist() == [0, 1]


def test_merging_follows_the_ranks():
    letters = token_counts.byte_letters()
    merges = object.__new__(token_counts.Merges)
    ids = {c: i for i, c in enumerate([*letters, "aa", "ab", "aab"])}
    pairs = [("a", "a"), ("a", "b"), ("aa", "b")]
    keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs])
    order = np.argsort(keys)
    merges.keys, merges.rank, merges.made = keys[order], order.astype(np.int32), np.array([ids[a + b] for a, b in pairs])
    merges.letters = np.array([ids[c] for c in letters])
    texts = [b"aaab", b"aab", b"ab", b"aaaaa", b"b"]
    counts = merges.surviving(np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts]))
    assert counts.tolist() == [2, 1, 1, 3, 1]  # aa ab, aab, ab, aa aa a, b


def test_near_copies_match_all_pairs(spark):
    r = random.Random(2)
    prints = [r.getrandbits(64) for _ in range(60)]
    prints += [p ^ sum(1 << b for b in r.sample(range(64), r.randint(1, 4))) for p in prints for _ in range(3)]
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    got = {frozenset(row) for row in near_copies.links(spark.createDataFrame([(p,) for p in signed], "simhash bigint"), 3).collect()}
    want = {frozenset((a, b)) for i, a in enumerate(signed) for b in signed[:i] if 0 < ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert got == want


def test_components_of_a_chain(spark):
    labels = components.components(spark.createDataFrame([(i, i + 1) for i in range(20)] + [(31, 30)], "a bigint, b bigint"))
    assert {r.node: r.label for r in labels.collect()} == {i: 0 for i in range(21)} | {30: 30, 31: 30}


def test_contamination_matches_plain_search(spark):
    items = [made_up(i, n) for i, n in enumerate((30, 12, 10, 9, 4, 1))]
    docs = [made_up(100, 50), items[0], f"{made_up(101, 7)} {items[1]} x", items[2][:-3], f"y {items[3]} z {items[4]}", "W7", ""]
    expected = []
    for doc in docs:
        words, hit, names = doc.lower().split(), set(), set()
        for k, item in enumerate(items):
            item = item.split()
            n = min(10, len(item))
            windows = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)}
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    names.add(k)
        expected.append((len(words), len(hit), len(names)))
    found = decontaminate.find_contamination(
        spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string"), spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string"), ["doc_id"]
    )
    assert [(r.n_words, r.n_hit, r.n_items) for r in found.orderBy("doc_id").collect()] == expected


def test_signatures_estimate_weighted_similarity():
    a, b = made_up(5, 900, 500), made_up(6, 900, 500)
    mixed = " ".join(a.split()[:600] + b.split()[:300])
    prints = signatures.signatures(pa.array([a, mixed, a]))
    counts = [pd.Series(t.split()).value_counts() for t in (a, mixed)]
    both = pd.concat(counts, axis=1).fillna(0)
    true = both.min(axis=1).sum() / both.max(axis=1).sum()
    assert abs(signatures.likeness(prints[:1], prints[1:2])[0] - true) < 0.2
    assert (prints[0] == prints[2]).all()


def plain_katz(texts: list[str], order: int):
    """log10 of a text's probability, by the recursion from long contexts to short ones."""
    padded = lambda text: ["<s>"] * (order - 1) + text.split() + ["</s>"]
    counts = collections.Counter(tuple(t[i - k : i + 1]) for t in map(padded, texts) for i in range(order - 1, len(t)) for k in range(order))
    factor = {}
    for size in range(1, order + 1):
        factor[size] = ngram_model.discounts(collections.Counter(n for run, n in counts.items() if len(run) == size))
    kept = {run: n * (factor[len(run)][n - 1] if n <= ngram_model.DISCOUNTED else 1) for run, n in counts.items()}
    after = collections.defaultdict(list)
    for run in counts:
        after[run[:-1]].append(run)
    words = after[()]

    def chance(run):
        seen = after[run[:-1]]
        n, mass = sum(counts[r] for r in seen), sum(kept[r] for r in seen)
        share = min(mass / n, n / (n + 1)) if n else 0
        if run in counts:
            return kept[run] * share / mass
        if len(run) == 1:
            return 1 - share
        return (1 - share) * chance(run[1:]) / (1 - sum(chance(r[1:]) for r in seen))

    def score(text):
        t = padded(text)
        return sum(math.log10(chance(tuple(t[i - order + 1 : i + 1]))) for i in range(order - 1, len(t)))

    return words, chance, score


@pytest.mark.parametrize("order, carried", [(1, 1 << 18), (2, 0), (3, 30), (3, 1 << 18), (4, 0)])
def test_model_scores_follow_the_recursion(spark, monkeypatch, order, carried):
    monkeypatch.setattr(ngram_model, "CARRIED", carried)
    learnt = [made_up(i, 40, 12) for i in range(20)] + ["", "w1"]
    texts = [*learnt, *[made_up(i, 30, 14) for i in range(50, 60)], "never seen", "w1 w2 unseen w3 w1 w2"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    scores = {r.doc_id: r.score for r in ngram_model.learn_and_score(docs, F.col("doc_id") < len(learnt), order).collect()}
    words, chance, score = plain_katz(learnt, order)
    assert scores == {i: pytest.approx(score(t)) for i, t in enumerate(texts)}
    for context in [("w1",), ("w3",), ("w1", "w2"), ("w5", "w5")]:
        context = context[: order - 1]
        assert sum(chance((*context, *w)) for w in words) + chance((*context, "unseen")) == pytest.approx(1)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_model_scores_with_words_too_common_for_a_group(spark, monkeypatch, order):
    monkeypatch.setattr(ngram_model, "GROUP", 30)
    learnt = [made_up(i, 40, 12) for i in range(40)] + ["", "w1"]
    texts = [*learnt, *[made_up(i, 30, 14) for i in range(50, 60)], "never seen", "w1 w2 unseen w3 w1 w2"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    scores = {r.doc_id: r.score for r in ngram_model.learn_and_score(docs, F.col("doc_id") < len(learnt), order).collect()}
    score = plain_katz(learnt, order)[2]
    assert scores == {i: pytest.approx(score(t)) for i, t in enumerate(texts)}


def test_counting_pairs_is_in_proportion_to_the_texts(spark, monkeypatch):
    """Five times the texts give five times the counts at most, also when more words become
    too common for one group; and the rows that hold them do not grow with the pairs."""
    monkeypatch.setattr(ngram_model, "GROUP", 2000)
    made = []
    for size in (100, 500):
        # made-up texts in which low numbers are common words
        texts = [" ".join(f"w{int(random.Random(i * 1000 + j).paretovariate(0.7))}" for j in range(100)) for i in range(size)]
        rows = spark.createDataFrame(list(enumerate(texts)), "row bigint, text string").withColumn("learnt", F.lit(True)).coalesce(1)
        model, _ = ngram_model.learn(rows, 2)
        asked = ngram_model.asked_counts(rows, model, 4).select(F.size("keys").alias("n")).collect()
        made.append((len(model.hot), len(asked), sum(r.n for r in asked)))
    (few, small_rows, small), (many, large_rows, large) = made
    assert many > few and large_rows <= 5 * small_rows and large <= 5 * small


def test_model_keeps_no_table_of_runs(spark):
    """What scoring leaves in the shared folder is small beside the texts."""
    texts = [made_up(i, 400, 3000) for i in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    stored = lambda: sum(f.stat().st_size for f in pathlib.Path(shared_dir(spark)).rglob("*.parquet") if f.is_file())
    before = stored()
    assert ngram_model.learn_and_score(docs, F.lit(True)).count() == len(texts)
    assert stored() - before < sum(map(len, texts)) / 4


@pytest.mark.parametrize("most_bits", [3, 5])
@pytest.mark.parametrize("crowd", [2, 256])
def test_links_within_crowds(spark, monkeypatch, most_bits, crowd):
    """Fingerprints of which many share a half, against all pairs."""
    monkeypatch.setattr(near_copies, "CROWD", crowd)
    r = random.Random(most_bits)
    roots = [r.getrandbits(64) for _ in range(4)]
    prints = {root ^ sum(1 << b for b in r.sample(range(low, high), r.randrange(5))) for root in roots for low, high in ((0, 32), (32, 64), (0, 64)) for _ in range(60)}
    signed = [p - (p >> 63 << 64) for p in prints]
    found = near_copies.links(spark.createDataFrame([(p,) for p in signed], "simhash bigint"), most_bits).collect()
    expected = {frozenset((a, b)) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= most_bits}
    assert {frozenset(p) for p in found} == expected and len(expected) > 300


def test_pseudonyms_are_a_permutation():
    key = b"test key"
    for size in (2, 10, 97, 1000):
        moved = [pseudonyms.moved(x, size, key, "kind") for x in range(size)]
        assert sorted(moved) == list(range(size)) and all(a != b for a, b in enumerate(moved))


def test_pseudonyms_keep_the_format():
    # made-up values: one valid card number, one with a wrong check digit, an impossible date
    text = "4111111111111111 4111111111111112 24.12.1999 2020-02-30 10.1.2.3 version 2.0 ann.7@mail.example"
    new, count = pseudonyms.pseudonymise(text, b"test key")
    old, new = text.split(), new.split()
    assert count == 4 and [a == b for a, b in zip(old, new)] == [False, True, False, True, False, True, True, False]
    assert pseudonyms.luhn(new[0]) == 0 and pseudonyms.pseudonymise("x " + text, b"test key")[0].split()[1:] == new


@pytest.mark.parametrize(
    "value, near_miss",
    [  # made-up dates and phone numbers, each beside a text that is none
        ("3/5/1990", "31/2/1990"),
        ("03-05-1990", "03-05-19901"),
        ("1990/05/03", "1990/05-03"),
        ("1990-05-03T10:00", "1990-05-03x"),
        ("(415) 555-0100", "(415) 555-010"),
        ("415-555-0100", "415-155-0100"),
        ("1 415 555 0100", "415 555 01000"),
        ("(11) 98765-4321", "(11) 987-993"),
        ("(020) 7946 0958", "(1990) 100-110"),
    ],
)
def test_spellings_of_dates_and_phone_numbers(value, near_miss):
    new, count = pseudonyms.pseudonymise(f"on {value}, or", b"test key")
    assert count == 1 and value not in new and [c for c in new if not c.isdigit()] == [c for c in f"on {value}, or" if not c.isdigit()]
    assert pseudonyms.pseudonymise(f"on {near_miss}, or", b"test key") == (f"on {near_miss}, or", 0)


def test_spellings_of_one_value_stay_linked():
    def hidden(text):
        return pseudonyms.pseudonymise(text, b"test key")[0]

    days = [hidden(d) for d in ("1990-05-03", "1990/5/3", "03-05-1990", "3/5/1990")]  # made-up dates
    assert len({tuple(sorted(map(int, d.replace("/", "-").split("-")))) for d in days}) == 1
    phones = [hidden(p) for p in ("+1 415 555 0100", "(415) 555-0100", "1-415-555-0100", "415.555.0100")]  # made-up numbers
    assert len({"".join(c for c in p if c.isdigit())[-10:] for p in phones}) == 1


def test_languages_on_held_out_text(spark):
    speak = lambda parts, seed: " ".join("".join(random.Random(seed * 99 + i).choices(parts, k=3)) for i in range(30))
    tongues = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "er"]}
    rows = [(speak(p, i), name) for name, p in tongues.items() for i in range(20)]
    model = language_id.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    tests = spark.createDataFrame([(speak(p, 50 + i), name) for name, p in tongues.items() for i in range(10)], "text string, lang string")
    assert all(r.lang == r.lang_pred for r in language_id.identify(tests, model).collect())


def test_phrases_match_a_plain_parse(spark):
    """Phrase counts against a search for the longest match, also for texts that repeat on end."""
    r = random.Random(8)
    speak = lambda letters, n: "".join(r.choices(letters + " ", k=n))
    learnt = {"aa": speak("abcd", 290), "bb": speak("cdef", 290), "cc": "ab" * 140}
    model = language_id.learn_languages(spark.createDataFrame([(t, k) for k, t in learnt.items()], "text string, lang string"))
    samples = {k: language_id.squeezed(np.frombuffer(f"{t} ".encode(), np.uint8), np.array([0, len(t) + 1]))[0].tobytes().decode() for k, t in learnt.items()}
    texts = ["", "a", *[speak("abcdefg", n) for n in (255, 256, 257, 900, 5000)], "ab" * 3000, "abcde" * 700, "x" * 600]

    def plain(text, sample):
        count, phrase = int(bool(text)), ""
        for letter in text:
            phrase += letter
            if phrase not in sample:
                count, phrase = count + 1, letter if letter in sample else ""
        return count

    data, offsets = language_id.squeezed(np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum([0, *map(len, texts)]))
    squeezed = [data[a:b].tobytes().decode() for a, b in zip(offsets, offsets[1:])]
    assert language_id.phrases(model, data, offsets).tolist() == [[plain(t, samples[k]) for t in squeezed] for k in model.names]


def test_a_phrase_of_many_items(spark):
    """Each item goes on differently after one phrase; documents that hold only the phrase match all
    items, or none if it is shorter than a passage."""
    for size, expected in ((12, 300), (8, 1)):
        phrase = " ".join(f"same{i}" for i in range(size))
        items = spark.createDataFrame([(i, f"{phrase} {made_up(i, 9, 900)}") for i in range(300)], "item_id bigint, text string")
        rows = [(i, f"x {phrase} {made_up(i, 9, 900) if i == 7 else f'y{i}'}", "mine") for i in range(300)]
        found = decontaminate.find_contamination(spark.createDataFrame(rows, "doc_id bigint, text string, row string"), items, ["doc_id", "row"])
        found = {r.doc_id: r for r in found.collect()}
        assert found[7].n_items == expected and found[7].n_hit == size + 9 and found[7].row == "mine"
        assert {(r.n_items, r.n_hit) for i, r in found.items() if i != 7} == {(300, 12) if size == 12 else (0, 0)}
        assert found[7].spans[0].start == 1 and ("7" in found[7].items)


def test_raking_meets_the_margins():
    cells = pd.DataFrame({"a": list("xxyy"), "b": list("pqpq"), "tokens": [500, 100, 200, 200]})
    chance = mixing.rake(cells, {"a": {"x": 0.5, "y": 0.5}, "b": {"p": 0.5, "q": 0.5}}, 0.3)
    kept = chance * cells["tokens"]
    assert kept.groupby(cells["a"]).sum().tolist() == pytest.approx([150, 150]) and kept.groupby(cells["b"]).sum().tolist() == pytest.approx([150, 150])


def test_topics_learn_from_all_texts(spark):
    texts = [f"{made_up(i, 3).translate(str.maketrans('w0123456789', 'wabcdefghij'))} {'rare' * (i % 3000 == 7)}" for i in range(9000)]
    model = mixing.learn_topics(spark.createDataFrame([(t,) for t in texts], "text string"))
    seen = (mixing.profiles(pa.array(texts))[1] > 0).sum(axis=0)
    assert model.rarity == pytest.approx(np.log((1 + len(texts)) / (1 + seen)) + 0.01, rel=1e-5)


def test_every_source_has_its_own_target(spark, monkeypatch):
    """Targets hold for each of many sources, whether the cells are raked on the driver or not."""
    rows = [(i, f"some words of text {i}", "en", f"site{i % 600}") for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    wanted = {f"site{i}": 1 / 30 for i in range(570, 600)}
    for most in (mixing.CELLS, 10):
        monkeypatch.setattr(mixing, "CELLS", most)
        kept = mixing.mix_sources(docs, share=0.05, targets={"mix_source": wanted}).toPandas()
        assert sorted(kept["source"].unique()) == sorted(wanted) and len(kept) == 60


def test_raking_as_a_table_is_the_same(spark):
    r = random.Random(4)
    cells = pd.DataFrame([(f"s{i}", f"l{j}", k, r.randrange(1, 900)) for i in range(6) for j in range(3) for k in range(2)], columns=[*mixing.MARGINS, "tokens"])
    table = mixing.rake_table(spark.createDataFrame(cells), None, 0.6).toPandas().sort_values(mixing.MARGINS)
    assert table["probability"].tolist() == pytest.approx(mixing.rake(cells, {m: mixing.tempered(cells, m) for m in mixing.MARGINS}, 0.6).tolist(), abs=1e-5)


def test_topics_leave_texts_in_their_rows(spark, capsys):
    docs = spark.createDataFrame([("a b c", 1), (None, 2)], "text string, topic int")
    model = mixing.Topics(np.ones((1, mixing.WIDTH), np.float32), np.ones(mixing.WIDTH, np.float32))
    marked = mixing.add_topic(docs, model)
    assert marked.columns == ["text", "n_tokens", "topic"]
    assert sorted(map(tuple, marked.collect()), key=str) == [("a b c", 3, 0), (None, 0, 0)]
    marked.explain()
    assert "MapInArrow" not in capsys.readouterr().out
