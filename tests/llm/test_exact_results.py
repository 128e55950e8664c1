"""Results that can be stated exactly, against plain Python, on made-up texts."""

import datetime
import hashlib
import random

import pyarrow as pa

from stratalink.llm import language_id, pseudonyms, signatures, toxicity
from stratalink.llm.texts import Words, text_buffers


def test_edited_texts_follow_the_ids(spark):
    """Also for ids so large that neighbours are the same as doubles."""
    r = random.Random(3)
    for first in (0, 1 << 60):
        texts = {first + i: "".join(r.choices("ab é漢", k=r.randrange(9))) for i in range(150)}
        ids = sorted(texts, reverse=True)
        expected = {}
        for i, after in zip(ids, ids[1:] + ids[:1]):
            n = len(texts[i])
            edited = texts[i][: n - n // 2] + texts[after][: n // 2]
            expected[i] = (n, hashlib.sha256(edited.encode()).hexdigest())
        docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(5)
        assert {row.doc_id: (row.n_chars, row.edited_sha256) for row in signatures.fingerprint_edits(docs).collect()} == expected


def test_a_repeated_notice_does_not_take_other_languages(spark):
    words = "the river ran past old houses where people met and spoke of their long day at work".split()
    speak = lambda seed: " ".join(random.Random(seed).choices(words, k=40))
    for notice in ("esta página no está disponible en su país", "oi", "Página não encontrada. " * 30):
        rows = [(speak(i), "en") for i in range(60)] + [(notice, "xx")] * 3000
        model = language_id.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
        tests = spark.createDataFrame([(speak(1000 + i),) for i in range(40)] + [(notice,)], "text string")
        found = [row.lang_pred for row in language_id.identify(tests, model).collect()]
        assert found[:40] == ["en"] * 40 and (len(notice) < 5 or found[40] == "xx")


def test_phrases_match_a_plain_parse(spark):
    r = random.Random(4)
    make = lambda n: " ".join("".join(r.choices("abcd", k=r.randint(1, 4))) for _ in range(n))
    source = make(25)
    model = language_id.learn_languages(spark.createDataFrame([(source, "one")], "text string, lang string"))
    for text in (make(20) for _ in range(50)):
        count, phrase = 1, ""
        for c in text:
            if phrase + c in source + " ":
                phrase += c
            else:
                count, phrase = count + 1, c
        assert len(text) < language_id.BLOCK
        assert language_id.phrases(model, *text_buffers(pa.array([text])))[0, 0] == count


def test_many_separate_hits_are_found_in_one_pass():
    n = 200_000
    found = toxicity.segments(list(range(0, 100 * n, 100)), [2.0 + (i % 7) / 10 for i in range(n)], 0.05)
    assert len(found) == n


def test_word_beginnings_end_at_characters():
    words = Words(pa.array(["привет прибой", "漢字仮名 漢字仮説 ab"]), toxicity.ALPHA)
    three, four = words.hashes(3), words.hashes(4)
    assert three[0] == three[1] and four[0] != four[1] and three[2] == three[3] and four[2] != four[3]
    assert words.hashes(2)[4] == words.hashes()[4]


def test_no_two_dates_share_a_pseudonym():
    day, last, seen = datetime.date(1900, 1, 1), datetime.date(2099, 12, 31), set()
    count = 0
    while day <= last:
        spellings = {f"{day.day}/{day.month}/{day.year}"} | ({f"{day.month}/{day.day}/{day.year}"} if day.day > 12 else set())
        seen |= {pseudonyms.date(s, b"test key") for s in spellings}
        count += len(spellings)
        day += datetime.timedelta(days=3)
    assert len(seen) == count


def test_each_value_is_found_alone(spark):
    # made-up values, none of them in use
    values = ["deadbeefcafefacedeadbeefcafef0ce", "a@b.example", "3/5/1990", "10.1.2.3", "+1 415 555 0100", "4111 1111 1111 1111", "123-45-6789"]
    docs = spark.createDataFrame([(i, f"x {v} y") for i, v in enumerate(values)], "doc_id bigint, text string")
    rows = pseudonyms.hide_personal_data(docs, b"test key").orderBy("doc_id").collect()
    assert [r.n_pseudonyms for r in rows] == [1] * len(values) and not any(v in r.text for v, r in zip(values, rows))
