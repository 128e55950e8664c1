"""Format-preserving pseudonyms for personal numbers, dates and addresses.

A value is checked, read as a number in the mixed radix of its own format
(digits stay digits, letters letters, octets octets, dates dates), moved by a
keyed Feistel permutation of that number range and written back.  Equal values
get equal pseudonyms in every document, different values different ones, and no
value keeps its own.
"""

from __future__ import annotations

import datetime
import hashlib
import os
import re
import secrets
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalink.llm.frames import add_columns, table

ROUNDS = 8
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()

#: Every value but an address with @ starts with a digit, a plus sign, a bracket or, if hexadecimal, with a-f.
VALUES = re.compile(
    r"(?=[0-9+(A-Fa-f])(?:"
    r"(?<![0-9.])(?P<address>(?:[0-9]{1,3}\.){3}[0-9]{1,3})(?!\.?[0-9])"
    r"|(?<![\w-])(?P<date>[0-9]{4}(?P<ymd>[./-])[0-9]{1,2}(?P=ymd)[0-9]{1,2}|[0-9]{1,2}(?P<dmy>[./-])[0-9]{1,2}(?P=dmy)[0-9]{4})(?:(?=T[0-9]{2})|(?![\w-]))"
    r"|(?P<phone>\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4})(?![0-9])"
    r"|(?<![\w+.-])(?P<national>(?:1[ .-]?)?(?:\([2-9][0-9]{2}\)[ .-]?[2-9][0-9]{2}[ .-]?|[2-9][0-9]{2}(?P<part>[ .-])[2-9][0-9]{2}(?P=part))[0-9]{4}"
    r"|\([0-9]{2}\)[ .-]?[0-9]{4,5}[ .-]?[0-9]{4}|\(0[0-9]{1,4}\)[ .-]?[0-9]{3,5}[ .-]?[0-9]{3,4})(?![\w-]|\.[0-9])"
    r"|(?<![0-9A-Za-z])(?P<secret>(?=[a-f]*[0-9])(?=[0-9]*[a-f])[0-9a-f]{32,128}|(?=[A-F]*[0-9])(?=[0-9]*[A-F])[0-9A-F]{32,128})(?![0-9A-Za-z])"
    r"|(?<![0-9])(?P<number>[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{4}(?P<gap>[ -])[0-9]{4}(?P=gap)[0-9]{4}(?P=gap)[0-9]{4}|[0-9]{13,19})(?![0-9])"
    r")"
)
EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")


def permute(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """Feistel permutation of ``range(size)``; results outside the range go round again."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1

    def turn(i: int, part: int) -> int:
        block = hashlib.shake_128(key + f"{kind}:{size}:{i}:{part}".encode())
        return int.from_bytes(block.digest(half // 8 + 1), "big") & mask

    while True:
        left, right = value >> half, value & mask
        for i in reversed(range(ROUNDS)) if back else range(ROUNDS):
            if back:
                left, right = right ^ turn(i, left), left
            else:
                left, right = right, left ^ turn(i, right)
        value = left << half | right
        if value < size:
            return value


def moved(value: int, size: int, key: bytes, kind: str) -> int:
    """One step along a keyed cycle through the whole range: a permutation without fixed points."""
    return permute((permute(value, size, key, kind, back=True) + 1) % size, size, key, kind)


def respelt(text: str, key: bytes, kind: str) -> str:
    """Digits to digits and letters to letters of the same case, the rest as it is."""
    radix = [10 if c.isdigit() else 26 if c.isalpha() else 1 for c in text]
    value, size = 0, 1
    for c, r in zip(text, radix, strict=True):
        value = value * r + (int(c) if r == 10 else ord(c.lower()) - 97 if r == 26 else 0)
        size *= r
    if size == 1:
        return text
    value, out = moved(value, size, key, f"{kind}:{''.join('9a-'[(10, 26, 1).index(r)] for r in radix)}"), []
    for c, r in zip(reversed(text), reversed(radix), strict=True):
        value, d = divmod(value, r)
        out.append(str(d) if r == 10 else c if r == 1 else chr(d + (65 if c.isupper() else 97)))
    return "".join(reversed(out))


def email(text: str, key: bytes) -> str:
    name, host = text.rsplit("@", 1)
    return f"{respelt(name, key, 'email ' + host.lower())}@{host}"


def address(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, moved(int.from_bytes(parts, "big"), 1 << 32, key, "address").to_bytes(4, "big")))


def date(text: str, key: bytes) -> str | None:
    """A valid date from 1900 to 2099; day and month are told apart where only one reading is valid.
    Such dates move among themselves: their pseudonyms too can be read in one way only."""
    gap = re.search(r"\D", text)[0]
    parts = text.split(gap)
    width = min(map(len, parts))
    for order in (("year", "month", "day"),) if len(parts[0]) == 4 else (("day", "month", "year"), ("month", "day", "year")):
        try:
            day = datetime.date(**dict(zip(order, map(int, parts), strict=True))).toordinal()
        except ValueError:
            continue
        if FIRST_DAY <= day <= LAST_DAY:
            clear, new = datetime.date.fromordinal(day).day > 12, None
            while new is None or (new.day > 12) != clear:
                day = FIRST_DAY + moved(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date")
                new = datetime.date.fromordinal(day)
            return gap.join(f"{getattr(new, part):0{width}d}" for part in order)
    return None


def luhn(digits: str) -> int:
    """Check sum modulo 10: 0 for valid card numbers."""
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10


def number(text: str, key: bytes) -> str | None:
    """Card numbers and social security numbers, valid before and after."""
    digits = re.sub(r"\D", "", text)
    if len(digits) == 9:
        issued = lambda t: t[:3] not in ("000", "666") and t[0] != "9" and t[4:6] != "00" and t[7:] != "0000"
        new = respelt(text, key, "number") if issued(text) else None
        while new and not issued(new):
            new = respelt(new, key, "number")
        return new
    if luhn(digits):
        return None
    body = respelt(digits[:-1], key, "card")
    new = iter(body + next(d for d in "0123456789" if luhn(body + d) == 0))
    return "".join(next(new) if c.isdigit() else c for c in text)


def phone(text: str, key: bytes) -> str | None:
    """Digits after the country code; the way a number is spaced does not change its pseudonym."""
    start = re.match(r"\+\d{1,3}(?=\D)|\+\d", text).end()
    new = iter(respelt(re.sub(r"\D", "", text[start:]), key, "phone " + text[:start]))
    return text[:start] + "".join(next(new) if c.isdigit() else c for c in text[start:])


def national(text: str, key: bytes) -> str:
    """A number without its country's code.  Three, three and four digits are a North
    American one, with the same pseudonym as after +1."""
    american = re.fullmatch(r"(1?)\D*([0-9]{3})\D*([0-9]{3})\D*([0-9]{4})", text)
    digits = "".join(american.groups()[1:]) if american else re.sub(r"\D", "", text)
    new = iter((american[1] if american else "") + respelt(digits, key, "phone +1" if american else "phone"))
    return "".join(next(new) if c.isdigit() else c for c in text)


def secret(text: str, key: bytes) -> str | None:
    value = moved(int(text, 16), 16 ** len(text), key, "secret")
    return f"{value:0{len(text)}{'X' if text.isupper() else 'x'}}"


KINDS: dict[str, Callable[[str, bytes], str | None]] = {"address": address, "date": date, "phone": phone, "national": national, "secret": secret, "number": number}


def pseudonymise(text: str, key: bytes) -> tuple[str, int]:
    """The text with every valid value replaced, and how many there were."""
    count = 0

    def replace(match: re.Match) -> str:
        nonlocal count
        kind = next(k for k in KINDS if match[k] is not None)
        new = KINDS[kind](match[kind], key)
        count += new is not None
        return match[0] if new is None else new

    text = VALUES.sub(replace, text)
    if "@" in text:
        text, emails = EMAIL.subn(lambda match: email(match[0], key), text)
        count += emails
    return text, count


def hide_personal_data(docs: DataFrame, key: bytes, keep: list[str] | None = None) -> DataFrame:
    """Replace personal values in ``text`` and add ``n_pseudonyms``, their number.

    Null and empty texts stay as they are, with 0.  An ``n_chars`` column is
    brought up to date.  Repeated rows and repeated values get the same
    pseudonyms as long as the key is the same.
    """

    def compute(column: pa.Array) -> list:
        # every kind of value holds two digits, a decimal, an @ or many hexadecimal digits
        texts, counts = column.to_pylist(), [0] * len(column)
        maybe = pc.fill_null(pc.match_substring_regex(column, r"[0-9]{2}|[0-9]\.[0-9]|@|[0-9A-Fa-f]{32}"), False).to_numpy(zero_copy_only=False)
        for i in maybe.nonzero()[0]:
            texts[i], counts[i] = pseudonymise(texts[i], key)
        return [texts, counts]

    columns = docs.columns if keep is None else keep
    hidden = add_columns(docs, "text string, n_pseudonyms bigint", compute, keep=columns)
    if "n_chars" in columns:
        hidden = hidden.withColumn("n_chars", F.when(F.col("n_pseudonyms") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return hidden


def pseudonym_key() -> bytes:
    """The secret in PSEUDONYM_KEY; without it a random one, so links hold within one run only."""
    given = os.environ.get("PSEUDONYM_KEY")
    return hashlib.sha256(given.encode()).digest() if given else secrets.token_bytes(32)


def document_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced."""
    return hide_personal_data(table(spark, tables_dir, "documents"), pseudonym_key(), keep=["doc_id"])
