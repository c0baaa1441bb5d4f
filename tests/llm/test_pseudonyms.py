"""Pseudonyms stay valid, distinct and linked. All personal data is made up for the test."""

from __future__ import annotations

import datetime
import re

from pyspark.sql import functions as F

from candlewick.llm.pseudonyms import feistel, pseudonymize


def luhn(number):
    digits = [int(c) for c in re.sub(r"\D", "", number)][::-1]
    return sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(digits)) % 10 == 0


def test_feistel_permutes(spark):
    pairs = spark.range(35 * 12).select(F.floor(F.col("id") / 12).alias("a"), (F.col("id") % 12).alias("b"))
    found = {tuple(r[0]) for r in pairs.select(feistel(F.col("a"), F.col("b"), (35, 12), "k")).collect()}
    assert found == {(a, b) for a in range(35) for b in range(12)}


def test_formats(spark):
    cards = [n for n in (f"4103 9731 1682 {k:04d}" for k in range(1000)) if luhn(n)]
    kinds = {
        "card": (cards, lambda x: luhn(x) and re.fullmatch(r"4\d{3}( \d{4}){3}", x)),
        "date": ([f"{y}-02-{d:02d}" for y in range(1890, 2110) for d in (1, 28)], lambda x: datetime.date.fromisoformat(x)),
        "ip": ([f"10.0.{k}.7" for k in range(256)], lambda x: all(0 <= int(p) < 256 for p in x.split("."))),
        "phone": ([f"(212) 555-{k:04d}" for k in range(300)], lambda x: re.fullmatch(r"\([2-9]\d\d\) [2-9]\d\d-\d{4}", x)),
        "ssn": ([f"{a:03d}-01-0001" for a in range(1, 900) if a != 666], lambda x: re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", x)),
        "mail": ([f"n{k}@mail.example.com" for k in range(50)], lambda x: x.endswith("@mail.example.com")),
    }
    rows = [(k, v) for k, (values, _) in kinds.items() for v in values]
    df = spark.createDataFrame([(f"{k} {v}", f"see {v}, {v}.", "x") for k, v in rows], "doc_id string, text string, found string")
    found = {r.doc_id.split(" ", 1)[1]: r.text for r in pseudonymize(df, "k").collect()}
    for kind, (values, valid) in kinds.items():
        names = []
        for v in values:
            once, again = re.fullmatch(r"see (.*), (.*)\.", found[v]).groups()
            assert once == again and valid(once), (kind, v, once)
            names.append(once)
        assert len(set(names)) == len(values)
        assert sum(a == b for a, b in zip(values, names, strict=True)) < 5


def test_what_stays(spark):
    texts = [None, "", "no data", "4103 9731 1682 6154", "999.1.2.3", "1970-02-30", "000-12-1234", "v1.2.3.4.5", "12-34"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [tuple(r) for r in pseudonymize(df, "k").orderBy("doc_id").collect()] == [(k, 0, t) for k, t in enumerate(texts)]
    assert pseudonymize(df.limit(0), "k").collect() == []


def changed(spark, texts):
    rows = pseudonymize(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").orderBy("doc_id").collect()
    return [(r.n_replaced, r.text) for r in rows]


def test_cards_beside_other_numbers(spark):
    card = "4111 1111 1111 1111"
    [(_, other)] = changed(spark, [card])
    assert other != card and luhn(other)
    texts = ["{} 12/27", "{} 123", "12 {}", "on 2024 {} 12 27", "{} {}", "1234 {} 1234", "no. 7-{}-9"]
    assert changed(spark, [t.replace("{}", card) for t in texts]) == [(t.count("{}"), t.replace("{}", other)) for t in texts]
    plain = lambda t: t.replace(" ", "")
    texts = ["{} 123", "{} {}", "5 {} 12/27"]
    assert changed(spark, [t.replace("{}", plain(card)) for t in texts]) == [(t.count("{}"), t.replace("{}", plain(other))) for t in texts]
    [(n, text)] = changed(spark, [f"{card} 10.0.0.1 {card} 212-555-0147 {card} 123-45-6789"])
    assert n == 6 and text.count(other) == 3
    numbers = " ".join(str(k) for k in range(20_000))
    assert changed(spark, [f"{card} {numbers}"])[0][1].startswith(other + " 0 1 2 3 4 5 6 7 8 9 10 ")


def test_phones_of_all_areas_and_countries(spark):
    phones = ["(017) 555-7713", "+1 (017) 555-7713", "212-155-0147", "+1-212-555-0147", "+12125550147", "1-212-555-0147", "+44 20 7946 0958", "+44 (0)20 7946 0958"]
    phones += ["+442079460958", "0044 20 7946 0958", "020 7946 0958", "(020) 7946 0958", "+49 30 901820", "030/901820-12", "+33 1 23 45 67 89", "01 23 45 67 89", "+39 06 6982 1234", "+351 21 123 4567"]
    found = changed(spark, [f"call {p}, or {p}." for p in phones])
    names = []
    for phone, (n, text) in zip(phones, found, strict=True):
        once, again = re.fullmatch(r"call (.*), or (.*)\.", text).groups()
        assert n == 2 and once == again != phone and re.sub(r"\d", "0", once) == re.sub(r"\d", "0", phone), (phone, text)
        names.append(once)
    digits = dict(zip(phones, [re.sub(r"\D", "", x) for x in names], strict=True))
    assert digits["(017) 555-7713"] == digits["+1 (017) 555-7713"][1:]
    assert digits["+1-212-555-0147"] == digits["+12125550147"] == digits["1-212-555-0147"]
    assert len({digits[p][-10:] for p in phones if "7946" in p or "207946" in p}) == 1
    assert all(x.startswith(y) for x, y in zip(names, ["(", "+1 (", "", "+1-", "+1", "1-", "+44 ", "+44 (0)", "+44", "0044 ", "0", "(0", "+49 ", "0", "+33 ", "0", "+39 0", "+351 "], strict=True))


def test_other_areas_are_permuted(spark):
    values = [f"({a:03d}) 055-0147" for a in range(1000)]
    names = [t for _, t in changed(spark, values)]
    assert len(set(names)) == 1000 and sum(a == b for a, b in zip(values, names, strict=True)) < 5


def test_texts_of_one_kind_of_run(spark):
    """A megabyte each of text made up to look like one endless address or number."""
    size = 1_000_000
    card, other = "4111 1111 1111 1111", changed(spark, ["4111 1111 1111 1111"])[0][1]
    texts = ["me@a" + ".a" * (size // 2), "a." * (size // 2), "1-" * (size // 2), "+1 " * (size // 3), "(" * size, "20 79 " * (size // 6), (card + " ") * 20_000]
    found = changed(spark, texts)
    assert found[0][0] == 1 and found[0][1].endswith("@a" + ".a" * (size // 2))
    assert found[1:5] == [(0, t) for t in texts[1:5]]
    assert found[6] == (20_000, (other + " ") * 20_000)
