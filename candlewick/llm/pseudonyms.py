"""Format-preserving pseudonyms for personal data.

Card, phone, social security and network numbers and dates are validated and
then permuted by a keyed Feistel network over the numbers of their own format:
a valid card number becomes another valid one, a date another date. Equal values
get equal pseudonyms in every document, and different values different ones.
Mail addresses keep their domain and get a keyed name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.words import bind

#: What a phone number does not run into: a card number, a network address or a date.
AFTER_PHONE = r" (?:[0-9]{4}[ -][0-9]{4}[ -][0-9]{4}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4}|[0-9]{1,3}(?:\.[0-9]{1,3}){3}|[0-9]{2}[./][0-9]{2}[./]|[0-9]{4}-[0-9]{2}-|[0-9]{3}-[0-9]{2}-)"
#: Candidates in a text, by kind. Each starts and ends where no longer number or name goes on.
SHAPES = {
    "mail": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])",
    "date": r"(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})(?![0-9]|[./-][0-9])",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9]|-[0-9])",
    "american": r"(?<![0-9.-])(?:(?:\+|00)1[ ./-]?|1[ .-])?(?:\([0-9]{3}\)[ -]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9]|-[0-9])",
    "compact": r"(?<![0-9+])\+1(?:[ ./()-]{0,3}[0-9]){10}(?![0-9]|-[0-9])",
    "foreign": rf"(?<![0-9.+-])(?:\+|00)[2-9](?:(?!{AFTER_PHONE})[ ./()-]{{0,3}}[0-9]){{7,14}}(?![0-9]|[./-][0-9])",
    "trunk": rf"(?<![0-9./+-])(?!(?:[0-9]{{4}}[ -]){{3}}[0-9])\(?0[1-9](?:(?!{AFTER_PHONE})[ ()/-]{{0,2}}[0-9]){{7,10}}(?<=[ ()/-][0-9]{{2,8}})(?![0-9]|[./-][0-9]| [0-9]{{2}}\b)",
}
#: All of them. One look at the next character spares most places in a text the search for numbers.
ANY_SHAPE = SHAPES["mail"] + "|(?=[0-9+(])(?:" + "|".join(v for k, v in SHAPES.items() if k != "mail") + ")"
#: Digits, spaces and hyphens among which a card number may stand.
RUN = r"[0-9][0-9 -]{11,}[0-9]"
#: How card numbers are written, and any grouping of as many digits.
CARD = r"^(?:[0-9]{13,19}|(?:[0-9]{4}[ -]){3}[0-9]{1,4}(?:[ -][0-9]{1,3})?|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}|[0-9]{4}(?:[ -][0-9]{3}){3}|[0-9]{6}[ -][0-9]{7,13}|[0-9]{8}[ -][0-9]{8})[ -]*$"
ANY_CARD = r"^[0-9](?:[ -]?[0-9]){12,18}$"
#: What comes before the number itself: a country code, and a zero that is dialled inside the country only.
PREFIX = r"^(?:(?:\+|00)(?:7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})(?:[ ./-]?\(0\))?|\(?0)"
ROUNDS = 8
#: Places that are kept in one list while a text is searched.
LIST = 256
#: Days from which dates are counted, and how many form one cycle of the permutation: 365 x 200.
FIRST_DAY, DAYS = "1900-01-01", (365, 200)


def feistel(a: Column, b: Column, sizes: tuple[Column | int, Column | int], key: str) -> Column:
    """A keyed permutation of the pairs ``a < sizes[0], b < sizes[1]``, as a struct.

    Each round adds to one half a keyed hash of the other, modulo its size."""
    left, right = (F.lit(s).cast("long") if isinstance(s, int) else s for s in sizes)

    def turn(s: Column, k: Column) -> Column:
        other = F.when(k % 2 == 0, s["b"]).otherwise(s["a"])
        digest = F.sha2(F.concat_ws("|", F.lit(key), k, other), 256)
        add = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
        return F.struct(
            F.when(k % 2 == 0, F.pmod(s["a"] + F.pmod(add, left), left)).otherwise(s["a"]).alias("a"),
            F.when(k % 2 == 1, F.pmod(s["b"] + F.pmod(add, right), right)).otherwise(s["b"]).alias("b"),
        )

    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _part(digits: Column, start: int, length: int) -> Column:
    return F.substring(digits, start, length).cast("long")


def _padded(number: Column, length: int | Column) -> Column:
    return F.lpad(number.cast("string"), length, "0")


def _refilled(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced by others, one by one."""
    step = lambda s, c: F.when(c.rlike("[0-9]"), F.struct(F.concat(s["out"], F.substr(digits, s["k"], F.lit(1))).alias("out"), (s["k"] + 1).alias("k"))).otherwise(
        F.struct(F.concat(s["out"], c).alias("out"), s["k"].alias("k"))
    )
    return F.aggregate(F.split(form, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("k")), step)["out"]


def luhn_sum(digits: Column) -> Column:
    """The checksum of card numbers; 0 for a valid one."""
    value = lambda c, k: F.when(k % 2 == 1, c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)).otherwise(c.cast("int"))
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda a, b: a + b) % 10


def _card(found: Column, key: str) -> Column:
    """The first digit, which names the network, stays; the last one is computed anew."""

    def change(d: Column) -> Column:
        n = F.length(d)
        half = F.floor((n - 2) / 2).cast("int")
        rest = n - 2 - half
        size = lambda k: F.pow(F.lit(10), k).cast("long")
        pair = feistel(F.substr(d, F.lit(2), half).cast("long"), F.substr(d, 2 + half, rest).cast("long"), (size(half), size(rest)), key + "card")
        body = bind(pair, lambda p: F.concat(F.substring(d, 1, 1), _padded(p["a"], half), _padded(p["b"], rest), F.lit("0")))
        whole = bind(body, lambda x: F.concat(F.substr(x, F.lit(1), n - 1), ((10 - luhn_sum(x)) % 10).cast("string")))
        return F.when(luhn_sum(d) == 0, _refilled(found, whole)).otherwise(found)

    return bind(_digits(found), change)


def _american(found: Column, key: str) -> Column:
    """The last ten digits. Area and exchange start with 2 to 9 after as before, or with 0 or 1 after as before."""

    def change(d: Column) -> Column:
        least = lambda part: F.when(part < 200, 0).otherwise(200)
        size = lambda part: F.when(part < 200, 200).otherwise(800).cast("long")
        area, exchange = _part(d, 1, 3), _part(d, 4, 3)
        pair = feistel(area - least(area), (exchange - least(exchange)) * 10_000 + _part(d, 7, 4), (size(area), size(exchange) * 10_000), key + "phone")
        return bind(pair, lambda p: F.concat(_padded(p["a"] + least(area), 3), _padded(p["b"] + least(exchange) * 10_000, 7)))

    return bind(_digits(found), lambda d: _refilled(found, F.concat(F.substr(d, F.lit(1), F.length(d) - 10), bind(F.right(d, F.lit(10)), change))))


def _foreign(found: Column, key: str) -> Column:
    """Country code and dialled zero stay; the rest keeps its length, and a leading zero if it has one."""

    def change(d: Column) -> Column:
        half = F.floor(F.length(d) / 2).cast("int")
        rest = F.length(d) - half
        power = lambda k: F.pow(F.lit(10), k).cast("long")
        least = F.when(d.startswith("0"), 0).otherwise(power(half - 1))
        size = F.when(d.startswith("0"), 1).otherwise(9) * power(half - 1)
        pair = feistel(F.substr(d, F.lit(1), half).cast("long") - least, F.substr(d, half + 1, rest).cast("long"), (size, power(rest)), key + "foreign")
        return bind(pair, lambda p: F.concat(_padded(p["a"] + least, half), _padded(p["b"], rest)))

    prefix = F.regexp_extract(found, PREFIX, 0)
    return bind(F.substr(found, F.length(prefix) + 1), lambda tail: F.concat(prefix, _refilled(tail, bind(_digits(tail), change))))


def _ssn(found: Column, key: str) -> Column:
    """Area 001 to 899 without 666, group from 01, serial from 0001."""
    area, group, serial = (_part(found, *at) for at in ((1, 3), (5, 2), (8, 4)))
    pair = feistel(area - F.when(area > 666, 2).otherwise(1), (group - 1) * 9_999 + serial - 1, (898, 99 * 9_999), key + "ssn")
    whole = bind(pair, lambda p: F.concat_ws("-", _padded(p["a"] + F.when(p["a"] >= 665, 2).otherwise(1), 3), _padded(F.floor(p["b"] / 9_999) + 1, 2), _padded(p["b"] % 9_999 + 1, 4)))
    return F.when(area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), whole).otherwise(found)


def _ip(found: Column, key: str) -> Column:
    def change(o: Column) -> Column:
        pair = feistel(o[0] * 256 + o[1], o[2] * 256 + o[3], (1 << 16, 1 << 16), key + "ip")
        whole = bind(pair, lambda p: F.concat_ws(".", F.floor(p["a"] / 256), p["a"] % 256, F.floor(p["b"] / 256), p["b"] % 256))
        return F.when(F.forall(o, lambda x: x < 256), whole).otherwise(found)

    return bind(F.transform(F.split(found, r"\."), lambda x: x.cast("long")), change)


def _date(found: Column, key: str) -> Column:
    """Written as before; with slashes the month comes first unless only the day can."""
    form = F.when(found.contains("-"), "yyyy-MM-dd").when(found.contains("."), "dd.MM.yyyy").when(F.substring(found, 1, 2) > "12", "dd/MM/yyyy").otherwise("MM/dd/yyyy")
    forms = ("yyyy-MM-dd", "dd.MM.yyyy", "dd/MM/yyyy", "MM/dd/yyyy")
    day = F.coalesce(*[F.when(form == f, F.to_date(F.try_to_timestamp(found, F.lit(f)))) for f in forms])

    def change(d: Column) -> Column:
        number = F.datediff(d, F.lit(FIRST_DAY).cast("date")).cast("long")
        cycle = DAYS[0] * DAYS[1]
        place = F.pmod(number, F.lit(cycle))
        pair = feistel(F.floor(place / DAYS[1]), place % DAYS[1], DAYS, key + "date")
        then = bind(pair, lambda p: F.date_add(F.lit(FIRST_DAY).cast("date"), (number - place + p["a"] * DAYS[1] + p["b"]).cast("int")))
        written = bind(then, lambda t: F.coalesce(*[F.when(form == f, F.date_format(t, f)) for f in forms]))
        return F.when(d.isNotNull(), written).otherwise(found)

    return bind(day, change)


def _mail(found: Column, key: str) -> Column:
    name = F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key + "mail"), F.lower(found)), 256), 1, 12), 16, 36)
    return F.concat(F.lower(name), F.lit("@"), F.substring_index(found, "@", -1))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one candidate; what turns out not to be valid stays."""
    whole = lambda kind: found.rlike("^" + SHAPES[kind].split(")", 1)[1].rsplit("(?!", 1)[0] + "$") if kind != "mail" else found.contains("@")
    makers = {"mail": _mail, "ip": _ip, "date": _date, "ssn": _ssn, "american": _american, "compact": _american, "foreign": _foreign, "trunk": _foreign}
    out = F.when(F.lit(False), found)
    for kind, make in makers.items():
        out = out.when(whole(kind), make(found, key))
    return out.otherwise(found)


def disjoint(places: Column) -> Column:
    """Of places ``(at, n)`` in order, those that do not reach into an earlier one kept.

    They are kept in short lists, since adding to a list copies it."""
    kept = "array<struct<at:int,n:int>>"

    def add(s: Column, p: Column) -> Column:
        return F.when(p["at"] >= s["end"], F.struct((p["at"] + p["n"]).alias("end"), F.concat(s["kept"], F.array(p)).alias("kept"))).otherwise(s)

    def add_all(s: Column, some: Column) -> Column:
        own = F.aggregate(some, F.struct(s["end"].alias("end"), F.array().cast(kept).alias("kept")), add)
        return bind(own, lambda o: F.struct(o["end"].alias("end"), F.concat(s["kept"], F.array(o["kept"])).alias("kept")))

    def of(places: Column) -> Column:
        lists = F.transform(F.sequence(F.lit(0), F.floor(F.size(places) / LIST).cast("int")), lambda k: F.slice(places, k * LIST + 1, LIST))
        return F.flatten(F.aggregate(lists, F.struct(F.lit(0).alias("end"), F.array().cast(f"array<{kept}>").alias("kept")), add_all)["kept"])

    return bind(places, of)


def with_cards(text: Column, key: str) -> Column:
    """The text with pseudonyms for its card numbers, and how many were replaced.

    In a run of digit groups, every stretch of groups that is written like a card
    number is tried, shorter ones first, so numbers beside a card do not hide it.
    A run without one may be a card number in any other grouping."""

    def stretch(groups: Column, at: Column, n: Column | int) -> Column:
        return F.array_join(F.slice(groups, at + 1, n), "")

    def valid(part: Column, form: str) -> Column:
        return F.when(part.rlike(form), luhn_sum(_digits(part)) == 0).otherwise(False)

    def places(groups: Column) -> Column:
        lengths = lambda at: F.filter(F.array(*map(F.lit, range(1, 6))), lambda n: (at + n <= F.size(groups)) & bind(stretch(groups, at, n), lambda part: valid(part, CARD)))
        found = F.filter(F.transform(groups, lambda _, at: F.struct(at.alias("at"), F.get(lengths(at), F.lit(0)).alias("n"))), lambda p: p["n"].isNotNull())
        apart = disjoint(found)
        whole = F.when(valid(F.array_join(groups, ""), ANY_CARD), F.array(F.struct(F.lit(0).alias("at"), F.size(groups).alias("n")))).otherwise(F.array().cast("array<struct<at:int,n:int>>"))
        return bind(apart, lambda a: F.when(F.size(a) > 0, a).otherwise(whole))

    def replaced(groups: Column, cards: Column) -> Column:
        end = lambda k: F.coalesce(F.get(cards, k)["at"] + F.get(cards, k)["n"], F.lit(0))
        parts = F.transform(cards, lambda c, k: F.concat(stretch(groups, end(k - 1), c["at"] - end(k - 1)), bind(stretch(groups, c["at"], c["n"]), lambda card: _card(card, key))))
        last = end(F.size(cards) - 1)
        return F.struct(F.concat(F.array_join(parts, ""), stretch(groups, last, F.size(groups) - last)).alias("text"), F.size(cards).alias("n"))

    def change(runs: Column) -> Column:
        new = F.transform(runs, lambda run: bind(F.regexp_extract_all(run, F.lit("[0-9]++[ -]*+"), F.lit(0)), lambda g: bind(places(g), lambda c: replaced(g, c))))
        joined = lambda r: bind(F.split(text, RUN, -1), lambda b: F.concat(b[0], F.array_join(F.transform(r, lambda x, k: F.concat(x["text"], F.get(b, k + 1))), "")))
        return bind(new, lambda r: F.struct(joined(r).alias("text"), F.aggregate(r, F.lit(0), lambda n, x: n + x["n"]).alias("n")))

    return F.when(text.rlike(RUN), bind(F.regexp_extract_all(text, F.lit(RUN), F.lit(0)), change)).otherwise(F.struct(text.alias("text"), F.lit(0).alias("n")))


def pseudonymize(documents: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts with pseudonyms for personal data.

    Returns one row per input row: ``id_col``, ``n_replaced`` (values that
    were replaced) and ``text``. The same ``key`` gives the same pseudonyms in
    every run and table. A null text stays null and a text without personal data stays as it
    is. Whole texts are searched, in a time that grows with their length. Repeated rows are treated alike. An empty table gives an empty result;
    other columns are ignored.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("found", F.coalesce(F.regexp_extract_all("text", F.lit(ANY_SHAPE), F.lit(0)), F.array().cast("array<string>")))
    rows = rows.withColumn("names", F.transform("found", lambda x: pseudonym(x, key)))
    rows = rows.withColumn("between", F.transform(F.when(F.size("found") > 0, F.split("text", ANY_SHAPE, -1)).otherwise(F.array("text")), lambda b: with_cards(b, key)))
    joined = F.concat(F.col("between")[0]["text"], F.array_join(F.transform("names", lambda n, k: F.concat(n, F.get("between", k + 1)["text"])), ""))
    changed = F.size(F.filter(F.arrays_zip("found", "names"), lambda x: x["found"] != x["names"])) + F.coalesce(F.aggregate("between", F.lit(0), lambda n, b: n + b["n"]), F.lit(0))
    return rows.select(F.col("id").alias(id_col), changed.cast("long").alias("n_replaced"), F.when(changed > 0, joined).otherwise(F.col("text")).alias("text"))
