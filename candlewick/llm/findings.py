"""Labelled findings to train a secret scanner on.

Each finding is a string in its context with a label. All of them are made up
from a seed: credentials in the shapes that common services document, and the
file names, versions, links, stamps and identifiers that are mistaken for them.
"""

from __future__ import annotations

import random
import string

HEX, ALNUM = "0123456789abcdef", string.ascii_letters + string.digits
BASE64 = ALNUM + "+/"
#: Beginnings, middles and ends of long words in several languages.
LONG = "schaft keit heit lich tion ment ness ing ung ent ach str ueber ver ant inter ology graph dis con pro able eur aux cion dad mente".split()
SYLLABLES = "ba be bi co cu da de di er en es fa fo ga ge in is ka la le li lo ma me mi na ne no on or pa pe ra re ri ro sa se si so ta te ti to un ver vi za".split()


def _text(r: random.Random, letters: str, low: int, high: int) -> str:
    return "".join(r.choices(letters, k=r.randint(low, high)))


def _word(r: random.Random) -> str:
    return "".join(r.choices(SYLLABLES, k=r.randint(1, 4)))


def _number(r: random.Random, digits: int) -> str:
    return _text(r, string.digits, digits, digits)


def _secret(r: random.Random) -> str:
    return r.choice(
        [
            lambda: _text(r, HEX, 16, 64),
            lambda: _text(r, ALNUM, 16, 64),
            lambda: _text(r, string.ascii_letters, 16, 40),
            lambda: _text(r, BASE64, 20, 86) + r.choice(["", "=", "=="]),
            lambda: "ghp_" + _text(r, ALNUM, 36, 36),
            lambda: "sk_live_" + _text(r, ALNUM, 24, 24),
            lambda: f"xoxb-{_number(r, 12)}-" + _text(r, ALNUM, 24, 24),
            lambda: "AIza" + _text(r, ALNUM + "_-", 35, 35),
            lambda: f"eyJ{_text(r, ALNUM, 17, 40)}.eyJ{_text(r, ALNUM, 20, 60)}.{_text(r, ALNUM + '_-', 43, 43)}",
        ]
    )()


def _harmless(r: random.Random) -> str:
    words = lambda low, high, join: join.join(_word(r) for _ in range(r.randint(low, high)))
    return r.choice(
        [
            lambda: f"{words(2, 4, r.choice('_-'))}_v{r.randint(1, 9)}.{r.randint(0, 20)}.tar.gz",
            lambda: f"{words(2, 5, '/')}/{r.randint(1990, 2030)}/{words(1, 4, '-')}.html",
            lambda: f"{r.randint(1990, 2030)}-{r.randint(10, 12)}-{r.randint(10, 28)}T{_number(r, 2)}-{_number(r, 2)}-{_number(r, 2)}Z",
            lambda: words(3, 6, "").title() + str(r.randint(1, 99)) + _word(r).title(),
            lambda: f"www.{words(2, 3, '')}{r.randint(1, 99)}.example.com/{_word(r)}",
            lambda: f"{words(1, 2, '.')}.{_number(r, 2)}-mail{r.randint(0, 9)}.example.com",
            lambda: f"{_word(r).upper()}-{_number(r, 4)}-{_word(r).upper()}-{_number(r, 6)}",
            lambda: words(4, 9, "") + str(r.randint(0, 9)),
            lambda: r.choice([str, str.capitalize, str.upper])("".join(r.choices(LONG + SYLLABLES, k=r.randint(5, 12)))),
            lambda: words(4, 9, r.choice("-_./")),
            lambda: words(3, 6, " ").title().replace(" ", ""),
            lambda: _word(r) + "=" * r.randint(12, 40) + str(r.randint(0, 9)),
        ]
    )()


def labelled_findings(number: int, seed: int = 5) -> list[tuple[str, str, str, int]]:
    """(text before, string, text after, label): as many secrets (1) as harmless strings (0)."""
    r = random.Random(seed)
    prose = lambda: " ".join(_word(r) for _ in range(r.randint(0, 5)))
    out = []
    for k in range(number):
        label = k % 2
        # Either kind stands in prose, in settings and in headers, so that no context settles the matter alone.
        before = r.choice([f"{prose()} ", f"{prose()} {_word(r)}: ", f'{_word(r)} = "', "Authorization: Bearer ", f"export {_word(r).upper()}=", f"{prose()}\n", f"{prose()} ("])
        out.append((before, _secret(r) if label else _harmless(r), r.choice([" " + prose(), '"', "\n", ". ", ")", ""]), label))
    return out
