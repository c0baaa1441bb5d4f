"""URL filters by pattern rules.

A rule reads ``host/path``: it fits the host and its subdomains if the path
starts as the rule's does. ``*`` stands for any characters and ``^`` for the end
of a path part. Every rule is indexed by the literal token that is
rarest in the table at hand. The tokens of a URL fetch the rules that may fit, and only those run their expressions.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Verdicts on any site, where no rule of the caller fits: pages that hold forms, lists or files but no prose.
GENERAL_RULES = {
    "*/login^": "block", "*/signin^": "block", "*/register^": "block", "*/cart^": "block", "*/checkout^": "block",
    "*/search^": "block", "*/tag/": "block", "*/wp-admin^": "block", "*/cgi-bin/": "block",
    "*/*.exe^": "block", "*/*.zip^": "block", "*/*.jpg^": "block", "*/*.png^": "block", "*/*.mp4^": "block",
}
_TOKEN = re.compile(r"[A-Za-z0-9]+")
_URL = re.compile(r"://([^/?#]*)([^?#]*)")
_SMALL = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


@dataclass(frozen=True)
class Rule:
    """A pattern with its verdict."""

    text: str
    verdict: str

    @cached_property
    def fits(self) -> re.Pattern:
        """Matches from the start of a host with its path."""
        host, _, path = self.text.partition("/")
        site = "[^/]*" if host == "*" else r"(?:[^/]*\.)?" + re.escape(host).replace(r"\*", "[^/]*")
        return re.compile(site + "/" + re.escape(path).replace(r"\*", ".*").replace(r"\^", "(?![^/])"), re.DOTALL)

    @cached_property
    def tokens(self) -> list[str]:
        """Tokens that every URL holds that the rule fits: those that neither touch ``*`` nor end the rule."""
        return [m[0] for m in _TOKEN.finditer(self.text) if self.text[m.start() - 1 : m.start()] != "*" and self.text[m.end() : m.end() + 1] not in ("", "*")]


def site_and_path(url: str | None) -> tuple[str, str]:
    """Host, with A-Z in lower case, and path; both empty without ``://``."""
    found = _URL.search(url or "")
    return (found[1].translate(_SMALL), found[2]) if found else ("", "")


def rule_index(rules: list[Rule], seen: dict[str, int]) -> dict[str | None, list[Rule]]:
    """Rules by their rarest token, longest first; under None those without any."""
    index: dict[str | None, list[Rule]] = {}
    for rule in sorted(rules, key=lambda r: (-len(r.text), r.text)):
        index.setdefault(min(rule.tokens, key=lambda t: (seen.get(t, 0), t), default=None), []).append(rule)
    return index


def best_rule(index: dict[str | None, list[Rule]], place: str) -> Rule | None:
    """The longest rule that fits a host with its path."""
    fetched = [r for token in {None, *_TOKEN.findall(place)} for r in index.get(token, ())]
    return next((r for r in sorted(fetched, key=lambda r: (-len(r.text), r.text)) if r.fits.match(place)), None)


def _token_counts(tokens: frozenset[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(t for url in batch.column("url").to_pylist() for t in {*_TOKEN.findall("".join(site_and_path(url)))} & tokens)
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["token", "n"])

    return run


def filter_urls(pages: DataFrame, rules: dict[str, str], general: dict[str, str] = GENERAL_RULES, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Verdict on every URL.

    The longest of ``rules`` (pattern to verdict) that fits decides; where
    none does, the longest of ``general``, else ``default``. Returns one row
    per input row: ``id_col``, ``host``, ``path``, ``rule`` (null if none of
    ``rules`` fits), ``verdict`` and ``pattern`` (the general rule that
    decided). A URL that is null or has no ``://`` has an empty host and path,
    which no rule fits. Repeated rows are judged alike. An empty table gives
    an empty result; other columns are ignored. Rules are sent to every task."""
    own, usual = ([Rule(*r) for r in g.items()] for g in (rules, general))
    tokens = frozenset(t for r in own + usual for t in r.tokens)
    urls = pages.select(id_col, F.col(url_col).alias("url"))
    # one row per token of a rule at most
    seen = {r.token: r.n for r in urls.select("url").mapInArrow(_token_counts(tokens), "token string, n long").groupBy("token").agg(F.sum("n").alias("n")).collect()}
    own_index, usual_index = rule_index(own, seen), rule_index(usual, seen)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for url in batch.column("url").to_pylist():
                host, path = site_and_path(url)
                rule = best_rule(own_index, host + path)
                other = None if rule else best_rule(usual_index, host + path)
                out.append((host, path, rule and rule.text, (rule or other or Rule("", default)).verdict, other and other.text))
            columns = zip(*out, strict=True) if out else ((),) * 5
            yield pa.RecordBatch.from_arrays([batch.column(id_col), *(pa.array(c, pa.string()) for c in columns)], names=[id_col, "host", "path", "rule", "verdict", "pattern"])

    return urls.mapInArrow(judge, f"`{id_col}` {dict(urls.dtypes)[id_col]}, host string, path string, rule string, verdict string, pattern string")
