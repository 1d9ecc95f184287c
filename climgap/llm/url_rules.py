"""Allow or block URLs by pattern rules that are found through their rarest token.

A pattern is literal text with three special marks: ``||`` at its start ties it to
the start of the host or of any of its parent domains, ``*`` stands for any run of
characters, and ``^`` for one character that is neither letter nor digit, or the end.
Every URL that a pattern fits holds all whole words of the pattern. Each rule is
therefore listed under the one of its words that the fewest URLs hold, and a URL
tries only the rules listed under its own words.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile("[a-z0-9]+")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class SiteRule:
    """A verdict on a host, its subdomains and the paths below one path, such as ``example.org/en/``."""

    verdict: str
    site: str

    @property
    def pattern(self) -> str:
        return f"||{self.site}"


@dataclass(frozen=True)
class PatternRule:
    """A verdict on URLs that a pattern fits; an allowing pattern overrules blocking ones."""

    verdict: str
    pattern: str


Rule = SiteRule | PatternRule


def split_url(url: str | None) -> tuple[str, str, str]:
    """Host (A-Z lower-cased), path, and the text that rules are matched with."""
    if url is None or "://" not in url:
        return "", "", url or ""
    rest = url.split("://", 1)[1]
    end = re.search("[/?#]", rest)
    cut = end.start() if end else len(rest)
    host, tail = rest[:cut].translate(_LOWER), rest[cut:]
    return host, re.split("[?#]", tail, maxsplit=1)[0], host + tail


def compiled(rule: Rule) -> re.Pattern:
    pattern = rule.pattern
    start = r"\A(?:[^/?#]*\.)?" if pattern.startswith("||") else ""
    marks = {"*": ".*", "^": r"(?:[^A-Za-z0-9]|\Z)"}
    return re.compile(start + "".join(marks.get(c) or re.escape(c) for c in pattern.removeprefix("||")), re.DOTALL)


def whole_tokens(rule: Rule) -> set[str]:
    """The words that any fitting URL holds as whole words."""
    anchored = rule.pattern.startswith("||")
    text = rule.pattern.removeprefix("||").translate(_LOWER)
    return {m.group() for m in _TOKEN.finditer(text)
            if (text[m.start() - 1] != "*" if m.start() else anchored) and m.end() < len(text) and text[m.end()] != "*"}


def token_counts(urls: DataFrame, wanted: set[str], url: str = "url") -> dict[str, int]:
    """In how many URLs each wanted token occurs. The result is as long as the rules' own token list."""
    def count(frames: Iterable[pd.DataFrame]):
        found: Counter[str] = Counter()
        for frame in frames:
            for text in frame["url"].dropna():
                found.update(wanted & set(_TOKEN.findall(split_url(text)[2].translate(_LOWER))))
        if found:  # tasks without rows to give yield nothing
            yield pd.DataFrame({"token": list(found), "n": list(found.values())})

    counts = urls.select(F.col(url).alias("url")).mapInPandas(count, "token string, n long")
    return {r["token"]: r["n"] for r in counts.groupBy("token").agg(F.sum("n").alias("n")).collect()}


def rule_index(rules: Sequence[Rule], counts: dict[str, int]) -> dict[str, list[int]]:
    """Positions of the rules by their rarest token; rules without a whole token stand under ``""``."""
    index: dict[str, list[int]] = defaultdict(list)
    for i, rule in enumerate(rules):
        index[min(whole_tokens(rule), key=lambda t: (counts.get(t, 0), t), default="")].append(i)
    return dict(index)


def url_verdicts(pages: DataFrame, rules: Sequence[Rule], key: str = "page_id", url: str = "url") -> DataFrame:
    """Host, path, deciding site rule and verdict of every URL.

    The longest fitting site rule decides (of two equal ones, a block). Without one, the
    patterns do: a URL is blocked if a blocking pattern fits and no allowing one. URLs
    that are null or have no ``://`` get an empty host and path; the latter still meet
    the patterns. Repeated rows are each judged. The rules come as a Python list and
    travel with the tasks.
    """
    rules = list(rules)
    index = rule_index(rules, token_counts(pages, set().union(*map(whole_tokens, rules)), url) if rules else {})
    texts = [r.pattern for r in rules]

    def judge(frames: Iterable[pd.DataFrame]):
        tests = [compiled(r) for r in rules]
        for frame in frames:
            out = []
            for value in frame["url"]:
                host, path, text = split_url(value if isinstance(value, str) else None)
                tokens = {"", *_TOKEN.findall(text.translate(_LOWER))}
                fits = [rules[i] for t in tokens if t in index for i in index[t] if tests[i].search(text)]
                sites = [r for r in fits if isinstance(r, SiteRule) and host]
                if sites:
                    best = max(sites, key=lambda r: (len(r.site), r.verdict == BLOCK, r.site))
                    out.append((host, path, best.site, best.verdict))
                else:
                    said = {r.verdict for r in fits if isinstance(r, PatternRule)}
                    out.append((host, path, None, BLOCK if said == {BLOCK} else ALLOW))
            done = pd.DataFrame(out, columns=["host", "path", "rule", "verdict"], dtype=object)
            done.insert(0, "key", frame["key"].to_numpy())
            yield done

    kind = pages.schema[key].dataType.simpleString()
    judged = pages.select(F.col(key).alias("key"), F.col(url).alias("url")).mapInPandas(
        judge, f"key {kind}, host string, path string, rule string, verdict string")
    return judged.withColumnRenamed("key", key)
