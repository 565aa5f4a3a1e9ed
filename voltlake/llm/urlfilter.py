"""Allow or block web addresses by pattern rules.

Every rule is a regular expression that contains literal tokens.  The rules are
indexed by their rarest token, as counted over the addresses to be judged.  An
address is cut into tokens, the tokens fetch candidate rules, and only those run
their expression, so the cost hardly depends on the number of rules.

Rules for sites and words are built in.  ``filter_rules`` reads whole lists in the
syntax of common block lists.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.sources.tables import read_table

_TOKEN = re.compile("[a-z0-9]+")
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched in host and path; ``tokens`` are whole tokens that every match contains."""

    verdict: str
    name: str
    pattern: str
    tokens: tuple[str, ...]
    site: bool = False


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host with all its subdomains, and the paths that start as given: ``example.com/en/``."""
    host = site.partition("/")[0]
    whole = site if site.endswith("/") else site[: site.rfind("/") + 1]
    return Rule(verdict, site, rf"^(?:[^/]*\.)?{re.escape(site)}", tuple(_TOKEN.findall((whole or host).lower())), True)


def word_rule(verdict: str, word: str) -> Rule:
    """A rule for addresses that contain a word anywhere."""
    return Rule(verdict, word, rf"(?ai)(?<![a-z0-9]){re.escape(word)}(?![a-z0-9])", (word.lower(),))


def filter_rule(line: str) -> Rule | None:
    """The rule that a line of a block list states, or None if it states none about addresses.

    ``||`` stands for the start of a host or of one of its parent domains, ``|`` for the
    start or end of the address, ``*`` for anything, and ``^`` for a separator or the end.
    ``@@`` makes an exception.  Case does not count, and the address is taken without
    scheme, query and fragment.  Comments, rules for page elements and rules with
    options, which concern what a page loads, are passed over.
    """
    line = line.strip()
    text = line.removeprefix("@@").translate(_LOWER)
    if not text.strip("|*^") or line[0] in "![" or re.search(r"\$|#@?#", text):
        return None
    start = next((mark for mark in ("||", "|") if text.startswith(mark)), "")
    end = "|" if text.endswith("|") else ""
    inner = text[len(start) : len(text) - len(end)]
    special = {"*": ".*", "^": r"(?:[^a-z0-9_.%-]|\Z)"}
    pattern = {"||": r"\A(?:[^/]*\.)?", "|": r"\A", "": ""}[start] + "".join(special.get(c, re.escape(c)) for c in inner) + (r"\Z" if end else "")
    # A token at an open end, or next to "*", may be part of a longer one in the address.
    bounded = ("^" if start else "*") + inner + ("^" if end else "*")
    tokens = re.findall(r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])", bounded)
    return Rule("allow" if line.startswith("@@") else "block", line, f"(?ais){pattern}", tuple(tokens))


def filter_rules(lines: Iterable[str]) -> tuple[Rule, ...]:
    """The rules of a block list, to be given to ``judge_urls``."""
    return tuple(rule for rule in map(filter_rule, lines) if rule)


SITE_RULES = (
    site_rule("allow", "com/"),
    site_rule("block", "example.com/en/"),
    site_rule("allow", "www.example.com/en/"),
    site_rule("block", "net/es/"),
    site_rule("block", "net/fr/"),
)

# Words of addresses that lead to adverts, sign-in pages or content unfit for training.
WORD_RULES = tuple(
    word_rule("block", w) for w in ("adserver", "banner", "casino", "doubleclick", "login", "porn", "signin", "tracker", "xxx")
)


class RuleIndex:
    """Rules by their rarest token; rules without tokens are always candidates."""

    def __init__(self, rules: Sequence[Rule], counts: dict[str, int]):
        self.by_token: dict[str, list[Rule]] = defaultdict(list)
        self.compiled: dict[str, re.Pattern] = {}
        for rule in rules:
            rarest = min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default="")
            self.by_token[rarest].append(rule)

    def fits(self, rule: Rule, place: str) -> bool:
        """Whether a rule matches; its expression is compiled when it is first needed."""
        if rule.pattern not in self.compiled:
            self.compiled[rule.pattern] = re.compile(rule.pattern)
        return self.compiled[rule.pattern].search(place) is not None

    def judge(self, url: str | None) -> dict[str, str | None]:
        """Host, path, deciding site rule and verdict of one address.

        The longest matching site rule decides.  Where none matches, a matching
        rule blocks unless an exception matches too, and everything else is allowed.
        """
        _, found, rest = (url or "").partition("://")
        host = re.split("[/?#]", rest, maxsplit=1)[0]
        path = re.split("[?#]", rest[len(host) :], maxsplit=1)[0]
        host = re.sub("[A-Z]+", lambda m: m.group().lower(), host)
        place = host + path
        tokens = {"", *_TOKEN.findall(place.translate(_LOWER))}
        fits = [rule for t in tokens if t in self.by_token for rule in self.by_token[t] if self.fits(rule, place)]
        site = max((r for r in fits if r.site), key=lambda r: (len(r.name), r.name), default=None)
        other = "block" if {r.verdict for r in fits} == {"block"} else "allow"
        return {"host": host, "path": path, "rule": site and site.name, "verdict": site.verdict if site else other}


def _token_counts(urls: DataFrame, rules: Sequence[Rule]) -> dict[str, int]:
    """How many times each token of a rule occurs in the addresses."""
    tokens = F.explode(F.regexp_extract_all(F.lower("url"), F.lit("([a-z0-9]+)"), 1)).alias("token")
    wanted = sorted({t for r in rules for t in r.tokens})
    return dict(urls.select(tokens).filter(F.col("token").isin(wanted)).groupBy("token").count().collect())


def judge_urls(urls: DataFrame, url_column: str = "url", rules: Sequence[Rule] = SITE_RULES + WORD_RULES) -> Column:
    """A column with ``host``, ``path``, ``rule`` and ``verdict`` for the addresses of a frame.

    A null address, or one without "://", has an empty host and path.
    """
    index = urls.sparkSession.sparkContext.broadcast(RuleIndex(rules, _token_counts(urls.select(F.col(url_column).alias("url")), rules)))

    @F.arrow_udf("struct<host:string,path:string,rule:string,verdict:string>")
    def judge(column: pa.Array) -> pa.Array:
        kind = pa.struct([(c, pa.string()) for c in ("host", "path", "rule", "verdict")])
        return pa.array([index.value.judge(url) for url in column.to_pylist()], kind)

    return judge.asNondeterministic()(F.col(url_column))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, judged by its address."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return pages.select("page_id", judge_urls(pages).alias("judged")).select("page_id", "judged.*")
