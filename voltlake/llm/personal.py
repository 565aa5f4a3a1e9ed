"""Find personal data in text.

Patterns propose spans, checks confirm them (octet ranges, digit counts, the Luhn
and mod-97 checksums), and each span gets a score that rises when a word such as
"card" or "phone" stands shortly before it.  E-mail addresses, IP addresses,
payment cards and international phone numbers are always reported once their
check passes.  Weaker kinds (account numbers, secrets, local phone numbers) are
reported only where their score reaches ``ACCEPT``.

Positions are code points, the end exclusive.  Searches take time in proportion
to the text, also for very long runs of letters or digits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "iban", "secret", "local_phone")
"""All kinds, in the order in which spans with one start are listed."""

ACCEPT = 0.6
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3

# Score of a confirmed span without context, and the words that raise it.
EVIDENCE = {
    "email": (0.9, r"e-?mail|contact|write"),
    "ip": (0.6, r"ip|address|host|server"),
    "card": (0.8, r"card|visa|credit|debit|payment|karte|carte|tarjeta"),
    "phone": (0.8, r"phone|tel|call|mobile|fax|telefon|téléphone|teléfono"),
    "iban": (0.9, r"iban|account|bank|konto|compte|cuenta"),
    "secret": (0.4, r"password|passwd|pwd|token|secret|api[_-]?key|passwort|contraseña"),
    "local_phone": (0.4, r"phone|tel|call|mobile|fax|telefon|téléphone|teléfono"),
}
_CONTEXT = {kind: re.compile(rf"(?<![^\W_])(?:{words})(?![^\W_])", re.I) for kind, (_, words) in EVIDENCE.items()}

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_SECRET = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{12,}={0,2}(?![A-Za-z0-9+/_=-])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+(.-])\(?[0-9]{2,4}\)?[ -][0-9]{3,4}[ -]?[0-9]{3,4}(?![0-9.-])")


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(number: str) -> bool:
    """Whether a string of digits passes the Luhn check."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (sum(map(int, number[-1::-2])) + sum(doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international bank account number passes the ISO 7064 check."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """The local part ends at an @, so each @ is looked at once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """A number may be followed by words that look like more of it, so each word end is tried, the last first."""
    match = _IBAN.search(text)
    while match:
        start, end = match.span()
        while end > start and not (len(account := text[start:end].replace(" ", "")) >= 15 and mod97(account)):
            end = text.rfind(" ", start, end)
        if end > start:
            yield start, end
        match = _IBAN.search(text, max(start + 1, end))


def _matches(pattern: re.Pattern, text: str, valid) -> Iterator[tuple[int, int]]:
    return (m.span() for m in pattern.finditer(text) if valid(m.group()))


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    octets = lambda ip: all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in ip.split("."))
    mixed = lambda s: len(set(s)) >= 8 and re.search("[0-9]", s) and re.search("[A-Za-z]", s)
    found = {
        "email": _emails(text),
        "ip": _matches(_IP, text, octets),
        "card": _matches(_CARD, text, lambda s: 12 <= len(_digits(s)) <= 19 and luhn(_digits(s))),
        "phone": _matches(_PHONE, text, lambda s: 9 <= len(_digits(s)) <= 15),
        "iban": _accounts(text),
        "secret": _matches(_SECRET, text, mixed),
        "local_phone": _matches(_LOCAL_PHONE, text, lambda s: 7 <= len(_digits(s)) <= 12),
    }
    for kind in KINDS:
        for start, end in found[kind]:
            yield kind, start, end


def find_in(text: str) -> list[tuple[str, int, int, float]]:
    """Kind, start, end and score of all personal data in one text, by position."""
    spans, taken = [], []
    for kind, start, end in _proposals(text):
        prior, _ = EVIDENCE[kind]
        near = _CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), start)
        score = min(1.0, prior + CONTEXT_BONUS * bool(near))
        if kind in KINDS[:4]:
            taken.append((start, end))
        elif score < ACCEPT or any(a < end and start < b for a, b in taken):
            continue
        spans.append((kind, start, end, score))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _find(texts: pa.Array) -> pa.Array:
    names = ("kind", "start", "end", "score")
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
    return pa.array([[dict(zip(names, s)) for s in find_in(t.as_py() or "")] for t in texts], pa.list_(span))


def personal_data(text: Column) -> Column:
    """Spans of personal data in a text column; a null or empty text has none."""
    find = F.arrow_udf(_find, "array<struct<kind:string,start:int,end:int,score:double>>")
    return find.asNondeterministic()(text)  # so that the optimiser does not run it once per use


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts, a digest of the four main kinds, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", personal_data(F.col("text")).alias("spans"))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:4]),
        F.sha2(_listed(of(*KINDS[:4])), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
