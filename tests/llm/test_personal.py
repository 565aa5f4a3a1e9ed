"""Personal data spans against the patterns applied as written.

All names, numbers and secrets here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

from voltlake.llm.personal import KINDS, document_personal_data, find_in, luhn, mod97

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text: str) -> list[tuple[str, int, int]]:
    spans = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            fits = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m.group().split(".")) if kind == "ip" else None,
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if fits[kind]:
                spans.append((kind, *m.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def main_kinds(text: str) -> list[tuple[str, int, int]]:
    return [s[:3] for s in find_in(text) if s[0] in PATTERNS]


def test_main_kinds_equal_the_patterns_on_random_text():
    r = random.Random(5)
    pieces = ["a", "b.c", "@", ".", "-", "+", "1", "23", "255", "256", "4", " ", "(", ")", "%", "é", "4111111111111111", "x@y.zz", "1.2.3.4"]
    for _ in range(20000):
        text = "".join(r.choice(pieces) for _ in range(r.randrange(30)))
        assert main_kinds(text) == plain(text), text


def test_checksums():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("GB82WEST12345698765432") and not mod97("GB82WEST12345698765433")


def test_context_decides_weak_kinds():
    assert [s[0] for s in find_in("pay to iban GB82 WEST 1234 5698 7654 32 now")] == ["iban"]
    assert [s[0] for s in find_in('token = "a5fa9ea468653f690aecc0db"')] == ["secret"]
    assert find_in("commit a5fa9ea468653f690aecc0db") == []
    assert [s[0] for s in find_in("call 040 123 4567")] == ["local_phone"] and find_in("rows 040 123 4567") == []


def test_very_long_runs_take_linear_time():
    for run in ("a" * 300_000, "1" * 300_000, "a.b" * 100_000, "@" * 300_000, "+1" * 150_000, "A1 " * 100_000):
        assert main_kinds(run) == []


def test_documents(spark, odd):
    texts = {(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    expected = set()
    for i, text in texts:
        spans = plain(text or "")
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        expected.add((i, *(sum(s[0] == k for s in spans) for k in PATTERNS), hashlib.sha256(listed.encode()).hexdigest()))
    assert {tuple(r)[:6] for r in document_personal_data(spark, odd).collect()} == expected


def test_account_numbers_before_other_capitals():
    # published sample numbers, not real accounts
    for number in ("DE89370400440532013000", "GB29 NWBK 6016 1331 9268 19"):
        for after in ("", " EUR 50", " BIC COBADEFFXXX", " 100", " DE89370400440532013000"):
            found = [s[1:3] for s in find_in(f"to {number}{after}") if s[0] == "iban"]
            assert found[:1] == [(3, 3 + len(number))] and len(found) == 1 + after.startswith(" DE")
