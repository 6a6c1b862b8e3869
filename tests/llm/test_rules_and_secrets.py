from __future__ import annotations

import hashlib
import re

from silverbeam.llm import rules, secrets


def plain_repeats(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})


def test_measures():
    assert rules.measure("") == (0,) * 8
    assert rules.measure("a b  é#\n \na\nx\na\n")[:4] == (5, 8, 1, 1)
    for text in ("a b c a b c a b", "x x x x", "a b", "p q r s p q r t q r s", "one " * 9 + "two"):
        assert rules.measure(text)[4] == plain_repeats(text)


def test_ledger_policies_and_ablation(spark):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(1, good), (2, "short"), (3, "same words again " * 40), (4, good.replace(" ", "&& ")), (None, None), (4, good.upper())]
    ledger = rules.rule_ledger(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, failed int"))
    failed = {(r.doc_id, r.n_words): r.failed for r in ledger.collect()}
    assert len(failed) == 5 and failed[1, 80] == 0 and failed[2, 1] & 1 and failed[3, 120] & 2 and failed[None, 0] & 1
    kept = {p: ledger.where(rules.passes(p)).count() for p in rules.POLICIES}
    assert kept == {"base": 3, "v1": 2, "v2": 1}
    found = {r.rule: (r.failed, r.only_this) for r in rules.ablation(ledger, "v2").collect()}
    assert found["few_words"] == (2, 2) and found["capitals"] == (1, 1) and found["symbols"] == (1, 1)
    assert rules.rule_ledger(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_guess_cost_prefers_structure():
    easy = ["password", "P4ssw0rd", "qwerty123456", "aaaaaaaaaaaaaaaa", "summer2024", "1999-12-31", "abcdefghij" * 2]
    hard = ["x7Kq9vTz2LmW", "q8!vR#2mZp0", "correcthorsebatterystaple"]
    assert all(secrets.guess_cost(v) < secrets.HARD for v in easy)
    assert all(secrets.guess_cost(v) >= secrets.HARD for v in hard)
    assert secrets.guess_cost("") == 0 and secrets.guess_cost("é1" * 20000) > 100


def spans_in(spark, texts):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    found = {r.doc_id: r for r in secrets.find_secrets(docs.repartition(3)).collect()}
    places = [[span.split(":") for span in found[i].spans.split(",") if span] for i in range(len(texts))]
    return found, [[(kind, texts[i][int(a):int(b)]) for kind, a, b in own] for i, own in enumerate(places)]


def test_secret_spans(spark):
    # All credentials here are made up for the test.
    key = "AKIA" + "Q" * 16
    text = f"é password: hunter2x, token='abc' {key} AKIA12 {'0a' * 12} pwd = x7Kq9v!Tz2LmW passcode: 12345678"
    rows, found = spans_in(spark, [text, None, ""])
    assert found[0] == [("assign", "password: hunter2x"), ("access", key), ("hex", "0a" * 12), ("guess", "x7Kq9v!Tz2LmW")]
    base = ",".join(rows[0].spans.split(",")[:3])
    assert rows[0].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
    assert (rows[0].n_assign, rows[0].n_access, rows[0].n_hex, rows[0].n_guess) == (1, 1, 1, 1)
    assert rows[1].spans == rows[2].spans == "" and rows[1].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_words_of_the_corpus_are_no_secrets(spark):
    # Made-up prose in three languages, and made-up credentials.
    prose = ["Their consistency is what counts", "see the documentation", "la confidencialidad importa", "die Zuverlässigkeit zählt"]
    asked = [
        "the secret is consistency", "credentials: documentation", "secret is confidencialidad", "Das secret is Zuverlässigkeit",
        "the passphrase is kqzvtwxmplrd", "the passphrase is kqzvtwxmplrd again", "pwd: Consistency7#kQ9!vZ2x",
    ]
    _, found = spans_in(spark, prose + asked)
    assert found[:8] == [[]] * 8
    assert found[8:] == [[("guess", "kqzvtwxmplrd")]] * 2 + [[("guess", "Consistency7#kQ9!vZ2x")]]


def test_many_and_long_values_take_linear_time():
    import time

    seconds = []
    for n in (4_000, 16_000):
        start = time.process_time()
        counts = secrets.read_text("password=abcdef12\n" * n + "passphrase is " + "é1x" * n)
        seconds.append(time.process_time() - start)
        assert counts[0] == n and counts[3][-1].startswith("guess")
    assert seconds[1] < 12 * seconds[0]
