from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from silverbeam.llm import tokens, urls


@pytest.mark.parametrize("top", [0, 1, 200, 50_257, (1 << 61), (1 << 64) - 1])
@pytest.mark.parametrize("n", [0, 1, 59, 5000, 20_000])
def test_packing_round_trip(top, n):
    rng = random.Random(n)
    ids = np.array([rng.randint(0, top) >> rng.choice([0, 0, 3, 50]) for _ in range(n)], dtype=np.uint64)
    words, blocks, escapes = tokens.pack(ids)
    assert np.array_equal(tokens.unpack(words, blocks, escapes), ids)
    for a, b in ((0, n // 3), (n // 2, n), (n // 3, n // 3 + min(n, 7))):
        assert np.array_equal(tokens.unpack(words, blocks, escapes, a, b), ids[a:b])


def test_token_files_match_the_tokenizer(spark, data_root, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    rows += [(-5, None), (-6, ""), (-7, " a  b\n c \u00a0 d "), (-8, "it's\x00 12 'll <|endoftext|> \u3000x"), (3, "same id"), (None, "no id")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, ids int")
    tokens.write_token_files(docs, str(tmp_path / "ids"), file)
    found = sorted(tokens.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(file)
    want = sorted((d is not None, d or 0, (tokenizer.encode(t or "", add_special_tokens=False).ids + [0])) for d, t in rows)
    got = [(r.doc_id is not None, r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in found]
    assert [g[:2] for g in got] == [w[:2] for w in want] and sorted(got) == want
    assert [r.start for r in found] == [sum(len(g[2]) for g in got[:i]) for i in range(len(got))]
    assert zlib.crc32(found[0].ids) >= 0 and all(r.n_tokens == len(g[2]) for r, g in zip(found, got))


def test_rules_and_parts(spark):
    rows = [("HTTP://A.Example.ORG/es/1?q", "a.example.org", "/es/1", "example.org/es/"), ("x://org", "org", "", None),
            ("x://notexample.org/en/12#t", "notexample.org", "/en/12", "org/"), ("none", "", "", None), (None, "", "", None)]
    pages = spark.createDataFrame([(i, r[0], None, "z") for i, r in enumerate(rows)], "page_id long, url string, html string, host string")
    found = sorted(urls.judge_pages(pages, ["org/"], ["example.org/es/", "example.org/en/1"]).collect())
    assert [(r.host, r.path, r.rule) for r in found] == [r[1:] for r in rows]
    assert [r.verdict for r in found] == ["block", "allow", "allow", "allow", "allow"]


def test_trust_and_distrust_spread_over_links(spark):
    link = lambda *hosts: "".join(f'<a class="x" href="https://{h}/p">{h}</a>' for h in hosts)
    rows = [("good.org", link("friend.net", "friend.net")), ("friend.net", link("far.net")), ("far.net", ""),
            ("bad.com", link("victim.net")), ("farm.net", link("bad.com")), ("feeder.net", link("farm.net", "Farm.net")),
            ("victim.net", None), ("mixed.net", link("bad.com", "good.org")), ("friend.net", link("bad.com"))]
    pages = spark.createDataFrame([(i, f"http://{h}/", html) for i, (h, html) in enumerate(rows)], "page_id long, url string, html string")
    verdicts = {r.host: r.verdict for r in urls.judge_pages(pages, ["org/"], ["com/"]).collect()}
    assert {h for h, v in verdicts.items() if v == "block"} == {"bad.com", "farm.net", "feeder.net", "mixed.net"}
    assert urls.judge_pages(pages.limit(0), ["org/"], ["com/"]).collect() == []


def test_a_host_is_judged_by_its_own_pages_without_links(spark):
    mixed = [f"x://mixed.org/{path}/{i}" for path, n in (("ok", 3), ("bad", 2), ("other", 1)) for i in range(n)]
    for others in ([], [f"x://fine.org/ok/{i}" for i in range(500)]):
        pages = spark.createDataFrame([(i, url, None) for i, url in enumerate(mixed + others)], "page_id long, url string, html string")
        found = urls.judge_pages(pages, ["mixed.org/ok/", "fine.org/"], ["mixed.org/bad/"])
        assert found.where("path = '/other/0'").first().verdict == "allow"


def test_rank_reaches_distant_hosts_of_a_small_seed(spark):
    edges = spark.createDataFrame([("small", "a", 1.0), ("a", "b", 1.0), ("b", "c", 1.0)], "src string, dst string, share double")
    seeds = spark.createDataFrame([("large", 0.9999), ("small", 0.0001)], "host string, rank double")
    found = {r.host: r.rank for r in urls.personalised_rank(edges, seeds).collect()}
    start = 0.0001 * 0.15
    assert found == pytest.approx({"large": 0.9999 * 0.15} | {h: start * 0.85**i for i, h in enumerate(["small", "a", "b", "c"])})
