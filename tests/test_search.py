"""Full-text search, against SQL and a plain version of the ranking."""

from __future__ import annotations

import math
import os
import re

from silverbeam.operators import search
from silverbeam.plans import topic_reports as reports
from tests.compare import assert_same_rows


def test_groups_found_for_topics_equal_sql(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    assert_same_rows(reports.group_text_search_job(spark, tables), reports.GROUP_TEXT_SEARCH_SQL, tables)


def test_ranking_equals_plain_version(spark, tmp_path):
    texts = {1: "Chess club, chess for all", 2: "CHESS", 3: "Caf\u00e9 talks 2020", 4: None, 5: "", 6: "chess", 7: "hiking and caf\u00e9s"}
    queries = {10: "chess Chess", 11: "cafe\u0301 CLUB", 12: "nothing here", 13: None}
    rows = spark.createDataFrame(list(texts.items()), "id long, text string")
    asked = spark.createDataFrame([*queries.items(), (10, "chess Chess")], "query long, text string")
    search.write_index(rows, str(tmp_path / "index"))
    found = sorted(tuple(r) for r in search.search(spark, str(tmp_path / "index"), asked, 2).collect())

    words = {i: re.findall(r"\w+", (t or "").lower()) for i, t in texts.items()}
    mean = sum(map(len, words.values())) / len(words)
    want = []
    for query, terms in ((10, ["chess"]), (11, ["caf\u00e9", "club"])):
        scores = {}
        for term in terms:
            n = sum(term in w for w in words.values())
            for i, w in words.items():
                if f := w.count(term):
                    score = math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(w) / mean))
                    scores[i] = scores.get(i, 0) + score
        best = sorted((-round(s, 6), i) for i, s in scores.items())[:2]
        want += [(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert found == want


def test_tags_and_empty_index(spark, tmp_path):
    text = spark.createDataFrame([("<p class='x\ny'>Go <b>on</b> < up",)], "t string")
    assert text.select(search.words_of(search.without_tags(text.t))).first()[0] == ["go", "on", "up"]
    search.write_index(spark.createDataFrame([], "id long, text string"), str(tmp_path / "index"))
    asked = spark.createDataFrame([(1, "go")], "query long, text string")
    assert search.search(spark, str(tmp_path / "index"), asked).collect() == []
