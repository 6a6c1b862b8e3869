"""Find secrets in texts: known shapes, and values that would be hard to guess.

Keys and tokens of known shape are found by pattern. A value that follows a
word like "passphrase" is a secret if guessing it would take long. The guesses
are those of an attacker who knows how people make passwords: the value is cut
into words, dates, repeats, keyboard walks and plain characters in the way that
costs fewest guesses, by dynamic programming over its characters.

Which words an attacker would try depends on the language, so besides a short
list of parts of passwords all words of the corpus count, each by the share of
documents that hold it outside of credentials. Most values are decided without
them: a value is looked up only if it would be easy to guess if all its words
were common, and hard if they were unknown.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from math import log10

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverbeam.llm.rows import map_runs, map_texts
from silverbeam.workspace import checkpoint_root

#: Kinds in the order in which spans at one place are listed.
KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|api_?key|credentials?)["']?\x20*(?:[:=]|\x20is\x20)\x20*["']?"""
    r"""([^\s"'<>]{6,})""", re.ASCII | re.IGNORECASE
)
HINTS = ("pass", "pwd", "secret", "token", "api", "credential")

#: Common parts of passwords, most common first.
COMMON_WORDS = (
    "password pass admin welcome qwerty letmein login master dragon monkey football baseball shadow sunshine princess "
    "iloveyou love secret hello freedom whatever trustno user root test guest changeme default summer winter spring "
    "autumn monday friday january december michael jordan charlie daniel thomas jessica ashley killer hunter soccer "
    "batman superman pokemon starwars computer internet server access private public example token key value the and "
    "for you with this that from"
).split()
RANK = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}
SHORTEST_WORD, LONGEST_WORD = 3, 24
LEET = str.maketrans("0134578@$!", "oieastbasi")
ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
STEPS = {pair for row in ROWS for a, b in zip(row, row[1:]) for pair in (a + b, b + a)}
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?"
                  r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)?\d\d", re.ASCII)
#: Decimal logarithms of guesses: for a plain character, for trying one more part, and from which on a value is a secret.
PLAIN, PART, HARD = 1.0, 0.3, 9.0


def guess_cost(value: str, word_cost: Callable[[str], float | None] = lambda word: None) -> float:
    """Decimal logarithm of the guesses that the cheapest segmentation of ``value`` takes; linear in its length.

    ``word_cost`` gives that of a lower-cased word, or None; COMMON_WORDS count besides.
    """
    lowered = value.lower() if value.isascii() else "".join(c.lower() if c.isascii() else c for c in value)
    plain = lowered.translate(LEET)
    n = len(value)
    same, walk = [1] * (n + 1), [1] * (n + 1)
    for i in range(n - 2, -1, -1):
        if lowered[i] == lowered[i + 1]:
            same[i] = same[i + 1] + 1
        if lowered[i:i + 2] in STEPS:
            walk[i] = walk[i + 1] + 1
    best = [0.0] + [float("inf")] * n

    def offer(end: int, cost: float) -> None:
        best[end] = min(best[end], cost)

    for i in range(n):
        offer(i + 1, best[i] + PLAIN)
        start = best[i] + PART
        if same[i] >= 3:
            offer(i + same[i], start + PLAIN + log10(same[i]))
        if walk[i] >= 3:
            offer(i + walk[i], start + log10(40 * walk[i]))
        if date := DATE.match(lowered, i):
            offer(date.end(), start + log10(120 if date.end() - i == 4 else 120 * 366))
        for j in range(i + SHORTEST_WORD, min(n, i + LONGEST_WORD) + 1):
            part, shape = lowered[i:j], 0.0 if value[i:j].islower() else log10(4)
            rank = RANK.get(part) or 4 * RANK.get(plain[i:j], 0)
            if rank:
                offer(j, start + log10(rank) + shape)
            if part.isalpha() and (known := word_cost(part.lower())) is not None:
                offer(j, start + known + shape)
    return best[n]


def known_spans(text: str) -> list[list[tuple[str, int, int]]]:
    """(kind, start, end) of secrets of known shape, in code points; one list for each kind, in order."""
    assigned = [m for m in ASSIGN.finditer(text) if len(m[2]) >= 6] if has_hint(text) else []
    return [
        [("assign", *m.span()) for m in assigned],
        [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20],
        [("hex", *m.span()) for m in HEX.finditer(text)],
    ]


def has_hint(text: str) -> bool:
    lowered = text.lower()
    return any(hint in lowered for hint in HINTS)


def credential_values(text: str, known: list[list[tuple[str, int, int]]]) -> Iterator[tuple[int, str]]:
    """(start, value) of the values in credential context that are not part of a known secret."""
    if has_hint(text):
        starts = [[start for _, start, _ in spans] for spans in known]
        for m in CONTEXT.finditer(text):
            a, b = m.span(1)
            # Spans of a kind do not overlap, so only the last one that begins before b can reach a.
            last = [spans[i - 1] for spans, begins in zip(known, starts) if (i := bisect_left(begins, b))]
            if all(end <= a for _, _, end in last):
                yield a, m[1]


def read_text(text: str) -> tuple:
    """Numbers of known secrets, all sure spans, and the values whose words decide, with their starts."""
    known = known_spans(text)
    sure, open_starts, open_values = [span for spans in known for span in spans], [], []
    for start, value in credential_values(text, known):
        if guess_cost(value) >= HARD:
            if guess_cost(value, lambda word: 0.0) >= HARD:
                sure.append(("guess", start, start + len(value)))
            else:
                open_starts.append(str(start))
                open_values.append(value)
    return (*map(len, known), [f"{kind}:{start}:{end}" for kind, start, end in sure], open_starts, open_values)


def words_of_value(value: str) -> set[str]:
    """All parts of ``value`` that could be words."""
    runs = re.findall(r"[^\W\d_]+", value)
    return {
        run[i:j].lower() for run in runs for i in range(len(run)) for j in range(i + SHORTEST_WORD, min(len(run), i + LONGEST_WORD) + 1)
    }


def word_shares(docs: DataFrame, text_column: str) -> DataFrame:
    """(word, share): in which part of the texts each word occurs outside of credentials."""
    text = F.lower(text_column)
    hinted = F.lit(False)
    for hint in HINTS:
        hinted = hinted | F.contains(text, F.lit(hint))
    outside = F.when(hinted, F.regexp_replace(text, CONTEXT.pattern, " ")).otherwise(text)
    words = F.array_distinct(F.regexp_extract_all(outside, F.lit(rf"\p{{L}}{{{SHORTEST_WORD},}}"), F.lit(0)))
    total = docs.count()
    counts = docs.select(F.explode(words).alias("word")).where(F.length("word") <= LONGEST_WORD).groupBy("word").count()
    return counts.select("word", (F.col("count") / max(total, 1)).alias("share"))


def hard_values(docs: DataFrame, values: DataFrame, text_column: str) -> DataFrame:
    """The rows of ``values`` (value) that are hard to guess for someone who knows the words of ``docs``."""
    parts = map_runs(values.select("value"), "word string", lambda value, _: ((word,) for word in words_of_value(value)))
    known = parts.join(word_shares(docs, text_column), "word")
    # A value has a bounded number of parts, as longer ones are decided without their words.
    ranked = known.groupBy("value").agg(F.map_from_entries(F.collect_list(F.struct("word", "share"))).alias("shares"))

    def judge(value: str, rows: Iterator[tuple]) -> Iterator[tuple]:
        for (shares,) in rows:
            costs = {word: -log10(share) for word, share in shares or ()}
            yield (guess_cost(value, costs.get) >= HARD,)

    return map_runs(values.join(ranked, "value", "left").select("value", "shares"), "hard boolean", judge).where("hard").select("value")


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id column, n_assign, n_access, n_hex, n_guess, base_sha256, spans) for every row of ``docs``.

    ``spans`` lists ``kind:start:end`` in code points, by start and then in the
    order of KINDS, joined by commas. Patterns match leftmost and without overlap
    within their kind; a value in credential context is added as ``guess`` if it
    is hard to guess and not part of another span. ``base_sha256`` is the digest
    of the same list without guessed values. Null and empty texts have no
    secrets. Null and repeated ids are kept. Other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    columns = "n_assign long, n_access long, n_hex long, sure array<string>, starts array<string>, texts array<string>"
    read = map_texts(docs, id_column, text_column, read_text, columns).checkpoint()
    rows = read.withColumn("row", F.monotonically_increasing_id())
    open_values = rows.select("row", F.inline(F.arrays_zip("starts", "texts"))).withColumnRenamed("texts", "value")
    hard = hard_values(docs, open_values.select("value").distinct().checkpoint(), text_column)
    span = F.concat_ws(":", F.lit("guess"), "starts", F.col("starts").cast("long") + F.char_length("value"))
    added = open_values.join(hard, "value").groupBy("row").agg(F.collect_list(span).alias("added"))

    listed = rows.join(added, "row", "left").withColumn("all", F.concat("sure", F.coalesce("added", F.array().cast("array<string>"))))

    def ordered(spans: str):
        def key(span):
            parts = F.split(span, ":")
            kind = F.array_position(F.array(*map(F.lit, KINDS)), parts[0])
            return F.struct(parts[1].cast("long").alias("start"), kind.alias("kind"), span.alias("span"))

        return F.transform(F.array_sort(F.transform(spans, key)), lambda found: found["span"])

    listed = listed.withColumn("all", ordered("all"))
    base = F.filter("all", lambda span: ~span.startswith("guess"))
    return listed.select(
        F.col(id_column), "n_assign", "n_access", "n_hex", (F.size("all") - F.size(base)).cast("long").alias("n_guess"),
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"), F.array_join("all", ",").alias("spans"),
    )


def secrets_in_documents(spark, tables_dir: str) -> DataFrame:
    """Find keys, tokens and hard-to-guess credentials in all documents."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_guess")
