"""Quality rules as a ledger of bits.

Every rule is evaluated once per document. The ledger stores what was measured
and one bit per failed rule, so a policy (a set of rules, under a version name)
is applied later by a bitwise *and*, and what each rule contributes follows from
counts per bit pattern, without reading a text again.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverbeam.llm.rows import map_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, " \
    "n_exclamations long, n_capitals long"

#: A text fails a rule when the condition on its measurements holds. Bits follow this order; add new rules at the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_lines >= 4 AND 10 * n_dup_lines > 3 * n_lines",
    "exclamations": "10 * n_exclamations > 3 * n_words",
    "capitals": "10 * n_capitals > 4 * word_chars",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}
#: Policies by version: the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "repeated_lines"),
    "v2": tuple(RULES),
}


def measure(text: str) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``."""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated, covered = 0, 0
    counts = Counter(windows)
    if len(counts) < len(windows):
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    return (
        len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated,
        len(lines), text.count("!"), sum(map(str.isupper, text)),
    )


def mask(policy: str) -> int:
    """The bits of the rules of a policy."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def passes(policy: str) -> Column:
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) == 0


def rule_ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id column, measurements, failed): one row per row of ``docs``, with a bit in ``failed`` per failed rule.

    Null and empty texts have no words and fail ``few_words``. Null and
    repeated ids are kept as they are. Other columns are not read.
    """
    failed = sum((F.expr(rule).cast("long") * (1 << bit) for bit, rule in enumerate(RULES.values())), F.lit(0))
    return map_texts(docs, id_column, text_column, measure, MEASURES).withColumn("failed", failed)


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """(rule, failed, only_this): documents that fail each rule of a policy, and those that no other rule rejects."""
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask(policy))).alias("bits")).count()
    rules = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).cast("long").alias("bit"))
        for rule in POLICIES[policy]
    ])).alias("r")
    return patterns.select("bits", "count", rules).groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_this"),
    )


def rule_verdicts(spark, tables_dir: str) -> DataFrame:
    """Measure all documents against the quality rules and apply the current policy."""
    ledger = rule_ledger(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v2").alias("kept"), "failed",
    )
