"""Quality rules as a ledger of bit masks.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit for
each rule that failed. A policy is a named set of rules: applying one, comparing versions, or
asking what each rule alone costs (ablation) are bitwise operations on the ledger, with no text
read again. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.llm.columns import once
from newsframe.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: Rules by bit, lowest first: what fails them, from the measurements.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "shouting": "10 * n_bangs > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "stuttering": "10 * n_stutters > n_words",
    "long_words": "word_chars > 20 * n_words",
}
BASE = ("few_words", "repeated_words")
#: Versions of the policy stay as they are, so that earlier verdicts can be had again.
POLICIES: dict[str, tuple[str, ...]] = {
    "v1": (*BASE, "symbols", "repeated_lines"),
    "v2": (*BASE, "symbols", "shouting", "stuttering", "long_words"),
}
CURRENT = "v2"


def rule_mask(rules: tuple[str, ...]) -> int:
    return sum(1 << list(RULES).index(r) for r in rules)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text.

    Each window is one whole number: its hash with the lowest digits, in base ``n``, replaced by
    its place. Sorted, equal windows are neighbours and still know where they were.
    """

    def count(w: Column) -> Column:
        n = F.size(w).cast("bigint")
        digest = lambda i: F.shiftrightunsigned(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)), 2)
        kind = lambda x: F.call_function("div", x, n)
        keys = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: kind(digest(i)) * n + i)
        same = lambda a, b: (b - a < n) & (kind(a) == kind(b))
        twice = lambda k: F.filter(k, lambda x, i: same(x, F.get(k, i + 1)) | same(F.get(k, i - 1), x))
        places = once(F.sort_array(keys), lambda k: F.array_sort(F.transform(twice(k), lambda x: F.pmod(x, n))))
        start = F.struct(F.lit(0).cast("bigint").alias("upto"), F.lit(0).cast("bigint").alias("n"))
        grow = lambda s, at: F.struct((at + 3).alias("upto"), (s["n"] + at + 3 - F.greatest(s["upto"], at)).alias("n"))
        return F.aggregate(places, start, grow, lambda s: s["n"])

    return once(words, lambda w: F.when(F.size(w) >= 4, count(w)).otherwise(F.lit(0)))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add what the rules look at, as whole numbers; a null text counts as empty.

    ``n_dup_lines`` are lines with a word that equal an earlier line; ``n_stutters`` words that
    equal the one before. Existing columns of these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.regexp_extract_all(body, F.lit(WORD), F.lit(0))
    full = F.filter(F.split(body, "\n", -1), lambda line: line.rlike(WORD))
    stutters = lambda w: F.size(F.filter(w, lambda x, i: x == F.get(w, i - 1)))
    about_words = once(
        words,
        lambda w: F.struct(
            F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), _repeated_words(w).alias("n_repeat_words"), stutters(w).alias("n_stutters")
        ),
    )
    about_lines = once(full, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    names = {"n_words": "_w", "word_chars": "_w", "n_repeat_words": "_w", "n_stutters": "_w", "n_lines": "_l", "n_dup_lines": "_l"}
    docs = docs.withColumns({"_w": about_words, "_l": about_lines, "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("bigint"), "n_bangs": F.regexp_count(body, F.lit("!")).cast("bigint")})
    return docs.withColumns({n: F.col(f"{c}.{n}").cast("bigint") for n, c in names.items()}).drop("_w", "_l")


def quality_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Measurements and ``failures``: bit ``i`` is set if the document fails the ``i``-th of ``RULES``."""
    bits = [F.when(F.expr(fails), F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(RULES.values())]
    failures = bits[0]
    for b in bits[1:]:
        failures = failures.bitwiseOR(b)
    return measure(docs, text).withColumn("failures", failures.cast("bigint"))


def passes(policy: str = CURRENT) -> Column:
    """Whether a document of the ledger passes all rules of a policy."""
    return F.col("failures").bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) == 0


def ablations(ledger: DataFrame, policy: str = CURRENT) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that would be kept without it."""
    mask = rule_mask(POLICIES[policy])
    counts = []
    for rule in POLICIES[policy]:
        bit = rule_mask((rule,))
        failed = F.count_if(F.col("failures").bitwiseAND(F.lit(bit)) != 0)
        alone = F.count_if(F.col("failures").bitwiseAND(F.lit(mask)) == bit)
        counts.append(F.struct(F.lit(rule).alias("rule"), failed.alias("failed"), alone.alias("failed_alone")))
    return ledger.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))


def document_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict for every document."""
    ledger = quality_ledger(read_table(spark, tables, "documents").select("doc_id", "text"))
    base = F.col("failures").bitwiseAND(F.lit(rule_mask(BASE))) != 0
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"), passes().alias("kept"), "failures"
    )
