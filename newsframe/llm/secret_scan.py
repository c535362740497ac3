"""Secret scanning with a trigram index.

Each rule is a regular expression. From it follows a Boolean query over trigrams that any match
must contain. An inverted index (trigram, document) of just those trigrams is built in one scan;
intersecting its postings leaves the few documents on which a rule can match, and only there
does the expression run. A rule without mandatory trigrams, such as a run of hex digits, scans
every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.llm.columns import once, unused_name
from newsframe.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """``pattern`` must hold in Python and Java; a match counts if its ``group`` has ``least`` or more characters."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    # Shorter runs never count, so they need not be matched.
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: Published shapes of access tokens and private keys.
TOKEN_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)
RULES = BASE_RULES + TOKEN_RULES
_MOST_STRINGS = 64

#: One set of trigrams for each way to match, all of them needed; a query needs every one of its lists.
Clause = list[frozenset[str]]


def _trigrams(s: str) -> frozenset[str]:
    """First, middle and last trigram of a string: as necessary as all of them, with fewer postings."""
    last = len(s) - 3
    return frozenset(s[i : i + 3] for i in {0, last // 2, last} if last >= 0)


def _strings(tokens) -> tuple[set[str], bool, list[Clause]]:
    """The strings a piece of a pattern matches, whether those are all, and clauses found inside it."""
    now, clauses = {""}, []

    def flush() -> None:
        nonlocal now
        # A string that contains another one adds no document.
        grams = {_trigrams(s) for s in now if not any(o != s and o in s for o in now)}
        if frozenset() not in grams:
            clauses.append(sorted(grams, key=sorted))
        now = {""}

    whole = True
    for kind, value in tokens:
        found, complete = {""}, False
        if kind is op.LITERAL:
            found, complete = {chr(value).lower()}, True
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            found, complete = {chr(v).lower() for _, v in value}, True
        elif kind in (op.ASSERT, op.ASSERT_NOT, op.AT):
            continue
        elif kind is op.SUBPATTERN:
            found, complete, inner = _strings(value[3])
            clauses += inner
        elif kind is op.BRANCH:
            ways = [_strings(way) for way in value[1]]
            complete = all(w[1] for w in ways)
            found = set().union(*(w[0] for w in ways)) if complete else {""}
        elif kind is op.MAX_REPEAT and value[1] == 1:
            once, complete, _ = _strings(value[2])
            found = once | {""} if value[0] == 0 else once
        if complete and len(now) * len(found) <= _MOST_STRINGS:
            now = {a + b for a, b in product(now, found)}
        else:
            flush()
            whole = False
            now = found if complete else {""}
    if not whole:
        flush()
    return now, whole, clauses


def trigram_query(pattern: str) -> list[Clause]:
    """Trigrams (lower case) that texts matching ``pattern`` contain: all clauses, of each clause one set whole. Empty: any text may match."""
    strings, whole, clauses = _strings(_parser.parse(pattern))
    if whole:
        grams = list({_trigrams(s) for s in strings})
        clauses = [] if frozenset() in grams else [grams]
    return clauses


def postings(docs: DataFrame, trigrams: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """The inverted index of ``trigrams``: one row for each trigram and document that has it in any case."""
    grams = F.array(*map(F.lit, trigrams))
    present = once(F.lower(text), lambda low: F.filter(grams, lambda t: F.contains(low, t)))
    return docs.select(key, F.explode(present).alias("trigram"))


def _spans(rule: Rule, rank: int, text: Column) -> Column:
    """Leftmost matches that do not overlap, as (start, rank, kind, end) in code points; what lies between them gives their places."""
    pattern = F.lit(rule.pattern)
    lengths = lambda strings: F.transform(strings, lambda s: F.length(s))
    step = F.arrays_zip(lengths(F.split(text, rule.pattern, -1)).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"))
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        counts = F.length(F.regexp_extract(x["match"], rule.pattern, rule.group)) >= rule.least
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.name).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(counts, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    zipped = F.transform(step, lambda x: F.struct(x["gap"].alias("gap"), x["match"].alias("match")))
    return F.aggregate(zipped, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``secrets`` to every row: (start, rank, kind, end) of each match, by start, then the rule's rank.

    Places are code points, the end exclusive. Null and empty texts have none. Rows with a null
    key are scanned by every rule, rows that share a key by all rules that any of them needs;
    rows are neither lost nor merged. An existing column ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    queries = {r.name: q for r in rules if (q := trigram_query(r.pattern))}
    needed = sorted({t for q in queries.values() for clause in q for way in clause for t in way})
    can = {}
    for name, query in queries.items():
        can[name] = F.lit(True)
        for clause in query:
            ways = F.lit(False)
            for way in clause:
                ways |= F.size(F.array_intersect("_has", F.array(*map(F.lit, sorted(way))))) == len(way)
            can[name] &= ways
    if needed:
        index = postings(docs, needed, key, text).groupBy(key).agg(F.collect_set("trigram").alias("_has"))
        own = unused_name(docs, "_key")
        candidates = index.select(F.col(key).alias(own), F.array_compact(F.array(*(F.when(c, F.lit(n)) for n, c in can.items()))).alias("_rules")).where(F.size("_rules") > 0)
        docs = docs.join(candidates, F.col(key) == F.col(own), "left").drop(own)
    else:
        docs = docs.withColumn("_rules", F.lit(None).cast("array<string>"))
    found = []
    for rank, rule in enumerate(rules):
        spans = F.when(F.col(text).rlike(rule.pattern), _spans(rule, rank, F.col(text)))
        if rule.name in queries:
            spans = F.when(F.array_contains("_rules", rule.name) | F.col(key).isNull(), spans)
        found.append(F.coalesce(spans, F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")))
    return docs.withColumn("secrets", F.array_sort(F.concat(*found))).drop("_rules")


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """Replace every span of ``secrets`` in the text by ``mark``, overlapping ones by one mark."""

    def cut(state: Column, x: Column) -> Column:
        kept = F.substring(F.col(text), state["at"] + 1, F.greatest(x["start"] - state["at"], F.lit(0)))
        out = F.when(x["start"] >= state["at"], F.concat(state["out"], kept, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], x["end"]).alias("at"), out.alias("out"))

    rest = lambda s: F.concat(s["out"], F.substring(F.col(text), s["at"] + 1, F.length(text)))
    clean = F.aggregate("secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut, rest)
    return docs.withColumn(text, F.when(F.size("secrets") > 0, clean).otherwise(F.col(text)))


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: counts, all spans, and a digest of the spans of the base rules."""
    found = find_secrets(read_table(spark, tables, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))
    return found.select(
        "doc_id", *(count(r.name).alias(f"n_{r.name}") for r in BASE_RULES), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans")
    )
