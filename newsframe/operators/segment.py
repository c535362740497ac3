"""Dictionary word segmentation of unspaced text.

The scan is greedy and left to right: at each position take the longest lexicon word that
starts there; otherwise one Han character; otherwise the longest run of other letters and
digits; otherwise one character. Whitespace deletion and lower-casing run as JVM
expressions; only the scan itself is a small Python helper inside an Arrow UDF, because a
longest-match walk over a dictionary is sequential per string and Spark has no built-in for
it. Texts are scanned and their words handed back a few at a time, so a task never holds the
words of a whole batch. The dictionary is a bounded user lexicon: its size is checked before
it is broadcast, and larger dictionaries are rejected rather than shipped to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from newsframe.functions.text import WORD_CHAR, strip_whitespace, trim_whitespace

# Largest word lists broadcast to the tasks.
MAX_LEXICON_WORDS = 500_000
MAX_STOP_WORDS = 50_000
# Texts whose words are Python strings at the same time.
TEXTS_AT_ONCE = 20
# Texts whose words a task hands back together.
TEXTS_IN_PIECE = 200


def clean_words(df: DataFrame, col: str = "word") -> DataFrame:
    """Distinct words of a list, edge whitespace trimmed, lower-cased, empties dropped."""
    w = F.lower(trim_whitespace(F.col(col)))
    return df.select(w.alias("word")).where(F.length("word") > 0).distinct()


def collect_words(df: DataFrame, limit: int, what: str) -> list[str]:
    """The words of a cleaned list, after checking that the list is small enough."""
    words = [r.word for r in df.limit(limit + 1).collect()]
    if len(words) > limit:
        raise ValueError(f"{what} has more than {limit} words; too large to broadcast")
    return sorted(words)


def segment_udf(spark, words: list[str]):
    """An Arrow UDF that scans cleaned texts with the broadcast lexicon.

    The scan is defined inside this factory so that it travels with the UDF by value;
    workers need only the ``regex`` package, not this library.
    """
    lex = frozenset(words)
    by_first: dict[str, set[int]] = {}
    for w in lex:
        by_first.setdefault(w[0], set()).add(len(w))
    lengths = {c: tuple(sorted(n, reverse=True)) for c, n in by_first.items()}
    shared = spark.sparkContext.broadcast((lex, lengths))

    def scan(text, lexicon, sizes, fallback):
        out = []
        i, n = 0, len(text)
        while i < n:
            for size in sizes.get(text[i], ()):
                if size <= n - i and text[i : i + size] in lexicon:
                    out.append(text[i : i + size])
                    i += size
                    break
            else:
                m = fallback.match(text, i)
                out.append(m.group())
                i = m.end()
        return out

    at_once = TEXTS_AT_ONCE

    @arrow_udf("array<string>")
    def _segment(texts: pa.Array) -> pa.Array:
        import regex

        lexicon, sizes = shared.value
        # One Han character, else a run of other letters and digits, else any one character.
        fb = regex.compile(r"\p{Han}|[[\p{L}\p{Nd}]--\p{Han}]+|.", regex.V1 | regex.DOTALL)
        kind = pa.list_(pa.string())
        words = [pa.array([], kind)]
        for start in range(0, len(texts), at_once):
            some = texts.slice(start, at_once).to_pylist()
            words.append(pa.array([[] if t is None else scan(t, lexicon, sizes, fb) for t in some], kind))
        return pa.concat_arrays(words)

    # Declared non-deterministic only so that the optimizer never copies the scan into a
    # filter it infers (for example ``size(tokens) > 0`` before an explode) and pushes
    # below the repartition that spreads the text: the scan then runs once per row.
    return _segment.asNondeterministic()


def in_pieces(udf, rows: int = TEXTS_IN_PIECE):
    """The Arrow UDF ``udf`` of one column, computing and handing back ``rows`` results at a time."""
    of_array = udf.func

    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), rows):
                yield of_array(batch.slice(start, rows))

    again = arrow_udf(pieces, udf.returnType)
    return again if udf.deterministic else again.asNondeterministic()


def remove_stopwords(tokens: Column, stop_words: list[str]) -> Column:
    """Tokens minus stop words and minus tokens with no letter or digit; order and repeats kept."""
    return F.filter(tokens, lambda t: ~t.isin(stop_words) & t.rlike(WORD_CHAR))


class Segmenter:
    """A lexicon and stop list, checked and broadcast once, applied as column expressions."""

    def __init__(self, lexicon: DataFrame, stopwords: DataFrame | None = None):
        spark = lexicon.sparkSession
        self.words = collect_words(clean_words(lexicon), MAX_LEXICON_WORDS, "lexicon")
        self.stop_words = (
            collect_words(clean_words(stopwords), MAX_STOP_WORDS, "stop list") if stopwords is not None else []
        )
        self._udf = in_pieces(segment_udf(spark, self.words))

    def tokens(self, c: Column) -> Column:
        """Tokens of text ``c``: whitespace deleted, lower-cased, scanned; null gives []."""
        cleaned = F.lower(strip_whitespace(c))
        return F.coalesce(self._udf(cleaned), F.array().cast("array<string>"))

    def kept(self, tokens: Column) -> Column:
        return remove_stopwords(tokens, self.stop_words)
