"""Rule-based text quality filter in one projection of Spark functions.

``measures`` are counts over a whole text; ``THRESHOLDS`` is a table of ratios
between them with the range in which a text is kept.  ``apply_rules`` compiles
both into a single projection without user functions, so a filter costs one
pass over the texts and no shuffle.

Words are runs of characters other than space, tab and line breaks (U+0009 to
U+000D).  A missing text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
NOT_BLANK = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

# Frequent function words of languages in Latin script, four main ones first.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "with", "on", "was", "are", "this", "be",
    "le", "la", "les", "de", "des", "du", "et", "en", "un", "une", "que", "qui", "dans", "pour",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "sich", "ist", "ein", "eine", "auf",
    "el", "los", "las", "y", "por", "con", "para", "una", "del", "se", "al", "es",
    "il", "che", "di", "non", "sono", "os", "não", "uma", "com", "em", "het", "een", "van", "niet",
    "och", "att", "som", "det", "og", "ikke", "nie", "się", "jest", "na", "ve", "bir", "için",
    "ja", "että", "yang", "dan", "și", "în", "và", "của", "hogy", "nem", "az",
)


@dataclass(frozen=True)
class Threshold:
    """Keep texts whose ``numerator / denominator`` lies within ``low`` and ``high``.

    ``spare`` units of the denominator are free: short texts, whose ratios vary
    widely by chance, must miss the range by more than that.
    """

    name: str
    numerator: str
    denominator: str
    low: float = 0.0
    high: float = float("inf")
    spare: int = 0


# Length, symbol, stop-word and line ratios of ordinary prose, with a wide margin.
THRESHOLDS = (
    Threshold("word_length", "word_chars", "n_words", low=2.0, high=20.0),
    Threshold("symbols_per_word", "n_symbols", "n_words", high=0.25),
    Threshold("stop_word_share", "n_stop_words", "n_latin_words", low=0.03, spare=50),
    Threshold("repeated_line_share", "n_dup_lines", "n_lines", high=0.3, spare=3),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _covered(starts: Column) -> Column:
    """Positions covered by the windows that begin at ``starts`` (ascending)."""
    first = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
    return F.aggregate(
        starts, first,
        lambda acc, p: F.struct(p.alias("last"),
                                (acc["n"] + F.least(F.lit(WINDOW), p - acc["last"])).alias("n")),
        lambda acc: acc["n"])


def _repeated(windows: Column) -> Column:
    """Words inside a window whose hash occurs more than once in ``windows``."""
    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = lambda s: F.filter(s, lambda x, k: (
        (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"])))
    found = _let(pairs, lambda s: F.sort_array(F.transform(starts(s), lambda x: x["i"])))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
        _covered(found))


def _window_hashes(words: Column) -> Column:
    """A 64-bit hash of each run of WINDOW words."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return _let(hashes, lambda h: F.when(F.size(h) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(h) - WINDOW),
        lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))).otherwise(
            F.array().cast("array<bigint>")))


def measures(text: Column) -> Column:
    """A struct of long counts over the whole text.

    n_words, word_chars (code points in words), n_symbols, n_lines (lines with a
    word), n_dup_lines (those equal to an earlier line), n_repeat_words (words in
    runs of five that occur at least twice, the first occurrence included),
    n_stop_words, and n_latin_words: all words, or none if the text is mostly in
    another script, where the listed stop words say nothing.
    """
    text = F.coalesce(text, F.lit(""))
    both_cases = [c for w in STOP_WORDS for c in (w, w.capitalize())]
    words = F.array_remove(F.split(text, BLANKS), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(NOT_BLANK))
    of_words = _let(words, lambda w: F.struct(
        F.size(w).alias("n_words"),
        F.size(F.filter(w, lambda x: x.isin(both_cases))).alias("n_stop_words"),
        _let(_window_hashes(w), _repeated).alias("n_repeat_words")))
    of_lines = _let(lines, lambda x: F.struct(
        F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    # letters of other scripts take two bytes or more in UTF-8, and most Latin ones one
    latin = 3 * (F.octet_length(text) - F.length(text)) <= F.length(text)
    return _let(F.struct(of_words.alias("w"), of_lines.alias("l")), lambda m: F.struct(
        m["w"]["n_words"].cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, BLANKS, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        m["l"]["n_lines"].cast("long").alias("n_lines"),
        m["l"]["n_dup_lines"].cast("long").alias("n_dup_lines"),
        m["w"]["n_repeat_words"].cast("long").alias("n_repeat_words"),
        m["w"]["n_stop_words"].cast("long").alias("n_stop_words"),
        F.when(latin, m["w"]["n_words"]).otherwise(0).cast("long").alias("n_latin_words")))


def base_failed(m: Column) -> Column:
    """Fewer than ten words, or over a fifth of the words in repeated runs of five."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def within_thresholds(m: Column, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> Column:
    """Whether every ratio of the table is in its range (0 / 0 counts as 0)."""
    kept = F.lit(True)
    for t in thresholds:
        # multiplied out, so that no text is lost to a division by zero
        if t.low > 0:
            kept = kept & (m[t.numerator] >= t.low * (m[t.denominator] - t.spare))
        if t.high < float("inf"):
            kept = kept & (m[t.numerator] <= t.high * (m[t.denominator] + t.spare))
    return kept


def apply_rules(documents: DataFrame, text: str = "text",
                thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """Add ``quality_measures`` (struct), ``base_failed`` and ``kept``; all rows stay.

    Existing columns of these names are replaced.  A missing or empty text has
    all counts 0, fails the base rules and is not kept.
    """
    return (documents.withColumn("quality_measures", measures(F.col(text)))
            .withColumn("base_failed", base_failed(F.col("quality_measures")))
            .withColumn("kept", ~F.col("base_failed")
                        & within_thresholds(F.col("quality_measures"), thresholds)))
