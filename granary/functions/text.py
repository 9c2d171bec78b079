"""Text column functions, all JVM-side regular expressions and array functions.

Java regular expressions treat ``\\s``, ``\\w`` and ``\\d`` as ASCII unless the
``(?U)`` flag is set, so every pattern here sets it: accented and non-Latin letters
are letters, and any Unicode white space separates words.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"(?U)\S+"
TOKEN = r"(?U)\w{2,}"


def words(text: Column) -> Column:
    """Maximal runs of non-white-space characters, in order."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def tokens(text: Column) -> Column:
    """Lower-cased maximal runs of two or more word characters, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN), 0)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes spaces)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def text_stats(text: Column) -> dict[str, Column]:
    """Stripped length, word count, lower-cased vocabulary, diversity and mean word length."""
    w = words(text)
    n_chars = F.length(strip(text))
    n_words = F.size(w)
    n_vocab = F.size(F.array_distinct(words(F.lower(text))))
    return {
        "num_chars": n_chars.cast("int"),
        "num_words": F.when(text.isNotNull(), n_words).cast("int"),
        "num_vocab": F.when(text.isNotNull(), n_vocab).cast("int"),
        "lexical_div": F.when(n_vocab > 0, n_words / n_vocab),
        "avg_word_length": F.when(n_words > 0, n_chars / n_words),
    }


def after_marker(text: Column, marker: str) -> Column:
    """The text after the first occurrence of ``marker``, or the whole text without it."""
    pos = F.instr(text, marker)
    return F.when(pos > 0, F.substring(text, pos + F.lit(len(marker)), F.lit(1 << 30))).otherwise(text)


def sentence_count(text: Column, header_marker: str | None = "Lines:") -> Column:
    """Sentences end at a run of . ! or ? followed by white space or the end; blank pieces do not count."""
    body = after_marker(text, header_marker) if header_marker else text
    pieces = F.split(body, r"[.!?]+(?=(?U)\s|$)")
    return F.size(F.filter(pieces, lambda p: p.rlike(r"(?U)\S"))).cast("int")


def clean_text(text: Column) -> Column:
    """Delete characters that are neither word characters nor white space, then digits; lower-case."""
    no_punct = F.regexp_replace(text, r"(?U)[^\w\s]", "")
    no_digits = F.regexp_replace(no_punct, r"(?U)\d", "")
    return F.lower(no_digits)


def remove_stopwords(text: Column, stopwords: Sequence[str]) -> Column:
    """Words not in ``stopwords`` (exact, case-sensitive), joined by one space, order and repeats kept."""
    stop = F.array(*[F.lit(s) for s in stopwords])
    kept = F.filter(words(text), lambda w: ~F.array_contains(stop, w))
    return F.when(text.isNotNull(), F.array_join(kept, " "))


def ngrams(toks: Column, n: int) -> Column:
    """Contiguous runs of ``n`` tokens joined by one space (empty when there are fewer tokens)."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(toks) - F.lit(n - 1), F.lit(1)))
    grams = F.transform(starts, lambda i: F.array_join(F.slice(toks, i, n), " "))
    return F.when(F.size(toks) >= n, grams).otherwise(F.array().cast("array<string>"))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, also where ``use`` loops over it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def counts(items: Column) -> Column:
    """The distinct strings of an array, sorted, each as a struct of ``value`` and ``count``."""
    def last_places(s: Column) -> Column:
        return F.filter(F.sequence(F.lit(1), F.greatest(F.size(s), F.lit(1))),
                        lambda i: (i == F.size(s)) | (F.get(s, i) != F.get(s, i - 1)))

    def runs(s: Column, ends: Column) -> Column:
        return F.transform(ends, lambda end, k: F.struct(
            F.get(s, end - 1).alias("value"), (end - F.coalesce(F.get(ends, k - 1), F.lit(0))).alias("count")))

    return F.when(F.size(items) > 0, _with(F.sort_array(items), lambda s: _with(last_places(s), lambda ends: runs(s, ends))))


# Suffix rules of the default stemmer, tried in order; the first that matches is removed.
# A word keeps at least three letters before the removed suffix.
STEM_SUFFIXES = ["ational", "tional", "ization", "fulness", "ousness", "iveness", "ements", "ement",
                 "ments", "ment", "ness", "ingly", "edly", "ing", "ies", "ied", "ed", "es", "ly", "s"]


def stem(word: Column) -> Column:
    """A rule-based stem: strip the first matching suffix when at least three letters remain."""
    pattern = r"(?U)^(\w{3,}?)(" + "|".join(STEM_SUFFIXES) + r")$"
    return F.when(word.rlike(pattern), F.regexp_extract(word, pattern, 1)).otherwise(word)
