"""Rule-based quality filter, built from Spark's own expressions alone.

A text's distributions of character classes and of common words are compared with those of ordinary prose in several
languages by Jensen-Shannon distance. The language it is nearest to counts, out of those whose common words it uses. Texts too short for stable shares are judged
by the base rules only.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.llm.workers import table, unused

# Shares of characters in ordinary prose: capitals, digits, sentence marks, symbols, white space; small letters are the rest.
CLASS_SHARES = {
    "en": (0.025, 0.005, 0.025, 0.001, 0.165),
    "de": (0.050, 0.005, 0.025, 0.001, 0.145),
    "fr": (0.025, 0.005, 0.030, 0.001, 0.160),
    "es": (0.025, 0.005, 0.025, 0.001, 0.165),
}
# Shares of words in ordinary prose, for the most common words of each language; other words are the rest.
WORD_SHARES = {
    "en": {"the": 0.060, "of": 0.033, "and": 0.028, "to": 0.026, "in": 0.021, "a": 0.021, "is": 0.011, "that": 0.010},
    "de": {"der": 0.034, "die": 0.034, "und": 0.028, "in": 0.019, "den": 0.012, "von": 0.010, "zu": 0.010, "das": 0.010},
    "fr": {"de": 0.050, "la": 0.032, "le": 0.026, "et": 0.023, "les": 0.022, "des": 0.018, "en": 0.014, "un": 0.012},
    "es": {"de": 0.062, "la": 0.038, "que": 0.031, "el": 0.028, "en": 0.027, "y": 0.026, "los": 0.016, "se": 0.013},
}
SENTENCE_MARKS = ".,;:?'\"()-"
SYMBOLS = "#*$%&|<>"
SPACE = r"[\x20\x09-\x0D]"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.86  # of the words alone, where 1 is a text without any of the language's common words


def _total(values: Column, zero: Column) -> Column:
    return F.aggregate(values, zero, lambda a, x: a + x)


def jensen_shannon(shares: Column, reference: Sequence[float]) -> Column:
    """The distance, 0 to 1, between a text's shares and a reference's. What either leaves to 1 is one more share."""

    def term(p: Column, q: Column) -> Column:
        middle = (p + q) / 2
        return F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0) + F.when(q > 0, q * F.log2(q / middle)).otherwise(0.0)

    rest = F.greatest(F.lit(1.0) - _total(shares, F.lit(0.0)), F.lit(0.0))
    known = F.array(*(F.lit(float(q)) for q in (*reference, 1 - sum(reference))))
    return F.sqrt(F.greatest(_total(F.zip_with(F.array_append(shares, rest), known, term), F.lit(0.0)) / 2, F.lit(0.0)))


def distance_without(total: float) -> float:
    """The Jensen-Shannon distance of a text that has none of a reference's words, whose shares sum up to ``total``."""
    rest = 1 - total
    return math.sqrt((total + math.log2(2 / (1 + rest)) + rest * math.log2(2 * rest / (1 + rest))) / 2)


def _only(text: Column, characters: str) -> Column:
    """How many characters of a regular-expression class a text has."""
    return F.char_length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def _repeated_windows(words: Column, n: Column, places: Column) -> tuple[Column, Column]:
    """Sorted windows, and from these in ``_ordered`` the places of those that a text has twice or more.

    Each window of three words becomes a number with a hash in the upper bits and its place in the lower ones. ``places`` is a power
    of two above the number of words. After sorting, equal windows are neighbours; the words themselves are compared too.
    """
    low = places - 1

    def word(place: Column, after: int) -> Column:
        return F.get(words, (place.bitwiseAND(low)).cast("int") + after)

    def same(a: Column, b: Column) -> Column:
        equal = a.bitwiseXOR(b).between(0, low)  # the upper bits are alike
        for after in range(3):
            equal = equal & (word(a, after) == word(b, after))
        return equal

    def window(w: Column, i: Column) -> Column:
        hashed = F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).bitwiseAND(-places).bitwiseOR(i.cast("long"))
        return F.coalesce(hashed, F.lit(0).cast("long"))  # never null, which lets Spark sort plain numbers

    hashed = F.transform(words, window)
    ordered = F.col("_ordered")
    repeated = F.filter(ordered, lambda x, i: same(x, F.get(ordered, i - 1)) | same(x, F.get(ordered, i + 1)))
    return F.sort_array(F.slice(hashed, 1, F.greatest(n - 2, F.lit(0)).cast("int"))), F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(low)))


def with_measures(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with the column ``name``: a struct of what the rules measure in ``text``, and their verdicts.

    Words are runs of characters other than ASCII white space. A null text has none. ``distance`` is null for texts of
    under ``MIN_WORDS`` words, which ``base_failed`` rejects, as it does texts of which over half lies in repeated
    three-word windows. ``kept`` is false for these, and for texts further than ``MAX_DISTANCE`` from every language. A language whose common
    words a text lacks (``MAX_WORD_DISTANCE``) is at distance 1.
    """
    text, words, n = F.col("_text"), F.col("_words"), F.col("_n")
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), F.coalesce(F.col("text"), F.lit("")).alias("_text"))
    trimmed = F.regexp_replace(text, f"^{SPACE}+", "")
    split = whole.withColumn("_words", F.split(trimmed, f"{SPACE}+"))
    split = split.withColumn("_words", F.when(F.element_at("_words", -1) == "", F.slice("_words", 1, F.size("_words") - 1)).otherwise(F.col("_words")))
    split = split.withColumn("_n", F.size("_words").cast("long"))

    split = split.withColumn("_range", F.pow(F.lit(2.0), F.length(F.bin(n))).cast("long"))

    ordered, places = _repeated_windows(words, n, F.col("_range"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    common = sorted({w for shares in WORD_SHARES.values() for w in shares})
    letters = {w: chr(ord("A") + i) for i, w in enumerate(common)}
    codes = F.create_map(*(F.lit(x) for pair in letters.items() for x in pair))
    measured = (
        split.withColumn("_ordered", ordered)
        .withColumn("_places", places)
        .withColumn("_lines", lines)
        .withColumn("_common", F.array_join(F.transform(F.filter(words, lambda w: w.isin(common)), lambda w: codes[w]), ""))
        .withColumn("_chars", F.char_length(text).cast("long"))
        .withColumn("_word_chars", F.char_length(F.array_join(words, "")).cast("long"))
        .withColumn("_symbols", _only(text, SYMBOLS))
    )
    place = F.col("_places")  # a window covers three words, or fewer if the next repeated one begins earlier
    widths = F.transform(place, lambda p, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(place, i + 1), p + 3) - p))
    covered = _total(widths, F.lit(0).cast("long"))
    counted = measured.withColumn("_repeated", covered)

    size = F.greatest(F.col("_chars"), F.lit(1))
    marks = SENTENCE_MARKS.replace("-", r"\-")
    classes = [_only(text, r"\p{Lu}"), _only(text, "0-9"), _only(text, marks), F.col("_symbols"), F.col("_chars") - F.col("_word_chars")]
    found = F.transform(
        F.array(*map(F.lit, letters.values())),
        lambda c: (F.char_length("_common") - F.char_length(F.replace(F.col("_common"), c))) / F.greatest(n, F.lit(1)),
    )
    counted = counted.withColumn("_classes", F.array(*(c / size for c in classes))).withColumn("_found", found)

    def word_distance(language: str) -> Column:
        shares = WORD_SHARES[language]
        found = jensen_shannon(F.array(*(F.col("_found")[common.index(w)] for w in shares)), list(shares.values()))
        return F.struct(found.alias("found"), F.lit(MAX_WORD_DISTANCE * distance_without(sum(shares.values()))).alias("limit"))

    def both(by_class: Column, by_word: Column) -> Column:
        return F.when(by_word["found"] <= by_word["limit"], (by_class + by_word["found"]) / 2).otherwise(1.0)

    failed = (n < MIN_WORDS) | (100 * F.col("_repeated") > MAX_REPEATED_PERCENT * n)
    compared = counted.withColumn("_by_class", F.array(*(jensen_shannon(F.col("_classes"), shares) for shares in CLASS_SHARES.values())))
    compared = compared.withColumn("_by_word", F.array(*map(word_distance, CLASS_SHARES)))
    distance = F.when(n >= MIN_WORDS, F.array_min(F.zip_with("_by_class", "_by_word", both)))
    judged = compared.withColumn("_failed", failed).withColumn("_distance", distance)
    result = F.struct(
        n.alias("n_words"),
        F.col("_word_chars").alias("word_chars"),
        F.col("_symbols").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.col("_repeated").alias("n_repeat_words"),
        F.col("_failed").alias("base_failed"),
        (~F.col("_failed") & (F.col("_distance") <= MAX_DISTANCE)).alias("kept"),
        F.col("_distance").alias("distance"),
    )
    return judged.select(*(F.col("_row")[c].alias(c) for c in docs.columns), result.alias(name))


def rule_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document with what the rules measure and decide. Repeated rows stay; other columns are left out."""
    return with_measures(docs.select("doc_id", "text"), "rules").select("doc_id", "rules.*")


def keep_by_rules(docs: DataFrame) -> DataFrame:
    """``docs`` without those that the rules reject; all columns stay."""
    rules = unused(docs, "_rules")
    # Spark moves a filter below the steps that make its column and repeats them in it, many times over here. It leaves
    # a column alone that a row number goes into.
    kept = F.col(rules)["kept"] & (F.monotonically_increasing_id() >= 0)
    return with_measures(docs, rules).withColumn(rules, kept).where(F.col(rules)).drop(rules)


def document_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rules' verdict on every document."""
    return rule_verdicts(table(spark, folder, "documents"))
