"""Scalar Column expressions shared by extraction, reports and features.

All are native Spark expressions (whole-stage codegen, no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code point ranges that mark a title as Cyrillic-or-Greek: Greek capitals
# U+0391-U+03A9, Greek small letters U+03B1-U+03C9, Cyrillic U+0410-U+044F.
CYRILLIC_OR_GREEK = "[Α-Ωα-ωА-я]"

# Track length buckets: (inclusive upper bound in seconds, label); longer is over360.
LENGTH_BUCKETS = [(90, "below90"), (180, "below180"), (240, "below240"), (300, "below300"), (360, "below360")]
LENGTH_OVER = "over360"

# Labels for the number of genre tag rows of an entity.
GENRE_COUNT_LABELS = ["one_genre", "two_genres", "three_genres", "four_and_more_genres"]


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def last_segment(url: Column | str) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(_c(url), "/", -1)


def digits_to_long(s: Column | str) -> Column:
    """The text as a number when it is all ASCII digits, else NULL."""
    s = _c(s)
    return F.when(s.rlike(r"^[0-9]+\z"), s.try_cast("bigint"))


def entity_id(url: Column | str) -> Column:
    """Page id: the last path segment of the URL after redirects, NULL unless all digits."""
    return digits_to_long(last_segment(url))


def path_segment(href: Column | str, n: int) -> Column:
    """Segment ``n`` (0-based) of ``href`` split on ``/``; NULL when absent."""
    return F.get(F.split(_c(href), "/"), n)


def artist_id(href: Column | str) -> Column:
    """``/artist/12-Name`` gives 12; any other segment text gives 0."""
    seg = F.substring_index(path_segment(href, 2), "-", 1)
    return F.coalesce(digits_to_long(seg), F.lit(0).cast("bigint"))


def strip_quotes(s: Column | str) -> Column:
    """Deletes every single and double quote."""
    return F.translate(_c(s), "'\"", "")


def trim_space(s: Column | str) -> Column:
    """Removes leading and trailing Unicode white space, newlines included."""
    return F.regexp_replace(_c(s), r"(?U)^\s+|\s+$", "")


def master_title(title: Column | str, separator: str = "-") -> Column:
    """Second piece of the title split on ``separator``, trimmed, cut before the first `` at ``.

    Master pages split on a bare hyphen, so ``Jay-Z - Album`` gives ``Z``; pass
    ``" - "`` to split on the spaced separator instead.
    """
    import re

    return F.substring_index(trim_space(F.get(F.split(_c(title), re.escape(separator)), 1)), " at ", 1)


def release_title(title: Column | str) -> Column:
    """Second piece of the title split on `` - ``, cut before `` at ``, quotes deleted."""
    return strip_quotes(F.substring_index(F.get(F.split(_c(title), " - "), 1), " at ", 1))


YEAR_PATTERN = r"(?d).*([1-3][0-9]{3})"


def release_year(text: Column | str) -> Column:
    """The last four-digit 1000-3999 number on the first line that has one."""
    t = _c(text)
    return F.when(t.rlike("[1-3][0-9]{3}"), F.regexp_extract(t, YEAR_PATTERN, 1).cast("int"))


def rating(text: Column | str) -> Column:
    """Rating text as decimal(3,2); missing or ``--`` gives NULL."""
    return F.nullif(_c(text), F.lit("--")).try_cast("decimal(3,2)")


DURATION_PATTERN = r"^[0-9]+:[0-9]+(:[0-9]+)?\z"  # a line break after it counts


def duration_seconds(text: Column | str, hours: bool = False) -> Column:
    """``m:ss`` as seconds from the first two pieces (``1:02:03`` gives 62); empty, or too long for an int, gives NULL.

    With ``hours=True`` a three-piece duration is read as ``h:mm:ss`` (3723).
    """
    t = _c(text)
    parts = F.split(t, ":")
    p0, p1, p2 = (F.get(parts, i).try_cast("bigint") for i in range(3))
    secs = F.try_add(F.try_multiply(p0, F.lit(60)), p1)
    if hours:
        longer = F.try_add(F.try_multiply(secs, F.lit(60)), p2)
        secs = F.when(F.size(parts) == 3, longer).otherwise(secs)
    return F.when(t.rlike(DURATION_PATTERN), secs).try_cast("int")


def role_name(text: Column | str) -> Column:
    """Credit role: text before the first `` [``, quotes deleted."""
    return strip_quotes(F.substring_index(_c(text), " [", 1))


def decade(year: Column | str) -> Column:
    """1987 gives ``1980s``; NULL stays NULL."""
    y = _c(year)
    return F.concat((F.floor(y / 10) * 10).cast("string"), F.lit("s"))


def length_bucket(length: Column | str) -> Column:
    n = _c(length)
    expr = None
    for bound, label in LENGTH_BUCKETS:
        expr = F.when(n <= bound, label) if expr is None else expr.when(n <= bound, label)
    return expr.when(n.isNotNull(), LENGTH_OVER)


def script_kind(name: Column | str) -> Column:
    """``cyrilic`` if any Cyrillic-or-Greek letter, ``latin`` otherwise, NULL for NULL."""
    s = _c(name)
    return F.when(s.rlike(CYRILLIC_OR_GREEK), "cyrilic").when(s.isNotNull(), "latin")


def genre_count_bucket(n: Column | str) -> Column:
    c = _c(n)
    one, two, three, more = GENRE_COUNT_LABELS
    return F.when(c == 1, one).when(c == 2, two).when(c == 3, three).when(c >= 4, more)


def percent_half_up(n: Column | str, total: Column | str) -> Column:
    """``n*100/total`` rounded half-up to 2 places, in exact integer arithmetic, as decimal(38,2)."""
    n, t = _c(n).cast("bigint"), _c(total).cast("bigint")
    cents = F.call_function("div", n * 20000 + t, 2 * t)
    return F.when(t > 0, (cents.cast("decimal(38,0)") / 100).cast("decimal(38,2)"))
