"""Text expressions: channel handles, display names and report terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words dropped from term reports (sixty common English words, as the report
# has always excluded them).
STOP_WORDS = (
    "that this with from have will been they were your also more when what then "
    "than some into over http https each which their about these would there "
    "where hello please thank thanks dear good very just like time here know "
    "need make take come back much such many well only even most after before "
    "first those other being both"
).split()

# Terms are maximal runs of ASCII letters and digits: every other character is
# either white space or turned into a separator, so the runs are the tokens.
TERM_PATTERN = "[A-Za-z0-9]{4,}"
MIN_TERM_LENGTH = 4


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_handle(handle) -> Column:
    """Configured handle to bare channel name.

    Strips surrounding white space (any Unicode white space), then every
    leading ``@``, then lower-cases: ``' @@Name '`` gives ``'name'``.
    """
    # (?U) makes \s match Unicode white space, not only ASCII.
    stripped = F.regexp_replace(_col(handle), r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(stripped, "^@+", ""))


def file_stem(path) -> Column:
    """File name without directories and without its ``.json`` suffix."""
    name = F.regexp_extract(_col(path), r"([^/]*)$", 1)
    return F.regexp_replace(name, r"\.json$", "")


def day_folder(path) -> Column:
    """The folder just above the file (``<batch>/<day>/<channel>.json`` -> day)."""
    return F.regexp_extract(_col(path), r"([^/]*)/[^/]*$", 1)


def display_name(name) -> Column:
    """``cura_mart24`` -> ``Cura Mart24``.

    Underscores become spaces, then each run of letters and digits starts
    upper case and continues lower case (word boundaries are any character
    that is not a letter or digit, unlike Spark's space-only ``initcap``).
    """
    spaced = F.replace(_col(name), F.lit("_"), F.lit(" "))
    chars = F.split(spaced, "")
    alnum = r"[\p{L}\p{N}]"
    return F.array_join(
        F.transform(
            chars,
            lambda c, i: F.when(
                c.rlike(alnum)
                & ((i == 0) | ~F.coalesce(chars[i - 1].rlike(alnum), F.lit(False))),
                F.upper(c),
            ).otherwise(F.lower(c)),
        ),
        "",
    )
