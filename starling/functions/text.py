"""Text cleansing expressions.

Spark's ``trim`` removes only spaces and ``initcap`` capitalises after white
space only, so ``Frazier-love`` would stay as is. These helpers strip every
Unicode white space character and capitalise each run of letters instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (tabs, no-break spaces included).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# A run of letters, or a run of anything else.
_LETTER_RUNS = r"(\p{L}+|\P{L}+)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove Unicode white space at both ends; null stays null."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def title_letter_runs(c) -> Column:
    """Upper-case the first letter of each run of letters and lower-case the rest.

    ``o'neil-ray`` gives ``O'Neil-Ray`` and ``ACME LLC`` gives ``Acme Llc``.
    """
    pieces = F.regexp_extract_all(_col(c), F.lit(_LETTER_RUNS), 1)
    capitalised = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
    )
    return F.array_join(capitalised, "")


def clean_name(c) -> Column:
    """Strip, then title-case letter runs: the rule for person, place and vendor names."""
    return title_letter_runs(strip_space(c))


def clean_email(c) -> Column:
    """Strip and lower-case."""
    return F.lower(strip_space(c))
