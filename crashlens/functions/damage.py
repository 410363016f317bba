"""Damage-scale parsing.

Vehicle damage scales arrive as text such as ``DAMAGED 5`` or ``DAMAGED 7 HIGHEST``. The level
is the second space-separated word of a text that starts with ``DAMAGED``, read as a base-10
32-bit integer with an optional sign. Anything else — ``NO DAMAGE``, ``DAMAGED X``,
``DAMAGED 5.5``, a doubled blank, lower case, NULL — gives a NULL level rather than failing
the job, so one malformed row never stops a large run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens import schemas as S
from crashlens.functions.predicates import col

# Whole word is an optional sign and ASCII digits; \z anchors at the true end of the text.
_INTEGER_TEXT = "^[+-]?[0-9]+\\z"


def damage_level(c: str | Column) -> Column:
    """The integer level of a damage-scale text, or NULL when it has none."""
    c = col(c)
    word = F.get(F.split(c, " "), 1)
    return F.when(
        c.startswith(S.DAMAGED_PREFIX) & word.rlike(_INTEGER_TEXT),
        word.try_cast("int"),
    )


def is_severe(level: str | Column) -> Column:
    """A damage level above the severe threshold; NULL levels are not severe."""
    return F.coalesce(col(level) > S.SEVERE_DAMAGE_LEVEL, F.lit(False))
