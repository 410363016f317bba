"""Column predicates shared by the analyses.

All text matching is exact and case-sensitive, as the extracts' own conventions require:
``'male'`` is not ``'MALE'`` and ``'speeding'`` is not a speed offence. A NULL input makes a
predicate NULL, which a filter treats as false.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens import schemas as S


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_placeholder(c: str | Column, placeholders: Iterable[str]) -> Column:
    """True for a value that is neither NULL nor one of ``placeholders``."""
    c = col(c)
    return c.isNotNull() & ~c.isin(*placeholders)


def is_speed_charge(c: str | Column = "CHARGE") -> Column:
    """Charge text that marks a speed offence: contains ``PEED``."""
    return col(c).contains(S.SPEED_MARK)


def mentions_no_damage(c: str | Column = "DAMAGED_PROPERTY") -> Column:
    """Property text that says nothing was damaged: contains ``NO DAMAGE``."""
    return col(c).contains(S.NO_DAMAGE_MARK)


def is_real_damage(c: str | Column = "DAMAGED_PROPERTY") -> Column:
    """A property record of actual damage: present and not mentioning ``NO DAMAGE``."""
    c = col(c)
    return c.isNotNull() & ~c.contains(S.NO_DAMAGE_MARK)


def is_car(c: str | Column = "VEH_BODY_STYL_ID") -> Column:
    return col(c).isin(*S.CAR_BODY_STYLES)


def is_two_wheeler(c: str | Column = "VEH_BODY_STYL_ID") -> Column:
    return col(c).isin(*S.TWO_WHEELER_BODY_STYLES)


def is_insured(c: str | Column = "FIN_RESP_TYPE_ID") -> Column:
    return col(c).isin(*S.INSURANCE_TYPES)


def is_male(c: str | Column = "PRSN_GNDR_ID") -> Column:
    return col(c) == S.MALE


def is_female(c: str | Column = "PRSN_GNDR_ID") -> Column:
    return col(c) == S.FEMALE


def died(c: str | Column = "DEATH_CNT") -> Column:
    return col(c) > 0


def is_alcohol_positive(c: str | Column = "PRSN_ALC_RSLT_ID") -> Column:
    return col(c) == S.ALCOHOL_POSITIVE


def is_alcohol_tested(c: str | Column = "PRSN_ALC_RSLT_ID") -> Column:
    return col(c).isin(S.ALCOHOL_POSITIVE, S.ALCOHOL_NEGATIVE)


def is_licensed_driver(c: str | Column = "DRVR_LIC_TYPE_ID") -> Column:
    return col(c) == S.DRIVER_LICENSE


def helmet_relevant(c: str | Column = "PRSN_HELMET_ID") -> Column:
    """A helmet status that applies to the person (present and not ``NOT APPLICABLE``)."""
    return not_placeholder(c, [S.HELMET_NOT_APPLICABLE])


def is_five_digit_zip(c: str | Column = "DRVR_ZIP") -> Column:
    """Exactly five ASCII digits, nothing else (no blanks, no ZIP+4)."""
    c = col(c)
    return (F.length(c) == 5) & c.rlike("^[0-9]{5}")


def count_where(predicate: Column) -> Column:
    """Number of rows where ``predicate`` is true (NULL counts as false)."""
    return F.count(F.when(predicate, F.lit(1)))
