"""Spellings of the same offence in the officers' free text."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.spellings import linked_groups, near_spellings
from crashlens.plans.jobs import on_extracts
from crashlens.workspace import written

#: Characters that a text needs before one edit, or two, count as a slip of the pen.
ONE_EDIT_FROM, TWO_EDITS_FROM = 8, 16


def charge_spelling_groups(charge: DataFrame) -> DataFrame:
    """Per distinct charge text: its rows, the offence it belongs to and that offence's rows.

    Texts are compared without blanks and in capitals. They are spellings of each other if
    equal, or one edit apart from 8 characters on, or two from 16 on, as long as their digits
    are the same: another section of the law is another offence. Chains of spellings make a
    group, named after its most frequent text (of equals, the first in code point order).
    """
    compared = F.translate("CHARGE", string.ascii_lowercase + " ", string.ascii_uppercase)
    counts = charge.where("CHARGE IS NOT NULL").groupBy("CHARGE").agg(F.count(F.lit(1)).alias("charges"))
    counts = written(counts.withColumn("text", compared), "charge-texts")
    texts = counts.select("text", F.regexp_replace("text", "[^0-9]", "").alias("same")).distinct()
    groups = linked_groups(near_spellings(texts, ONE_EDIT_FROM, TWO_EDITS_FROM))
    led = counts.join(groups.withColumnRenamed("node", "text"), "text", "left").select(
        "CHARGE", "charges", F.coalesce("leader", "text").alias("leader")
    )
    offences = led.groupBy("leader").agg(
        F.min(F.struct(-F.col("charges"), "CHARGE"))["CHARGE"].alias("offence"), F.sum("charges").alias("offence_charges")
    )
    return led.join(offences, "leader").select("CHARGE", "charges", "offence", "offence_charges")


charge_spelling_groups_job = on_extracts(charge_spelling_groups, "crash_charge")
