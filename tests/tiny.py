"""A tiny hand-built crash delivery with the awkward cases the analyses must survive.

All values are made up for the tests: ties between makes and states, NULL and placeholder
labels, lower-case spellings, repeated rows, a pile-up crash, an orphan person, amended
person reports, malformed damage scales and odd ZIP codes.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from crashlens.schemas import TABLE_COLUMNS

_ARROW = {"LongType": pa.int64(), "IntegerType": pa.int32(), "StringType": pa.string()}


def _unit(crash, unit, style, make, colour="WHI", fin="PROOF OF LIABILITY INSURANCE", s1="DAMAGED 5", s2="NA",
          inj=0, death=0, vin="V", desc="MOTOR VEHICLE"):
    return dict(CRASH_ID=crash, UNIT_NBR=unit, UNIT_DESC_ID=desc, VEH_PARKED_FL="N", VEH_LIC_STATE_ID="Texas",
                VIN=vin, VEH_MOD_YEAR=2010, VEH_COLOR_ID=colour, VEH_MAKE_ID=make, VEH_MOD_ID="M",
                VEH_BODY_STYL_ID=style, FIN_RESP_TYPE_ID=fin, VEH_DMAG_SCL_1_ID=s1, VEH_DMAG_SCL_2_ID=s2,
                CONTRIB_FACTR_1_ID="NA", TOT_INJRY_CNT=inj, DEATH_CNT=death)


def _person(crash, unit, nbr, gender="MALE", state="Texas", death=0, alc="Negative", zip_="75201",
            helmet="NOT APPLICABLE", eth="WHITE", lic="DRIVER LICENSE", age=30, death_time=None, sev="NOT INJURED"):
    return dict(CRASH_ID=crash, UNIT_NBR=unit, PRSN_NBR=nbr, PRSN_TYPE_ID="DRIVER", PRSN_INJRY_SEV_ID=sev,
                PRSN_AGE=age, PRSN_ETHNICITY_ID=eth, PRSN_GNDR_ID=gender, PRSN_HELMET_ID=helmet,
                PRSN_ALC_RSLT_ID=alc, PRSN_DEATH_TIME=death_time, TOT_INJRY_CNT=0, DEATH_CNT=death,
                DRVR_LIC_TYPE_ID=lic, DRVR_LIC_STATE_ID=state, DRVR_ZIP=zip_)


def _charge(crash, unit, nbr, text):
    return dict(CRASH_ID=crash, UNIT_NBR=unit, PRSN_NBR=nbr, CHARGE=text, CITATION_NBR=None)


def _damage(crash, text):
    return dict(CRASH_ID=crash, DAMAGED_PROPERTY=text)


def tiny_tables() -> dict[str, list[dict]]:
    car4, car2, moto = "PASSENGER CAR, 4-DOOR", "PASSENGER CAR, 2-DOOR", "MOTORCYCLE"
    units = [
        _unit(1, 1, car4, "ALPHA", inj=1, s1="DAMAGED 6"),
        _unit(1, 2, moto, "BETA", colour="BLK", inj=None, death=1, s1="DAMAGED X", s2="DAMAGED 7 HIGHEST"),
        _unit(1, 2, moto, "BETA", colour="BLK", inj=None, death=1, s1="DAMAGED X", s2="DAMAGED 7 HIGHEST"),
        _unit(2, 1, car2, "ALPHA", colour=None, fin="NA", s1="DAMAGED  5"),
        _unit(2, 2, "POLICE MOTORCYCLE", "vortana", colour="99", s1="damaged 6", inj=2),
        _unit(3, 1, "NA", None, colour="NA", s1="DAMAGED 10", fin="INSURANCE BINDER", death=None),
        _unit(3, 2, "UNKNOWN", "NA", s1="", s2=None),
        _unit(4, 1, car4, "GAMMA", s1="DAMAGED +5", fin="LIABILITY INSURANCE POLICY"),
        _unit(5, 1, None, "ALPHA", s1=None, inj=3, vin=None),
    ]
    units += [_unit(6, n, car4, "GAMMA" if n % 2 else "DELTA", colour="RED") for n in range(1, 13)]
    persons = [
        _person(1, 1, 1, death=1, alc="Positive", zip_="07001", death_time="01:10"),
        _person(1, 2, 1, gender="FEMALE", state="Unknown", helmet="WORN, DAMAGED", death=1, eth="HISPANIC"),
        _person(1, 2, 1, gender="FEMALE", state="Unknown", helmet="WORN, DAMAGED", death=1, eth="HISPANIC"),
        _person(2, 1, 1, gender="male", alc="POSITIVE", zip_=" 75201", state="NA"),
        _person(2, 2, 1, gender="FEMALE", state="Oklahoma", helmet="NOT WORN", alc="Positive", zip_=""),
        _person(3, 1, 1, gender=None, state=None, death=None, zip_=None, eth=None, age=None),
        _person(4, 1, 1, gender="FEMALE", state="Oklahoma", alc="Positive", zip_="07001", sev="NOT INJURED"),
        _person(4, 1, 1, gender="FEMALE", state="Oklahoma", alc="Positive", zip_="07001", sev="KILLED", death=1),
        _person(9, 1, 1, gender="MALE", state="Texas", death=1, death_time=""),
    ]
    persons += [
        _person(6, n, 1, state="Texas" if n < 8 else "Ohio", alc="Positive", zip_="75001") for n in range(1, 13)
    ]
    charges = [
        _charge(1, 1, 1, "SPEEDING"),
        _charge(1, 2, 1, "speeding"),
        _charge(2, 2, 1, "FAILED TO CONTROL SPEED"),
        _charge(2, 2, 1, "FAILED TO CONTROL SPEED"),
        _charge(4, 1, 1, None),
        _charge(6, 3, 1, "SPEEDING 10 OVER"),
        _charge(6, 4, 1, "DWI"),
    ]
    damages = [
        _damage(1, "NO DAMAGE"),
        _damage(2, "STOP SIGN (NO DAMAGE)"),
        _damage(2, "FENCE"),
        _damage(4, None),
        _damage(7, "no damage"),
        _damage(7, "no damage"),
    ]
    return {"crash_unit": units, "crash_person": persons, "crash_charge": charges, "crash_damage": damages}


def write_tiny(directory: str, empty: bool = False) -> str:
    """Write the tiny delivery (or an empty one) as Parquet files named like real extracts."""
    for table, rows in tiny_tables().items():
        rows = [] if empty else rows
        schema = pa.schema([(name, _ARROW[type(dtype).__name__]) for name, dtype in TABLE_COLUMNS[table]])
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(directory, f"{table}.parquet"))
    return directory
