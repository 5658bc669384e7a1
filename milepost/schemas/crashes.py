"""Schemas for the fatal-crash files and their state code lookup table."""

from milepost.schemas.fields import (
    BIT,
    BYTE,
    DEGREES,
    INT,
    SMALLINT,
    TEXT,
    Field,
    fields,
)

# The 52 fields of a crash record, in file order. All are required.
CRASH_FIELDS = (
    Field("state", BYTE),
    Field("st_case", INT),
    *fields("ve_total ve_forms pvh_invl", SMALLINT),
    *fields("peds pernotmvit", BYTE),
    *fields("permvit persons county city", SMALLINT),
    *fields("day month", BYTE),
    Field("year", SMALLINT),
    *fields("day_week hour minute nhs rur_urb func_sys rd_owner route", BYTE),
    *fields("tway_id tway_id2", TEXT, max_length=30),
    Field("milept", INT),
    *fields("latitude longitud", DEGREES),
    *fields("sp_jur harm_ev man_coll reljct1 reljct2 typ_int wrk_zone rel_road", BYTE),
    *fields("lgt_cond weather1 weather2 weather", BYTE),
    Field("sch_bus", BIT),
    Field("rail", TEXT, max_length=7),
    *fields("not_hour not_min arr_hour arr_min hosp_hr hosp_mn", BYTE),
    *fields("cf1 cf2 cf3 fatals drunk_dr", BYTE),
)

CRASH_COLUMNS = tuple(field.name for field in CRASH_FIELDS)

STATE_FIELDS = (Field("code", INT), Field("statename", TEXT, max_length=20))
