"""A per-record parser for one line of an hourly-temperature CSV delivery.

This is the plain-Python form of the rules that ``kestrel.plans.warehouse``
applies with column expressions: strip one trailing carriage return, skip
empty and header lines, split with double-quote quoting, require exactly 11
fields with integer MONTH 1-12, DAY 1-31, HOUR 1-24, an empty or integer TEMP,
numeric LATITUDE and LONGITUDE and an empty or numeric ELEVATION.
"""

from __future__ import annotations

import re

HEADER = "STATION,MONTH,DAY,HOUR,TEMP,FLAG,LATITUDE,LONGITUDE,ELEVATION,STATE,NAME"
# A double-quoted CSV field, with "" standing for one quote inside it, and a field of either kind.
QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
FIELD = rf'(?:{QUOTED_FIELD}|[^",]*+)'
_FIELD = re.compile(FIELD)
_INTEGER = re.compile(r"[+-]?[0-9]+")
_NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _int_in(text: str, lo: int, hi: int) -> int | None:
    if not _INTEGER.fullmatch(text):
        return None
    value = int(text)
    return value if lo <= value <= hi else None


def split_record(line: str) -> list[str] | None:
    """The fields of a CSV line, or None when its quoting is malformed."""
    fields, at = [], 0
    while True:
        field = _FIELD.match(line, at)
        at = field.end()
        text = field.group()
        fields.append(text[1:-1].replace('""', '"') if text.startswith('"') else text)
        if at == len(line):
            return fields
        if line[at] != ",":
            return None
        at += 1


def parse_reading(value: str) -> dict | None:
    """(state, month, temp_f10) of a valid data line, else None."""
    line = value[:-1] if value.endswith("\r") else value
    if line == "" or line == HEADER:
        return None
    fields = split_record(line)
    if fields is None or len(fields) != 11:
        return None
    month = _int_in(fields[1], 1, 12)
    day = _int_in(fields[2], 1, 31)
    hour = _int_in(fields[3], 1, 24)
    temp = fields[4]
    if month is None or day is None or hour is None:
        return None
    if temp != "" and not _INTEGER.fullmatch(temp):
        return None
    if not (_NUMBER.fullmatch(fields[6]) and _NUMBER.fullmatch(fields[7])):
        return None
    if fields[8] != "" and not _NUMBER.fullmatch(fields[8]):
        return None
    return {"state": fields[9] if fields[9] != "" else None, "month": month,
            "temp_f10": int(temp) if temp != "" else None}
