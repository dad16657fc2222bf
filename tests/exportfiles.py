"""Builders for small portal export files (all content is made up for the tests)."""

from __future__ import annotations

import os

PREAMBLE = [
    "Invented Statistics Office \x96 data portal export",
    "",
    "Table: {kind} by small area and year",
    '"Filter: years 2012 to 2025, all areas, status employed"',
    "Unit: persons in thousands",
    "Created: 2026-03-02 03:06:08",
    '"Note: cells marked x are suppressed, ( marks low reliability"',
    "Reference period: annual average",
    "",
]
HEADERS = {
    "total": "Values,Year,Area <n>,Labour status,Number,Annotations,",
    "sector": "Values,Year,Area <n>,Labour status,Economic section,Number,Annotations,",
    "age": "Values,Year,Area <n>,Age group,Number,Annotations,",
}
FOOTER = [
    '"Source: Invented Statistics Office, household survey",,,,,',
    "Persons living in private households,,,,,",
    '"Symbol x: cell suppressed; ( : fewer than 6,000 cases",,,,,',
]


def export_text(kind: str, data_lines: list[str]) -> str:
    lines = [p.format(kind=kind) for p in PREAMBLE] + [HEADERS[kind]] + data_lines + FOOTER
    return "".join(line + "\r\n" for line in lines)


def write_export(folder: str, kind: str, name: str, data_lines: list[str], mtime: int | None = None) -> str:
    path = os.path.join(folder, "exports", kind, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(export_text(kind, data_lines).encode("latin-1"))
    if mtime is not None:
        os.utime(path, (mtime, mtime))
    return path


TOTAL_LINES = [
    'Persons in thousands,2025,"Grüntal, Nord <QZ1>",Employed,22.6,,',
    "Persons in thousands,2025,Obertal <QZ2>,Employed,,x,",
    "Persons in thousands,2019,Obertal <QZ2>,Employed,10.2,p,",
    "Persons in thousands,2012,Obertal <QZ2>,Employed,9.1,,",
]
SECTOR_LINES = [
    "Persons in thousands,2025,Obertal <QZ2>,Employed,SECTION C \x96 GOODS MANUFACTURING,0.5,,",
    "Persons in thousands,2025,Obertal <QZ2>,Employed,SECTION Q \x96 HEALTH AND CARE SERVICES,1.6,(,",
    "Persons in thousands,2025,Obertal <QZ2>,Employed,SECTION Q \x96 HEALTH AND CARE SERVICES,1.6,(,",
]
AGE_LINES = [
    "Persons in thousands,2019,Obertal <QZ2>,Under 15 years,8.5,,",
    "Persons in thousands,2019,Obertal <QZ2>,65 years and older,7.2,,",
]
