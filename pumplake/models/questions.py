"""Parse an engineer's question, in English or Spanish, into wells, run, date range, conditions and record (max or min).

Matching is on whole words and ignores case, accents and extra whitespace. Every condition is normalized to a document
*measure* exceeding a threshold: ``high:S`` is sensor S's maximum finite value, and ``low:S`` is its negated minimum.
"""

import re
import unicodedata
from collections.abc import Iterable
from typing import NamedTuple

# Synonyms for the standard sensors, month names in both languages, and patterns for each part of a question.
SENSOR_SYNONYMS = {
    "caudal": ["flow", "flow rate", "gasto"],
    "corriente": ["current", "amperage", "amperaje"],
    "frecuencia": ["frequency", "drive speed"],
    "presion": ["intake pressure", "presion de succion"],
    "presion_descarga": ["discharge pressure", "presion de descarga"],
    "temperatura": ["temperature", "motor temperature", "temperatura del motor"],
    "vibracion": ["vibration"],
    "voltaje": ["voltage", "tension"],
}
MONTHS = (
    "january february march april may june july august september october november december"
    " enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre"
).split()
ABOVE_PATTERN = "above|over|higher than|por encima de|mayor que|superior a"
BELOW_PATTERN = "below|under|lower than|por debajo de|menor que|inferior a"
HIGHEST = "highest|peak|maximo de|pico de"
LOWEST = "lowest|minimo de"
NEGATION_PATTERN = "without|no|sin"
STATE_CONDITIONS = {
    "overheating|sobrecalentamiento": ("high:temperatura", 130.0),
    "standstills?|bomba parada": ("standstills", 0.0),
    "failed gauges?|medidores averiados": ("failures", 0.0),
    "missing values?|valores faltantes": ("gaps", 0.0),
}

REQUEST_SCHEMA = (
    "wells array<string>, run string, first_day int, last_day int,"
    " conditions array<struct<measure: string, limit: double, wanted: boolean>>, record string"
)

# Dates are encoded as yyyymmdd integers, so out-of-range bounds such as day 32 still compare correctly.
EARLIEST, LATEST = 0, 99999999

_MONTH_PATTERN = f"({'|'.join(MONTHS)})"
_DATE_PATTERN = r"(\d{4}-\d\d-\d\d)"
_DATE_RANGE_PATTERNS = {
    rf"(?:between|from|entre el|del) {_DATE_PATTERN} (?:and|to|y el|al) {_DATE_PATTERN}": lambda start, end: (
        start,
        end,
    ),
    rf"(?:before|antes del) {_DATE_PATTERN}": lambda day: (EARLIEST, day - 1),
    rf"(?:after|despues del) {_DATE_PATTERN}": lambda day: (day + 1, LATEST),
    _DATE_PATTERN: lambda day: (day, day),
    r"(?:in|en) (\d{4}-\d\d)": lambda month: (100 * month, 100 * month + 99),
    r"(?:in|en) (\d{4})": lambda year: (10_000 * year, 10_000 * year + 9999),
}


class SearchRequest(NamedTuple):
    wells: list[str]
    run: str | None
    first_day: int
    last_day: int
    conditions: list[tuple[str, float, bool]]
    record: str | None


def build_sensor_vocabulary(sensors: Iterable[str]) -> dict[str, str]:
    """Map normalized names and synonyms to sensor names, for both the standard sensors and the given ones."""
    synonym_to_sensor = {
        synonym: sensor
        for sensor, synonyms in SENSOR_SYNONYMS.items()
        for synonym in synonyms
    }
    return synonym_to_sensor | {
        _normalize_text(sensor): sensor
        for sensor in [*sorted(sensors), *SENSOR_SYNONYMS]
        if _normalize_text(sensor)
    }


def understand(question: str | None, vocabulary: dict[str, str]) -> SearchRequest:
    """Parse a question into a search request. Filters that it does not specify are left unrestricted."""
    text = _normalize_dates(_normalize_text(question or ""))
    sensor_pattern = (
        f"({'|'.join(map(re.escape, sorted(vocabulary, key=len, reverse=True)))})"
    )

    def find_matches(pattern: str) -> list:
        return re.findall(rf"(?<!\w){pattern}(?!\w)", text)

    conditions = []
    threshold_pattern = r"([+-]?(?:\d+(?:\.\d+)?|\.\d+))(?:a|hz|v)?"
    for negated, name, above, value in find_matches(
        rf"(?:({NEGATION_PATTERN}) )?{sensor_pattern} (?:({ABOVE_PATTERN})|{BELOW_PATTERN}) {threshold_pattern}"
    ):
        prefix, sign = ("high", 1) if above else ("low", -1)
        conditions.append(
            (f"{prefix}:{vocabulary[name]}", sign * float(value), not negated)
        )
    for pattern, condition in STATE_CONDITIONS.items():
        conditions += [
            (*condition, not negated)
            for negated in find_matches(rf"(?:({NEGATION_PATTERN}) )?(?:{pattern})")
        ]
    record_matches = find_matches(rf"(?:({HIGHEST})|{LOWEST}) {sensor_pattern}")
    record = next(
        (
            f"{'high' if highest else 'low'}:{vocabulary[name]}"
            for highest, name in record_matches
        ),
        None,
    )
    well_mentions = " ".join(
        find_matches(
            r"(?:(?:wells|pozos) \d+(?:(?:,| or| o) \d+)*|(?:well |pozo |campo-)\d+)"
        )
    )
    run = next(iter(find_matches(r"(?:run|equipo) 0*(\d+)")), None)

    first_day, last_day = EARLIEST, LATEST
    for pattern, get_bounds in _DATE_RANGE_PATTERNS.items():
        for match in re.finditer(rf"\b{pattern}\b", text):
            start, end = get_bounds(
                *(int(part.replace("-", "")) for part in match.groups())
            )
            first_day = max(first_day, start)
            last_day = min(last_day, end)
        text = re.sub(rf"\b{pattern}\b", "", text)
    return SearchRequest(
        sorted(set(re.findall(r"\d+", well_mentions))),
        run,
        first_day,
        last_day,
        conditions,
        record,
    )


def _normalize_text(text: str) -> str:
    return " ".join(
        re.sub(
            r"[\u0300-\u036f]", "", unicodedata.normalize("NFKD", text).lower()
        ).split()
    )


def _normalize_dates(text: str) -> str:
    def to_iso_date(match: re.Match) -> str:
        leading_day, month, trailing_day, year = match.groups()
        day_suffix = (
            f"-{int(leading_day or trailing_day):02}"
            if leading_day or trailing_day
            else ""
        )
        return f"{year}-{MONTHS.index(month) % 12 + 1:02}{day_suffix}"

    return re.sub(
        rf"\b(?:(\d\d?) (?:de )?)?{_MONTH_PATTERN} (?:(\d\d?),? |de )?(\d{{4}})\b",
        to_iso_date,
        text,
    )
