"""Values read out of France Travail labels, timestamps and URLs.

The provider filters on quantities that offers only carry as text: a salary in
``Annuel de 35000.0 Euros``, a duration in ``2 An(s)``, weekly hours in ``37H30``
and contract months in ``CDD - 6 Mois``. These helpers extract them with
``regexp_extract`` and ``try_cast`` so that bad text gives NULL, never an error.
"""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F

# Salary periods: first word of the label, its code, and the factor to a year.
SALARY_PERIODS = {"Annuel": ("A", 1.0), "Mensuel": ("M", 12.0), "Horaire": ("H", 1820.0), "Cachet": ("C", 1.0)}
EARTH_RADIUS_KM = 6371.0
MAX_URL_LENGTH = 2083

# ISO 8601 date-time with optional fraction and optional zone (Z or +hh:mm / +hhmm).
_ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|z|[+-]\d{2}(:?\d{2})?)?$"
_ISO_ZONED = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|z|[+-]\d{2}(:?\d{2})?)$"
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
# An optional user, then a host that starts before any port.
_URL = r"(?i)^https?://([^/?#\s]*@)?[^/?#\s:@][^/?#\s@]*([/?#].*)?$"
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_INTEGER = r"^[+-]?\d+$"


def _zone_colon(text: Column) -> Column:
    """``+0100`` to ``+01:00`` and ``z`` to ``Z`` so that the cast reads the zone."""
    t = F.regexp_replace(text, r"([+-]\d{2})(\d{2})$", "$1:$2")
    return F.regexp_replace(t, "z$", "Z")


def parse_iso_utc(text: Column, require_zone: bool = True, allow_date: bool = False) -> Column:
    """ISO 8601 text to a UTC timestamp; any other text gives NULL.

    With ``require_zone`` the text must end in ``Z`` or a numeric offset. A year
    alone, ``14/03/2026`` or ``soon`` never parse (unlike a bare cast).
    """
    pattern = _ISO_ZONED if require_zone else _ISO_DATETIME
    ok = text.rlike(pattern)
    if allow_date:
        ok = ok | text.rlike(_ISO_DATE)
    return F.when(ok, F.try_to_timestamp(_zone_colon(text)))


def is_numeric_text(text: Column) -> Column:
    return F.coalesce(F.trim(text).rlike(_NUMBER), F.lit(False))


def is_integer_text(text: Column) -> Column:
    return F.coalesce(F.trim(text).rlike(_INTEGER), F.lit(False))


def url_ok(url: Column) -> Column:
    """http(s) URL with a non-empty host and at most 2,083 characters; the text is not changed."""
    return url.rlike(_URL) & (F.length(url) <= MAX_URL_LENGTH)


def salary_amount(label: Column) -> Column:
    """First number of a salary label (``.`` as decimal point)."""
    return F.regexp_extract(label, r"(\d+(?:\.\d+)?)", 1).try_cast("double")


def salary_period(label: Column) -> Column:
    """Period code from the label's first word: A, M, H or C; NULL otherwise."""
    word = F.regexp_extract(label, r"^\s*(\S+)", 1)
    out = F.lit(None).cast("string")
    for name, (code, _) in SALARY_PERIODS.items():
        out = F.when(word == name, F.lit(code)).otherwise(out)
    return out


def period_factor(period: Column) -> Column:
    out = F.lit(None).cast("double")
    for code, factor in SALARY_PERIODS.values():
        out = F.when(period == code, F.lit(factor)).otherwise(out)
    return out


def annual_salary(label: Column) -> Column:
    """Annualized salary: amount times 1 (A), 12 (M) or 1820 (H); NULL for C and others."""
    period = salary_period(label)
    return F.when(period.isin("A", "M", "H"), salary_amount(label) * period_factor(period))


def experience_months(label: Column) -> Column:
    """Months of the first duration in an experience label: ``7 Mois`` or ``2 An(s)``."""
    m = F.regexp_extract(label, r"(\d+)\s*(Mois|An)", 0)
    n = F.regexp_extract(label, r"(\d+)\s*(Mois|An)", 1).try_cast("int")
    return F.when(m == "", F.lit(None)).when(m.endswith("Mois"), n).otherwise(n * 12)


def experience_band(label: Column) -> Column:
    """0: no duration stated; 1: under 12 months; 2: 12 to 36; 3: above 36. NULL label: NULL."""
    months = experience_months(label)
    return (
        F.when(label.isNull(), F.lit(None).cast("int"))
        .when(months.isNull(), F.lit(0))
        .when(months < 12, F.lit(1))
        .when(months <= 36, F.lit(2))
        .otherwise(F.lit(3))
    )


def weekly_minutes(label: Column) -> Column:
    """Weekly working time in minutes from the start of the label: ``35H`` or ``37H30``."""
    h = (F.regexp_extract(label, r"^(\d+)H", 1)).try_cast("int")
    mm = F.regexp_extract(label, r"^\d+H(\d{2})", 1)
    return h * 60 + F.when(mm == "", F.lit(0)).otherwise(mm.try_cast("int"))


def hhmm_minutes(hhmm: str) -> int:
    """A provider HHMM parameter (``3000``) as minutes."""
    s = str(hhmm).zfill(4)
    return int(s[:-2]) * 60 + int(s[-2:])


def contract_months(label: Column) -> Column:
    """Months from `` - <n> Mois`` at the end of a contract label."""
    return (F.regexp_extract(label, r" - (\d+) Mois$", 1)).try_cast("int")


def haversine_km(lat: Column, lon: Column, lat0: float | Column, lon0: float | Column) -> Column:
    """Great-circle distance in km from a centre, fixed or given by columns (Earth radius 6371 km)."""
    p1 = F.radians(lat)
    p0 = F.radians(F.lit(lat0))
    dphi = F.radians(lat - F.lit(lat0))
    dlam = F.radians(lon - F.lit(lon0))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p0) * F.pow(F.sin(dlam / 2), 2)
    # least() skips NULLs, so a missing coordinate must be kept NULL explicitly.
    d = F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
    return F.when(lat.isNotNull() & lon.isNotNull(), d)
