"""Text columns: white space, price tokens, league slugs, links, minutes and stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: ASCII white space, the information
# separators and the Unicode space characters.
_WS = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(s: Column | str) -> Column:
    """Remove surrounding white space of any kind (tabs and newlines included)."""
    return F.regexp_replace(_c(s), rf"^{_WS}+|{_WS}+$", "")


def is_numeric_token(s: Column | str) -> Column:
    """True when only digits 0-9 remain after deleting the first '.' and every ','.

    '1.85', '1,85' and '.5' pass; '1.2.3', '+3.5', 'X' and '' fail.
    """
    no_commas = F.regexp_replace(_c(s), ",", "")
    return F.coalesce(no_commas.rlike(r"^[0-9]*\.?[0-9]*$") & no_commas.rlike("[0-9]"), F.lit(False))


def decimal_price(s: Column | str, allow_comma: bool = False) -> Column:
    """A price text as decimal(10,3); NULL when it is not a number.

    With ``allow_comma`` a single ',' is read as the decimal separator.
    """
    s = _c(s)
    if allow_comma:
        s = F.when(~s.contains("."), F.regexp_replace(s, ",", ".")).otherwise(s)
    return s.try_cast("decimal(10,3)")


def slug(s: Column | str) -> Column:
    """Lower case, surrounding white space removed, each remaining space a '-'."""
    return F.replace(strip_ws(F.lower(_c(s))), F.lit(" "), F.lit("-"))


def grid_league_path(sport: Column, country: Column, league: Column) -> Column:
    """``sport/country/league`` slugs, with 'soccer' named 'football'."""
    s = slug(sport)
    s = F.when(s == "soccer", F.lit("football")).otherwise(s)
    return F.concat_ws("/", s, slug(country), slug(league))


def token_league_path(sport: Column, country: Column, league: Column) -> Column:
    """``sport/country-league`` slugs, no alias."""
    return F.concat(slug(sport), F.lit("/"), slug(country), F.lit("-"), slug(league))


def resolve_url(href: Column | str, base: str) -> Column:
    """Absolute address of a link: base + href for '/...', unchanged for 'http...', else base + '/' + href."""
    href = _c(href)
    return (
        F.when(href.startswith("/"), F.concat(F.lit(base), href))
        .when(href.startswith("http"), href)
        .otherwise(F.concat(F.lit(base + "/"), href))
    )


def clean_minutes(s: Column | str) -> Column:
    """'34.000000:12' -> '34:12': drop a '.' and the digits after it right before the ':'."""
    return F.regexp_replace(_c(s), r"\.[0-9]*:", ":")


def utc_wall(ts: Column | str) -> Column:
    """The UTC wall clock of a time, to the second.

    Counted from the epoch, because a way through the session's own clock loses or repeats an hour when that changes.
    """
    seconds = F.unix_seconds(_c(ts))
    days, rest = F.floor(seconds / 86400).cast("int"), F.pmod(seconds, F.lit(86400)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(days=days, secs=rest)


def iso_utc(ts: Column | str) -> Column:
    """A time as 'yyyy-MM-ddTHH:mm:ss' in UTC."""
    return F.replace(utc_wall(ts).cast("string"), F.lit(" "), F.lit("T"))


def day_first_stamp(ts: Column | str) -> Column:
    """A UTC time as 'dd_MM_yyyy_HH_mm_ss', whatever the session time zone."""
    return F.regexp_replace(iso_utc(ts), r"^(\d+)-(\d\d)-(\d\d)T(\d\d):(\d\d):(\d\d)$", "$3_$2_$1_$4_$5_$6")


def stamp_time(stamp: Column | str) -> Column:
    """A day-first stamp read back as a UTC time."""
    pattern = r"^(\d\d)_(\d\d)_(\d{4})_(\d\d)_(\d\d)_(\d\d)$"
    iso = F.regexp_replace(_c(stamp), pattern, "$3-$2-$1T$4:$5:$6Z")
    return F.when(_c(stamp).rlike(pattern), iso.try_cast("timestamp"))
