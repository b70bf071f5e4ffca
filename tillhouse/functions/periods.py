"""Predicates for filtering by reporting period or time of day."""

from __future__ import annotations

from datetime import date, time, timedelta

from tillhouse.functions.predicates import Between, any_of, literal, matching


def as_date(day: date | str) -> date:
    return day if isinstance(day, date) else date.fromisoformat(day)


def days_from(start_date: date | str, days: int) -> str:
    """Match `start_date` and the following `days` days."""
    return matching(
        d_date=Between(as_date(start_date), as_date(start_date) + timedelta(days))
    )


def days_around(center_date: date | str, days: int) -> str:
    """Match `center_date` and `days` days on either side."""
    return days_from(as_date(center_date) - timedelta(days), 2 * days)


def days_before(cutoff_date: date | str) -> str:
    return f"d_date < {literal(as_date(cutoff_date))}"


def months_from(month_seq: int, months: int = 12) -> str:
    """Match consecutive months by sequence number, where 1212 is January 2001."""
    return matching(d_month_seq=Between(month_seq, month_seq + months - 1))


def calendar_months(year: int, month: int, months: int) -> str:
    """Match consecutive months from `year` and `month`, crossing year boundaries as needed."""
    year_months = (
        divmod(year * 12 + month - 1 + offset, 12) for offset in range(months)
    )
    return any_of(
        *(
            matching(d_year=period_year, d_moy=month_index + 1)
            for period_year, month_index in year_months
        )
    )


def same_week_as(condition: str) -> str:
    """Match all days of any week in which at least one day satisfies `condition`."""
    return f"(d_week_seq IS NOT NULL AND bool_or({condition}) OVER (PARTITION BY d_week_seq))"


def minutes_from(start: str, minutes: int) -> Between:
    """Return a window of `minutes` minutes from `start` (e.g. '08:30') in seconds past midnight."""
    start_time = time.fromisoformat(start)
    start_seconds = start_time.hour * 3600 + start_time.minute * 60 + start_time.second
    return Between(start_seconds, start_seconds + minutes * 60 - 1)
