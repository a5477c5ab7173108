"""Report parameters shared by every operator.

Nothing here reads the wall clock: the valuation date, the report month and the
history start are always explicit, so a rerun of a job gives the same answer.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


def first_of_month(day: dt.date) -> dt.date:
    return day.replace(day=1)


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """The first days of all months from that of ``first`` to that of ``last``."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [dt.date(month // 12, month % 12 + 1, 1) for month in months]


@dataclass(frozen=True)
class ReportParams:
    """Frozen settings for one report run.

    start            first day of the reported history
    as_of            valuation date ("today" of the report)
    month            report month (first day); defaults to the month of as_of
    targets          report currencies of the fact tables, in column order
    exclude_tag      tag that removes a row from the net view (case-sensitive)
    core_origin      income origin counted as core job income
    investment_root  raw account prefix of investments in histories
    subportfolios    (name, lower-case account prefix) pairs for the sub-portfolio history
    ideal_ratio      spend ratio below which a month is ideal
    critical_ratio   spend ratio from which a month is critical
    trailing_months  months averaged by the trailing income and spending
    conservative     share of the probable contribution in the conservative plan
    days_per_month   average month length used by the coast curve
    """

    start: dt.date = dt.date(2023, 1, 1)
    as_of: dt.date = dt.date(2026, 6, 15)
    month: dt.date | None = None
    targets: tuple[str, ...] = ("USD", "ARS")
    exclude_tag: str = "exclude"
    core_origin: str = "Job"
    investment_root: str = "Assets:Inversiones"
    subportfolios: tuple[tuple[str, str], ...] = field(
        default=(
            ("arg", "assets:inversiones:arg"),
            ("re", "assets:inversiones:re"),
            ("us", "assets:inversiones:us"),
        )
    )
    ideal_ratio: float = 0.25
    critical_ratio: float = 0.5
    trailing_months: int = 6
    conservative: float = 0.75
    days_per_month: float = 30.44

    @property
    def report_month(self) -> dt.date:
        return self.month or first_of_month(self.as_of)

    @property
    def next_month(self) -> dt.date:
        m = self.report_month
        return dt.date(m.year + (m.month // 12), m.month % 12 + 1, 1)


DEFAULT = ReportParams()
