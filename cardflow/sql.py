"""SQL statements that state what the reports compute, and binding their parameters.

Many reports with a fixed result have a DuckDB statement over the stored tables, either as a
constant beside its code (the marts) or as ``plans/sql/<report>.sql``. Statements for views
refer to the marts as ``$purchase_volume`` and so on and get them composed in as CTEs.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path
from string import Template

from cardflow.model import DEFAULT_FLOOR, Period

SQL_DIR = Path(__file__).parent / "plans" / "sql"

def render(template: str, period: Period, floor: date = DEFAULT_FLOOR, **extra) -> str:
    """Fill ``$start``, ``$end``, ``$floor`` (ISO dates) and any ``extra`` names into a statement."""
    values = {"start": period.start.isoformat(), "end": period.end.isoformat(),
              "floor": floor.isoformat(), "first_month": period.first_month,
              "last_month": period.last_month}
    values.update({k: str(v) for k, v in extra.items()})
    return Template(template).safe_substitute(values)


def _mart_templates() -> dict[str, str]:
    from cardflow.plans import marts

    return {
        "monthly_issuances": marts.MONTHLY_ISSUANCES_SQL,
        "purchase_volume": marts.PURCHASE_VOLUME_SQL,
    }


def available() -> list[str]:
    """Names of the reports that have a statement."""
    return sorted([*_mart_templates(), *(p.stem for p in SQL_DIR.glob("*.sql"))])


def template(name: str) -> str:
    marts = _mart_templates()
    if name in marts:
        return marts[name]
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def compose(
    text: str, period: Period, floor: date = DEFAULT_FLOOR, cutoff: datetime | None = None
) -> str:
    """Bind a statement's parameters, composing in the marts it names.

    ``cutoff`` (default: midnight after the period) is the load time of the point-in-time
    reports.
    """
    cutoff = cutoff or datetime.combine(period.end + timedelta(days=1), datetime.min.time())
    parts = {m: render(t, period, floor) for m, t in _mart_templates().items()}
    parts["volume_by_product"] = render(template("volume_by_product"), period, floor)
    return render(text, period, floor, cutoff=cutoff.isoformat(sep=" "), **parts)


def statement(
    name: str, period: Period, floor: date = DEFAULT_FLOOR, cutoff: datetime | None = None
) -> str:
    """The statement of report ``name`` for ``period``, marts composed in."""
    return compose(template(name), period, floor, cutoff)
