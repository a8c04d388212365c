"""Domain constants of the warehouse, used as parameter defaults.

Every operator takes these as arguments; the values here are the warehouse's
conventions: a 4,000-day calendar from 2013-01-01, open versions ending on
2030-01-01 with status 'C', revenue type labels, price type labels, the
featured snapshot category, the expensive-transaction threshold and the zip
prefix length that makes a customer local to a store.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

CALENDAR_START = _dt.date(2013, 1, 1)
CALENDAR_DAYS = 4000
FIRST_LOAD_DATE = _dt.date(2013, 1, 1)
OPEN_END = _dt.date(2030, 1, 1)
STATUS_CURRENT = "C"
STATUS_EXPIRED = "N"

# Revenue types of fact lines.
SALES = "Sales"
RENTAL_DAILY = "Rental, Daily"
RENTAL_WEEKLY = "Rental, Weekly"

# Product member types; a revenue type maps to a member type by its first letter.
TYPE_SALES = "Sales"
TYPE_RENTAL = "Rental"

# Rental codes on rented lines, and the price types of the price outrigger.
RENTAL_CODE_DAILY = "D"
RENTAL_CODE_WEEKLY = "W"
PRICE_UNIT_SALES = "Unit Sales Price"
PRICE_DAILY_RENTAL = "Daily Rental Price"
PRICE_WEEKLY_RENTAL = "Weekly Rental Price"

FEATURED_CATEGORY = "Footwear"
EXPENSIVE_THRESHOLD = Decimal("100.00")
LOCAL_ZIP_PREFIX = 2
LOAD_BACKDATE_DAYS = 10


def calendar_end(start: _dt.date = CALENDAR_START, days: int = CALENDAR_DAYS) -> _dt.date:
    """Last day of a calendar of `days` days starting at `start`."""
    return start + _dt.timedelta(days=days - 1)
