"""Column expressions shared by the reports: calendar periods, parsing, defaults."""

from taxilens.functions.calendar import (
    month_label, quarter_label, swapped_day_month, trip_date, us_week, us_week_year,
)
from taxilens.functions.values import (
    area_or_zero, money_or_zero, miles_or_zero, text_or_empty,
)
