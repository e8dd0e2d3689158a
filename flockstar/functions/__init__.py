"""Column expressions: every function takes and returns Spark Columns."""

from flockstar.functions.dates import (age_years, calendar_attributes, date_key, duration_hours,
                                       parse_iso_date, same_month_day, tenure_days)
from flockstar.functions.flags import age_band, baptism_flag, kid_class, volunteer_flag
from flockstar.functions.synthetic import keyed_draw, rounded_amount, uniform_int, weighted_choice
from flockstar.functions.text import full_name, title_case

__all__ = ["age_band", "age_years", "baptism_flag", "calendar_attributes", "date_key",
           "duration_hours", "full_name", "keyed_draw", "kid_class", "parse_iso_date",
           "rounded_amount", "same_month_day", "tenure_days", "title_case", "uniform_int",
           "volunteer_flag", "weighted_choice"]
