"""Column expressions shared by the operators. All run inside the JVM."""

from aislekit.functions.dates import month_name, season, weekday, weekday_name
from aislekit.functions.hashing import unit_draw
from aislekit.functions.text import abbreviation, shelf_life_days

__all__ = ["unit_draw", "shelf_life_days", "abbreviation", "season",
           "month_name", "weekday", "weekday_name"]
