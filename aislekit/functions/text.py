"""Text parsing expressions for catalog fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days per shelf-life unit; any other unit word counts one day per unit.
UNIT_DAYS = {"day": 1, "days": 1, "week": 7, "weeks": 7, "month": 30, "months": 30,
             "year": 365, "years": 365}
# A shelf life of "Indefinite" is planned as this many days.
INDEFINITE_DAYS = 1000

_SHELF_PATTERN = r"^([0-9]+)\s+([a-z]+)$"


def shelf_life_days(text: Column) -> Column:
    """Shelf-life text such as ``'3 weeks'`` or ``'Indefinite'`` to whole days.

    Outer white space is trimmed and case ignored. ``n unit`` gives ``n`` times
    the unit's days (an unknown unit word counts as one day). Anything else,
    NULL included, gives NULL.
    """
    t = F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))
    n = F.regexp_extract(t, _SHELF_PATTERN, 1)
    unit = F.regexp_extract(t, _SHELF_PATTERN, 2)
    factors = F.create_map(*[x for word, days in UNIT_DAYS.items() for x in (F.lit(word), F.lit(days))])
    per_unit = F.coalesce(F.try_element_at(factors, unit), F.lit(1))
    parsed = F.when(n != "", (n.try_cast("long") * per_unit).try_cast("int"))
    return F.when(t == "indefinite", F.lit(INDEFINITE_DAYS)).otherwise(parsed).cast("int")


def abbreviation(name: Column) -> Column:
    """Short consonant code of a name: ``Bread`` -> ``BRD``, ``Ice Cream`` -> ``ICCR``.

    Lowercase; keep letters a-z and spaces; a final ``ies`` becomes ``ys``,
    otherwise one final ``s`` is dropped unless the word ends in ``ss``; remove
    spaces; keep the first letter and every later non-vowel; first four,
    uppercased.
    """
    s = F.regexp_replace(F.lower(name), "[^a-z ]", "")
    singular = (F.when(s.endswith("ies"), F.regexp_replace(s, "ies$", "ys"))
                 .when(s.endswith("ss"), s)
                 .when(s.endswith("s"), F.regexp_replace(s, "s$", ""))
                 .otherwise(s))
    compact = F.regexp_replace(singular, " ", "")
    rest = F.regexp_replace(compact.substr(F.lit(2), F.lit(1 << 30)), "[aeiou]", "")
    return F.upper(F.substring(F.concat(F.substring(compact, 1, 1), rest), 1, 4))
