"""Column recipes: each function builds a Spark Column expression.

They compile to JVM expressions inside whole-stage code generation; none
of them runs Python per row.
"""

from reelframe.functions.text import (
    LIST_SEPARATOR,
    clean_numeric,
    leading_year,
    list_size,
    normal_name,
    parse_long_date,
    split_list,
    substring_count,
    trim_space,
    unit_quantity,
)
from reelframe.functions.genres import GENRE_SCHEMA, genre_names, parse_genres
from reelframe.functions.numeric import rank_for_fraction, safe_ratio
from reelframe.functions.timeparts import epoch_day, floor_to_hour, seconds_between
