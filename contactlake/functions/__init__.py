"""Column expressions shared by every feed."""

from contactlake.functions.fingerprint import cheap_tiebreak, row_fingerprint
from contactlake.functions.json import (json_or_text, json_path, map_value, map_value_ignore_case,
                                        nested_json_text, parse_json_list_of_maps, string_map)
from contactlake.functions.numbers import (choice_double, lenient_boolean, lenient_double,
                                           lenient_integer, plain_double)
from contactlake.functions.paths import (has_path_date, is_readable, path_day, path_month,
                                         path_year)
from contactlake.functions.text import clean_text, is_blank, repair_utf8
from contactlake.functions.timestamps import (instant_literal, strict_instant, to_local_wall_time,
                                              utc_wall_time, wall_time_literal)

__all__ = [
    "cheap_tiebreak", "choice_double", "clean_text", "has_path_date", "is_blank", "is_readable",
    "json_or_text", "json_path", "lenient_boolean", "lenient_double", "lenient_integer",
    "map_value", "map_value_ignore_case", "nested_json_text", "parse_json_list_of_maps",
    "path_day", "path_month", "path_year", "plain_double", "repair_utf8", "row_fingerprint",
    "instant_literal", "strict_instant", "string_map", "to_local_wall_time", "utc_wall_time",
    "wall_time_literal",
]
