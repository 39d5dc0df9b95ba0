"""Column -> Column expressions. All run JVM-side inside whole-stage codegen."""

from tillbook.functions.numbers import (
    decimal_comma_number, plain_number, is_plain_number, is_blank, pack_kg,
    STRICT_PACK, LENIENT_PACK,
)
from tillbook.functions.dates import (
    parse_instant, instant_wall_time, csv_date, csv_time_ok, csv_purchased_at, month_text,
)
from tillbook.functions.costs import (
    pieces_whole_or_one, pieces_floor, json_mass, csv_mass, json_net_cost, discount_flag,
    csv_net_cost, amount_in_base,
)
