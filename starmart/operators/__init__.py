"""Generic table operators: they work on any star schema, not only the rail warehouse."""

from starmart.operators.keys import assign_keys, max_key
from starmart.operators.latest import latest_per_key
from starmart.operators.lookup import lookup_key
from starmart.operators.measures import punctuality_measures, share_pct
from starmart.operators.scd import scd_classify, scd_mixed_apply
from starmart.operators.type1 import type1_upsert

__all__ = [
    "assign_keys",
    "latest_per_key",
    "lookup_key",
    "max_key",
    "punctuality_measures",
    "scd_classify",
    "scd_mixed_apply",
    "share_pct",
    "type1_upsert",
]
