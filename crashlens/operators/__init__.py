"""Generic DataFrame-to-DataFrame operators: cleaning, joins, profiles, ranking and quality checks."""

from crashlens.operators.cleaning import (
    cleaning_audit,
    apart,
    beyond_distinct,
    beyond_first,
    first_per_key,
    in_range_or_null,
    one_of,
    require,
)
from crashlens.operators.joins import heavy_keys, join_with_hint, skew_aware_join
from crashlens.operators.profiles import combine, count_rows, count_where, rollup
from crashlens.operators.quality import (
    duplicate_summary,
    key_versions,
    multiplicity_distribution,
    orphan_audit,
    value_counts,
)
from crashlens.operators.ranking import cumulative_percent, rank_desc, ties_at_max, top_n, until_threshold

__all__ = [
    "cleaning_audit",
    "combine",
    "count_rows",
    "count_where",
    "cumulative_percent",
    "apart",
    "beyond_distinct",
    "beyond_first",
    "duplicate_summary",
    "first_per_key",
    "heavy_keys",
    "in_range_or_null",
    "join_with_hint",
    "key_versions",
    "multiplicity_distribution",
    "one_of",
    "orphan_audit",
    "rank_desc",
    "require",
    "rollup",
    "skew_aware_join",
    "ties_at_max",
    "top_n",
    "until_threshold",
    "value_counts",
]
