"""Reusable DataFrame operators.

* ``relational`` -- filters, constants, counts, sums, guarded collection, pivots, sorts, unions
* ``joins``      -- plain, derived-key, outer and strict multi-source joins; key audits
* ``latest``     -- latest or earliest row per key; exact-duplicate counts
* ``topk``       -- salted top-k per group
* ``graph``      -- connected components by rewiring edges into stars
"""

from tallyline.operators.joins import (
    audit_join_keys,
    join_derived_key,
    join_many,
    join_outer,
    join_pair,
)
from tallyline.operators.latest import count_copies, drop_copies, earliest_per_key, latest_per_key
from tallyline.operators.relational import (
    collect_by,
    count_by,
    filter_contains_any,
    filter_equals,
    filter_in,
    filter_not_contains,
    filter_positive,
    pivot_by_source,
    project_constant,
    sort_by_key,
    sum_by,
    union_sources,
)
from tallyline.operators.topk import top_k_per_group

__all__ = [
    "audit_join_keys",
    "collect_by",
    "count_by",
    "count_copies",
    "drop_copies",
    "earliest_per_key",
    "filter_contains_any",
    "filter_equals",
    "filter_in",
    "filter_not_contains",
    "filter_positive",
    "join_derived_key",
    "join_many",
    "join_outer",
    "join_pair",
    "latest_per_key",
    "pivot_by_source",
    "project_constant",
    "sort_by_key",
    "sum_by",
    "top_k_per_group",
    "union_sources",
]
