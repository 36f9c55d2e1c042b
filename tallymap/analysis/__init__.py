"""Turnout comparisons across counties, demographic groups, precincts and elections.

These functions operate on aggregated buckets, whose row count scales with code cardinality, not population.
Each window partition covers one county's groups, one group's counties or one county's elections.
"""
