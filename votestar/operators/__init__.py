"""Reusable DataFrame operators, all expressed with built-in Spark operations.

* ``rollups``      regional roll-ups and grouping sets.
* ``joins``        left joins that resolve shared columns to one side.
* ``keys``         dense ordered surrogate keys at scale.
* ``dimensions``   distinct members, extraction, merging, per-key maxima,
  surrogate-key lookups and fact building.
* ``inserts``      few new members added to a large numbered dimension.
* ``star_builder`` the same operations backed by a versioned store.
* ``dedup``        latest versions, exact repeats, quarantine reasons.
* ``attribution``  per-number totals and their attribution to parties.
* ``graph``        connected components by label propagation.
"""
