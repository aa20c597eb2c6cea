"""votestar: star-schema building and election analytics on Spark DataFrames.

The package turns wide, flat election extracts (votes per polling section,
candidacies, party and coalition rows) into a candidate data mart with dense
surrogate keys, and answers the analytic questions an election-data team asks
of those extracts: regional roll-ups, joins, shares, winners, seat allocation,
data-quality reports and streaming totals.

Layout:

* ``functions``  -- column expressions (count parsing, padding, stamps, CPF).
* ``sources``    -- readers and writers: typed table reads, CSV, landing,
  versioned stores, JDBC.
* ``operators``  -- reusable DataFrame operators: roll-ups, conflict-resolving
  joins, dense keys, dimension building, deduplication, graph components.
* ``plans``      -- the jobs themselves, one function per question, taking a
  SparkSession and the folder holding the extract tables.
* ``streaming``  -- Structured Streaming versions of the running totals.
"""

__version__ = "0.1.0"
