"""Jobs: one function per question, taking a SparkSession and the folder that
holds the extract tables, and returning a DataFrame (lazy unless the job also
stores tables).

* ``regional``  vote totals at the nine regional levels, slice scans, calendar.
* ``joined``    votes, candidacies and coalitions joined across extracts.
* ``mart``      the candidate data mart: source, dimensions, fact, build,
  refresh, append, canonicalization, star view, integrity report.
* ``builder``   the generic star-schema operators applied to the extracts.
* ``quality``   parsing, padding, identifiers, repeats, latest versions,
  quarantine, numeric columns.
* ``loading``   partitioned landing, landed reads, CSV export, JDBC loads.
* ``results``   totals by candidate, party and coalition, shares, winners,
  runoffs, fragmentation, seats, strongholds, municipal leaders.
* ``people``    careers, switches, swings, profiles, elected counts, identity
  resolution, coalition blocs.
* ``estimates`` sketches, audit sampling, the outcome model, anomaly scores.
"""
