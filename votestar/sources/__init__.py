"""Readers and writers: typed extract reads, CSV, landing, stores, JDBC."""

from votestar.sources.tables import (
    read_candidates,
    read_coalitions,
    read_electorate,
    read_stored_candidate_dim,
    read_votes,
    table_path,
    text_schema,
)

__all__ = [
    "read_candidates",
    "read_coalitions",
    "read_electorate",
    "read_stored_candidate_dim",
    "read_votes",
    "table_path",
    "text_schema",
]
