"""A storage-backed star-schema builder for any wide DataFrame.

``StarBuilder`` keeps each dimension in a versioned store: creating a
dimension either merges the new members into the stored ones (distinct
union, renumbered) or overwrites them, and the new version becomes current
only once written.  Facts resolve their keys against the current dimensions
and are appended, so an earlier slice's rows stay; because IDs are
renumbered on every merge, a caller that merges new members should rebuild
the fact of every slice afterwards (``rebuild_fact``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from votestar.operators.dimensions import build_fact, extract_dimension, extract_dimensions
from votestar.operators.inserts import insert_members
from votestar.sources.store import VersionedStore
from votestar.spec import Dimension, StarSchema


class StarBuilder:
    """Builds and stores the dimensions and fact of star schemas under a store."""

    def __init__(self, store: VersionedStore):
        self.store = store

    def dimension(self, dim: Dimension) -> DataFrame | None:
        """The current stored members of ``dim``, or None if never stored."""
        if not self.store.has_current(dim.name):
            return None
        return self.store.read(dim.name)

    def _store(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        version = self.store.new_version()
        stored = {name: self.store.write(version, name, df) for name, df in tables.items()}
        self.store.commit(version, list(stored))
        return stored

    def create_dimension(self, df: DataFrame, dim: Dimension, overwrite: bool = False) -> DataFrame:
        """Extract ``dim``'s members from ``df`` and store them: merged with the
        stored members unless ``overwrite``.  Returns the stored dimension."""
        stored = None if overwrite else self.dimension(dim)
        members = extract_dimension(df, dim) if stored is None else insert_members(df, stored, dim)
        return self._store({dim.name: members})[dim.name]

    def build_dimensions(self, source: DataFrame, schema: StarSchema) -> dict[str, DataFrame]:
        """Create (merge) every dimension of ``schema`` from one reading of a wide
        table; all of them change together."""
        found = extract_dimensions(source, schema.dimensions)
        for dim in schema.dimensions:
            if (stored := self.dimension(dim)) is not None:
                found[dim.name] = insert_members(found[dim.name], stored, dim)
        return self._store(found)

    def fact_rows(self, source: DataFrame, schema: StarSchema) -> DataFrame:
        """One row of foreign keys per source row, against the current dimensions."""
        dims = {dim.name: self.store.read(dim.name) for dim in schema.dimensions}
        return build_fact(source, dims, schema)

    def append_fact(self, source: DataFrame, schema: StarSchema) -> DataFrame:
        """Append the fact rows of ``source``; earlier rows stay, and appending
        the same source twice stores its rows twice.  Returns the whole fact."""
        version = self.store.new_version()
        self.store.write(version, schema.fact, self.fact_rows(source, schema))
        self.store.commit(version, [], appended=[schema.fact])
        return self.store.read(schema.fact)

    def rebuild_fact(self, source: DataFrame, schema: StarSchema) -> DataFrame:
        """Replace the fact with the rows of ``source`` (all slices), for use after
        dimensions were renumbered."""
        return self._store({schema.fact: self.fact_rows(source, schema)})[schema.fact]
