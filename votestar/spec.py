"""Declarative star schemas: dimensions and the fact that references them."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Dimension:
    """One dimension of a star schema.

    ``columns``     attribute columns, in stored order (``ID`` goes first).
    ``id_column``   name of the foreign key in the fact table.
    ``key``         natural key used to look members up; defaults to the
                    first attribute.
    ``order``       sort order for numbering members; defaults to the natural
                    key followed by the remaining attributes.
    ``greatest``    attributes that never add a member: the others make a member,
                    which takes the greatest value of each of these.
    """

    name: str
    columns: tuple[str, ...]
    id_column: str
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = field(default=())
    greatest: tuple[str, ...] = ()

    def __post_init__(self):
        object.__setattr__(self, "columns", tuple(self.columns))
        key = tuple(self.key) if self.key else (self.columns[0],)
        object.__setattr__(self, "key", key)
        if not self.order:
            rest = tuple(c for c in self.columns if c not in key)
            object.__setattr__(self, "order", key + rest)
        else:
            object.__setattr__(self, "order", tuple(self.order))


@dataclass(frozen=True)
class StarSchema:
    """A fact table whose columns are exactly the dimensions' foreign keys."""

    fact: str
    dimensions: tuple[Dimension, ...]

    def __post_init__(self):
        object.__setattr__(self, "dimensions", tuple(self.dimensions))

    @property
    def fact_columns(self) -> list[str]:
        return [d.id_column for d in self.dimensions]
