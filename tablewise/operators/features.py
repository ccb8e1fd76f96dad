"""Feature roles: which columns are categorical, which continuous, and the
order in which they fill the feature vector.

The spec is keyed by column name, never by position, so removing a feature
cannot shift the roles of the others, and an unknown name is an error rather
than a silent no-op.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FeatureSpec:
    """Immutable feature roles of a table.

    ``categorical`` and ``continuous`` are in file order; the vector takes the
    categorical features first, then the continuous ones.
    """

    label: str
    categorical: tuple[str, ...]
    continuous: tuple[str, ...]

    @property
    def features(self) -> list[str]:
        """Feature names in vector slot order."""
        return [*self.categorical, *self.continuous]

    def exclude(self, *names: str) -> FeatureSpec:
        """The spec without the named features; unknown names raise."""
        known = set(self.categorical) | set(self.continuous)
        unknown = [n for n in names if n not in known]
        if unknown:
            raise ValueError(f"cannot exclude unknown feature(s): {', '.join(unknown)}")
        drop = set(names)
        return FeatureSpec(
            label=self.label,
            categorical=tuple(c for c in self.categorical if c not in drop),
            continuous=tuple(c for c in self.continuous if c not in drop),
        )

    @staticmethod
    def from_columns(columns: list[str], label: str, numeric: list[str]) -> FeatureSpec:
        """Roles from a column list: numeric columns are continuous, the rest
        (except the label) categorical; both keep file order."""
        return FeatureSpec(
            label=label,
            categorical=tuple(c for c in columns if c != label and c not in numeric),
            continuous=tuple(c for c in columns if c != label and c in numeric),
        )
