"""Storage paths for each data lake layer under an output root."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Lake:
    """An output root on any Hadoop-compatible file system, including object stores.

    Bronze and Silver can each use a separate root, for example cheaper or less restricted storage.
    """

    root: str
    bronze_root: str | None = None
    silver_root: str | None = None

    def layer(self, name: str) -> str:
        root_override = {"bronze": self.bronze_root, "silver": self.silver_root}.get(
            name
        )
        return (
            root_override.rstrip("/")
            if root_override
            else f"{self.root.rstrip('/')}/{name}"
        )

    @property
    def bronze(self) -> str:
        return f"{self.layer('bronze')}/feed_lines"

    @property
    def audit_log(self) -> str:
        return self.gold("etl_audit_log")

    def silver(self, table: str) -> str:
        return f"{self.layer('silver')}/{table}"

    def gold(self, table: str) -> str:
        return f"{self.layer('gold')}/{table}"

    def report(self, name: str) -> str:
        return f"{self.layer('reports')}/{name}"

    def quarantine(self, name: str) -> str:
        return f"{self.layer('quarantine')}/{name}"

    def model(self, name: str) -> str:
        return f"{self.layer('models')}/{name}"
