"""Job configuration: input and output locations, and thresholds."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime


def validate_identifier(name: str) -> str:
    """Validate and return a schema or table name, rejecting any that could allow path traversal or break a query."""
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a plain identifier (letters, digits and underscores)"
        )
    return name


@dataclass(frozen=True)
class DatabaseTable:
    """A PostgreSQL table or view. The JDBC driver must be on Spark's classpath.

    Attributes:
        url: The JDBC URL.
        table: ``name`` or ``schema.name``.
        options: Spark JDBC options, such as ``user``, ``password`` and, for parallel reads, ``partitionColumn``.
    """

    url: str = field(repr=False)
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        for part in self.table.split("."):
            validate_identifier(part)


@dataclass(frozen=True)
class Settings:
    """Options shared by all jobs; each has a default.

    Attributes:
        warehouse: Directory for the output tables. Jobs given the same directory resume where they
            left off. If unset, each call writes to a new directory under ``spark.checkpoint.dir``.
        schema: Warehouse subdirectory that holds the tables.
        tables: Output table name overrides, keyed by default name.
        sources: Input table overrides (paths or database tables), keyed by table name.
        clock: Reference time for jobs that need the current time; naive values are treated as UTC.
        smoke_retention_hours: Maximum age of retained plumes while the smoke feed is empty.
        lull_start_hour: Start (UTC hour, inclusive) of the period in which satellites are expected to detect no smoke.
        lull_end_hour: End (UTC hour, exclusive) of that period.
        payload_prefix: Key prefix for archived smoke files.
        status_prefix: Key prefix for dated status documents.
        published: Directory for the documents that the map fetches; defaults to ``published`` in the warehouse.
        outlooks_path: Path of the outlook GeoJSON, relative to ``published``.
        status_path: Path template for each ``{sector}``'s smoke status, relative to ``published``.
        exports: Directory for the map database's bulk-load files; defaults to ``exports`` in the warehouse.
        environment: Environment label on monitoring records.
        files_per_batch: Maximum number of input files per micro-batch; all available files if unset.
        trigger_interval: Trigger interval that keeps streams running, such as ``"1 minute"``; if unset,
            they stop after processing all available input.
    """

    warehouse: str | None = None
    schema: str = "map"
    tables: Mapping[str, str] = field(default_factory=dict)
    sources: Mapping[str, str | DatabaseTable] = field(default_factory=dict)
    clock: datetime | None = None
    smoke_retention_hours: float = 24.0
    lull_start_hour: int = 2
    lull_end_hour: int = 16
    payload_prefix: str = "hms/archive"
    status_prefix: str = "status/archive"
    published: str | None = None
    outlooks_path: str = "outlooks/published_outlooks.geojson"
    status_path: str = "{sector}/status/hms_status.json"
    exports: str | None = None
    environment: str = "dev"
    files_per_batch: int | None = None
    trigger_interval: str | None = None

    def __post_init__(self) -> None:
        for name in (self.schema, *self.tables.values()):
            validate_identifier(name)
        if len(set(self.tables.values())) < len(self.tables):
            raise ValueError("two tables cannot be given the same name")
        if not (0 <= self.lull_start_hour <= 24 and 0 <= self.lull_end_hour <= 24):
            raise ValueError("the lull's hours must lie between 0 and 24")
        if self.status_path.count("{sector}") != 1:
            raise ValueError("status_path must hold {sector} once")
        if self.smoke_retention_hours < 0:
            raise ValueError("smoke_retention_hours cannot be negative")


DEFAULTS = Settings()
