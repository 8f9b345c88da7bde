"""Schema registry clients that resolve the schema IDs in message frames."""

import json
import logging
import urllib.error
import urllib.parse
import urllib.request
from abc import ABC, abstractmethod
from dataclasses import asdict, dataclass
from functools import cached_property
from http import HTTPStatus
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cabflow.functions.avro_schema import Layout, UnsupportedTypeError, parse_layout
from cabflow.schemas import REGISTRY_SCHEMA
from cabflow.sources.stores import SnapshotTable

# The registry is collected to the driver for planning. A larger table is likely the wrong input.
MAX_REGISTRY_ROWS = 50_000

_log = logging.getLogger(__name__)


def key_subject(topic: str) -> str:
    return f"{topic}-key"


def value_subject(topic: str) -> str:
    return f"{topic}-value"


@dataclass(frozen=True)
class SchemaVersion:
    """One version of a subject's schema."""

    schema_id: int
    subject: str
    version_no: int
    schema_text: str

    @cached_property
    def layout(self) -> Layout:
        return parse_layout(self.schema_text)

    @cached_property
    def is_supported(self) -> bool:
        """Whether messages of this version can be decoded. Unsupported types are logged once."""
        try:
            return self.layout.kind == "record"
        except UnsupportedTypeError as error:
            _log.warning(
                "version %d of %s is unreadable: %s",
                self.version_no,
                self.subject,
                error,
            )
            return False


class SchemaRegistry(ABC):
    """Looks up and registers schemas. Used on the driver during planning, never from a task."""

    @abstractmethod
    def versions(self, subject: str) -> list[SchemaVersion]:
        """Return a subject's versions, oldest first, or an empty list for an unknown subject."""

    @abstractmethod
    def _add(self, subject: str, schema_text: str) -> SchemaVersion:
        """Store a schema as the subject's next version."""

    def latest(self, subject: str) -> SchemaVersion:
        versions = self.versions(subject)
        if not versions:
            raise LookupError(f"no schema is registered under {subject!r}")
        return versions[-1]

    def supported(self, subject: str) -> list[SchemaVersion]:
        return [version for version in self.versions(subject) if version.is_supported]

    def layouts(self, subject: str) -> dict[int, Layout]:
        """Return the layouts of a subject's supported versions, keyed by schema ID.

        Readers treat an unsupported version as unknown, so only messages that use it are affected.
        """
        return {
            version.schema_id: version.layout for version in self.supported(subject)
        }

    def register(self, subject: str, schema_text: str) -> SchemaVersion:
        """Return the subject's latest version with this layout, registering one if none exists."""
        layout = parse_layout(schema_text)
        matches = [
            version for version in self.supported(subject) if version.layout == layout
        ]
        return matches[-1] if matches else self._add(subject, schema_text)

    def share(self, source_topic: str, target_topic: str) -> None:
        """Copy a topic's schemas to another topic so that forwarded messages can be decoded."""
        for subject_fn in (key_subject, value_subject):
            self.copy_subject(subject_fn(source_topic), subject_fn(target_topic))

    def copy_subject(self, source: str, target: str) -> None:
        """Copy a subject's schemas to another subject. Identical schema text keeps the same ID."""
        latest_by_id = {version.schema_id: version for version in self.versions(source)}
        existing_ids = {version.schema_id for version in self.versions(target)}
        for version in sorted(
            latest_by_id.values(), key=lambda version: version.version_no
        ):
            if version.schema_id not in existing_ids:
                self._add(target, version.schema_text)


class TableRegistry(SchemaRegistry):
    """A registry backed by a Parquet table at ``path``.

    It starts empty, or with the rows of the read-only table at ``seed``. Registering the first new
    schema persists the whole registry to ``path``, so schema IDs are stable across job restarts.
    """

    def __init__(self, spark: SparkSession, path: str, seed: str | None = None):
        self._table = SnapshotTable(spark, path)
        self._known_commit: str | None = None
        self._known: list[SchemaVersion] = []
        if seed is not None and not self._table.newest():
            self._known = _collect_schema_versions(
                spark.read.schema(REGISTRY_SCHEMA).parquet(seed)
            )

    def versions(self, subject: str) -> list[SchemaVersion]:
        matches = (
            version for version in self._all_versions() if version.subject == subject
        )
        return sorted(matches, key=lambda version: version.version_no)

    def _add(self, subject: str, schema_text: str) -> SchemaVersion:
        existing = self._all_versions()
        new_id = max((v.schema_id for v in existing), default=0) + 1
        new_version = SchemaVersion(
            schema_id=next(
                (v.schema_id for v in existing if v.schema_text == schema_text), new_id
            ),
            subject=subject,
            version_no=max(
                (v.version_no for v in existing if v.subject == subject), default=0
            )
            + 1,
            schema_text=schema_text,
        )
        table = pa.Table.from_pylist(
            [asdict(version) for version in (*existing, new_version)]
        )
        self._table.write(
            self._table.spark.createDataFrame(table, REGISTRY_SCHEMA).coalesce(1)
        )
        self._known_commit, self._known = self._table.newest(), [*existing, new_version]
        return new_version

    def _all_versions(self) -> list[SchemaVersion]:
        """Return the cached versions, reloading the table only if another job has written to it."""
        if (commit := self._table.newest()) != self._known_commit:
            self._known_commit, self._known = commit, _collect_schema_versions(
                self._table.read()
            )
        return self._known


def _collect_schema_versions(df: DataFrame) -> list[SchemaVersion]:
    rows = df.take(MAX_REGISTRY_ROWS + 1)
    if len(rows) > MAX_REGISTRY_ROWS:
        raise ValueError(f"a registry may have at most {MAX_REGISTRY_ROWS} rows")
    return [SchemaVersion(**row.asDict()) for row in rows]


class HttpRegistry(SchemaRegistry):
    """A client for a schema registry service with the standard ``/subjects`` REST API."""

    def __init__(self, url: str, timeout_seconds: float = 30):
        self._url = url.rstrip("/")
        self._timeout_seconds = timeout_seconds
        self._fetched: dict[tuple[str, int], SchemaVersion] = {}

    def versions(self, subject: str) -> list[SchemaVersion]:
        try:
            version_numbers = self._call(subject, "/versions")
        except urllib.error.HTTPError as error:
            if error.code != HTTPStatus.NOT_FOUND:
                raise
            return []
        return [
            self._version(subject, version_no) for version_no in sorted(version_numbers)
        ]

    def _version(self, subject: str, version_no: int) -> SchemaVersion:
        if (subject, version_no) not in self._fetched:
            self._fetched[subject, version_no] = _parse_schema_response(
                self._call(subject, f"/versions/{version_no}")
            )
        return self._fetched[subject, version_no]

    def _add(self, subject: str, schema_text: str) -> SchemaVersion:
        self._call(subject, "/versions", {"schema": schema_text})
        # The registration response contains only the ID, so look up the schema to get its version.
        return _parse_schema_response(self._call(subject, "", {"schema": schema_text}))

    def _call(
        self, subject: str, suffix: str, body: dict[str, str] | None = None
    ) -> Any:
        request = urllib.request.Request(
            f"{self._url}/subjects/{urllib.parse.quote(subject, safe='')}{suffix}",
            data=json.dumps(body).encode() if body else None,
            headers={"Content-Type": "application/vnd.schemaregistry.v1+json"},
        )
        with urllib.request.urlopen(request, timeout=self._timeout_seconds) as response:
            return json.load(response)


def _parse_schema_response(payload: dict[str, Any]) -> SchemaVersion:
    return SchemaVersion(
        payload["id"], payload["subject"], payload["version"], payload["schema"]
    )
