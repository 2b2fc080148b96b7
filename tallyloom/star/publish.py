"""Publish a rebuilt star schema atomically, so readers never see a mix of old and new tables."""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.digests import content_digest
from tallyloom.session import run_concurrently
from tallyloom.sinks.catalog import append, overwrite, refresh_and_read
from tallyloom.sinks.scratch import short_lived_stages
from tallyloom.star.build import StarTables, write_dimensions
from tallyloom.star.model import build_ledger_fact, prepare_star_source

_STARTED = "started"
_DIMENSIONS = "dimensions"
_PUBLISHED = "published"


class _ReleaseRecord(NamedTuple):
    number: int
    release: int
    step: str
    source_digest: str


_INITIAL_RELEASE = _ReleaseRecord(0, 0, _PUBLISHED, "")


@dataclass(frozen=True)
class PublishedStar:
    """A blue-green star schema in one database: one set of tables serves reads while the other is rebuilt.

    Each rebuild step appends a record to the `star_releases` log. The final record switches readers to all
    four new tables atomically, and the earlier records let a restart skip completed steps.
    """

    spark: SparkSession
    database: str

    def tables(self) -> StarTables:
        """Return the published tables. They remain unchanged until the second subsequent rebuild starts."""
        record = self._last_note(f"step = '{_PUBLISHED}'")
        if record is _INITIAL_RELEASE:
            raise LookupError(f"no star has been published in {self.database}")
        return self._tables_of(record.release)

    def row_counts(self) -> dict[str, int]:
        """Return the row count of each published table."""
        table_names = asdict(self.tables())
        return run_concurrently(
            self.spark,
            {
                name: refresh_and_read(self.spark, table).count
                for name, table in table_names.items()
            },
        )

    def rebuild(self, source_table: str) -> list[str]:
        """Rebuild and publish, or resume an interrupted rebuild. Return the steps run by this call."""
        return list(self.rebuild_steps(source_table))

    def rebuild_steps(self, source_table: str) -> Iterator[str]:
        """Run `rebuild` one step at a time, yielding 'dimensions' and then 'published'.

        Dimensions from an interrupted rebuild are reused only if the source digest is unchanged.
        """
        source_df = refresh_and_read(self.spark, source_table)
        digest = source_df.agg(content_digest(*source_df.columns)).first()[0]
        latest_record = self._last_note()
        release = (
            latest_record.release + 1
            if latest_record.step == _PUBLISHED
            else latest_record.release
        )
        tables = self._tables_of(release)
        prepared_df = prepare_star_source(source_df)

        if (latest_record.step, latest_record.source_digest) != (_DIMENSIONS, digest):
            # Invalidate any dimensions from a previous attempt before overwriting them.
            self._add(
                _ReleaseRecord(latest_record.number + 1, release, _STARTED, digest)
            )
            write_dimensions(prepared_df, tables)
            self._add(
                _ReleaseRecord(latest_record.number + 2, release, _DIMENSIONS, digest)
            )
            yield _DIMENSIONS
        with short_lived_stages(self.spark):
            overwrite(build_ledger_fact(prepared_df), tables.fact_ledger)
        self._add(_ReleaseRecord(latest_record.number + 3, release, _PUBLISHED, digest))
        yield _PUBLISHED

    @property
    def _notes_table(self) -> str:
        return f"{self.database}.star_releases"

    def _tables_of(self, release: int) -> StarTables:
        return StarTables.in_database(self.database, "_a" if release % 2 else "_b")

    def _add(self, record: _ReleaseRecord) -> None:
        columns = [F.lit(value).alias(name) for name, value in record._asdict().items()]
        single_row_df = self.spark.range(1, numPartitions=1)
        append(
            single_row_df.select(*columns, F.current_timestamp().alias("noted_at")),
            self._notes_table,
        )

    def _last_note(self, condition: str = "true") -> _ReleaseRecord:
        if not self.spark.catalog.tableExists(self._notes_table):
            return _INITIAL_RELEASE
        releases_df = refresh_and_read(self.spark, self._notes_table).filter(condition)
        latest_row = (
            releases_df.select(*_ReleaseRecord._fields)
            .orderBy(F.desc("number"))
            .first()
        )
        return _ReleaseRecord(*latest_row) if latest_row else _INITIAL_RELEASE
