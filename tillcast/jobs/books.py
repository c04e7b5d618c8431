"""Warehouse tables for receipts, weather and the report, updated incrementally across runs.

``load`` creates the tables. Each ``merge`` upserts a batch of corrections and marks the affected
dates as stale, and ``refresh`` recomputes the report for those dates. Every step is safe to rerun,
even after an interruption, and batches may arrive in any order.
"""

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.functions import all_not_null
from tillcast.functions.dates import in_year, week_start, get_week_starts
from tillcast.jobs.report import (
    read_stored_report,
    recompute_daily_partitions,
    write_report_table,
)
from tillcast.operators.corrections import (
    SITE_DAY_KEY,
    top_row_per_key,
    with_keys,
    without_keys,
)
from tillcast.operators.report import DEFAULT_RULES, MatchRules
from tillcast.schemas import LATE_RECEIPTS, WEATHER_REVISIONS
from tillcast.sources.files import write_marker_if_absent, read_marker
from tillcast.sources.partitioned import PartitionedTable, read_folders
from tillcast.sources.scratch import held
from tillcast.sources.tables import literal_table


@dataclass(frozen=True)
class _VersionedTable:
    """Spec for a week-partitioned table where a higher ``version`` replaces all rows for a key.

    Rows from the initial load have no version. A ``withdrawn`` row is a tombstone that serves
    only to record its key and version.
    """

    name: str
    columns: StructType
    keys: tuple[str, ...]
    version: tuple[str, ...]
    moment: str

    @property
    def schema(self) -> StructType:
        return StructType([*self.columns]).add("week", "date")

    def filed(self, df: DataFrame) -> DataFrame:
        """Add the ``week`` partition column and conform to the schema; missing columns are null."""
        return df.withColumn("week", week_start(self.moment)).to(self.schema)


_RECEIPTS_TABLE = _VersionedTable(
    "receipts",
    StructType([*LATE_RECEIPTS]).add("withdrawn", "boolean"),
    keys=("receipt_id",),
    version=("arrival_no",),
    moment="date_time",
)
_WEATHER_TABLE = _VersionedTable(
    "weather",
    WEATHER_REVISIONS,
    keys=SITE_DAY_KEY,
    version=("issued_at", "revision_id"),
    moment="wthr_date",
)


@dataclass(frozen=True)
class ReportWarehouse:
    """The ``receipts``, ``weather``, ``report`` and ``quarantine`` tables under one directory."""

    spark: SparkSession
    folder: str

    def load(
        self, receipts: DataFrame, weather: DataFrame, rules: MatchRules = DEFAULT_RULES
    ) -> None:
        """Load all rows unchanged, build the report and persist ``rules`` for later refreshes."""
        if self._report.is_loaded():
            raise FileExistsError(f"{self.folder} is loaded already")
        for field in fields(rules):
            write_marker_if_absent(
                self.spark, self.folder, field.name, getattr(rules, field.name)
            )
        for spec, df in ((_RECEIPTS_TABLE, receipts), (_WEATHER_TABLE, weather)):
            if not self._table(spec).is_loaded():
                self._table(spec).create(spec.filed(df))
        inputs = (
            self._table(spec).read(spec.schema)
            for spec in (_RECEIPTS_TABLE, _WEATHER_TABLE)
        )
        write_report_table(*inputs, self._report.path, self._rules())

    def merge_receipts(self, late_receipts: DataFrame) -> None:
        """Upsert the latest arrival for each receipt ID and quarantine rows with a null ID."""
        self._merge(_RECEIPTS_TABLE, late_receipts)
        null_id_rows = late_receipts.filter("receipt_id IS NULL").select(
            *LATE_RECEIPTS.names
        )
        quarantine_rows = null_id_rows.withColumn("week", week_start("date_time"))
        self._quarantine.merge(quarantine_rows, lambda df: df.distinct())

    def merge_weather(self, revisions: DataFrame) -> None:
        """Apply the latest revision per site and day, replacing or soft-deleting its readings."""
        self._merge(_WEATHER_TABLE, revisions)

    def refresh(self) -> None:
        """Recompute only the report dates affected by merges since the last refresh."""
        self._require_loaded()
        rules = self._rules()
        stale_days = read_folders(self.spark, self._stale_days, "part-*", "date date")
        days = [
            row.date
            for row in stale_days.filter(in_year("date", rules.year))
            .distinct()
            .collect()
        ]

        def read_active_rows(spec: _VersionedTable) -> DataFrame:
            self._table(spec).finish_pending_merge()
            df = self._table(spec).read_partitions(get_week_starts(days), spec.schema)
            return df.filter(_is_active())

        recompute_daily_partitions(
            read_active_rows(_RECEIPTS_TABLE),
            read_active_rows(_WEATHER_TABLE),
            days,
            self._report.path,
            rules,
        )
        literal_table(self.spark, [], "date date").write.mode("overwrite").parquet(
            self._stale_days
        )

    def report(self) -> DataFrame:
        """Return the report as of the last refresh."""
        return read_stored_report(self.spark, self._report.path)

    def quarantined(self) -> DataFrame:
        """Return the late receipts quarantined for having a null receipt ID."""
        return self._quarantine.read(LATE_RECEIPTS).select(*LATE_RECEIPTS.names)

    def _merge(self, spec: _VersionedTable, updates: DataFrame) -> None:
        self._require_loaded()
        table, keys = self._table(spec), spec.keys
        table.finish_pending_merge()
        latest = top_row_per_key(
            updates.filter(all_not_null(*keys)), keys, *spec.version
        )
        with held(spec.filed(latest)) as latest, held(
            self._changes(spec, latest)
        ) as changes:
            # Mark dates as stale before merging so that a refresh cannot miss a committed change.
            days = changes.select(F.to_date(spec.moment).alias("date")).distinct()
            days.write.mode("append").parquet(self._stale_days)
            new_rows = changes.hint("rebalance", "week")
            table.merge(
                changes,
                lambda df: without_keys(df, changes, keys, "week").unionByName(
                    new_rows
                ),
            )

    def _changes(self, spec: _VersionedTable, latest: DataFrame) -> DataFrame:
        """Return rows with a new key or higher version, plus tombstones for their former dates."""
        table, keys = self._table(spec), list(spec.keys)
        if spec.moment in keys:
            existing = table.read_partitions(table.partitions_of(latest), spec.schema)
        else:  # The key may be in any partition, so scan them all; only a few columns are read.
            existing = table.read(spec.schema)
        version = F.struct(*spec.version)
        existing_versions = (
            with_keys(existing, latest, spec.keys)
            .groupBy(keys)
            .agg(
                F.max(version).alias("stored_version"),
                F.collect_set(F.when(_is_active(), F.to_date(spec.moment))).alias(
                    "days"
                ),
            )
        )
        is_newer = F.coalesce(version > F.col("stored_version"), F.lit(True))
        incoming_day = F.array(F.to_date(spec.moment))
        tombstone_days = F.coalesce(F.array_except("days", incoming_day), F.array())
        is_tombstone = F.isnotnull("left_day")
        return spec.filed(
            latest.join(existing_versions, keys, "left")
            .filter(is_newer)
            .withColumn(
                "left_day",
                F.explode(F.array_append(tombstone_days, F.lit(None).cast("date"))),
            )
            .withColumn(spec.moment, F.coalesce("left_day", spec.moment))
            .withColumn("withdrawn", is_tombstone | F.col("withdrawn"))
        )

    def _require_loaded(self) -> None:
        if not self._report.is_loaded():
            raise FileNotFoundError(f"{self.folder} has not been loaded completely")

    def _rules(self) -> MatchRules:
        markers = {
            field: read_marker(self.spark, self.folder, field.name)
            for field in fields(MatchRules)
        }
        return MatchRules(*(field.type(value) for field, value in markers.items()))

    def _table(self, spec: _VersionedTable) -> PartitionedTable:
        path = f"{self.folder}/{spec.name}"
        return PartitionedTable(
            self.spark, path, "week", (spec.moment,), writes_in_place=True
        )

    @property
    def _report(self) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.folder}/report", "date")

    @property
    def _quarantine(self) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.folder}/quarantine", "week")

    @property
    def _stale_days(self) -> str:
        return f"{self.folder}/stale_days"


def _is_active() -> Column:
    return F.expr("withdrawn IS NOT TRUE")
