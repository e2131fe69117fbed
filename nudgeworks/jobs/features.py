"""Jobs that build the feature table by full refresh or incremental load."""

import datetime
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgeworks import schemas
from nudgeworks.errors import MissingInputError
from nudgeworks.jobs.ingest import convert_exports
from nudgeworks.operators import features
from nudgeworks.operators.events import get_load_dates, roll_up, to_activity
from nudgeworks.session import releasing_pins
from nudgeworks.sources.incremental import UpsertTable, AppendOnlyTable
from nudgeworks.sources.tables import read_events, read_table, write_table
from nudgeworks.storage import StoragePath

_SESSION_KEYS = ["user_session"]
_USER_KEYS = ["user_id"]
_USER_DAY_KEYS = ["user_id", "event_date"]
_FINEST_GRAIN_KEYS = ["user_session", "product_id", "category_code", *_USER_DAY_KEYS]


def build_features(
    spark: SparkSession, input_paths: str | Sequence[str], output_path: str
) -> DataFrame:
    """Compute features from all events at `input_paths` and overwrite the feature table."""
    events = read_events(spark, input_paths, leaving_out=output_path)
    return write_table(features.session_features(events), output_path)


def build_features_from_exports(
    spark: SparkSession, raw_dir: str, events_dir: str, output_path: str
) -> DataFrame:
    """Convert the raw exports into `events_dir` and build the feature table from the valid ones."""
    converted = (
        convert_exports(spark, raw_dir, events_dir).filter("ok").select("output_name")
    )
    events_root = StoragePath(spark, events_dir)
    paths = [
        (events_root / name).as_pattern() for (name,) in converted.toLocalIterator()
    ]
    if not paths:
        raise MissingInputError(f"No CSV file in {raw_dir} could be converted")
    events = read_table(spark, paths, schemas.EVENTS, recursiveFileLookup="true")
    return write_table(features.session_features(events), output_path)


class FeatureTable:
    """A persisted feature table that is updated incrementally as event loads arrive.

    It also stores the activity from all loads, which is rolled up during compaction. A new load
    recomputes only the affected sessions and propagates the updated profile of each user in the
    load to that user's older sessions.
    """

    def __init__(self, spark: SparkSession, path: str):
        roll_up_activity = partial(roll_up, keys=_FINEST_GRAIN_KEYS)
        roll_up_daily = partial(roll_up, keys=_USER_DAY_KEYS)
        self._activity = AppendOnlyTable(
            spark, f"{path}/activity", roll_up_activity, lookups=[_SESSION_KEYS]
        )
        self._user_days = AppendOnlyTable(
            spark, f"{path}/user_days", roll_up_daily, lookups=[_USER_KEYS]
        )
        self._features = UpsertTable(
            spark, f"{path}/features", _SESSION_KEYS, [_USER_KEYS, _SESSION_KEYS]
        )

    def applied_dates(self) -> list[datetime.date]:
        """Return the load dates that have already been ingested."""
        return [
            datetime.date.fromisoformat(d)
            for d in self._activity.note.get("load_dates", [])
        ]

    def apply(self, events: DataFrame) -> list[datetime.date]:
        """Ingest the new loads in `events` and return their dates. Each load must be complete."""
        self._catch_up()
        applied = self.applied_dates()
        new_events = events.filter(~F.col("load_date").isin(applied))
        new_dates = get_load_dates(new_events)
        batch_id = self._activity.last_batch + 1
        if new_dates or batch_id == 0:
            metadata = {"load_dates": sorted(map(str, applied + new_dates))}
            self._activity.commit(to_activity(new_events), batch_id, metadata)
            self._catch_up()
        return new_dates

    def read(self) -> DataFrame:
        """Return the eleven feature columns and `last_load_date`, the latest contributing load."""
        return self._features.current().select(
            *schemas.SESSION_FEATURES.names,
            F.greatest("last_load_date", "user_load_date").alias("last_load_date"),
        )

    @releasing_pins()
    def _catch_up(self) -> None:
        """Apply the latest activity batch to the features, resuming it if it was interrupted."""
        batch_id = self._activity.last_batch
        if self._features.has(batch_id):
            return
        user_activity = self._activity.latest_rows().dropna(subset=_USER_KEYS)
        self._user_days.commit(roll_up(user_activity, _USER_DAY_KEYS), batch_id)

        activity = self._activity.touched(_SESSION_KEYS)
        sessions = features.session_signals(activity)
        profiles = features.user_profiles(self._user_days.near(activity, _USER_KEYS))
        if batch_id == 0:
            joined = features.with_user_profile(sessions, profiles)
        else:
            joined = self._with_older_sessions(sessions, profiles)
        self._features.commit(
            features.fill_defaults(features.derive_features(joined)), batch_id
        )

    def _with_older_sessions(
        self, sessions: DataFrame, profiles: DataFrame
    ) -> DataFrame:
        """Join user profiles to `sessions` and to all other sessions of the latest batch's users.

        The profile join also identifies which stored sessions are affected. Rows read only because
        they share a file with affected sessions may be stale and are dropped after the join.
        """
        active_users = self._user_days.latest_rows().select(*_USER_KEYS).distinct()
        session_history = self._features.having(active_users, _USER_KEYS)
        sessions = self._features.updated_near(sessions, session_history)
        profiles = profiles.join(
            active_users.withColumn("is_active", F.lit(True)), _USER_KEYS, "left"
        )
        joined = features.with_user_profile(sessions, profiles)
        return joined.filter("is_update OR is_active").drop("is_update", "is_active")
