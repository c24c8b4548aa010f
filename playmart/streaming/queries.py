"""Query wrappers for the streaming jobs. Each replays a stored table into a new warehouse and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playmart.plans import steps
from playmart.schema import LOAD_ERRORS, STAGING_EVENTS, USERS
from playmart.sources.dataset import read_table
from playmart.streaming import behaviour, counters, loading
from playmart.streaming.inputs import replay_table
from playmart.streaming.job import StreamJob
from playmart.warehouse import Warehouse


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw log and report whether each line was staged or quarantined.

    Each line is stored exactly once with its source file and line number, even across restarts.
    """
    warehouse = Warehouse.scratch(spark)
    loading.LOG_INGEST_JOB.catch_up(
        replay_table(spark, data_dir, "log_lines"), warehouse
    )
    staged = warehouse[STAGING_EVENTS].current().read()
    lineage_columns = STAGING_EVENTS.origin
    valid = staged.select(
        *lineage_columns,
        lit("staged").alias("outcome"),
        "user_id",
        "session_id",
        "ts",
        "page",
        "song",
    )
    quarantined = (
        warehouse[LOAD_ERRORS]
        .read()
        .select(*lineage_columns, lit("quarantined").alias("outcome"))
    )
    return valid.unionByName(quarantined, allowMissingColumns=True)


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the songplays fact table from the event stream, using preloaded song and artist dimensions.

    The rows match those of the batch load, and IDs are unique across micro-batches.
    """
    warehouse = Warehouse.scratch(spark)
    catalog = read_table(spark, data_dir, "staging_songs")
    steps.run_steps(
        warehouse, steps.build_songs_step(catalog), steps.build_artists_step(catalog)
    )
    return _replay_events(loading.SONGPLAYS_JOB, warehouse, data_dir)


def stream_users_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest record for each user.

    A late event never overwrites a newer state.
    """
    users = _replay_events(
        loading.USERS_CURRENT_JOB, Warehouse.scratch(spark), data_dir
    )
    return users.select(*USERS.columns, col("ts").alias("last_ts"))


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events, regardless of how often or how late they are redelivered.

    Collectors use at-least-once delivery, and duplicates would inflate every count.
    """
    return _replay_events(loading.DEDUP_EVENTS_JOB, Warehouse.scratch(spark), data_dir)


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain exact hourly counts of plays and distinct listeners by subscription level.

    A late play updates the hour of its event time, with no limit on lateness.
    """
    return _replay_events(counters.HOURLY_PLAYS_JOB, Warehouse.scratch(spark), data_dir)


def stream_trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the ten most played songs per 24-hour window, sliding every six hours.

    A late play counts toward the four windows containing its event time and may change their rankings.
    """
    return _replay_events(
        counters.TRENDING_SONGS_JOB, Warehouse.scratch(spark), data_dir
    )


def stream_listening_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's plays into listening spells, using a 30-minute inactivity gap.

    Spells measure listening where session IDs are unreliable. A late play may extend one spell or merge two.
    """
    return _replay_events(
        behaviour.LISTENING_SPELLS_JOB, Warehouse.scratch(spark), data_dir
    )


def stream_advert_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join adverts to the upgrades that follow within 30 minutes.

    This attributes upgrades to adverts. The events may arrive in either order.
    """
    return _replay_events(
        behaviour.ADVERT_CONVERSIONS_JOB, Warehouse.scratch(spark), data_dir
    )


def _replay_events(job: StreamJob, warehouse: Warehouse, data_dir: str) -> DataFrame:
    return job.catch_up(
        replay_table(warehouse.spark, data_dir, "staging_events", job.columns),
        warehouse,
    )
