"""Constants for the migration types, statuses and event kinds used in ledgers and run events."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from evenkeel.functions.times import seconds_between

# migration_type
FULL_COPY = "full_migration"
CONTENT_SYNC = "incremental_sync"
RECREATE = "delete_recreate"
KEY_DELTA = "delta_only"
UPSERT = "upsert"
VALIDATED_LOAD = "validated_load"
PARTITION_REPAIR = "partition_repair"
EVOLVING_LOAD = "evolve_and_load"
RELEASE_HELD_ROWS = "release_held_rows"

REPLACING_MODES = (FULL_COPY, RECREATE)
WHOLE_DATABASE_MODES = (FULL_COPY, CONTENT_SYNC)

# status
IN_PROGRESS = "in_progress"
COMPLETED = "completed"
FAILED = "failed"

# event_kind
RUN_START = "run_start"
TABLE_START = "table_start"
PROGRESS = "progress"
TABLE_FINISH = "table_finish"
RUN_FINISH = "run_finish"


def has_status(*statuses: str) -> Column:
    return col("status").isin(*statuses)


def has_event_kind(*kinds: str) -> Column:
    return col("event_kind").isin(*kinds)


def attempt_duration_seconds() -> Column:
    """Return an attempt's duration: null while in progress, possibly negative with clock skew."""
    return seconds_between(col("started_at"), col("completed_at"))
