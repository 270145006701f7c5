"""Fixed schemas of the request log, its payloads and the control tables."""

from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


# The request log as each participant's notebooks append to it, plus the id
# assigned on arrival and the owner of the log the row came from.
LOG_SCHEMA = StructType(
    [
        StructField("event_id", LongType(), True),
        *_strings("event_type", "uuid", "payload"),
        StructField("timestamp", TimestampType(), True),
        *_strings("user", "notebook", "hostname", "api_version", "participant_name"),
    ]
)

# The eight columns a client writes; the log table of the original layout.
CLIENT_LOG_SCHEMA = StructType(
    [
        *_strings("event_type", "uuid", "payload"),
        StructField("timestamp", TimestampType(), True),
        *_strings("user", "notebook", "hostname", "api_version"),
    ]
)

# Event types of the log.
EVENT_TYPES = ("DATA", "CODE", "JOB", "CODE_REQUEST_APPROVED", "CODE_REQUEST_REJECTED")
DECISION_TYPES = ("CODE_REQUEST_APPROVED", "CODE_REQUEST_REJECTED")
REGISTRATION_ACTIONS = ("INSERT", "UPDATE", "DELETE")
API_VERSION = "1"

# Approval statuses.
PENDING = "CODE_REQUEST_PENDING_APPROVAL"
APPROVED = "CODE_REQUEST_APPROVED"
REJECTED = "CODE_REQUEST_REJECTED"

DEFAULT_COMPUTE = "Small"

# Payload fields of each request type, in the order the client writes them.
DATA_FIELDS = ("data_metastore_name", "description", "action", "location", "format", "schema")
CODE_FIELDS = (
    "code_name", "description", "path_to_notebook", "action", "default_parameters",
    "notebook_contents", "notebook_contents_hash", "notebook_language",
)
JOB_FIELDS = ("job_name", "code_name", "parameters", "compute", "schedule")

DATA_PAYLOAD = StructType(_strings(*DATA_FIELDS))
CODE_PAYLOAD = StructType(_strings(*CODE_FIELDS))
JOB_PAYLOAD = StructType(_strings(*JOB_FIELDS))

# Run states reported by the job service.
TERMINAL_STATES = ("SUCCESS", "FAILED", "CANCELED", "TIMEDOUT", "INTERNAL_ERROR")
FAILED_STATES = ("FAILED", "TIMEDOUT", "INTERNAL_ERROR")

# Formats that datasets may be stored in.
DATASET_FORMATS = ("delta", "parquet", "json", "avro")

# Control tables.
CODE_SCHEMA = StructType(
    [
        *_strings("id", "name", "notebook_hash", "participant_name", "description", "default_compute"),
        StructField("submitted_timestamp", TimestampType(), True),
        *_strings("notebook_language", "default_parameters"),
    ]
)
APPROVAL_SCHEMA = StructType(
    [
        *_strings("code_id", "approval_status"),
        StructField("approval_timestamp", TimestampType(), True),
        *_strings("participant_name", "reason"),
    ]
)
DATA_SCHEMA = StructType(
    [
        *_strings("name", "participant_name", "description", "location", "format", "schema"),
        StructField("registered_at", TimestampType(), True),
        StructField("updated_at", TimestampType(), True),
    ]
)
JOBS_SCHEMA = StructType(
    [
        *_strings("job_id", "job_name", "participant_name", "code_id", "notebook_hash",
                  "parameters", "compute", "schedule"),
        StructField("submitted_timestamp", TimestampType(), True),
    ]
)
EVENT_STATUS_SCHEMA = StructType(
    [
        StructField("event_id", LongType(), True),
        *_strings("event_type", "participant_name", "status", "error"),
    ]
)
RUNS_SCHEMA = StructType(
    [
        StructField("run_id", LongType(), True),
        *_strings("job_id", "state"),
        StructField("observed_at", TimestampType(), True),
        *_strings("run_page_url", "error", "error_trace"),
    ]
)
CATALOG_SCHEMA = StructType(
    [
        *_strings("table_name", "location", "format"),
        StructField(
            "columns",
            ArrayType(StructType(_strings("name", "type"))),
            True,
        ),
    ]
)

# Control tables created for every participant, in their control database.
CONTROL_TABLES = {
    "events": CLIENT_LOG_SCHEMA,
    "runs": RUNS_SCHEMA,
    "approval_status": APPROVAL_SCHEMA,
    "code": CODE_SCHEMA,
    "data": DATA_SCHEMA,
    "jobs": JOBS_SCHEMA,
    "event_status": EVENT_STATUS_SCHEMA,
}

# Folders made under every participant's bucket.
BUCKET_FOLDERS = ("control", "output", "input", "cluster-logs", "code", "audit-logs")
