"""Keys, sort orders and policies shared by all jobs."""

# Identifies one source within one scheduler run.
RUN_KEY = ["source", "run_id"]
REQUEST_KEY = [*RUN_KEY, "seq"]
ATTEMPT_KEY = [*REQUEST_KEY, "attempt"]
RECORD_KEY = [*RUN_KEY, "request_seq", "record_index"]
# Job ids are unique only within a job board.
POSTING_KEY = ["source", "source_job_id"]
STAGE_ATTEMPT_KEY = [*RUN_KEY, "stage", "try_number"]

RUN_ORDER = ["run_after", "run_id"]
COMMIT_ORDER = ["committed_at", "run_id"]
EVENT_ORDER = ["event_at", "event_id"]
FETCH_ORDER = ["extracted_at", "run_id", "request_seq", "record_index"]

SOURCE_KINDS = ("cursor", "array", "counted", "rss")

# Record lineage columns. In lake files they are prefixed with an underscore to avoid collisions with
# provider fields; a provider field that uses one of the prefixed names cannot be loaded.
METADATA_COLUMNS = [
    "source",
    "source_job_id",
    "run_id",
    "ingestion_date",
    "extracted_at",
    "request_seq",
    "request_url",
    "request_context",
    "record_index",
    "record_sha256",
]
RESERVED_NAMES = [f"_{name}" for name in METADATA_COLUMNS]

# Stages in execution order, with each stage's maximum attempts and per-attempt timeout.
STAGES = ("extract", "validate", "load_bronze", "commit_state")
STAGE_MAX_ATTEMPTS = {"extract": 3, "validate": 2, "load_bronze": 3, "commit_state": 3}
STAGE_TIMEOUT_MINUTES = {
    "extract": 45,
    "validate": 10,
    "load_bronze": 15,
    "commit_state": 5,
}

# Terminal run statuses that count as success.
SUCCESS_STATUSES = ("succeeded", "not_modified")

# A field missing from more than this fraction of a run's records indicates schema drift at the source.
MISSING_TOLERANCE = 0.05
