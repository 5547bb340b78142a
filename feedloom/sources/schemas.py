"""Schemas for the input tables and for the additional tables and columns maintained by the lake."""

HEADERS_TYPE = "array<struct<name:string,value:string>>"

INPUT_TABLES = {
    "feed_sources": """
        source string, kind string, ingest_mode string, base_url string, id_field string,
        required_fields array<string>, title_field string, company_field string, published_field string,
        expiry_field string, feeds array<string>, max_pages int, lookback_hours int, overlap_seconds int,
        min_interval_ms int""",
    "ingest_runs": "run_id string, run_after timestamp, full_refresh boolean, sources array<string>",
    "source_states": """
        source string, state_version bigint, status string, last_successful_run_id string,
        last_bronze_run_id string, last_error string, incremental string, updated_at timestamp""",
    "fetch_log": f"""
        source string, run_id string, seq int, attempt int, url string, page_cursor string, feed string,
        fetched_at timestamp, elapsed_ms int, status int, error_name string, headers {HEADERS_TYPE},
        body binary""",
    "archived_responses": f"""
        source string, run_id string, seq int, ingestion_date date, url string, context string, status int,
        headers {HEADERS_TYPE}, fetched_at timestamp, elapsed_ms int, attempts int, body_bytes bigint,
        body_sha256 string, body_encoding string, body string""",
    "extractions": """
        source string, run_id string, ingestion_date date, status string, try_number int,
        started_at timestamp, completed_at timestamp, state_version_before bigint, state_after string,
        records_received bigint, requests array<struct<seq:int,body_sha256:string>>""",
    "manifests": """
        source string, run_id string, ingestion_date date, committed_at timestamp, try_number int,
        records_written bigint, request_count int,
        files struct<records_bytes:bigint,responses_bytes:bigint,manifest_bytes:bigint>,
        state_version_before bigint, state_after string""",
    "job_records": """
        source string, source_job_id string, run_id string, ingestion_date date, extracted_at timestamp,
        request_seq int, request_url string, request_context string, record_index int, record_sha256 string,
        record_json string""",
    "stage_events": """
        event_id bigint, source string, run_id string, stage string, try_number int, status string,
        event_at timestamp, logged_at timestamp, error_type string, error_message string, patch string""",
}

FETCH_LOG_SCHEMA = INPUT_TABLES["fetch_log"]

# `batch` identifies the extract stage execution, and `archive_location` is where it wrote the responses.
HANDOFFS_SCHEMA = f"""{INPUT_TABLES["extractions"]},
    batch string, archive_location string, reason string, warnings array<string>, requests_made bigint,
    http_retries bigint, http_status_counts map<string,bigint>, bytes_received bigint"""

# `load_id` identifies the folder containing the run's records. `checksum` covers those rows and is null if there are none.
MANIFESTS_SCHEMA = f"""{INPUT_TABLES["manifests"]},
    load_id string, checksum string, new_records bigint, previously_seen_records bigint,
    columns array<struct<name:string,column_type:string,outer_type:string>>"""

SEEN_IDS_SCHEMA = "source string, source_job_id string"

STATES_SCHEMA = (
    f"{INPUT_TABLES['source_states']}, error_run_id string, error_stage string"
)

STAGE_EVENTS_SCHEMA = f"{INPUT_TABLES['stage_events']}, batch string"

VALIDATION_REPORTS_SCHEMA = """
    source string, run_id string, batch string, verdict string, responses bigint, responses_bytes bigint,
    records bigint, missing_ids bigint, duplicate_ids bigint, has_reserved_names boolean,
    errors array<string>, warnings array<string>"""

VALIDATION_TYPE = """struct<ok:boolean,verdict:string,records:bigint,missing_ids:bigint,duplicate_ids:bigint,
    errors:array<string>,warnings:array<string>>"""

RUN_METRICS_SCHEMA = f"""
    source string, run_id string, status string, stage string, started_at timestamp, completed_at timestamp,
    updated_at timestamp, duration_seconds double, requests_made bigint, http_retries bigint,
    pages_fetched bigint, bytes_received bigint, records_received bigint, records_written bigint,
    bytes_written bigint, new_records bigint, previously_seen_records bigint, not_modified_reason string,
    state_commit string, http_status_counts array<struct<label:string,attempts:bigint>>, warnings array<string>,
    validation {VALIDATION_TYPE},
    error struct<stage:string,type:string,retryable:boolean,message:string,try_number:int,at:timestamp>,
    attempts array<struct<stage:string,status:string,try_number:int,at:timestamp,error_type:string>>"""

METRIC_DOCUMENTS_SCHEMA = """
    source string, run_id string, metrics string,
    fields array<struct<event_at:timestamp,event_id:bigint,field_name:string,field_json:string>>"""

RUN_SUMMARIES_SCHEMA = """
    run_id string, ingestion_date date, status string, failed_sources array<string>, not_started bigint,
    requests_made bigint, records_received bigint, records_written bigint, bytes_written bigint,
    source_statuses map<string,string>"""

CURRENT_POSTINGS_SCHEMA = """
    source string, source_job_id string, run_id string, extracted_at timestamp, request_seq int,
    record_index int, record_sha256 string, record_json string, committed_at timestamp"""

JOB_KEY = ["cluster_source", "cluster_job_id"]
JOB_CATALOG_SCHEMA = """
    cluster_source string, cluster_job_id string, title string, company string, published_at timestamp,
    locations array<string>, tags array<string>, last_seen_at timestamp,
    listings array<struct<source:string,source_job_id:string,url:string>>"""
