"""Schema definitions for all exports. Timestamps are UTC, flags are 0 or 1, and a page is 8 KB."""

from dataclasses import dataclass

SERVER_KEY = ("server_name",)
DATABASE_KEY = (*SERVER_KEY, "database_id")
OBJECT = (*DATABASE_KEY, "object_id")
CAPTURE_KEY = (*SERVER_KEY, "captured_at")
SESSION_KEY = (*CAPTURE_KEY, "session_id")
SERIES_KEY = (*SERVER_KEY, "counter_name", "instance_name")

LAST_SYSTEM_DATABASE_ID = 4


@dataclass(frozen=True)
class Export:
    """The schema and constraints of an exported table.

    Rows with the same `key` are duplicates. The key and `required` columns are never null; all
    others are nullable. `time` names the event-time column of a telemetry export.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    time: str | None = None


SERVERS = Export(
    "fleet_servers",
    """
    server_name string, product_version string, utc_offset_minutes int,
    logins array<struct<
        name: string, sid: binary, type: string, type_desc: string, is_disabled: int,
        default_database_name: string, hasaccess: int, denylogin: int, is_policy_checked: int,
        is_expiration_checked: int, password_hash: binary>>,
    alerts array<struct<
        name: string, message_id: int, severity: int, enabled: int, delay_between_responses: int,
        recipients: array<struct<operator_name: string, email_address: string, enabled: int>>>>,
    jobs array<struct<job_name: string, category_id: int>>,
    mail_items array<struct<item_id: bigint, recipient: string, status: string, ts: timestamp_ntz>>,
    endpoints array<struct<
        name: string, protocol_desc: string, state_desc: string, role_desc: string>>,
    mirror_connections array<struct<
        state_desc: string, principal_name: string, connect_time: timestamp_ntz,
        total_bytes_sent: bigint, total_bytes_received: bigint>>,
    event_sessions array<struct<
        name: string,
        events: array<struct<package: string, name: string, predicate: string>>,
        actions: array<string>,
        targets: array<struct<target_name: string, target_data: string>>>>,
    messages array<struct<message_id: int, severity: int, description: string>>,
    xe_packages array<struct<
        guid: string, name: string, description: string, module_address: binary>>,
    modules array<struct<base_address: binary, name: string>>,
    xe_objects array<struct<
        package_guid: string, name: string, object_type: string, description: string,
        capabilities: int>>,
    xe_columns array<struct<
        object_name: string, object_package_guid: string, name: string, type_name: string,
        type_package_guid: string, column_type: string, column_value: string>>,
    xe_maps array<struct<
        name: string, object_package_guid: string, map_key: int, map_value: string>>,
    trace_events array<struct<
        trace_event_id: int, name: string,
        mapped: array<struct<package_name: string, xe_event_name: string>>,
        column_ids: array<int>>>,
    trace_columns array<struct<trace_column_id: int, name: string, xe_actions: array<string>>>
    """,
    key=SERVER_KEY,
)

DATABASES = Export(
    "database_catalog",
    """
    server_name string, database_id bigint, name string, state_desc string, is_auto_shrink_on int,
    status int, recovery_model_desc string,
    files array<struct<
        file_id: int, logical_name: string, kind: string, size_pages: bigint, used_pages: bigint,
        growth: string, segments: array<int>>>,
    principals array<struct<principal_id: int, name: string, type: string, sid: binary>>,
    role_members array<struct<role_principal_id: int, member_principal_id: int>>,
    mirroring struct<
        guid: string, state: int, state_desc: string, role_desc: string, safety_level_desc: string,
        safety_sequence: int, partner_name: string, witness_state_desc: string,
        failover_lsn: bigint, end_of_log_lsn: bigint>,
    ship_primary struct<last_backup_date: timestamp_ntz, last_backup_file: string>,
    ship_secondary struct<
        primary_server: string, primary_database: string, last_copied_file: string,
        last_restored_date: timestamp_ntz, last_restored_file: string>
    """,
    key=DATABASE_KEY,
    required=("name",),
)

OBJECTS = Export(
    "object_catalog",
    """
    server_name string, database_id bigint, object_id bigint, name string, type string,
    type_desc string, is_ms_shipped int,
    table_columns array<struct<column_id: int, name: string>>,
    indexes array<struct<
        index_id: int, name: string,
        index_columns: array<struct<column_id: int, key_ordinal: int>>,
        usage: struct<
            user_seeks: bigint, user_scans: bigint, user_lookups: bigint, user_updates: bigint,
            last_user_scan: timestamp_ntz, last_user_update: timestamp_ntz>,
        partitions: array<struct<
            partition_number: int, hobt_id: bigint, row_count: bigint,
            avg_fragmentation_in_percent: double>>>>,
    permissions array<struct<
        grantee_principal_id: int, minor_id: int, permission_name: string, state_desc: string>>,
    grant_log array<struct<seq: int, principal_id: int, permission_name: string, action: string>>
    """,
    key=OBJECT,
    required=("name", "type", "type_desc", "is_ms_shipped"),
)

PLAN_CACHE = Export(
    "plan_cache",
    """
    server_name string, sql_handle binary, text string,
    statements array<struct<
        executions: bigint, cpu_us: bigint, reads: bigint, writes: bigint, elapsed_us: bigint>>
    """,
    key=(*SERVER_KEY, "sql_handle"),
)

BACKUP_SETS = Export(
    "backup_sets",
    """
    server_name string, backup_set_id bigint, database_name string, kind string, is_copy_only int,
    started_at timestamp_ntz, finished_at timestamp_ntz, media_id bigint, device string,
    position int, files array<struct<logical_name: string, size_bytes: bigint>>
    """,
    key=(*SERVER_KEY, "backup_set_id"),
    required=("database_name", "kind", "is_copy_only", "started_at", "media_id"),
)

TRACE = Export(
    "trace_rows",
    """
    row_id bigint, server_name string, trace_file string, event_class int,
    start_time timestamp_ntz, duration bigint, database_id bigint, database_name string,
    file_name string, integer_data bigint, text_data string, object_id bigint,
    filter_cols array<string>, select_cols array<string>, application_name string,
    login_name string, nt_user_name string, spid bigint, binary_data binary
    """,
    key=("row_id",),
    required=("server_name", "trace_file", "event_class"),
    time="start_time",
)

EVENTS = Export(
    "xe_events",
    """
    event_id bigint, server_name string, ts timestamp_ntz, event_name string, session_id bigint,
    event_data string
    """,
    key=("event_id",),
    required=("server_name", "ts", "event_name"),
    time="ts",
)

SESSIONS = Export(
    "session_samples",
    """
    server_name string, captured_at timestamp_ntz, session_id bigint, login_name string,
    host_name string, program_name string, database_id bigint,
    connections array<struct<client_net_address: string, most_recent_sql_handle: binary>>,
    request struct<
        command: string, status: string, percent_complete: double, total_elapsed_time: bigint,
        estimated_completion_time: bigint>,
    wait_type string, wait_ms bigint, resource_address binary, blocking_session_id bigint,
    locks array<struct<
        resource_type: string, request_mode: string, request_status: string,
        lock_owner_address: binary, entity_id: bigint>>
    """,
    key=SESSION_KEY,
    time="captured_at",
)

COUNTERS = Export(
    "perf_counters",
    "server_name string, counter_name string, instance_name string, ts timestamp_ntz, value double",
    key=(*SERIES_KEY, "ts"),
    time="ts",
)

ERROR_LOG = Export(
    "error_log",
    """
    line_id bigint, server_name string, ts timestamp_ntz, kind int, archive int, error_number int,
    severity int, job_name string, text string
    """,
    key=("line_id",),
    required=("server_name", "ts", "kind"),
    time="ts",
)

PEOPLE = Export(
    "people",
    """
    people_id bigint, fname string, lname string, address1 string, city string, state string,
    zip string, country string, phone string
    """,
)

PEOPLE_LOG = Export(
    "people_changes",
    f"lsn bigint, txn_id bigint, ts timestamp_ntz, site string, op string, {PEOPLE.schema}",
    key=("lsn",),
    required=("txn_id", "ts", "site", "op"),
    time="ts",
)

STATISTICS = Export(
    "table_statistics",
    """
    server_name string, database_id bigint, object_id bigint,
    column_counts array<struct<column_id: int, distinct_count: bigint>>,
    index_flags array<struct<index_id: int, is_unique: int>>
    """,
    key=OBJECT,
)

PROCEDURES = Export(
    "procedure_definitions",
    "definition_id bigint, server_name string, database_id bigint, name string, definition string",
    key=("definition_id",),
    required=(*DATABASE_KEY, "name"),
)

CATALOGS = (SERVERS, DATABASES, OBJECTS, STATISTICS, PROCEDURES)
TELEMETRY = (TRACE, EVENTS, SESSIONS, COUNTERS, ERROR_LOG)
ALL_EXPORTS = (*CATALOGS, PLAN_CACHE, BACKUP_SETS, *TELEMETRY, PEOPLE, PEOPLE_LOG)
