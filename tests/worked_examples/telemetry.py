"""Test cases for trace, event, session, performance counter and log jobs."""

from datetime import date

from opslake.sources.schemas import (
    COUNTERS,
    DATABASES,
    ERROR_LOG,
    EVENTS,
    OBJECTS,
    PLAN_CACHE,
    PROCEDURES,
    SERVERS,
    SESSIONS,
    TRACE,
)
from tests.datasets import at
from tests.worked_examples import Example, make_event_xml, rows

CPU = "% Processor Time"
BATCHES = "Batch Requests/sec"
READS = "Avg. Disk sec/Read"
RESIZE = "database_file_size_change"
FILE_TOTALS = ("File Bytes Read", "File Bytes Written", "File IOs", "File Stall ms")
ORDERS = rows(
    "object_id name indexes",
    (7, "Orders", [dict(partitions=[dict(hobt_id=70)])]),
    (70, "Lines"),
    database_id=5,
)
TEXTS = rows(
    "sql_handle text server_name", (b"a", "waits"), (b"b", None), (b"c", "far", "other")
)


def make_counter_samples(*values):
    return rows("counter_name ts value instance_name", *values, instance_name="")


def make_connections(*handles):
    return [dict(most_recent_sql_handle=handle) for handle in handles]


def events(*name_payload_pairs):
    values = ((event_id, *event) for event_id, event in enumerate(name_payload_pairs))
    return rows("event_id event_name event_data", *values, ts=at())


def make_locks(*entries):
    fields = "request_status resource_type entity_id lock_owner_address"
    return rows(fields, *entries, request_mode="X")


EXAMPLES = {
    "growth_time_bands": Example(
        {
            TRACE: rows(
                "row_id event_class start_time trace_file",
                (1, 92, at(5), r"C:\a\log_7.trc"),
                (2, 95, at(5), "bare"),
                (3, 93, at(1), "\\"),
                (4, 94, None, "\\"),
                (5, 96, at(9), "\\"),
            )
        },
        "row_id moment_rank band base_trace_file",
        [(1, 1, 1, r"C:\a\log.trc"), (2, 1, 1, r"bare\log.trc")]
        + [(3, 2, 0, r"\log.trc"), (4, 3, 1, r"\log.trc")],
    ),
    "login_audit_report": Example(
        {
            TRACE: rows(
                "row_id login_name text_data",
                (1, "TOM", "exec UnDelete"),
                (2, "tomas", "delete"),
                (3, "tom ", "delete"),
                (4, "tóm", "delete"),
                (5, "tom", None),
            )
        },
        "row_id login_name",
        [(1, "TOM")],
    ),
    "layout_disorder": Example(
        {
            TRACE: rows(
                "trace_file start_time",
                *[("a", at(0)), ("a", at(10)), ("b", at(1)), ("c", at(5))],
                *[("touching", at(10)), ("undated", None)],
            )
        },
        "files overlapping_files disorder_percent advice",
        [(4, 2, 50.0, "REBUILD")],
    ),
    "workload_column_usage": Example(
        {
            TRACE: rows(
                "row_id duration text_data",
                (
                    1,
                    1,
                    "select 1 from T where a = 1 and zz = 2; update t set b = 1 where a > 2",
                ),
                (2, 10, "EXEC dbo.[Ping]"),
                (3, 100, "select * from v -- join t"),
                (4, None, None),
                event_class=41,
                database_id=5,
            ),
            PROCEDURES: rows(
                "name definition",
                ("ping", "create procedure ping as begin if @n > 1 execute pong; end"),
                (
                    "PONG",
                    "create procedure pong as begin exec ping; delete t where b in (1); end",
                ),
                database_id=5,
            ),
            OBJECTS: rows(
                "object_id name type table_columns",
                (1, "t", "U", [dict(name="A"), dict(name="b")]),
                (2, "T", "U"),
                (3, "v", "V"),
                database_id=5,
            ),
        },
        "object_id column_name executions total_duration",
        [
            (1, None, 2, 11),
            (2, None, 2, 11),
            (1, "a", 1, 1),
            (1, "b", 1, 10),
            (None, None, 2, 100),
        ],
    ),
    "bottleneck_workload": Example(
        {
            COUNTERS: make_counter_samples(
                *[
                    (READS, at(0), 0.5, "c"),
                    (READS, at(2), None, "c"),
                    (READS, at(4), 0.03, "c"),
                ],
                *[
                    (READS, at(3), 0.5, "d"),
                    (READS, at(6), 0.5, "d"),
                    (CPU, at(0), 95.0),
                ],
            ),
            TRACE: rows(
                "row_id login_name start_time duration",
                (1, "Ann", at(-5), 20_000_000),
                (2, "ANN", at(5), 9_000_000),
                (3, None, at(3), 1_000_000),
                (4, "late", at(6), 2**63 - 1),
                event_class=10,
            ),
        },
        "resource login_name statements strained_us share",
        [("disk", "ann", 2, 7_000_000, 7 / 8), ("disk", None, 1, 1_000_000, 1 / 8)],
    ),
    "captured_field_names": Example(
        {
            EVENTS: events(
                ("e", make_event_xml(("a]", 1), b=2)),
                ("e", make_event_xml(B=1)),
                ("f", "<cut"),
            )
        },
        "event_name field_count field_list",
        [("e", 3, "[B],[a]]],[b]")],
    ),
    "io_activity_capture": Example(
        {
            EVENTS: events(
                (
                    "file_read_completed",
                    make_event_xml(("file_id", 1), file_id=2, sql_text="read"),
                ),
                ("file_read_completed", make_event_xml(file_id=2)),
                (
                    "file_write_completed",
                    make_event_xml(file_id=3, size="big", sql_text="write"),
                ),
                ("databases_log_flush", "<cut"),
            )
        },
        "event_id file_id size sql_text",
        [(0, 1, None, "read"), (2, 3, None, None), (3, None, None, None)],
    ),
    "size_change_capture": Example(
        {
            EVENTS: events(
                (RESIZE, make_event_xml(database_name="sqlsize", size_change_kb=-8)),
                (RESIZE, make_event_xml(database_name="SQLSize ")),
                ("wait_info", make_event_xml(database_name="SQLSize")),
            )
        },
        "event_id database_name file_id size_change_kb",
        [(0, "sqlsize", None, -8)],
    ),
    "problem_query_capture": Example(
        {
            EVENTS: events(
                *(
                    (
                        "sql_statement_completed",
                        make_event_xml(*fields, client_hostname="WS-0007"),
                    )
                    for fields in (
                        [("duration", 1001), ("row_count", 10), ("row_count", 9)],
                        [("duration", 1000)],
                        [("duration", "long")],
                    )
                )
            ),
            SERVERS: [dict(utc_offset_minutes=-90)],
        },
        "event_id actual_time duration row_count",
        [(0, at(minutes=-90), "1001", "9")],
    ),
    "client_last_statement": Example(
        {
            SESSIONS: rows(
                "session_id program_name connections",
                (
                    1,
                    "management studio 9",
                    make_connections(b"a", b"a", b"b", b"c", None),
                ),
                (2, "Old Management Studio", make_connections(b"a")),
                captured_at=at(),
            ),
            PLAN_CACHE: TEXTS,
        },
        "session_id text",
        [(1, "waits"), (1, "waits"), (1, None)],
    ),
    "session_activity": Example(
        {
            SESSIONS: rows(
                "session_id captured_at blocking_session_id request locks",
                (
                    1,
                    at(),
                    1,
                    dict(status="running"),
                    make_locks(["GRANT"], ["GRANT"], ["WAIT"]),
                ),
                (2, at(), 1, dict(command="SELECT")),
                (1, at(1), 0),
            )
        },
        "session_id status blocked_by sessions_blocked locks_held locks_awaited",
        [
            (1, "running", None, 1, 2, 1),
            (2, "sleeping", 1, 0, 0, 0),
            (1, "sleeping", None, 0, 0, 0),
        ],
    ),
    "wait_summary": Example(
        {
            SESSIONS: rows(
                "session_id captured_at wait_type wait_ms server_name",
                *[(1, at(), "IO", 30), (2, at(), "IO", None), (1, at(1), "IO", 45)],
                *[
                    (3, at(), "io", 25),
                    (4, at(), None, 9),
                    (1, at(), "IO", None, "idle"),
                ],
            )
        },
        "wait_type waiting_tasks captures total_wait_ms max_wait_ms wait_percent",
        [
            ("IO", 3, 2, 75, 45, 75.0),
            ("io", 1, 1, 25, 25, 25.0),
            ("IO", 1, 1, 0, None, None),
        ],
    ),
    "blocking_report": Example(
        {
            SESSIONS: rows(
                "session_id captured_at blocking_session_id connections",
                (1, at(), 2, make_connections(b"a", b"c")),
                (2, at(), None, make_connections(b"b", b"b")),
                (1, at(1), 2, make_connections(b"a")),
                database_id=5,
                resource_address=b"r",
                locks=make_locks(
                    ("WAIT", "KEY", 70, b"r"), ("GRANT", "PAGE", 70, b"other")
                ),
            ),
            DATABASES: [dict(database_id=5, name="Sales")],
            OBJECTS: ORDERS,
            PLAN_CACHE: TEXTS,
        },
        "database_name blocked_object_name resource_type requesting_text blocking_text",
        [("Sales", "Orders", "KEY", "waits", None)] * 2,
    ),
    "lock_hotspots": Example(
        {
            SESSIONS: rows(
                "captured_at locks",
                (at(), [*make_locks(("WAIT", "OBJECT", 7), ("WAIT", "KEY", 70)), None]),
                (
                    at(1),
                    make_locks(
                        ("GRANT", "PAGE", 70),
                        ("WAIT", "OBJECT", 70),
                        ("WAIT", "KEY", 7),
                    ),
                ),
                session_id=1,
                database_id=5,
            ),
            OBJECTS: ORDERS,
        },
        "object_name locks_held locks_awaited contended_captures",
        [("Orders", 1, 2, 1), ("Lines", 0, 1, 1), (None, 0, 1, 1)],
    ),
    "counter_breaches": Example(
        {
            COUNTERS: make_counter_samples(
                *[(CPU, at(), 90.0), (CPU, at(1), float("inf"))],
                ("Page life expectancy", at(), 300.0),
                *[
                    (BATCHES, at(), 100.0),
                    (BATCHES, at(), 10.0, "minor"),
                    (BATCHES, at(1), 0.0),
                ],
                *[
                    ("SQL Compilations/sec", at(), 10.0),
                    ("Page Splits/sec", at(), 20.0),
                ],
                *[("Page Splits/sec", at(1), 50.0), ("Page Splits/sec", at(2), 50.0)],
            )
        },
        "value rule",
        [(90.0, "cpu_bottleneck"), (20.0, "many_page_splits")],
    ),
    "counter_baseline": Example(
        {
            COUNTERS: make_counter_samples(
                *[
                    (CPU, at(-1, days=-7), 99.0),
                    (CPU, at(days=-7), 10.0),
                    (CPU, at(-1), 30.0),
                ],
                *[(CPU, at(), 30.0), (BATCHES, at(-1), 0.0), (BATCHES, at(), 1.0)],
                *[
                    (READS, at(), 1.0),
                    ("File IOs", at(-1), 1.0),
                    ("File IOs", at(), 2.0),
                ],
            )
        },
        "baseline_samples baseline_mean ratio_to_mean above_peak",
        [(2, 20.0, 1.5, False), (1, 0.0, None, True)],
    ),
    "counter_trend": Example(
        {
            COUNTERS: make_counter_samples(
                *[
                    (CPU, at(), 10.0),
                    (CPU, at(hours=12), 15.0),
                    (CPU, at(days=1), float("nan")),
                ],
                *[
                    (BATCHES, at(), 3.0),
                    (BATCHES, at(1), 3.0),
                    (BATCHES, at(), 1.0, "single"),
                ],
            )
        },
        "samples slope_per_day forecast",
        [(2, 10.0, 150.0), (2, 0.0, 3.0)],
    ),
    "disk_latency_report": Example(
        {
            COUNTERS: make_counter_samples(
                (READS, at(), 0.0300004), (READS, at(1), 0.0), (READS, at(-1), 0.031)
            )
        },
        "day samples mean_ms peak_ms slow_on_average slow_at_peak",
        [
            (date(2025, 3, 9), 2, 15.0, 30.0, True, False),
            (date(2025, 3, 8), 1, 31.0, 31.0, True, True),
        ],
    ),
    "file_io_rates": Example(
        {
            COUNTERS: make_counter_samples(
                *(
                    (name, at(second), float(value))
                    for second, values in {
                        0: (0, 0, 0, 0),
                        1: (9, 9, 9),
                        2: (2**22, 2**20, 4, 10),
                        3: (0, 2**20, 4, 10),
                        7: (2**20, 2**20, 4, 10),
                    }.items()
                    for name, value in zip(FILE_TOTALS, values)
                )
            )
        },
        "ts read_mb_per_second written_mb_per_second response_ms",
        [(at(2), 2.0, 0.5, 2.5), (at(7), 0.25, 0.0, None)],
    ),
    "mirror_history": Example(
        {
            COUNTERS: make_counter_samples(
                ("Redo Queue KB", at(-1, hours=166), 1.0),
                ("Log Send Queue KB", at(hours=166), 2.0),
                ("Redo Queue KB", at(hours=168), None),
            )
        },
        "ts unsent_kb unrestored_kb",
        [(at(hours=166), 2.0, None), (at(hours=168), None, None)],
    ),
    "job_error_report": Example(
        {
            ERROR_LOG: rows(
                "line_id kind job_name",
                *[
                    (1, 3, "SHIP"),
                    (2, 4, "ship"),
                    (3, 1, "ship"),
                    (4, 3, "ship "),
                    (5, 3, "tidy"),
                ],
                text="An OPERATING system error 5",
            ),
            SERVERS: [
                dict(
                    jobs=rows(
                        "job_name category_id", ("Ship", 6), ("ship", 6), ("tidy", 3)
                    )
                )
            ],
        },
        "line_id source job_name",
        [(1, "history", "SHIP"), (2, "error_detail", "ship")],
    ),
    "alert_coverage": Example(
        {
            SERVERS: [
                dict(
                    alerts=rows(
                        "severity enabled recipients message_id",
                        *(
                            (severity, 1, [dict(enabled=1)])
                            for severity in range(20, 26)
                        ),
                        (19, 1, [dict(enabled=0)]),
                        (18, 0, [dict(enabled=1)]),
                        (17, 1, [dict(enabled=1)], 823),
                    )
                )
            ],
            ERROR_LOG: rows("line_id kind severity", (1, 1, 17), (2, 2, 17)),
        },
        "severity lines_logged gap",
        [(17, 1, "no_alert"), (18, 0, "no_alert"), (19, 0, "no_recipient")],
    ),
    "severity_alerts": Example(
        {
            SERVERS: [
                dict(
                    alerts=rows(
                        "name enabled message_id severity",
                        *[
                            ("level", 1, 0, 17),
                            ("number", 1, 823, 17),
                            ("off", 0, 0, 17),
                        ],
                        recipients=rows(
                            "operator_name enabled", ("ann", 1), ("bob", 0)
                        ),
                    )
                )
            ],
            ERROR_LOG: rows(
                "line_id kind error_number",
                *[(1, 1, 823), (2, 1, 5), (3, 2, 823)],
                severity=17,
                ts=at(),
            ),
        },
        "line_id alert_name operator_name",
        [(1, "level", "ann"), (1, "number", "ann"), (2, "level", "ann")],
    ),
}
