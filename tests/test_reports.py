"""Test reports on small inputs with known results, and with non-default options."""

from decimal import Decimal

import pytest

from opslake.errors import AlreadyExistsError, NotFoundError
from opslake.reports import (
    backup_history,
    blocking,
    counters,
    events,
    jobs,
    logins,
    logs,
    permissions,
    privileges,
    sessions,
    space,
)
from opslake.reports.people_search import register_people_search
from opslake.sources import schemas
from opslake.sources.tables import Table
from tests.comparison import assert_rows, collect_rows
from tests.datasets import (
    at,
    append_export_file,
    create_export_df,
    create_people_df,
    record,
)


@pytest.mark.parametrize(
    ("job", "order"),
    [
        (jobs.system_view_catalog, "server_name, type DESC"),
        (jobs.index_usage, "server_name, user_scans DESC"),
        (
            jobs.permission_report,
            "server_name, database_id, user_name, object_name, column_name, permission_name, "
            "permission_state, object_type",
        ),
    ],
)
def test_reports_have_expected_sort_order(spark, scrambled_data, job, order):
    report_df = job(spark, scrambled_data)
    sort_columns = order.replace(" DESC", "").split(", ")
    sorted_df = spark.sql(
        f"SELECT * FROM {{report}} ORDER BY {order}", report=report_df
    )
    assert collect_rows(report_df, *sort_columns) == collect_rows(
        sorted_df, *sort_columns
    )


@pytest.mark.parametrize(
    ("job", "options", "condition"),
    [
        (jobs.connection_counts, {"at_least": 3}, "connection_count >= 3"),
        (jobs.expensive_queries, {"top": 2}, "position <= 2"),
        (jobs.mail_status_report, {"listing": "Unsent"}, "listing = 'unsent'"),
        (
            jobs.fragmentation_advice,
            {"table": "INVOICE"},
            "lower(object_name) = 'invoice'",
        ),
        (jobs.role_membership, {"role": "WRITERS"}, "role_name = 'Writers'"),
        (jobs.sustained_counter_runs, {"min_samples": 5}, "samples >= 5"),
        (
            jobs.package_objects,
            {"object_type": "action", "public_only": True},
            "object_type = 'action' AND is_public",
        ),
    ],
)
def test_options_filter_report_rows(spark, usual_data, job, options, condition):
    full_df = job(spark, usual_data)
    filtered_df = job(spark, usual_data, **options)
    assert 0 < filtered_df.count() < full_df.count()
    assert_rows(filtered_df, full_df.filter(condition))


def test_index_usage_optionally_includes_heaps_views_and_system_databases(
    spark, tmp_path
):
    def make_indexed_object(database_id, object_type, index_id):
        index = dict(index_id=index_id, usage={})
        return dict(
            server_name="s", database_id=database_id, type=object_type, indexes=[index]
        )

    append_export_file(tmp_path, schemas.DATABASES, [])
    append_export_file(
        tmp_path,
        schemas.OBJECTS,
        [
            make_indexed_object(5, "U", 1),
            make_indexed_object(5, "U", 0),
            make_indexed_object(5, "V", 2),
            make_indexed_object(1, "U", 3),
        ],
    )
    for option, extra_index_id in {
        "heaps": 0,
        "views": 2,
        "system_databases": 3,
    }.items():
        report_df = jobs.index_usage(spark, str(tmp_path), **{option: True})
        assert_rows(report_df.select("index_id"), zip([1, extra_index_id]))


def test_overwriting_slow_trace_table_requires_replace(spark, small_data, tmp_path):
    jobs.slow_query_report(spark, small_data, work_dir=str(tmp_path))
    with pytest.raises(AlreadyExistsError):
        jobs.slow_query_report(spark, small_data, work_dir=str(tmp_path))
    jobs.slow_query_report(spark, small_data, replace=True, work_dir=str(tmp_path))
    assert (
        Table(spark, tmp_path / "slow_trace").read().dtypes
        == create_export_df(spark, schemas.TRACE).dtypes
    )


def test_log_search_defaults_to_entire_current_server_log(spark):
    log_sources = [(0, 1), (1, 1), (0, 2)]
    lines = [
        dict(line_id=n, archive=archive, kind=kind)
        for n, (archive, kind) in enumerate(log_sources)
    ]
    result_df = logs.error_log_search(
        create_export_df(spark, schemas.ERROR_LOG, *lines)
    )
    assert collect_rows(result_df, "line_id") == [(0,)]


def test_log_record_counts_resolve_commit_outside_lsn_range(spark):
    log = create_export_df(
        spark,
        schemas.PEOPLE_LOG,
        *(record(lsn, 1, op) for lsn, op in enumerate("IUUC")),
    )
    assert_rows(
        space.log_record_counts(log, 1, 2), [("central", "U", "committed", 2, 1, 1, 2)]
    )


def test_event_shred_reads_matching_files_and_quarantines_invalid_xml(spark, tmp_path):
    document = '<event name="e"><data name="a"><value>1</value></data></event>'
    # The second document is deliberately truncated.
    for documents in ([document, document[:-3], None], [document.replace("1", "2")]):
        rows = [
            dict(event_id=n, server_name="s", event_data=xml)
            for n, xml in enumerate(documents)
        ]
        append_export_file(tmp_path, schemas.EVENTS, rows)
    append_export_file(tmp_path, schemas.SERVERS, [])
    for _ in range(2):
        fields_df = jobs.event_shred(
            spark, str(tmp_path), "xe_*/*0.parquet", str(tmp_path)
        )
    assert_rows(fields_df, [(0, "s", None, "e", "a", "1")])
    quarantined_df = Table(spark, tmp_path / "unreadable_events").read()
    assert_rows(
        quarantined_df.select("event_id", "problem"), [(1, "malformed"), (2, "null")]
    )


def test_wide_event_table_supports_arbitrary_field_names(spark, tmp_path):
    field_names = [
        "a.b",
        "a b",
        "arg[0]",
        "`x`",
        "Duration",
        "duration",
        "event_id",
        "tsql_stack",
    ]
    fields_xml = "".join(
        f'<data name="{name}"><value>{n}</value></data>'
        for n, name in enumerate(field_names)
    )
    append_export_file(
        tmp_path,
        schemas.EVENTS,
        [dict(event_id=1, ts=at(), event_data=f"<e>{fields_xml}</e>")],
    )
    append_export_file(tmp_path, schemas.SERVERS, [])
    row = jobs.event_wide_report(spark, str(tmp_path), str(tmp_path)).first()
    assert (row.event_id, row.duration, row.field_columns) == (1, "5", 7)
    assert row.cells == sorted(f"{name}={n}" for n, name in enumerate(field_names[:-1]))
    assert set(field_names[:5]) < set(
        Table(spark, tmp_path / "wide_events").read().columns
    )

    split_report_df = jobs.event_wide_report(
        spark, str(tmp_path), str(tmp_path), columns_per_table=3
    )
    tables = [
        Table(spark, tmp_path / f"wide_events{suffix}") for suffix in ("", "_2", "_3")
    ]
    assert split_report_df.first() == row
    stored_fields = [
        name for table in tables for name in table.notes()["field_columns"]
    ]
    assert stored_fields == sorted(field_names[:-1])


def test_ring_buffer_summary_returns_only_root_attributes(spark):
    slot_attributes = {f"slot{n}": str(n) for n in range(300)}
    documents = [
        '<T xmlns="u" xmlns:p="v" p:count="007" note="" text=\'a&amp;"b\'><inner n="1"/></T>',
        "<T "
        + " ".join(f'{name}="{value}"' for name, value in slot_attributes.items())
        + "/>",
        '<T cut="off">',
        None,
    ]
    targets = [
        dict(target_name="Ring_Buffer", target_data=document) for document in documents
    ]
    file_target = dict(target_name="file", target_data='<T other="1"/>')
    event_sessions = [
        dict(name="SLOW", targets=[*targets, file_target, None]),
        dict(name="idle", targets=targets),
        None,
    ]
    summary_df = events.ring_buffer_summary(
        create_export_df(spark, schemas.SERVERS, dict(event_sessions=event_sessions)),
        "slow",
    )
    expected = {"count": "007", "note": "", "text": 'a&"b', **slot_attributes}
    assert_rows(summary_df.drop("server_name"), expected.items())


def test_head_blockers_and_deadlocks_are_detected_per_capture(spark):
    blocker_by_session = {
        51: 0,
        52: 51,
        53: 52,
        54: -2,
        55: 55,
        63: 61,
        61: 62,
        62: 63,
        60: 63,
    }
    rows = [
        dict(
            captured_at=at(),
            session_id=session_id,
            blocking_session_id=blocker_id,
            wait_ms=1,
        )
        for session_id, blocker_id in blocker_by_session.items()
    ]
    later_sample = dict(captured_at=at(1), session_id=51, blocking_session_id=53)
    samples_df = create_export_df(spark, schemas.SESSIONS, *rows, *rows, later_sample)
    head_blockers_df = blocking.head_blockers(samples_df).filter("NOT deadlocked")
    assert_rows(
        head_blockers_df.select(
            "session_id", "head_session_id", "depth", "blocked_by_head"
        ),
        [(52, 51, 1, 2), (53, 51, 2, 2), (54, -2, 1, 1), (51, 53, 1, 1)],
    )
    assert_rows(
        blocking.deadlock_cycles(samples_df), [("s", at(), 61, [61, 62, 63], 3, 3, 1)]
    )


def test_operation_progress_returns_null_for_nan_and_overflow(spark):
    request = dict(
        command="backup log",
        percent_complete=float("nan"),
        total_elapsed_time=300,
        estimated_completion_time=2**62,
    )
    samples_df = create_export_df(
        spark, schemas.SESSIONS, dict(captured_at=at(), session_id=1, request=request)
    )
    assert collect_rows(sessions.operation_progress(samples_df))[0][4:] == (
        None,
        Decimal("0.01"),
        None,
        None,
        None,
    )


def test_sustained_counter_run_spans_missing_samples_and_day_boundaries(
    spark, many_partitions
):
    values = [81, None, 95, float("nan"), 85, 80, 99, 99]
    samples = [
        dict(
            counter_name="% Processor Time",
            instance_name="",
            ts=at(hours=9 * n),
            value=value,
        )
        for n, value in enumerate(values)
    ]
    runs_df = counters.sustained_counter_runs(
        create_export_df(spark, schemas.COUNTERS, *samples, samples[-1])
    )
    assert [row[3:] for row in collect_rows(runs_df)] == [
        (at(), at(hours=36), 3, 81.0, 95.0)
    ]


def test_restore_chain_skips_backups_superseded_by_later_differential(
    spark, many_partitions
):
    backup_kinds = [
        "FULL",
        "LOG",
        "LOG",
        "DIFF",
        "LOG",
        "LOG",
        "DIFF",
        "LOG",
        "LOG",
        "FULL",
    ]
    backup_sets = [
        dict(
            backup_set_id=n,
            database_name="Db",
            kind=kind,
            is_copy_only=n // 10,
            finished_at=at(),
            position=n,
        )
        for n, kind in enumerate(backup_kinds, start=1)
    ]
    chain_df = backup_history.restore_chain(
        create_export_df(spark, schemas.BACKUP_SETS, *backup_sets), at()
    )
    assert_rows(
        chain_df.select("step", "position", "is_last"),
        [(1, 1, False), (2, 7, False), (3, 8, False), (4, 9, True)],
    )


def test_nested_role_deny_overrides_grants_until_revoked(spark):
    memberships = [
        dict(role_principal_id=role, member_principal_id=member)
        for role, member in [(10, 5), (11, 10), (10, 11)]
    ]
    database = dict(
        database_id=5,
        principals=[dict(principal_id=5, type="S")],
        role_members=memberships,
    )
    object_permissions = [
        dict(
            grantee_principal_id=grantee,
            minor_id=0,
            permission_name="SELECT",
            state_desc=state,
        )
        for grantee, state in [(5, "GRANT"), (0, "GRANT"), (11, "DENY")]
    ]
    revoke = dict(principal_id=11, permission_name="SELECT", action="REVOKE")
    objects_df = create_export_df(
        spark,
        schemas.OBJECTS,
        dict(database_id=5, object_id=1, permissions=object_permissions),
        dict(
            database_id=5,
            object_id=2,
            permissions=object_permissions,
            grant_log=[revoke],
        ),
    )
    access_df = permissions.effective_permissions(
        objects_df, create_export_df(spark, schemas.DATABASES, database)
    )
    assert_rows(
        access_df.select("object_id", "granted_by", "denied_by", "allowed"),
        [(1, 2, 1, False), (2, 2, 0, True)],
    )


def test_least_privilege_review_compares_grants_with_usage(spark):
    # The SIDs are dummy test values.
    accounts = [
        dict(principal_id=principal_id, name=name, type="S", sid=bytes([principal_id]))
        for principal_id, name in [(1, "owner"), (5, "Ann"), (6, "bo")]
    ]
    grants = [
        dict(
            grantee_principal_id=grantee,
            minor_id=0,
            permission_name=name,
            state_desc="GRANT",
        )
        for grantee, name in [(0, "SELECT"), (5, "EXECUTE")]
    ]
    executed_statements = [
        ("ANN", " -- update\n\tselect*from t"),
        ("ann", "SELECT 1"),
        ("bo", "Delete t"),
        ("bo", "select_all"),
        ("bo", "/* a comment */ SELECT 1"),
        ("owner", "DELETE t"),
    ]
    table_key = dict(database_id=5, object_id=1)
    trace_rows = [
        dict(
            table_key,
            row_id=n,
            event_class=12,
            start_time=at(n),
            login_name=login,
            text_data=sql_text,
        )
        for n, (login, sql_text) in enumerate(executed_statements)
    ]
    review_df = privileges.least_privilege_review(
        create_export_df(spark, schemas.TRACE, *trace_rows, *trace_rows),
        create_export_df(spark, schemas.SERVERS, dict(logins=accounts * 2)),
        create_export_df(
            spark, schemas.DATABASES, dict(database_id=5, principals=accounts)
        ),
        create_export_df(
            spark, schemas.OBJECTS, dict(table_key, type="U", permissions=grants)
        ),
    )
    assert_rows(
        review_df.drop(*schemas.OBJECT),
        [
            (5, "SELECT", 2, at(1), "needed"),
            (6, "SELECT", 0, None, "unused"),
            (6, "DELETE", 1, at(2), "unexplained"),
        ],
    )


def test_orphaned_users_are_remapped_by_name_or_explicit_mapping(spark):
    def make_accounts(**sids):
        # The SIDs are dummy test values.
        return [
            dict(name=name, type="S", sid=bytes([sid])) for name, sid in sids.items()
        ]

    servers_df = create_export_df(
        spark,
        schemas.SERVERS,
        dict(logins=make_accounts(SANDY=1, twin=2, Twin=3, new=4)),
    )
    users = make_accounts(sandy=11, twin=12, old=13, gone=14, fine=1, guest=0)
    databases_df = create_export_df(
        spark, schemas.DATABASES, dict(database_id=5, principals=users)
    )
    remapped_df = logins.remap_orphaned_principals(
        databases_df, servers_df, {"OLD": "New"}
    )
    assert_rows(
        logins.remap_report(remapped_df).select("user_name", "outcome", "new_sid"),
        [
            ("sandy", "remapped", "0x01"),
            ("twin", "ambiguous", "0x0C"),
            ("old", "remapped", "0x04"),
            ("gone", "no_login", "0x0E"),
        ],
    )
    assert_rows(
        logins.find_orphans(remapped_df, servers_df).select("name"),
        [("twin",), ("gone",)],
    )


def test_sa_login_is_scripted_only_when_requested_by_name(spark, tmp_path, caplog):
    # The password hash is a dummy test value.
    login = dict(
        name="sa",
        type="S",
        password_hash=b"\x01",
        default_database_name="m",
        is_disabled=1,
    )
    append_export_file(
        tmp_path, schemas.SERVERS, [dict(server_name="s", logins=[login])]
    )
    assert (
        jobs.login_scripts(spark, str(tmp_path)).isEmpty()
        and "No logins" in caplog.text
    )
    script = (
        jobs.login_scripts(spark, str(tmp_path), "SA", str(tmp_path)).first().script
    )
    assert script == (
        "CREATE LOGIN [sa] WITH PASSWORD = 0x01 HASHED, SID = 0x, DEFAULT_DATABASE = [m]; "
        "ALTER LOGIN [sa] DISABLE"
    )
    (file,) = tmp_path.glob("login_scripts/*/*.txt")
    assert file.read_text() == f"-- s\n{script};\n"
    with pytest.raises(NotFoundError):
        jobs.login_scripts(spark, str(tmp_path), "nobody")


def test_people_search_matches_any_supplied_argument(spark):
    def get_matching_ids(function_call):
        return sorted(
            people_id
            for (people_id,) in collect_rows(
                spark.sql(f"FROM {function_call} SELECT people_id")
            )
        )

    people_df = create_people_df(
        spark,
        (11, "a", "TAVÉRIN"),
        (21, "B", "taverin"),
        (32, "b", "Taverin "),
        (4, "b\u200b"),
    )
    register_people_search(people_df, "loose")
    register_people_search(people_df, "strict", ignore_accents=False)
    assert get_matching_ids("loose()") == []
    assert get_matching_ids("loose('Taverin')") == [11, 21]
    assert get_matching_ids("strict('Taverin')") == [21]
    assert get_matching_ids("loose(first_name => 'b', id_suffix => '21')") == [21, 32]
