"""Test cases for backup history, replica, fleet health and people table jobs."""

from opslake.sources.schemas import (
    BACKUP_SETS,
    DATABASES,
    ERROR_LOG,
    OBJECTS,
    PEOPLE,
    PEOPLE_LOG,
    SERVERS,
    SESSIONS,
    TRACE,
)
from tests.datasets import at, record
from tests.worked_examples import Example, rows

SECONDS_PER_DAY = 86_400
HISTORY = {
    DATABASES: rows(
        "database_id name recovery_model_desc",
        (1, "Master", "FULL"),
        (5, "Sales", "full"),
        (6, "New", "FULL"),
        (7, "Loads", "BULK_LOGGED"),
    ),
    BACKUP_SETS: rows(
        "backup_set_id database_name kind finished_at position is_copy_only",
        (1, "sales", "LOG", at(days=-9), 1),
        (2, "SALES", "FULL", at(), 2),
        (3, "sales", "LOG", at(days=6), 3),
        (4, "sales", "FULL", at(days=6.5), 4, 1),
        (5, "new", "FULL", None, None),
        (6, "Gone]", "FULL", at(), 1),
        is_copy_only=0,
        device="it's.bak",
    ),
}
MIRRORS = {
    DATABASES: rows(
        "name mirroring",
        *zip(
            "abcd",
            rows(
                "guid state state_desc safety_level_desc",
                ("g", 4, "Synchronized", "full"),
                ("g", 0, "SUSPENDED", "OFF"),
                (None, 4, "SYNCHRONIZED", "FULL"),
                ("g", None, None, None),
                role_desc="principal",
            ),
        ),
    )
}
FAMILY = {
    PEOPLE: rows(
        "people_id fname zip",
        (2**31, "é", "0123456789  "),
        (None, "É", " 0123456789"),
        (1, "", None),
        (1, "a\t\\N\n", None),
    )
}
FRAGMENTED = rows("avg_fragmentation_in_percent", [30], [31])
UNUSED_COLUMNS = ("address1", "city", "country", "lname", "phone", "state")

EXAMPLES = {
    "latest_backup": Example(
        HISTORY,
        "database_name backup_set_id backup_missing",
        [
            ("Master", None, True),
            ("Sales", 4, False),
            ("New", 5, True),
            ("Loads", None, True),
        ],
    ),
    "restore_scripts": Example(
        HISTORY,
        "step statement",
        [
            (
                1,
                "RESTORE DATABASE [Sales] FROM DISK = N'it''s.bak' WITH FILE = 2, NORECOVERY",
            ),
            (2, "RESTORE LOG [Sales] FROM DISK = N'it''s.bak' WITH FILE = 3, RECOVERY"),
            (
                1,
                "RESTORE DATABASE [Gone]]] FROM DISK = N'it''s.bak' WITH FILE = 1, RECOVERY",
            ),
        ],
    ),
    "recovery_model_report": Example(
        HISTORY,
        "database_name last_log_backup log_is_piling_up",
        [("Sales", at(days=6), False), ("New", None, True), ("Loads", None, True)],
    ),
    "replica_readiness": Example(
        HISTORY,
        "database_id last_full_backup verdict",
        [
            (5, at(), "ready"),
            (6, None, "needs_full_backup"),
            (7, None, "needs_full_recovery"),
        ],
    ),
    "data_loss_exposure": Example(
        HISTORY,
        "database_id recovery_points exposure_seconds longest_gap_seconds",
        [
            (5, 2, SECONDS_PER_DAY, 6 * SECONDS_PER_DAY),
            (6, 0, None, None),
            (7, 0, None, None),
        ],
    ),
    "backup_contents": Example(
        {
            BACKUP_SETS: rows(
                "backup_set_id media_id files",
                (
                    1,
                    1,
                    rows(
                        "logical_name size_bytes",
                        ("b", 5),
                        ("B", None),
                        (None, 1),
                        ("b", 5),
                    ),
                ),
                (2, 1),
                (3, 2, []),
            )
        },
        "file_count total_bytes logical_names media_sets media_bytes",
        [(4, 11, ["B", "b", "b"], 2, 11), (0, 0, [], 2, 11), (0, 0, [], 1, 0)],
    ),
    "shipping_status": Example(
        {
            DATABASES: rows(
                "name",
                ["Sales"],
                ["Alone"],
                ship_primary=dict(
                    last_backup_date=at(), last_backup_file=r"D:\out\A.trn"
                ),
            )
            + rows(
                "server_name ship_secondary",
                *zip(
                    ("east", "west"),
                    rows(
                        "last_restored_date last_restored_file",
                        *[(at(1.5), "a.TRN"), (None, None)],
                        primary_server="S",
                        primary_database="SALES",
                    ),
                ),
            )
        },
        "primary_database secondary_server backup_age_seconds lag_seconds in_sync",
        [
            ("Sales", "east", 7 * SECONDS_PER_DAY, -1, True),
            ("Sales", "west", 7 * SECONDS_PER_DAY, None, False),
            ("Alone", None, 7 * SECONDS_PER_DAY, None, False),
        ],
    ),
    "mirror_status": Example(
        MIRRORS,
        "database_name is_mirrored is_synchronous is_asynchronous is_synchronized",
        [
            ("a", True, True, False, True),
            ("b", True, False, True, False),
            ("c", *[False] * 4),
        ],
    ),
    "mirror_commands": Example(
        MIRRORS,
        "command",
        [
            (
                f"ALTER DATABASE [{name}] SET PARTNER {action}; PRINT '[{name}] has {message}.';",
            )
            for name, action, message in (
                ("a", "SAFETY OFF", "been set to asynchronous mirroring mode"),
                ("a", "SUSPEND", "had mirroring paused"),
                ("a", "FAILOVER", "been manually failed over"),
                ("b", "SAFETY FULL", "been set to synchronous mirroring mode"),
                ("b", "RESUME", "had mirroring resumed"),
            )
        ],
    ),
    "mirror_transport": Example(
        {
            SERVERS: rows(
                "server_name endpoints mirror_connections",
                ("both", rows("name", "e", "f"), rows("principal_name", "p")),
                ("one", [], rows("principal_name", "q")),
                ("neither", [None]),
            )
        },
        "server_name endpoint_name principal_name",
        [("both", "e", "p"), ("both", "f", "p"), ("one", None, "q")],
    ),
    "fleet_health_summary": Example(
        {
            **HISTORY,
            SERVERS: rows("server_name", ["s"], ["quiet"]),
            OBJECTS: [dict(indexes=[dict(partitions=FRAGMENTED)])],
            TRACE: rows("row_id event_class", (1, 92), (2, 93), (3, 94)),
            ERROR_LOG: rows(
                "line_id kind severity", (1, 1, 17), (2, 1, 16), (3, 2, 17)
            ),
            SESSIONS: rows(
                "captured_at session_id blocking_session_id",
                *[
                    (at(), 1, 2),
                    (at(), 2, -2),
                    (at(), 3, 3),
                    (at(), 4, 0),
                    (at(1), 1, 2),
                ],
            ),
        },
        "*",
        [("s", 3, 2, 1, 2, 1, 2), ("quiet", 0, 0, 0, 0, 0, 0)],
    ),
    "open_transactions": Example(
        {
            PEOPLE_LOG: [
                *[record(1, 1, "I", 1, ts=at(5)), record(2, 1, "D", 1)],
                *[record(3, 2, "I", 2), record(4, 2, "R"), record(5, 3, "C")],
            ]
        },
        "txn_id changes first_lsn open_seconds",
        [(1, 2, 1, 7 * SECONDS_PER_DAY)],
    ),
    "column_violations": Example(
        FAMILY,
        "column_name violation bad_value value_length",
        [
            ("people_id", "out_of_range", "2147483648", None),
            ("people_id", "null", None, None),
            ("zip", "too_long", " 0123456789", 11),
        ],
    ),
    "column_statistics": Example(
        FAMILY,
        "column_name null_count distinct_count density mean_bytes max_bytes",
        [
            ("people_id", 1, 2, 0.5, 8.0, 8),
            ("fname", 0, 3, 1 / 3, 2.25, 5),
            ("zip", 2, 2, 0.5, 11.5, 12),
            *((name, 4, 0, None, None, None) for name in UNUSED_COLUMNS),
        ],
    ),
    "key_candidates": Example(
        FAMILY,
        "key_rank column_name",
        list(enumerate(("fname", "people_id", "zip", *UNUSED_COLUMNS), start=1)),
    ),
    "bulk_query_export": Example(
        FAMILY,
        "position people_id fname zip",
        [(1, 1, "", None), (2, 1, "a\t\\N\n", None), (3, 2**31, "é", "0123456789  ")],
        options={"top": 3},
    ),
}
