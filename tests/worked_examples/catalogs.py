"""Test cases for event catalog, index, storage, login and policy jobs."""

from opslake.sources.schemas import DATABASES, OBJECTS, SERVERS, STATISTICS, TRACE
from tests.worked_examples import Example, rows

PACKAGES = rows("guid name module_address", ("p", "engine", b"1"), ("q", "os", None))
MODULES = rows("name base_address", ("a", b"1"), ("b", None))
WAITS = rows(
    "name object_type package_guid", ("wait", "event", "p"), ("wait", "event", "q")
)
TABLE = dict(database_id=5, object_id=1, name="T", type="U")
COLUMNS = rows("column_id name", (1, "A"), (2, "b c"), (3, "D"))
AUTO_SHRINK, OFFLINE = 4194304, 512


def index(index_id, keys=(), included=(), **attrs):
    ordinals = [*zip(keys, range(1, 9)), *((column, 0) for column in included)]
    return dict(
        index_id=index_id,
        index_columns=rows("column_id key_ordinal", *ordinals),
        **attrs,
    )


def make_index(index_id, *row_counts):
    return dict(
        index_id=index_id, partitions=[dict(row_count=count) for count in row_counts]
    )


EXAMPLES = {
    "package_modules": Example(
        {SERVERS: [dict(xe_packages=PACKAGES, modules=MODULES)]},
        "package_name module_name",
        [("engine", "a")],
    ),
    "event_fields": Example(
        {
            SERVERS: [
                dict(
                    xe_packages=PACKAGES,
                    xe_objects=[
                        *WAITS,
                        dict(name="wait", object_type="action", package_guid="p"),
                    ],
                    xe_columns=rows(
                        "name object_name", ("kind", "wait"), ("other", "Wait")
                    ),
                )
            ]
        },
        "package_name event_field",
        [("engine", "kind"), ("os", "kind")],
    ),
    "event_channels": Example(
        {
            SERVERS: [
                dict(
                    xe_packages=PACKAGES,
                    xe_objects=[
                        *WAITS,
                        dict(name="mute", object_type="event", package_guid="p"),
                    ],
                    xe_columns=rows(
                        "name type_name column_value",
                        *[
                            ("CHANNEL", "ch", "2"),
                            ("CHANNEL", "ch", "02"),
                            ("KEYWORD", "kw", "2"),
                        ],
                        object_name="wait",
                        object_package_guid="p",
                        type_package_guid="q",
                    ),
                    xe_maps=rows(
                        "name map_value object_package_guid",
                        *[
                            ("ch", "Debug", "p"),
                            ("kw", "locks", "q"),
                            ("kw", "foreign", "p"),
                        ],
                        map_key=2,
                    ),
                )
            ]
        },
        "package_name channel keyword",
        [("engine", "Debug", "locks"), ("os", "Debug", None)],
    ),
    "session_definition": Example(
        {
            SERVERS: [
                dict(
                    event_sessions=rows(
                        "name actions",
                        *[
                            ("Database Size", ["a", "a", "b"]),
                            ("database size", []),
                            ("x", ["a"]),
                        ],
                        events=[dict(name="grow")],
                        targets=[dict(target_name="file")],
                    )
                )
            ]
        },
        "session_name event_name action_name target_name",
        [("Database Size", "grow", action, "file") for action in "aab"],
    ),
    "trace_event_mapping": Example(
        {
            SERVERS: [
                dict(
                    trace_events=rows(
                        "name mapped",
                        *[("Old", [dict(xe_event_name="new")] * 2), ("Unmapped", [])],
                        column_ids=[1, 2, 3],
                    ),
                    trace_columns=rows(
                        "trace_column_id name xe_actions",
                        *[
                            (1, "RowsCompleted", ["x", "x", "y"]),
                            (2, "COMPLETED"),
                            (3, "Started"),
                        ],
                        (4, "completed elsewhere"),
                    ),
                )
            ]
        },
        "event_class xe_event_name trace_column_id xe_action_name",
        [("Old", "new", 1, "x"), ("Old", "new", 1, "y"), ("Old", "new", 2, None)],
    ),
    "message_search": Example(
        {
            SERVERS: [
                dict(
                    messages=rows(
                        "severity", [10], [16], [17], [26], [], description="SHIPPING"
                    )
                    + rows("severity description", (10, "ship"), (10, None))
                )
            ]
        },
        "severity severity_class",
        [(10, "information"), (16, "user"), (17, "system"), (26, None), (None, None)],
    ),
    "redundant_indexes": Example(
        {
            OBJECTS: [
                dict(
                    TABLE,
                    indexes=[
                        *[index(2, [1, 2]), index(3, [1, 2]), index(4, [1], [2])],
                        *[index(5, [1], [3]), index(6, [2]), index(7, [1])],
                    ],
                )
            ],
            STATISTICS: [
                dict(TABLE, index_flags=rows("index_id is_unique", (7, 1), (4, 0)))
            ],
        },
        "index_id covered_by_index_id",
        [(3, 2), (4, 2)],
    ),
    "unused_indexes": Example(
        {
            OBJECTS: [
                dict(
                    TABLE,
                    indexes=[
                        index(0),
                        index(2),
                        index(2, usage={}),
                        index(3),
                        index(3),
                    ],
                ),
                dict(
                    TABLE, database_id=6, indexes=[index(3, usage=dict(user_seeks=1))]
                ),
                dict(TABLE, object_id=2, type="V", indexes=[index(9)]),
            ]
        },
        "database_id index_id",
        [(5, 0), (5, 3), (5, 3)],
    ),
    "index_key_listing": Example(
        {
            OBJECTS: [
                dict(
                    TABLE,
                    table_columns=COLUMNS,
                    indexes=[index(0), index(1, [2, 9, 1]), index(2, included=[3, 1])],
                )
            ]
        },
        "index_id key_columns included_columns",
        [(1, "b c, A", None), (2, None, "A, D")],
    ),
    "missing_index_advice": Example(
        {
            OBJECTS: [
                dict(TABLE, table_columns=COLUMNS, indexes=[index(2, [1, 3, 2])])
            ],
            TRACE: rows(
                "row_id filter_cols select_cols duration",
                *[(1, ["D", "a"], [], 99), (2, ["A"], [], 99), (3, [None], ["a"], 99)],
                *[(4, ["D", "d"], ["z", "D"], 5), (5, ["d"], ["A"], None)],
                *[(6, ["b c", "a"], None, 5), (7, ["a", "b c"], [], 1)],
                database_id=5,
                object_id=1,
            ),
        },
        "key_columns include_columns statements total_duration advice_rank",
        [
            (["d"], ["a", "z"], 2, 5, 1),
            (["b c", "a"], [], 1, 5, 1),
            (["a", "b c"], [], 1, 1, 3),
        ],
    ),
    "empty_tables": Example(
        {
            OBJECTS: rows(
                "name indexes",
                ("empty", [make_index(1, 0, None), make_index(2, 9)]),
                ("half", [make_index(0, 0, 1)]),
                ("unknown", [make_index(0, None)]),
                ("bare", []),
            )
        },
        "table_name records",
        [("empty", 0)],
    ),
    "database_space_report": Example(
        {
            DATABASES: [
                dict(database_id=1),
                dict(
                    database_id=5,
                    files=rows(
                        "kind size_pages used_pages growth",
                        ("ROWS", 192, 1, "8 MB"),
                        ("LOG", 128, 32, "10%"),
                        ("LOG", 128, None, "10%"),
                    ),
                ),
            ]
        },
        "data_mb log_mb log_used_percent growth_settings",
        [(0.0, 0.0, None, []), (1.5, 2.0, 25.0, ["10%", "8 MB"])],
    ),
    "growth_setting_review": Example(
        {
            DATABASES: [
                dict(
                    database_id=5,
                    name="Sales",
                    files=rows(
                        "logical_name growth",
                        *zip("aabcde", ["10%", "10%", "63 MB", "64 MB", "none", None]),
                    ),
                )
            ],
            TRACE: rows(
                "row_id file_name",
                *enumerate([*"aabcde", "dropped", None]),
                event_class=92,
                database_id=5,
                integer_data=64,
            ),
        },
        "database_name logical_name growths grown_mb advice",
        [
            ("Sales", "a", 2, 1.0, "use_fixed_step"),
            ("Sales", "b", 1, 0.5, "use_larger_step"),
            ("Sales", "c", 1, 0.5, "presize"),
            ("Sales", "d", 1, 0.5, "enable_growth"),
            *(
                ("Sales", name, 1, 0.5, "check_setting")
                for name in ("e", "dropped", None)
            ),
        ],
    ),
    "log_segment_report": Example(
        {
            DATABASES: rows(
                "database_id files",
                (5, rows("kind segments", ("LOG", [2, 0, 2]), ("ROWS", [2]))),
                (6, None),
            ),
            TRACE: rows(
                "row_id integer_data",
                *enumerate([0, 8192, 8193, 131_072, 131_073]),
                event_class=93,
                database_id=5,
            ),
        },
        "segments active_segments growth_count implied_segments",
        [(3, 2, 4, 4 + 8 + 8 + 16), (0, 0, 0, 0)],
    ),
    "login_inventory": Example(
        {
            SERVERS: [
                dict(
                    logins=rows(
                        "name type sid",
                        ("sa", "S", b"\x0a"),
                        ("ann", "U"),
                        ("dba", "R"),
                    )
                )
            ],
            DATABASES: rows(
                "database_id principals",
                (5, rows("name sid", ("dbo", b"\x0a"), ("twin", b"\x0a"), ["ann"])),
                (6, rows("name sid", ("sa", b"\x0a\x00"))),
            ),
        },
        "login_name sid mapped_databases",
        [("sa", "0x0A", 1), ("ann", None, 0)],
    ),
    "failover_orphans": Example(
        {
            SERVERS: rows(
                "server_name logins",
                ("s", rows("name sid", ("moved", b"2"), ("renamed", b"3"), type="S")),
                (
                    "standby",
                    rows("name sid", ("fine", b"1"), ("MOVED", b"9"), type="S"),
                ),
            ),
            DATABASES: [
                dict(
                    name="Sales",
                    principals=rows(
                        "name sid",
                        *[
                            ("fine", b"1"),
                            ("moved", b"2"),
                            ("left", b"3"),
                            ("lost", b"4"),
                        ],
                        ("guest", b"\x00"),
                        type="S",
                    ),
                ),
                dict(
                    server_name="standby",
                    ship_secondary=dict(primary_server="S", primary_database="sales"),
                ),
            ],
        },
        "user_name remedy",
        [("moved", "remap"), ("left", "transfer_login"), ("lost", "no_login")],
    ),
    "autoshrink_violations": Example(
        {
            SERVERS: rows("server_name product_version", ("s", "11.0"), ("old", "8.0")),
            DATABASES: rows(
                "server_name database_id status is_auto_shrink_on state_desc",
                *[
                    ("s", 4, 0, 1, "ONLINE"),
                    ("s", 5, 0, 1, "online"),
                    ("s", 6, AUTO_SHRINK, 1),
                ],
                *[("old", 7, AUTO_SHRINK), ("old", 8, AUTO_SHRINK + OFFLINE)],
                ("unknown", 9, AUTO_SHRINK),
            ),
        },
        "database_id rule",
        [(5, "catalog_flag"), (7, "status_bits"), (9, "status_bits")],
    ),
    "naming_violations": Example(
        {
            OBJECTS: rows(
                "name",
                ["USP_Load"],
                ["uspXLoad"],
                [" usp_a"],
                type="P",
                is_ms_shipped=0,
            )
            + rows("name type is_ms_shipped", ("sp_who", "P", 1), ("orders", "U", 0))
        },
        "object_name",
        [("uspXLoad",), (" usp_a",)],
    ),
}
