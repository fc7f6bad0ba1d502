"""Expose people search as a SQL table-valued function."""

from pyspark.sql import DataFrame

from opslake.functions import quote_identifier


def _case_insensitive_equals_sql(left: str, right: str) -> str:
    return f"lower({left}) = lower({right})"


def _accent_insensitive_equals_sql(left: str, right: str) -> str:
    # The collation also ignores invisible characters, so compare non-combining character counts too.
    collated = [f"collate({operand}, 'UNICODE_CI_AI')" for operand in (left, right)]
    char_counts = [rf"regexp_count({operand}, r'\PM')" for operand in (left, right)]
    return f"({' = '.join(collated)} AND {' = '.join(char_counts)})"


def register_people_search(
    people: DataFrame, name: str, ignore_accents: bool = True
) -> None:
    """Register a temporary table function `name(last_name, first_name, id_suffix)` over `people`.

    All SQL arguments are optional, and a row is returned if it matches any supplied argument. Name
    matching is case-insensitive, and also accent-insensitive unless `ignore_accents` is False:

        SELECT * FROM find_people(last_name => 'Taverin')
    """
    equals_sql = (
        _accent_insensitive_equals_sql
        if ignore_accents
        else _case_insensitive_equals_sql
    )
    view_name = quote_identifier(f"{name}_rows")
    people.createOrReplaceTempView(view_name)
    people.sparkSession.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {quote_identifier(name)}(
            last_name STRING DEFAULT NULL,
            first_name STRING DEFAULT NULL,
            id_suffix STRING DEFAULT NULL)
        RETURNS TABLE
        RETURN SELECT * FROM {view_name}
        WHERE {equals_sql("lname", "last_name")}
            OR {equals_sql("fname", "first_name")}
            OR endswith(CAST(people_id AS STRING), id_suffix)
        """)
