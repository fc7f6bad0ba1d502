WITH articles AS (
    SELECT 'people' AS article, count(*) AS row_count, count(DISTINCT people_id) AS distinct_ids,
           sum(strlen(concat(fname, lname, address1, city, state, zip, country, phone))) AS bytes
    FROM people
    UNION ALL
    SELECT 'phone_book', count(*), count(DISTINCT people_id),
           sum(strlen(concat(lname, fname, phone)))
    FROM people WHERE phone IS NOT NULL
)
SELECT unnest(['east', 'north', 'west']) AS subscriber, article, row_count, distinct_ids,
       coalesce(bytes, 0)::BIGINT AS text_bytes
FROM articles
