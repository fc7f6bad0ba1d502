SELECT unnest(['first', 'second']) AS label, row_id, 'PADPADPADPADPADPADPA' AS filler
FROM (SELECT row_number() OVER () AS row_id FROM people)
