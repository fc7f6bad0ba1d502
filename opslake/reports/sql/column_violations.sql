SELECT people_id, 'people_id' AS column_name,
       if(people_id IS NULL, 'null', 'out_of_range') AS violation,
       people_id::VARCHAR AS bad_value, NULL::INT AS value_length
FROM people WHERE TRY_CAST(people_id AS INT) IS NULL
UNION ALL
SELECT people_id, column_name, 'too_long', value, length(rtrim(value, ' '))::INT AS value_length
FROM people
    UNPIVOT (value FOR column_name IN (fname, lname, address1, city, state, zip, country, phone))
WHERE value_length > MAP {'fname': 20, 'lname': 20, 'address1': 100, 'city': 50, 'state': 50,
                          'zip': 10, 'country': 50, 'phone': 20}[column_name]
