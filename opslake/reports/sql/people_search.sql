SELECT * FROM people
WHERE lower(strip_accents(lname)) = 'taverin' OR lower(strip_accents(fname)) = 'ilvet'
    OR ends_with(people_id::VARCHAR, '10000001')
