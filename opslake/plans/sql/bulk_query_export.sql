SELECT row_number() OVER (
           ORDER BY people_id, fname, lname, address1, city, state, zip, country, phone)::INT
               AS position,
       *
FROM people QUALIFY position <= 100
