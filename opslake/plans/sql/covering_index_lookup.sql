SELECT * FROM people WHERE lower(lname) = 'quillane'
