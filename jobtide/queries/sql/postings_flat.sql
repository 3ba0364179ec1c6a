SELECT * FROM flat_postings
