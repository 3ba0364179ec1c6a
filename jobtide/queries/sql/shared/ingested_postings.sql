SELECT * FROM tagged__first_unstored_records
