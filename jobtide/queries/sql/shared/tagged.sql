-- The rows of a source with the skills in their text, in dictionary order. DuckDB's patterns know
-- only ASCII and no lookahead, so the text is mapped to ASCII and a final lookahead made a group.
SELECT * EXCLUDE (ascii_text),
       (SELECT list(skill ORDER BY skill_ord)
        FROM skill_dictionary
        WHERE regexp_matches(ascii_text, regexp_replace(pattern, '\(\?=(.*)\\b$', '\\b(?:\1'), 'i')) AS skill_list
FROM (
    SELECT *,
           concat_ws(' ', title, description)
               .regexp_replace('\pZ', ' ', 'g')
               .regexp_replace('[^\x00-\x7F\pP\pS\pC]', '_', 'g') AS ascii_text
    FROM $source
)
