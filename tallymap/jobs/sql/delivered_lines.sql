-- Every archived line without its carriage return: its size, and its clean fields unless it is undecodable.
WITH cut AS (
    SELECT folder, file_name, CASE WHEN line_bytes[-1:] = '\x0D'::BLOB THEN line_bytes[:-2] ELSE line_bytes END AS bytes
    FROM extract_lines
)
SELECT folder, file_name, octet_length(bytes) AS size,
    [replace(trim(nullif(cell, ''), ' '), '"', '') FOR cell IN string_split(try(decode(bytes)), chr(9))] AS fields
FROM cut
