-- Each line that isn't blank, as its unquoted values. `number` is 1 for a file's header.
WITH decoded AS (
    SELECT file_name, line_id,
        array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(line_bytes), '..')], '') AS line
    FROM extract_lines
)
SELECT
    file_name,
    row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS number,
    [
        if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all(';' || line, ';("(?:[^"]|"")*"|[^;]*)', 1)
    ] AS cells
FROM decoded
WHERE regexp_matches(line, '[^ ]')
