-- Every block of every line's content list.
WITH blocks AS (
    SELECT * EXCLUDE (raw_line), unnest(json_extract(j, '$.message.content[*]')) AS block,
        unnest(range(len(json_extract(j, '$.message.content[*]'))))::INT AS block_index
    FROM {{parsed_lines}}
    WHERE json_type(j, '$.message.content') = 'ARRAY'
)
SELECT *, block ->> '$.type' AS block_type,
    coalesce(json_extract(block, '$.is_error')::VARCHAR = 'true', false) AS failed,
    (row_number() OVER (PARTITION BY transcript_path, line_no, block ->> '$.type' ORDER BY block_index) - 1)::INT AS type_index
FROM blocks
