WITH RECURSIVE keyed AS (
    SELECT transcript_path, uuid FROM {{parsed_lines}} WHERE uuid <> ''
), links AS (
    SELECT DISTINCT a.transcript_path, b.transcript_path AS other FROM keyed a JOIN keyed b USING (uuid)
), reachable AS (
    SELECT DISTINCT transcript_path, transcript_path AS reached FROM transcript_lines
    UNION
    SELECT r.transcript_path, other FROM reachable r JOIN links ON links.transcript_path = r.reached
), members AS (
    SELECT transcript_path, min(reached) AS family_id FROM reachable GROUP BY transcript_path
), families AS (
    SELECT family_id, count(DISTINCT transcript_path) AS family_files, count(DISTINCT uuid) AS family_uuids,
        count(uuid) - family_uuids AS family_copies
    FROM members LEFT JOIN keyed USING (transcript_path)
    GROUP BY family_id
)
SELECT * FROM members JOIN families USING (family_id)
