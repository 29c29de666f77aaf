SELECT DISTINCT prompt_id, pattern_name, ids[1] AS task_id
FROM (
    SELECT prompt_id, 'issue_number' AS pattern_name, list_distinct(regexp_extract_all(prompt, '#([0-9]+)', 1)) AS ids
    FROM user_prompts
    UNION ALL
    SELECT prompt_id, 'gh_key', list_distinct(regexp_extract_all(prompt, 'gh-[0-9]+')) FROM user_prompts
)
WHERE len(ids) = 1
