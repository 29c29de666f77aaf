SELECT ext_id, page_id, 'daily:' || day_text AS session_id,
    * EXCLUDE (ext_id, page_id, place, user_name, pulled_at, api_user_id, day_text)
FROM {{productivity_rows}}
QUALIFY row_number() OVER (PARTITION BY ext_id ORDER BY page_id, place) = 1
