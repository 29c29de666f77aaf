SELECT api_user_id, day_text, * EXCLUDE (api_user_id, day_text, page_id, place, user_name, ext_id, ts, model)
FROM {{productivity_rows}}
QUALIFY row_number() OVER (PARTITION BY api_user_id, day_text ORDER BY pulled_at DESC, page_id DESC, place DESC) = 1
