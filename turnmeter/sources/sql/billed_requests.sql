-- Every billed request once, as it first landed.
SELECT * FROM {{billing_rows}} QUALIFY row_number() OVER (PARTITION BY ext_id ORDER BY page_id, place) = 1
