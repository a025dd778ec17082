SELECT stg_row_id, person_id FROM person WHERE stg_row_id IS NOT NULL
