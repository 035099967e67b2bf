        field_value IS NULL OR CASE data_type
            WHEN 'INTEGER' THEN regexp_full_match(field_value, '-?[0-9]{1,18}')
            WHEN 'DECIMAL' THEN regexp_full_match(field_value, '-?[0-9]{1,18}(\.[0-9]{1,2})?')
            WHEN 'DATE' THEN regexp_full_match(field_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND field_value >= '0001' AND try_cast(field_value AS DATE) IS NOT NULL
            WHEN 'BOOLEAN' THEN field_value IN ('true', 'false')
            ELSE true END AS fits
