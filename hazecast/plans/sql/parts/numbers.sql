SELECT *, list_transform(texts, lambda text:
              CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                    AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END) AS numbers
FROM $rows
