-- Every raw row with the instant of its stamp, null if the stamp is invalid.
SELECT *,
       CASE WHEN datetime >= '0001' AND regexp_full_match(datetime,
  '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{3})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))')
            THEN TRY_CAST(datetime AS TIMESTAMPTZ) END AS ts
FROM readings
