-- The cleaned rows of the newest route report per branch and date, unless a measure is junk.
SELECT coalesce(routename, '0') AS routename, coalesce(eventname, '0') AS eventname,
       coalesce(wocount, 0) AS wocount, measures[1] AS amountbilled, measures[2] AS prodvalue,
       branch, file_date
FROM (
    SELECT *, [
        CASE WHEN regexp_full_match(lower(trim(coalesce(m, ''), ' ')),
                                    '|na|n/a|#n/a|null|nan|[+-]?inf(inity)?') THEN 0::DOUBLE
             WHEN regexp_full_match(m, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
              AND isfinite(try_cast(m AS DOUBLE)) THEN try_cast(m AS DOUBLE) END
        FOR m IN [amountbilled, prodvalue]] AS measures
    FROM route_work_rows
    QUALIFY file_name = max(file_name) OVER (PARTITION BY branch, file_date)
)
QUALIFY min(list_count(measures)) OVER (PARTITION BY branch, file_date) = 2
