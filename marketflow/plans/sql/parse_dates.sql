SELECT seq,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?')
            THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS day,
       coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?')
                AND TRY_CAST(substr(date, 1, 10) AS DATE) IS NOT NULL, false) AS ok
FROM bar_feed
