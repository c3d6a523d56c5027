WITH checked AS (
    SELECT
        'album_lines' AS source_table,
        line_id,
        file_name,
        CASE
            WHEN raw_line = '' THEN 'blank'
            WHEN len(f) < 10 THEN 'too_few_fields'
            WHEN f[1] = '' THEN 'missing_id'
            WHEN NOT regexp_full_match(f[1], '( *[+-]?[0-9]{1,18} *)?')
                OR NOT regexp_full_match(f[2], '( *[+-]?[0-9]{1,18} *)?')
                OR NOT regexp_full_match(f[5], '( *[+-]?[0-9]{1,9} *)?')
                OR NOT regexp_full_match(f[6], '( *[+-]?[0-9]{1,9} *)?')
                OR NOT regexp_full_match(f[7], '( *[+-]?[0-9]{1,18} *)?')
                OR NOT regexp_full_match(f[8], '( *[+-]?[0-9]{1,18}([.][0-9]+)? *)?')
                OR NOT regexp_full_match(f[9], '( *[+-]?[0-9]{1,18}([.][0-9]+)? *)?')
                OR NOT regexp_full_match(f[10], '( *[+-]?[0-9]{1,18}([.][0-9]+)? *)?')
                THEN 'bad_number'
            WHEN len(f) > 10 THEN 'surplus_fields'
        END AS reason
    FROM (SELECT *, string_split(raw_line, ',') AS f FROM album_lines)
    UNION ALL
    SELECT
        'artist_lines' AS source_table,
        line_id,
        file_name,
        CASE
            WHEN raw_line = '' THEN 'blank'
            WHEN len(f) < 9 THEN 'too_few_fields'
            WHEN f[1] = '' THEN 'missing_id'
            WHEN NOT regexp_full_match(f[1], '( *[+-]?[0-9]{1,18} *)?')
                OR NOT regexp_full_match(f[5], '( *[+-]?[0-9]{1,9} *)?')
                THEN 'bad_number'
            WHEN len(f) > 9 THEN 'surplus_fields'
        END AS reason
    FROM (SELECT *, string_split(raw_line, ',') AS f FROM artist_lines)
    UNION ALL
    SELECT
        'tweet_lines',
        line_id,
        file_name,
        CASE
            WHEN raw_line = '' THEN 'blank'
            WHEN len(f) < 2 THEN 'too_few_fields'
            WHEN len(f) > 2 THEN 'surplus_fields'
        END
    FROM (SELECT *, string_split(raw_line, chr(9)) AS f FROM tweet_lines)
)
SELECT * FROM checked WHERE reason IS NOT NULL
