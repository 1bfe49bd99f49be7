WITH readings AS (
    SELECT
        row_seq,
        if(regexp_full_match(bare, '\d\d.\d\d.\d{4}') AND bare NOT LIKE '%0000', bare, NULL) AS short,
        [
            as_time,
            try_strptime(short, '%d/%m/%Y'),
            try_strptime(short, '%m/%d/%Y'),
            try_strptime(short, '%d.%m.%Y')
        ]::DATE[] AS days
    FROM cells
    WHERE column_name = 'dob'
)
SELECT
    row_seq,
    coalesce(days[1], days[2], days[3], days[4]) AS dob,
    CASE WHEN dob IS NOT NULL
        THEN ['ISO', 'DD/MM/YYYY', 'MM/DD/YYYY', 'DD.MM.YYYY'][list_position(days, dob)]
    END AS layout,
    list_unique(days) > 1 AS is_ambiguous
FROM readings
