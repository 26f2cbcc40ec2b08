-- Every date text of the tables, read as a feed date (iso_at) and as a stored date (stored_at).
WITH texts AS (
    SELECT transaction_date AS date_text FROM stored_transactions
    UNION SELECT transaction_date FROM staged_transactions
    UNION SELECT transaction_date FROM transaction_feed
    UNION SELECT transaction_date FROM refund_lines
), stripped_texts AS (
    SELECT date_text, regexp_replace(date_text, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS stripped
    FROM texts
), halves AS (
    SELECT *, regexp_extract(
        stripped,
        '^([0-9/.-]+)(?:[T ](\d\d):(\d\d)(?::(\d\d)(?:\.(\d{1,9}))?)?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?$',
        ['d', 'h', 'm', 's', 'f']) AS p
    FROM stripped_texts
), numbers AS (
    SELECT date_text, stripped,
           regexp_full_match(p.d, '\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d{4}\.\d\d\.\d\d|\d{8}') AS is_iso,
           regexp_full_match(p.d, '\d\d?/\d\d?/\d{4}') AS is_slashed,
           try_cast(regexp_replace(p.d, '\D', '', 'g') AS BIGINT) AS digits,
           try_cast(string_split(p.d, '/') AS BIGINT[]) AS parts,
           ('0' || p.h)::INT AS h, ('0' || p.m)::INT AS m, ('0' || p.s)::INT AS s, rpad(p.f, 6, '0')::INT AS micros
    FROM halves
), days AS (
    SELECT *, CASE WHEN is_iso THEN [digits // 10000, digits // 100 % 100, digits % 100]
                   WHEN is_slashed AND parts[1] > 12 THEN [parts[3], parts[2], parts[1]]
                   WHEN is_slashed THEN [parts[3], parts[1], parts[2]] END AS ymd
    FROM numbers
)
SELECT date_text, stripped,
       CASE WHEN ymd[1] BETWEEN 1678 AND 2261 AND h < 24 AND m < 60 AND s < 60
            THEN try(make_date(ymd[1], ymd[2], ymd[3]))
                 + to_hours(h) + to_minutes(m) + to_seconds(s) + to_microseconds(micros) END AS stored_at,
       CASE WHEN is_iso THEN stored_at END AS iso_at
FROM days
