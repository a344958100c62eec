with lines as (
    select *, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$' as padding
    from raw_lines where file_kind = 'crosswalk'
), cut as (
    select delivery_id, line_no,
        nullif(regexp_replace(line[1:4], padding, '', 'g'), '') as baily,
        nullif(regexp_replace(line[38:38], padding, '', 'g'), '') as mag,
        nullif(regexp_replace(line[39:39], padding, '', 'g'), '') as mag_qualifier,
        nullif(regexp_replace(line[41:46], padding, '', 'g'), '') as hip,
        nullif(regexp_replace(line[48:48], padding, '', 'g'), '') as grade
    from lines
)
select delivery_id, line_no, baily::bigint as baily, nullif(hip::bigint, 0) as hip,
    grade::int as id_quality, mag::int as ptolemy_mag, mag_qualifier
from cut
where regexp_full_match(baily || mag || hip || grade, '[0-9]+')
