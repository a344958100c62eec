with marked as (
    select *, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$' as padding,
        case when contains(line, 'Part I:') then 1 when contains(line, 'Part II:') then 2
            when contains(line, 'Part III:') then 3 end as opens
    from raw_lines where file_kind = 'clusters'
), records as (
    select delivery_id, line_no,
        last_value(opens ignore nulls) over (partition by delivery_id order by line_no) as section,
        nullif(regexp_replace(line[1:11], padding, '', 'g'), '') as cluster_id,
        nullif(regexp_replace(line[12:25], padding, '', 'g'), '') as name,
        regexp_extract_all(line[26:], '[^\t-\r\x{85}\p{Z}]+') as p,
        regexp_extract_all(line[12:], '[^\t-\r\x{85}\p{Z}]+')[6] as v
    from marked
    qualify opens is null and regexp_full_match(cluster_id, '[A-Za-z]+ [0-9]+')
), places as (
    select * from records
    where section = 1 and regexp_full_match(
        array_to_string(p[1:6], ' ') || ' ',
        '(([+-]?[0-9]+ ){2}[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) ){2}')
    qualify line_no = max(line_no) over (partition by delivery_id, cluster_id)
), lights as (
    select * from records
    where section = 2 and (v is null or regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'))
    qualify line_no = max(line_no) over (partition by delivery_id, cluster_id)
)
select delivery_id, cluster_id, a.name,
    round(15 * (a.p[1]::double + a.p[2]::double / 60 + a.p[3]::double / 3600), 6) as ra_deg_j2000,
    round(if(a.p[4] like '-%', -1, 1)
        * (abs(a.p[4]::double) + a.p[5]::double / 60 + a.p[6]::double / 3600), 6) as dec_deg_j2000,
    b.v::double as vmag
from places a left join lights b using (delivery_id, cluster_id)
