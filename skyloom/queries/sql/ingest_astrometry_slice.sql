-- uses: ingest_crosswalk
with lines as (
    select *, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$' as padding
    from raw_lines where file_kind = 'astrometry'
), cut as (
    select delivery_id, line_no,
        nullif(regexp_replace(line[9:14], padding, '', 'g'), '') as hip,
        nullif(regexp_replace(line[42:46], padding, '', 'g'), '') as vmag,
        nullif(regexp_replace(line[52:63], padding, '', 'g'), '') as ra,
        nullif(regexp_replace(line[65:76], padding, '', 'g'), '') as de,
        nullif(regexp_replace(line[80:86], padding, '', 'g'), '') as plx,
        nullif(regexp_replace(line[88:95], padding, '', 'g'), '') as pm_ra,
        nullif(regexp_replace(line[97:104], padding, '', 'g'), '') as pm_de,
        nullif(regexp_replace(line[246:251], padding, '', 'g'), '') as b_v,
        nullif(regexp_replace(line[391:396], padding, '', 'g'), '') as hd
    from lines
)
select delivery_id, line_no, hip::bigint as hip, ra::double as ra_deg, de::double as dec_deg,
    plx::double as plx_mas, pm_ra::double as pm_ra_mas_yr, pm_de::double as pm_de_mas_yr,
    vmag::double as vmag, b_v::double as b_v, hd::bigint as hd
from cut
where regexp_full_match(hip || coalesce(hd, ''), '[0-9]+')
    and exists (
        from ingest_crosswalk c
        where c.delivery_id = cut.delivery_id and c.hip = try_cast(cut.hip as bigint)
    )
    and list_bool_and([
        x is null or regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
        for x in [vmag, ra, de, plx, pm_ra, pm_de, b_v]
    ])
