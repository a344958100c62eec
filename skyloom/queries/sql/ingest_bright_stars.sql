with lines as (
    select *, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$' as padding
    from raw_lines where file_kind = 'bright'
), cut as (
    select delivery_id, line_no, line[84] = '-' as is_south,
        nullif(regexp_replace(line[5:14], '[\t-\r\x{85}\p{Z}]+$', ''), '') as name,
        nullif(regexp_replace(line[1:4], padding, '', 'g'), '') as hr,
        nullif(regexp_replace(line[5:7], padding, '', 'g'), '') as flamsteed,
        nullif(regexp_replace(line[8:10], padding, '', 'g'), '') as bayer,
        nullif(regexp_replace(line[11:11], padding, '', 'g'), '') as bayer_sup,
        nullif(regexp_replace(line[12:14], padding, '', 'g'), '') as cst,
        nullif(regexp_replace(line[26:31], padding, '', 'g'), '') as hd,
        nullif(regexp_replace(line[32:37], padding, '', 'g'), '') as sao,
        nullif(regexp_replace(line[52:60], padding, '', 'g'), '') as var_id,
        nullif(regexp_replace(line[76:77], padding, '', 'g'), '') as h,
        nullif(regexp_replace(line[78:79], padding, '', 'g'), '') as m,
        nullif(regexp_replace(line[80:83], padding, '', 'g'), '') as s,
        nullif(regexp_replace(line[85:86], padding, '', 'g'), '') as dd,
        nullif(regexp_replace(line[87:88], padding, '', 'g'), '') as dm,
        nullif(regexp_replace(line[89:90], padding, '', 'g'), '') as ds,
        nullif(regexp_replace(line[103:107], padding, '', 'g'), '') as vmag,
        nullif(regexp_replace(line[108:108], padding, '', 'g'), '') as vmag_code,
        nullif(regexp_replace(line[110:114], padding, '', 'g'), '') as b_v,
        nullif(regexp_replace(line[128:147], padding, '', 'g'), '') as sp_type,
        nullif(regexp_replace(line[149:154], padding, '', 'g'), '') as pm_ra,
        nullif(regexp_replace(line[155:160], padding, '', 'g'), '') as pm_de,
        nullif(regexp_replace(line[162:166], padding, '', 'g'), '') as parallax
    from lines
)
select delivery_id, line_no, hr::bigint as hr, name, flamsteed, bayer, bayer_sup, cst,
    hd::bigint as hd, sao::bigint as sao, var_id,
    if(h is null, null, round(15 * (h::int + m::int / 60 + s::double / 3600), 6)) as ra_deg_j2000,
    if(h is null, null, round(if(is_south, -1, 1) * (dd::int + dm::int / 60 + ds::int / 3600), 6))
        as dec_deg_j2000,
    vmag::double as vmag, vmag_code, b_v::double as b_v, sp_type, pm_ra::double as pm_ra_arcsec,
    pm_de::double as pm_de_arcsec, parallax::double as parallax_arcsec, h is null as is_ghost
from cut
where regexp_full_match(hr || concat(hd, sao), '[0-9]+')
    and (h is null or regexp_full_match(h || m || dd || dm || ds, '[0-9]+') and s is not null)
    and list_bool_and([
        x is null or regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
        for x in [if(h is null, null, s), vmag, b_v, pm_ra, pm_de, parallax]
    ])
