-- uses: member_mart
with means as (
    select constellation,
        avg(cos(radians(dec_deg)) * cos(radians(ra_deg))) as x,
        avg(cos(radians(dec_deg)) * sin(radians(ra_deg))) as y,
        avg(sin(radians(dec_deg))) as z
    from member_mart where is_placed and member_type = 'figure' group by constellation
), centres as (
    select constellation, (degrees(atan2(y, x)) + 360) % 360 as ra,
        degrees(atan2(z, sqrt(x * x + y * y))) as de
    from means where sqrt(x * x + y * y + z * z) >= 1e-12
), statistics as (
    select constellation, round(ra, 3) % 360 as view_ra_deg, round(de, 3) as view_dec_deg,
        greatest(12, round(2.6 * max(2 * degrees(asin(sqrt(least(1, abs(
            pow(sin(radians(dec_deg - de) / 2), 2)
            + cos(radians(dec_deg)) * cos(radians(de))
            * pow(sin(radians(ra_deg - ra) / 2), 2))))))) filter (is_placed), 1)) as fov_deg,
        count(*) filter (not is_placed) as n_unplaced,
        first(name order by vmag, baily) filter (vmag is not null) as brightest_name,
        min(vmag) as brightest_vmag,
        first(name order by dist_pc, baily) filter (dist_pc is not null) as nearest_name,
        min(dist_pc) as nearest_pc,
        first(name order by dist_pc desc, baily) filter (dist_pc is not null) as farthest_name,
        max(dist_pc) as farthest_pc
    from member_mart join centres using (constellation) group by constellation, ra, de
)
select constellation, name_latin, name_english, stars_figure, stars_unformed,
    trim(regexp_replace(description, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' ') as description,
    statistics.* exclude (constellation)
from figure_docs join statistics on constellation = code
