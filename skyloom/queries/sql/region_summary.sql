-- uses: stars_on_sky
with means as (
    select cst,
        avg(cos(radians(de)) * cos(radians(ra))) as x,
        avg(cos(radians(de)) * sin(radians(ra))) as y,
        avg(sin(radians(de))) as z
    from stars_on_sky group by cst
), centres as (
    select cst, (degrees(atan2(y, x)) + 360) % 360 as centre_ra,
        degrees(atan2(z, sqrt(x * x + y * y))) as centre_dec
    from means where sqrt(x * x + y * y + z * z) >= 1e-12
), frames as (
    select cst, centre_ra, centre_dec,
        greatest(12, round(2.6 * max(2 * degrees(asin(sqrt(least(1, abs(
            pow(sin(radians(de - centre_dec) / 2), 2)
            + cos(radians(de)) * cos(radians(centre_dec))
            * pow(sin(radians(ra - centre_ra) / 2), 2))))))), 1)) as fov_deg
    from stars_on_sky join centres using (cst) group by all
)
select cst, count(*) filter (not is_ghost) as n_stars, count(*) filter (is_ghost) as n_ghosts,
    centre_ra, centre_dec, fov_deg,
    first(hr order by vmag, hr) filter (not is_ghost and vmag is not null) as brightest_hr,
    first(hr order by parallax_arcsec desc, hr) filter (not is_ghost and parallax_arcsec >= 0.001)
        as nearest_hr,
    first(hr order by parallax_arcsec, hr) filter (not is_ghost and parallax_arcsec >= 0.001)
        as farthest_hr
from bright_stars left join frames using (cst)
where cst is not null group by all
