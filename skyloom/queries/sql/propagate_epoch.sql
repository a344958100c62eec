with moved as (
    select *,
        (ra_deg + coalesce(pm_ra_mas_yr, 0) * 8.75 / 3600000 / cos(radians(dec_deg)) + 360) % 360 as ra
    from astrometry
)
select hip, if(ra < 0, ra + 360, ra) as ra_deg_j2000,
    if(ra is null, null, dec_deg + coalesce(pm_de_mas_yr, 0) * 8.75 / 3600000) as dec_deg_j2000
from moved
