-- uses: judged_revisions propagate_epoch
with moved as (
    select revision_id, hip,
        (ra_deg + coalesce(pm_ra_mas_yr, 0) * 8.75 / 3600000 / cos(radians(dec_deg)) + 360) % 360 as a,
        if(a < 0, a + 360, a) as ra, dec_deg + coalesce(pm_de_mas_yr, 0) * 8.75 / 3600000 as de
    from judged_revisions where is_positioned and not is_withdrawn
)
select revision_id, baily, hip, ra as ra_deg_j2000, de as dec_deg_j2000,
    if(p.ra_deg_j2000 is null, null, 3600 * 2 * degrees(asin(sqrt(least(1, abs(
        pow(sin(radians(de - p.dec_deg_j2000) / 2), 2)
        + cos(radians(de)) * cos(radians(p.dec_deg_j2000))
        * pow(sin(radians(ra - p.ra_deg_j2000) / 2), 2)))))) > 60) as is_jump
from moved join crosswalk using (hip) left join propagate_epoch p using (hip)
