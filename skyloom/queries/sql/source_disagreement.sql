-- uses: propagate_epoch
with stars as (
    select distinct on (hd) hd, hr, vmag, ra_deg_j2000 as ra, dec_deg_j2000 as de
    from bright_stars where not is_ghost order by hd, vmag nulls last, hr
)
select hip, hd, hr,
    if(ra + de + ra_deg_j2000 is null, null, 3600 * 2 * degrees(asin(sqrt(least(1, abs(
        pow(sin(radians(de - dec_deg_j2000) / 2), 2)
        + cos(radians(de)) * cos(radians(dec_deg_j2000))
        * pow(sin(radians(ra - ra_deg_j2000) / 2), 2))))))) as sep_arcsec,
    round(a.vmag - s.vmag, 2) as dmag,
    coalesce(sep_arcsec > 60, false) as position_differs,
    coalesce(dmag not between -0.5 and 0.5, false) as magnitude_differs
from astrometry a join propagate_epoch using (hip) join stars s using (hd)
where position_differs or magnitude_differs
