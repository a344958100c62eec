-- uses: propagate_epoch stars_on_sky
-- Every measured star and catalogue star that are at most a minute of arc apart.
with measured as (
    select hip, hd, ra_deg_j2000 as ra, dec_deg_j2000 as de
    from astrometry join propagate_epoch using (hip)
    where ra_deg_j2000 >= 0 and ra_deg_j2000 < 360 and dec_deg_j2000 between -90 and 90
)
select hip, hr, m.hd = s.hd as same_hd, 3600 * 2 * degrees(asin(sqrt(least(1, abs(
    pow(sin(radians(m.de - s.de) / 2), 2)
    + cos(radians(m.de)) * cos(radians(s.de))
    * pow(sin(radians(m.ra - s.ra) / 2), 2)))))) as sep_arcsec
from measured m join stars_on_sky s on s.de between m.de - 0.017 and m.de + 0.017
where sep_arcsec <= 60
