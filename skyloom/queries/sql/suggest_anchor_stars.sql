-- uses: stars_on_sky
with offsets as (
    select cluster_id, hr, 2 * degrees(asin(sqrt(least(1, abs(
        pow(sin(radians(de - c.dec_deg_j2000) / 2), 2)
        + cos(radians(de)) * cos(radians(c.dec_deg_j2000))
        * pow(sin(radians(ra - c.ra_deg_j2000) / 2), 2)))))) as sep_deg
    from star_clusters c join stars_on_sky s on s.vmag <= 6.5
    where c.ra_deg_j2000 >= 0 and c.ra_deg_j2000 < 360 and c.dec_deg_j2000 between -90 and 90
)
select cluster_id, row_number() over (partition by cluster_id order by sep_deg, hr)::int as anchor_rank,
    hr, sep_deg
from offsets qualify anchor_rank <= 3
