with means as (
    select baily, count(*) as n_anchors,
        avg(cos(radians(dec_deg_j2000)) * cos(radians(ra_deg_j2000))) as x,
        avg(cos(radians(dec_deg_j2000)) * sin(radians(ra_deg_j2000))) as y,
        avg(sin(radians(dec_deg_j2000))) as z
    from (select distinct baily, anchor_hr from placements) join bright_stars on hr = anchor_hr
    where ra_deg_j2000 is not null and dec_deg_j2000 is not null
    group by baily
)
select baily, n_anchors,
    if(sqrt(x * x + y * y + z * z) >= 1e-12, (degrees(atan2(y, x)) + 360) % 360, null) as ra_deg,
    if(sqrt(x * x + y * y + z * z) >= 1e-12, degrees(atan2(z, sqrt(x * x + y * y))), null) as dec_deg
from means
