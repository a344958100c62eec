-- uses: scene_mart
with placed as (
    select baily, constellation,
        radians(ra_deg - view_ra_deg) as a, radians(dec_deg) as d, radians(view_dec_deg) as d0,
        1 + sin(d0) * sin(d) + cos(d0) * cos(d) * cos(a) as facing,
        if(facing < 1e-12, null, 2 / facing) as k
    from member_mart join scene_mart using (constellation) where is_placed
)
select baily, constellation, k * cos(d) * sin(a) as x,
    k * (cos(d0) * sin(d) - sin(d0) * cos(d) * cos(a)) as y
from placed
