-- uses: framed_stars
with kept as (
    select *, rank() over (partition by constellation order by vmag, hr)::int as star_rank,
        radians(ra - view_ra_deg) as a, radians(de) as d, radians(view_dec_deg) as d0,
        2 / (1 + sin(d0) * sin(d) + cos(d0) * cos(d) * cos(a)) as k
    from framed_stars where vmag <= 6.5 qualify star_rank <= 25
)
select constellation, star_rank, hr, vmag, k * cos(d) * sin(a) as x,
    k * (cos(d0) * sin(d) - sin(d0) * cos(d) * cos(a)) as y
from kept
