-- uses: stroke_edges
with wrapped as (
    select baily, if(ra_deg < 0, (ra_deg % 360 + 360) % 360, ra_deg % 360) as ra
    from member_mart where is_placed
), spans as (
    select constellation, least(a.ra, b.ra) as low, greatest(a.ra, b.ra) as high
    from stroke_edges join wrapped a on a.baily = from_baily join wrapped b on b.baily = to_baily
), cuts as (
    select m::int as ra_deg, count(constellation) as n_edges,
        count(distinct constellation) as n_figures
    from range(360) meridians(m) left join spans
        on high - low < 180 and m > low and m < high or high - low > 180 and (m < low or m > high)
    group by m
)
select *, rank() over (order by n_edges, n_figures, ra_deg) = 1 as is_best from cuts
