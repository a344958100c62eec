-- uses: stroke_point_mart
with points as (
    select * from stroke_point_mart
    qualify baily = min(baily) over (partition by constellation, stroke_seq, point_order)
)
select a.constellation, a.stroke_seq, a.point_order as edge_no,
    a.baily as from_baily, b.baily as to_baily,
    if(a.is_placed and b.is_placed, 2 * degrees(asin(sqrt(least(1, abs(
        pow(sin(radians(a.dec_deg - b.dec_deg) / 2), 2)
        + cos(radians(a.dec_deg)) * cos(radians(b.dec_deg))
        * pow(sin(radians(a.ra_deg - b.ra_deg) / 2), 2)))))), null) as length_deg
from points a join points b on a.constellation = b.constellation
    and a.stroke_seq = b.stroke_seq and a.point_order + 1 = b.point_order
