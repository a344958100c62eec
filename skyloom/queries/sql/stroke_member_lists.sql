-- uses: stroke_point_mart
select constellation, stroke_seq,
    rank() over (partition by constellation, stroke_seq order by seq, baily)::int as list_order,
    baily, seq, name, caption
from (select distinct stroke_seq, baily from stroke_point_mart) join member_mart using (baily)
