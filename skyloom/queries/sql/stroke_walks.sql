-- uses: stroke_point_mart
select constellation, stroke_seq, stroke, string_agg(seq, '-' order by point_order) as walk,
    count(*) as n_points,
    count(*) >= 4 and arg_min(seq, point_order) = arg_max(seq, point_order) as is_ring
from (select distinct constellation, stroke_seq, stroke, point_order, seq from stroke_point_mart)
group by all
