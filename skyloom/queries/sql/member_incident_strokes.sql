-- uses: flatten_figures
select baily, e.constellation, count(distinct p.stroke_seq) as n_strokes,
    coalesce(array_to_string(list_sort(list(distinct p.stroke_seq)), ','), '') as stroke_seqs,
    count(distinct q.seq) filter (q.seq != e.seq) as n_neighbours
from book_entries e
left join flatten_figures p using (constellation, seq)
left join flatten_figures q on q.constellation = p.constellation
    and q.stroke_seq = p.stroke_seq and abs(q.point_order - p.point_order) = 1
where member_type = 'figure'
group by baily, e.constellation
