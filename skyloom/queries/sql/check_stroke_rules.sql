-- uses: flatten_figures
select constellation, stroke_seq, 'too_short' as problem, coalesce(len(drawn.stars), 0) as n
from listed_strokes where n < 2
union all
select constellation, stroke_seq, 'repeated_name',
    rank() over (partition by constellation, drawn.name order by stroke_seq) - 1 as n
from listed_strokes where drawn.name is not null qualify n > 0
union all
select constellation, stroke_seq, 'stray_points', count(*)
from flatten_figures
anti join (from book_entries where member_type = 'figure') using (constellation, seq)
group by constellation, stroke_seq
