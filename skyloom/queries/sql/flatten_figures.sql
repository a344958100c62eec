-- uses: listed_strokes
select constellation, stroke_seq, generate_subscripts(drawn.stars, 1)::int as point_order,
    unnest(drawn.stars) as seq, drawn.name as stroke, drawn.comment as comment
from listed_strokes
