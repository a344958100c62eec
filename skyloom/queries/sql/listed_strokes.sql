select code as constellation, generate_subscripts(stroke, 1)::int as stroke_seq,
    unnest(stroke) as drawn
from figure_docs
