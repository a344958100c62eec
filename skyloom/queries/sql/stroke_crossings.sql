-- uses: stroke_edges
-- Two arcs cross if each has its ends on opposite sides of the other's plane, and the points in
-- which they pierce those planes are the same and not opposite.
with vectors as (
    select baily, array_value(
        cos(radians(dec_deg)) * cos(radians(ra_deg)),
        cos(radians(dec_deg)) * sin(radians(ra_deg)),
        sin(radians(dec_deg))
    ) as v
    from member_mart where is_placed
), arcs as (
    select e.*, p.v as p, q.v as q, array_cross_product(p.v, q.v) as normal
    from stroke_edges e join vectors p on p.baily = from_baily join vectors q on q.baily = to_baily
    where length_deg > 0 and length_deg < 180
), pairs as (
    select constellation, a.stroke_seq as stroke_a, a.edge_no as edge_a,
        b.stroke_seq as stroke_b, b.edge_no as edge_b,
        array_inner_product(a.p, b.normal) as ap, array_inner_product(a.q, b.normal) as aq,
        array_inner_product(b.p, a.normal) as bp, array_inner_product(b.q, a.normal) as bq,
        abs(aq * bq) * array_inner_product(a.p, b.p) + abs(aq * bp) * array_inner_product(a.p, b.q)
        + abs(ap * bq) * array_inner_product(a.q, b.p) + abs(ap * bp) * array_inner_product(a.q, b.q)
            as agreement
    from arcs a join arcs b using (constellation)
    where (a.stroke_seq, a.edge_no) < (b.stroke_seq, b.edge_no)
)
select constellation, stroke_a, edge_a, stroke_b, edge_b
from pairs
where ap * aq < 0 and bp * bq < 0 and agreement > 0
    and least(abs(ap), abs(aq), abs(bp), abs(bq)) > 1e-15
