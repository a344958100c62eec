-- uses: flatten_figures member_mart
select constellation, stroke_seq, stroke, comment, point_order, seq,
    baily, hr, ra_deg, dec_deg, vmag, is_placed
from flatten_figures join member_mart using (constellation, seq)
where member_type = 'figure'
